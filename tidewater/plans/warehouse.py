"""Catalog and partition management for the crime warehouse.

Tables are Spark data-source tables (``USING parquet``). Partitioned tables
keep ``yr`` as their last column, so ``insertInto`` routes each row by its own
year (dynamic partitioning) and a named partition takes a static insert. The
flow is repeatable: every load truncates or overwrites before it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import crime
from tidewater.session import unique_name, work_database, work_dir
from tidewater.sources import files
from tidewater.tables import PROJECT_TABLES, read_table, table_path


def create_table(spark: SparkSession, name: str, ddl: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None, location: str | None = None,
                 partitioned_by: tuple[str, ...] = ()) -> None:
    """Create a table if it does not exist: managed, or external when ``location`` is given.

    ``fmt`` is any Spark data source (``parquet``, ``avro``, ``csv`` for
    delimited or quoted text, ``json``); ``options`` are its reader and writer
    options, such as ``sep`` or ``quote``.
    """
    source = files.AVRO if fmt == "avro" else fmt
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {source}"
    if opts:
        sql += f" OPTIONS ({opts})"
    if partitioned_by:
        sql += f" PARTITIONED BY ({', '.join(partitioned_by)})"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def register_file_tables(spark: SparkSession, db: str, data_dir: str, names=PROJECT_TABLES) -> None:
    """Create ``db`` if absent and register each table over its own files (external tables).

    A new database gets its folder in this run's work area, not the process's
    current directory.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work_dir(spark, db)}'")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{table_path(data_dir, name)}'")


def list_catalog(spark: SparkSession, data_dir: str, db: str | None = None) -> DataFrame:
    """Register every input table in a working database, select it, list its tables.

    The session's current database is restored afterwards.
    """
    db = db or unique_name("work")
    previous = spark.catalog.currentDatabase()
    register_file_tables(spark, db, data_dir)
    spark.sql(f"USE {db}")
    try:
        listed = spark.sql("SHOW TABLES")
    finally:
        spark.sql(f"USE {previous}")
    own = listed.where(~F.col("isTemporary"))
    return own.select(F.col("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary"))


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table in order: 1-based ordinal, name and short type name."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")


def run_describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed crime table, register it in the catalog and describe it."""
    db = work_database(spark, "crime_describe")
    typed = crime.typed_utc(spark, read_table(spark, data_dir, "crime_reports"))
    typed.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.crimes")
    return describe(spark, f"{db}.crimes")


def run_list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_catalog(spark, data_dir)


def all_but(df: DataFrame, column: str):
    """Every column except one, chosen by a regular expression over the names."""
    return df.colRegex(f"`^(?!{column}$).*`")


def load_files(spark: SparkSession, table: str, path: str, fmt: str = "parquet", **options) -> None:
    """Append the rows of the files at ``path`` to ``table``, by position, leaving the files in place."""
    reader = spark.read.format(files.AVRO if fmt == "avro" else fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    reader.schema(spark.table(table).schema).load(path).write.insertInto(table)


def partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Every listed partition of a ``yr``-partitioned table with its row count (0 when empty)."""
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", r"yr=(-?\d+)", 1).cast("int").alias("yr"))
    counts = spark.table(table).groupBy("yr").agg(F.count(F.lit(1)).alias("row_count"))
    joined = listed.join(counts, "yr", "left")
    return joined.select("yr", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def partition_maintenance(spark: SparkSession, typed: DataFrame, table: str) -> DataFrame:
    """Static and dynamic partition inserts, then add and drop partitions; list the result.

    The 2019 rows go to partition 2019 by name; 2016-2018 and 2020 are routed by
    their own ``yr``. Partition 2030 is added empty and 2016 is dropped.
    """
    crime.create_year_table(spark, table)
    spark.sql(f"TRUNCATE TABLE {table}")
    data_cols = [c for c in crime.TYPED_COLUMNS if c != "yr"]
    view_2019 = unique_name("crimes_2019")
    in_2019 = typed.where(F.col("yr") == 2019)
    in_2019.select(all_but(in_2019, "yr")).createOrReplaceTempView(view_2019)
    spark.sql(f"INSERT INTO {table} PARTITION (yr = 2019) SELECT * FROM {view_2019}")
    others = typed.where(F.col("yr").isin(2016, 2017, 2018, 2020)).select(*data_cols, "yr")
    others.write.insertInto(table)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (yr = 2030)")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (yr = 2016)")
    spark.catalog.dropTempView(view_2019)
    return partition_counts(spark, table)


def run_partition_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    db = work_database(spark, "crime_parts")
    typed = crime.typed_utc(spark, read_table(spark, data_dir, "crime_reports"))
    return partition_maintenance(spark, typed, f"{db}.crimes_by_year")


def warehouse_flow(spark: SparkSession, raw_location: str, db: str, k: int = 10) -> DataFrame:
    """Stage, type, partition and report.

    1. an all-text staging table over the raw export;
    2. the typed Parquet table, replaced on every run;
    3. the 2016-2020 table partitioned by ``yr``, partitions overwritten;
    4. the top types per year, read through a partition filter.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.crimes_raw USING parquet LOCATION '{raw_location}'")
    typed = crime.typed_utc(spark, spark.table(f"{db}.crimes_raw"))
    typed.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.crimes_typed")
    crime.load_years(spark, spark.table(f"{db}.crimes_typed"), f"{db}.crimes_by_year")
    years = spark.table(f"{db}.crimes_by_year").where(F.col("yr").between(crime.FIRST_YEAR, crime.LAST_YEAR))
    return crime.top_types_per_year(years, k)


def run_warehouse_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    db = work_database(spark, "crime_flow")
    return warehouse_flow(spark, table_path(data_dir, "crime_reports"), db)


# Expected answers in plain SQL over views named after the tables.

PARTITION_MAINTENANCE_SQL = """
SELECT yr, row_count FROM (
  SELECT TRY_CAST(yr AS INT) AS yr, COUNT(*) AS row_count FROM crime_reports
  WHERE TRY_CAST(yr AS INT) IN (2017, 2018, 2019, 2020) GROUP BY 1
  UNION ALL SELECT 2030, 0)
"""

DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES
 (1, 'id', 'bigint'), (2, 'case_number', 'string'), (3, 'date', 'timestamp'), (4, 'block', 'string'),
 (5, 'iucr', 'string'), (6, 'primary_type', 'string'), (7, 'description', 'string'),
 (8, 'loc_desc', 'string'), (9, 'arrest', 'boolean'), (10, 'domestic', 'boolean'), (11, 'beat', 'string'),
 (12, 'district', 'string'), (13, 'ward', 'int'), (14, 'community_area', 'string'), (15, 'fbi_code', 'string'),
 (16, 'x_coordinate', 'int'), (17, 'y_coordinate', 'int'), (18, 'yr', 'int'), (19, 'updated_on', 'timestamp'),
 (20, 'latitude', 'float'), (21, 'longitude', 'float'), (22, 'loc', 'string'))
 AS t(ordinal, col_name, data_type)
"""

LIST_CATALOG_SQL = """
SELECT * FROM (VALUES ('bank_failures', false), ('crime_reports', false), ('dept', false), ('emp', false),
 ('room_keys', false), ('rsvp_records', false), ('shop_categories', false), ('shop_customers', false),
 ('shop_order_items', false), ('shop_orders', false), ('shop_products', false), ('tree_nodes', false))
 AS t(table_name, is_temporary)
"""

WAREHOUSE_FLOW_SQL = crime.TOP_TYPES_PER_YEAR_SQL
