"""Loading source tables into a staging and a warehouse database, and taking stock of what they hold.

Raw exports stay as quoted CSV files behind external tables in ``staging``; ``warehouse``
has managed copies and a log of the loads. The inventory is read from the catalog, not from what the load did.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import crime
from tidewater.plans.warehouse import create_table
from tidewater.session import work_dir
from tidewater.sources import files
from tidewater.tables import read_table

INVENTORY_DDL = ("database_name string, table_name string, table_type string, format string, partition_column string, "
                 "column_count int, row_count bigint")


def create_databases(spark: SparkSession, *names: str) -> list[str]:
    """Create each database that is absent; the names of all databases of the catalog."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir(spark, name)}'")
    return [d.name for d in spark.catalog.listDatabases()]


def stage_csv(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Write all-text rows as quoted CSV with a header and put an external table over the files, in place of any before."""
    location = work_dir(spark, table.replace(".", "-"))
    files.write_csv(rows, location, header=True)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ddl = ", ".join(f"`{c}` string" for c in rows.columns)
    create_table(spark, table, ddl, "csv", {"header": "true", **files.EXACT_TEXT}, location)


def log_loads(spark: SparkSession, log: str, tables: Iterable[str]) -> None:
    """A new log with the name and row count of each table, inserted as literal rows."""
    spark.sql(f"DROP TABLE IF EXISTS {log}")
    create_table(spark, log, "table_name string, row_count bigint")
    for table in tables:
        spark.sql(f"INSERT INTO {log} VALUES ('{table.split('.')[-1]}', {spark.table(table).count()})")


def table_details(spark: SparkSession, table: str) -> dict:
    """What the catalog knows of a table's storage: columns, format, type, partition columns, location and more."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def inventory(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """One row of storage details and the row count for each table (``database.table``)."""
    rows = []
    for table in tables:
        found = table_details(spark, table)
        form = "avro" if found["provider"] == files.AVRO else found["provider"].lower()
        partitions = found.get("partition_columns") or [None]
        rows.append((*table.split("."), found["type"], form, partitions[0], len(found["columns"]), spark.table(table).count()))
    return spark.createDataFrame(rows, INVENTORY_DDL)


def load_warehouse(spark: SparkSession, emp: DataFrame, orders: DataFrame, banks: DataFrame, crimes: DataFrame,
                   staging: str = "staging", warehouse: str = "warehouse") -> list[str]:
    """Load both databases, replacing the tables of these names, and return the tables in the order of loading."""
    create_databases(spark, staging, warehouse)
    for name, rows in (("crime_reports", crimes), ("bank_failures", banks)):
        stage_csv(spark, rows, f"{staging}.{name}")
    files.save_as_table(emp, f"{warehouse}.emp", files.AVRO)
    files.save_as_table(orders, f"{warehouse}.shop_orders")
    typed = crime.typed_utc(spark, spark.table(f"{staging}.crime_reports"))
    crime.load_years(spark, typed, f"{warehouse}.crimes")
    loaded = [f"{staging}.crime_reports", f"{staging}.bank_failures", *(f"{warehouse}.{t}" for t in ("emp", "shop_orders", "crimes"))]
    log_loads(spark, f"{warehouse}.load_log", loaded)
    return [*loaded, f"{warehouse}.load_log"]


def run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory of the databases ``staging`` and ``warehouse`` after loading them."""
    sources = (read_table(spark, data_dir, t) for t in ("emp", "shop_orders", "bank_failures", "crime_reports"))
    return inventory(spark, load_warehouse(spark, *sources)).orderBy(F.col("database_name"), F.col("table_name"))


# Expected answer in plain SQL over views named after the tables.

INVENTORY_SQL = """
SELECT * FROM (
  SELECT 'staging' AS database_name, 'crime_reports' AS table_name, 'EXTERNAL' AS table_type, 'csv' AS format,
         CAST(NULL AS VARCHAR) AS partition_column, 22 AS column_count, COUNT(*) AS row_count FROM crime_reports
  UNION ALL SELECT 'staging', 'bank_failures', 'EXTERNAL', 'csv', NULL, 7, COUNT(*) FROM bank_failures
  UNION ALL SELECT 'warehouse', 'emp', 'MANAGED', 'avro', NULL, 8, COUNT(*) FROM emp
  UNION ALL SELECT 'warehouse', 'shop_orders', 'MANAGED', 'parquet', NULL, 4, COUNT(*) FROM shop_orders
  UNION ALL SELECT 'warehouse', 'crimes', 'MANAGED', 'parquet', 'yr', 22, COUNT(*) FROM crime_reports
            WHERE TRY_CAST(yr AS INT) BETWEEN 2016 AND 2020
  UNION ALL SELECT 'warehouse', 'load_log', 'MANAGED', 'parquet', NULL, 2, 5)
"""
