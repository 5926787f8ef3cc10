"""Failed-bank reports and loads.

The bank list arrives as a quoted CSV whose header line was read as a data row
once per file. Every job removes rows whose ``bank_name`` is exactly
'Bank Name' and reads the closing year from 'd-MMM-yy' text with a century
pivot at 2049.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import two_digit_year
from tidewater.operators.ranking import top_k
from tidewater.session import work_database, work_dir
from tidewater.sources import files
from tidewater.tables import read_table

HEADER_NAME = "Bank Name"
RAW_COLUMNS = ("bank_name", "city", "st", "cert", "acquiring_institution", "closing_date", "fund")
TYPED_SCHEMA = ("bank_name string, city string, state string, cert string, "
                "acquiring_institution string, year int")


def without_header_rows(banks: DataFrame) -> DataFrame:
    return banks.where(F.col("bank_name") != HEADER_NAME)


def load_typed(banks: DataFrame, pivot: int = 2049) -> DataFrame:
    """Typed bank rows: header rows dropped, closing date replaced by its year."""
    return without_header_rows(banks).select(
        "bank_name", "city", F.col("st").alias("state"), "cert", "acquiring_institution",
        two_digit_year("closing_date", pivot).alias("year"))


def top_states(banks: DataFrame, k: int = 5) -> DataFrame:
    """States with the most failed banks, ties by state."""
    counts = without_header_rows(banks).groupBy(F.col("st").alias("state")).agg(
        F.count(F.lit(1)).alias("number_of_banks"))
    return top_k(counts, [F.col("number_of_banks").desc(), F.col("state").asc()], k)


def closures_by_year(banks: DataFrame, pivot: int = 2049) -> DataFrame:
    """Closures per year, the unparseable dates as a NULL year, by year ascending."""
    typed = load_typed(banks, pivot)
    return typed.groupBy("year").agg(F.count(F.lit(1)).alias("number")).orderBy(F.col("year").asc_nulls_first())


def write_quoted_csv(banks: DataFrame, path: str) -> None:
    """Quoted CSV with a header line, every value kept exactly."""
    files.write_csv(banks.select(*RAW_COLUMNS), path, header=True)


def create_raw_table(spark: SparkSession, name: str, location: str) -> None:
    """An external all-text table over quoted CSV files, skipping each file's header line."""
    cols = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)
    exact = ", ".join(f"{k} r'{v}'" for k, v in files.EXACT_TEXT.items())
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv
        OPTIONS (header 'true', quote '"', sep ',', {exact})
        LOCATION '{location}'""")


def run_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_states(read_table(spark, data_dir, "bank_failures"))


def run_closures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return closures_by_year(read_table(spark, data_dir, "bank_failures"))


def run_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bank list as quoted CSV behind a raw table, then load the typed Parquet table."""
    root = work_dir(spark, "bank_load_typed")
    write_quoted_csv(read_table(spark, data_dir, "bank_failures"), f"{root}/raw")
    db = work_database(spark, "banks")
    create_raw_table(spark, f"{db}.bank_failures_raw", f"{root}/raw")
    typed = load_typed(spark.table(f"{db}.bank_failures_raw"))
    typed.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.banks")
    return spark.table(f"{db}.banks")


def run_external_table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An external table over written CSV files: count through it, drop it, count the files again."""
    root = work_dir(spark, "bank_external_table_drop")
    write_quoted_csv(read_table(spark, data_dir, "bank_failures"), f"{root}/raw")
    db = work_database(spark, "banks_ext")
    create_raw_table(spark, f"{db}.bank_failures_ext", f"{root}/raw")
    in_table = spark.table(f"{db}.bank_failures_ext").count()
    spark.sql(f"DROP TABLE {db}.bank_failures_ext")
    # Reading the folder fails outright if the drop had removed the files.
    after = files.read_csv_quoted(spark, f"{root}/raw", RAW_COLUMNS, **files.EXACT_TEXT).count()
    return spark.createDataFrame([(in_table, after)], "rows_in_table bigint, rows_after_drop bigint")


# Expected answers in plain SQL over views named after the tables.

_YEAR_SQL = """CASE WHEN try_strptime(trim(closing_date), '%d-%b-%y') IS NULL THEN NULL
     WHEN 2000 + CAST(right(trim(closing_date), 2) AS INT) > 2049
     THEN 1900 + CAST(right(trim(closing_date), 2) AS INT)
     ELSE 2000 + CAST(right(trim(closing_date), 2) AS INT) END"""

LOAD_TYPED_SQL = f"""
SELECT bank_name, city, st AS state, cert, acquiring_institution, CAST({_YEAR_SQL} AS INT) AS year
FROM bank_failures WHERE bank_name <> 'Bank Name'
"""

TOP_STATES_SQL = """
SELECT st AS state, COUNT(*) AS number_of_banks FROM bank_failures
WHERE bank_name <> 'Bank Name' GROUP BY st ORDER BY number_of_banks DESC, state ASC LIMIT 5
"""

CLOSURES_BY_YEAR_SQL = f"""
SELECT CAST({_YEAR_SQL} AS INT) AS year, COUNT(*) AS number
FROM bank_failures WHERE bank_name <> 'Bank Name' GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

EXTERNAL_TABLE_DROP_SQL = """
SELECT COUNT(*) AS rows_in_table, COUNT(*) AS rows_after_drop FROM bank_failures
"""
