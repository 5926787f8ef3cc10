"""Copying database tables to files over JDBC.

A table is read by ``numPartitions`` parallel range queries on a numeric split
column whose bounds come from one ``min``/``max`` query, so each task pulls a
contiguous id range and writes its own file, as a bulk importer's map tasks do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources import files


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """One table through a single connection (small tables)."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def split_bounds(spark: SparkSession, url: str, table: str, split_by: str,
                 properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest value of the split column, from one aggregate query; None if the table has no such value."""
    query = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return None if row[0] is None else (int(row[0]), int(row[1]))


def read_table_parallel(spark: SparkSession, url: str, table: str, split_by: str, n: int,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """``n`` range queries over ``split_by``; each becomes one task and one output file."""
    bounds = split_bounds(spark, url, table, split_by, properties)
    if bounds is None:
        return read_table(spark, url, table, properties)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=split_by, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=n, properties=dict(properties or {}))


def import_table(spark: SparkSession, url: str, table: str, target: str, fmt: str = "parquet",
                 codec: str = "snappy", split_by: str | None = None, n: int = 1, sep: str = "#",
                 properties: Mapping[str, str] | None = None) -> None:
    """Copy one table to ``target`` as Parquet, Avro or separator-joined text."""
    df = (read_table_parallel(spark, url, table, split_by, n, properties) if split_by
          else read_table(spark, url, table, properties))
    write_copy(df, target, fmt, codec, sep)


def list_tables(spark: SparkSession, url: str, catalog_query: str,
                properties: Mapping[str, str] | None = None) -> list[str]:
    """Table names from the database's own catalog (for example ``information_schema.tables``)."""
    rows = spark.read.jdbc(url, f"({catalog_query}) t", properties=dict(properties or {})).collect()
    return [r[0] for r in rows]


def import_all(spark: SparkSession, url: str, root: str, catalog_query: str, fmt: str = "parquet",
               codec: str = "snappy", sep: str = "#", properties: Mapping[str, str] | None = None) -> list[str]:
    """Copy every table the catalog query lists to ``root/<table>``; returns the table names."""
    names = list_tables(spark, url, catalog_query, properties)
    for name in names:
        import_table(spark, url, name, f"{root}/{name}", fmt, codec, sep=sep, properties=properties)
    return names


def write_copy(df: DataFrame, target: str, fmt: str = "parquet", codec: str = "snappy", sep: str = "#") -> None:
    """The file forms an import can take."""
    if fmt == "parquet":
        files.write_parquet(df, target, codec=codec)
    elif fmt == "avro":
        files.write_avro(df, target, codec=codec)
    elif fmt == "text":
        files.write_text(df, target, df.columns, sep)
    else:
        raise ValueError(f"unknown import format {fmt!r}")
