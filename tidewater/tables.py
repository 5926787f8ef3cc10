"""Reading the input tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "emp", "dept", "shop_customers", "shop_orders", "shop_order_items",
    "shop_products", "shop_categories", "bank_failures", "crime_reports",
    "rsvp_records", "tree_nodes", "room_keys",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; Parquet keeps its own schema and statistics."""
    return spark.read.parquet(table_path(data_dir, name))
