"""The newest row per key of a stream, on a plain Parquet table.

Every batch appends its rows; a read takes, for each key, the row with the
highest version. So a batch that is written again after a failure, an older
version that arrives late, and a stream that starts anew with another checkpoint
all leave the result as it is, and nothing needs to be recorded beside the rows.
Rows are split into folders by a hash of the key.

Old versions stay, which also makes the table a history. Where only the newest
rows are of use, :func:`rewrite` puts them into a new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "__bucket"


def append_rows(rows: DataFrame, root: str, key: str, buckets: int) -> None:
    """Add one batch of rows to the table under ``root``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows.withColumn(BUCKET, bucket).write.mode("append").partitionBy(BUCKET).parquet(root)


def all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every row that was appended; none if nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(root).drop(BUCKET)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def newest_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """One row per key: the one with the highest ``version`` columns, a NULL among them being lowest."""
    others = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*version)).alias("__row"))
    return best.select(*[key if c == key else F.col(f"__row.`{c}`").alias(c) for c in rows.columns])


def rewrite(spark: SparkSession, root: str, to: str, schema: str, key: str, version: Sequence[str], buckets: int) -> None:
    """Write the newest rows to a new table, where a stopped stream can go on with its checkpoint."""
    append_rows(newest_per_key(all_versions(spark, root, schema), key, version), to, key, buckets)
