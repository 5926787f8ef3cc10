"""Line search and pattern counting over text columns.

Both stay inside Spark's built-in expressions: lines come from ``split`` and
``posexplode`` (one output row per line, produced inside the scanning task)
and patterns are Java regular expressions evaluated by ``rlike`` and
``regexp_count``, so no text leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """One row per line of ``col`` (split at '\\n'), numbered from 1 within its row."""
    exploded = df.select(*keys, F.posexplode(F.split(F.col(col), "\n", -1)).alias("pos", "line"))
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def grep(df: DataFrame, col: str, pattern: str, keys: Sequence[str]) -> DataFrame:
    """Lines of ``col`` that contain a match of ``pattern`` (case-sensitive, by character)."""
    return lines(df, col, keys).where(F.col("line").rlike(pattern))


def count_matches(df: DataFrame, col: str, pattern: str, by: Sequence[str] = ()) -> DataFrame:
    """Non-overlapping matches of ``pattern``, scanning left to right, summed overall or per group."""
    n = F.coalesce(F.sum(F.regexp_count(F.col(col), F.lit(pattern))), F.lit(0)).cast("bigint").alias("matches")
    return df.groupBy(*by).agg(n) if by else df.agg(n)
