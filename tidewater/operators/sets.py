"""Set operations by column position, as SQL's UNION ALL and UNION."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    return reduce(DataFrame.union, frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Concatenate by position and remove duplicate rows (one shuffle on all columns)."""
    return union_all(*frames).distinct()
