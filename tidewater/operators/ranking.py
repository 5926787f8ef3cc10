"""Top-k, ranks and extreme rows.

All of them are expressed so that Catalyst can bound the work: a global top-k
becomes ``TakeOrderedAndProject`` (each task keeps its own k best, the driver
merges k rows per task), and a rank filter becomes ``WindowGroupLimit``, which
drops rows below the cut before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (exactly k, or all rows if fewer).

    ``order`` must end in a unique key so that ties are broken the same way on
    every run.
    """
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike],
                name: str = "rk") -> DataFrame:
    """SQL ``rank()``: equal values share a rank and the next rank skips (1, 2, 2, 4)."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike], k: int,
                    ties: bool = True, name: str = "rk") -> DataFrame:
    """Rows ranked at most ``k`` inside each group.

    With ``ties`` the rank is ``rank()`` so a group may return more than k rows;
    without, ``row_number()`` returns exactly k per group (the order must then
    end in a unique key).
    """
    fn = F.rank() if ties else F.row_number()
    ranked = df.withColumn(name, fn.over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col(name) <= k)


def extreme_rows(df: DataFrame, by: Sequence[str], value: str, largest: bool = False) -> DataFrame:
    """Every row holding its group's minimum (or maximum) non-NULL ``value``, ties kept.

    Written as an aggregate joined back on (group, value): the aggregate is one
    row per group and is broadcast when small, so the fact rows are neither
    shuffled nor sorted, and a huge group never lands in one task.
    """
    agg = F.max(value) if largest else F.min(value)
    best = df.groupBy(*by).agg(agg.alias("__best"))
    keys = [df[c].eqNullSafe(best[c]) for c in by]
    cond = keys + [df[value] == best["__best"]]
    return df.join(best, cond, "inner").select(df["*"])


def share(numerator: Column, denominator: Column) -> Column:
    """A ratio as double, NULL when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
