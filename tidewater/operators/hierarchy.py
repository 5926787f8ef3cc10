"""Reporting lines: the top of each chain of managers, the distance to it, and sums over everyone below."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.chains import jump_to_end
from tidewater.session import checkpoint_root, materialize


def levels(nodes: DataFrame, id_col: str = "empno", parent_col: str = "mgr", max_rounds: int = 64) -> DataFrame:
    """``id, root, depth`` for every node: follow the parent while it exists in ``nodes``.

    A parent that is not a node ends the chain like a NULL parent does; a cycle
    raises :class:`~tidewater.operators.chains.ChainTooLong`. The
    existence check is a left join against the id column only, so a manager
    with a very wide span is a skewed key on one side, which adaptive
    execution splits.
    """
    ids = nodes.select(F.col(id_col).alias("__pid"))
    linked = nodes.select(id_col, parent_col).join(ids, F.col(parent_col) == F.col("__pid"), "left")
    chains = linked.select(F.col(id_col).alias("id"), F.col("__pid").alias("up"), F.lit(1).cast("bigint").alias("w"))
    ends = jump_to_end(chains, "id", "up", sums=["w"], max_rounds=max_rounds)
    return ends.select(F.col("id").alias(id_col), F.col("end").alias("root"), (F.col("w") - 1).cast("int").alias("depth"))


def cycles(links: DataFrame) -> DataFrame:
    """Every element on a cycle, with the cycle's smallest element: id, cycle.

    ``links`` is (id, up), each id once, up NULL or an id. Each round doubles the distance that
    elements look ahead and drops those whose chain ends within it, so without cycles
    little is left after a few rounds. Once elements look ahead as far as there are
    any left, what they see is on a cycle, and they have seen all of it.
    """
    checkpoint_root(links.sparkSession)

    def saved(frame: DataFrame) -> tuple[DataFrame, int]:
        seen = Observation()
        return frame.observe(seen, F.count(F.lit(1)).alias("n")).checkpoint(), seen.get["n"]

    ahead, left = saved(links.where("up IS NOT NULL").select("id", F.col("up").alias("far"), F.col("id").alias("least")))
    distance = 1
    while left > distance:
        then = ahead.select(F.col("id").alias("t_id"), F.col("far").alias("t_far"), F.col("least").alias("t_least"))
        ahead, left = saved(ahead.join(then, ahead["far"] == then["t_id"]).select("id", F.col("t_far").alias("far"), F.least("least", "t_least").alias("least")))
        distance *= 2
    # A chain that ends after more than the distance shows an element that is itself no longer among those left.
    alive = ahead.select(F.col("id").alias("far")).distinct()
    seen = ahead.select("far").distinct().join(alive, "far", "left_semi")
    return ahead.join(seen.select(F.col("far").alias("id")), "id", "left_semi").select("id", F.col("least").alias("cycle"))


def sums_below(nodes: DataFrame, id_col: str, parent_col: str, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` over every element and all those below it, however the chains to it run.

    Returns id, group and the sums. Elements of a cycle are all below each other: they form one ``group`` (the smallest
    of them, else the element itself) and have the same sums, in which each element counts once.

    Sums over the first 1, 2, 4 ... levels below grow by adding, to each
    element, those of its descendants that many levels down. So the rounds are
    few even for long chains, and an element with very many below it is summed up before the shuffle.
    """
    ids = nodes.select(F.col(id_col).alias("up"))
    links = materialize(nodes.join(ids, F.col(parent_col) == F.col("up"), "left").select(
        F.col(id_col).alias("id"), "up", *values), "links")
    circles = cycles(links.select("id", "up"))
    group = materialize(links.join(circles, "id", "left").select("id", "up", *values, F.coalesce("cycle", "id").alias("group"), F.col("cycle").isNotNull().alias("round")), "groups")
    above = group.select(F.col("id").alias("up"), F.col("group").alias("far"))
    # Groups form a forest: nothing leads out of a cycle.
    state = group.join(above, "up", "left").groupBy("group").agg(
        F.max(F.when(~F.col("round"), F.col("far"))).alias("far"), *(F.sum(v).alias(v) for v in values))
    while True:
        seen = Observation()
        state = state.observe(seen, F.count_if(F.col("far").isNotNull()).alias("open")).checkpoint()
        if not seen.get["open"]:
            break
        added = state.where("far IS NOT NULL").groupBy(F.col("far").alias("to")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        further = state.select(F.col("group").alias("via"), F.col("far").alias("next"))
        state = state.join(added, F.col("group") == F.col("to"), "left").join(further, F.col("far") == F.col("via"), "left").select(
            "group", F.col("next").alias("far"), *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values))
    return group.select("id", "group").join(state.drop("far"), "group").select("id", "group", *values)
