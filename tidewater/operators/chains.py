"""Following pointers to the end of every chain at once (pointer jumping).

A chain is given by a ``next`` pointer per element (NULL at its end). Each
round joins every unfinished element with the element it points to and then
points past it, doubling the distance covered, so a chain of length L is done
after about log2(L) rounds, whatever its shape. Every round is one shuffle
join of the unfinished elements against the current state (never a broadcast,
which would bring the state to Spark's driver each time), and its result is
checkpointed to the session's shared checkpoint folder, which both cuts the
plan's lineage and lets the loop survive the loss of executors.

Per element the result holds the chain's end element, the sums of any weight
columns from the element to the end (both included), and columns copied from
the end element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


class ChainTooLong(RuntimeError):
    """Raised when the chains do not end within the allowed rounds (a cycle)."""


def jump_to_end(df: DataFrame, id_col: str, next_col: str, sums: Sequence[str] = (),
                carry: Sequence[str] = (), keep: Sequence[str] = (), max_rounds: int = 64) -> DataFrame:
    """For every element: ``end`` (its chain's last element), summed weights and carried columns.

    Returns ``id_col, end, <sums>, <carry>, <keep>``; a sum covers every element
    from this one to the end inclusive; ``carry`` columns are those of the end
    element and ``keep`` columns the element's own.

    Every non-NULL ``next`` must be the id of an element: callers end chains at
    pointers that lead nowhere before calling (as the hierarchy does for
    managers missing from the table); tree arcs always point at existing arcs.
    """
    checkpoint_root(df.sparkSession)
    # A union has the partitions of both sides, which would double them every round.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def checkpointed(frame: DataFrame) -> tuple[DataFrame, int, int]:
        # The counts of unfinished and of all elements ride along with the checkpoint job.
        obs = Observation()
        saved = frame.observe(obs, F.count_if(F.col("nxt").isNotNull()).alias("active"),
                              F.count(F.lit(1)).alias("all")).checkpoint()
        return saved, obs.get["active"], obs.get["all"]

    state, active_count, total = checkpointed(df.select(
        F.col(id_col).alias("id"), F.col(next_col).alias("nxt"), *[F.col(k).alias(f"k_{k}") for k in keep],
        *[F.col(s).alias(f"s_{s}") for s in sums],
        F.when(F.col(next_col).isNull(), F.col(id_col)).alias("end"),
        *[F.when(F.col(next_col).isNull(), F.col(c)).alias(f"c_{c}") for c in carry],
    ))
    # Rounds double the distance covered, so a chain that outlasts this many goes in a circle.
    max_rounds = min(max_rounds, total.bit_length() + 1)
    for _ in range(max_rounds):
        if active_count == 0:
            break
        active = state.where(F.col("nxt").isNotNull())
        t = state.select(F.col("id").alias("t_id"), F.col("nxt").alias("t_nxt"),
                         *[F.col(f"s_{s}").alias(f"t_s_{s}") for s in sums],
                         F.col("end").alias("t_end"), *[F.col(f"c_{c}").alias(f"t_c_{c}") for c in carry])
        stepped = active.join(t.hint("merge"), active["nxt"] == t["t_id"], "inner").select(
            "id", F.col("t_nxt").alias("nxt"), *[f"k_{k}" for k in keep],
            *[(F.col(f"s_{s}") + F.col(f"t_s_{s}")).alias(f"s_{s}") for s in sums],
            F.col("t_end").alias("end"), *[F.col(f"t_c_{c}").alias(f"c_{c}") for c in carry])
        state, active_count, _ = checkpointed(state.where(F.col("nxt").isNull()).unionByName(stepped).coalesce(parts))
    else:
        if active_count:
            raise ChainTooLong(f"chains did not end within {max_rounds} rounds; is there a cycle?")
    return state.select(F.col("id").alias(id_col), "end", *[F.col(f"s_{s}").alias(s) for s in sums],
                        *[F.col(f"c_{c}").alias(c) for c in carry], *[F.col(f"k_{k}").alias(k) for k in keep])
