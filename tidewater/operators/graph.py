"""Reachability in a directed graph by frontier expansion.

Edges lie in a table bucketed by source and reached nodes in one bucketed by
id, with as many buckets as a shuffle has partitions. A round joins the nodes
that the last one reached with their edges, bucket by bucket, and takes away
those already reached. So edges and reached nodes stay where they are, each
edge is followed once in total, and a round shuffles only what it has found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.session import work_database


class TooManyRounds(RuntimeError):
    pass


def newly_reached(edges: DataFrame, reached: DataFrame, last: int) -> DataFrame:
    """Nodes one edge away from those that round ``last`` reached, without any reached before."""
    frontier = reached.where(F.col("round") == last)
    found = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
    return found.join(reached.select("id"), "id", "left_anti")


def reachable(edges: DataFrame, starts: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """Every node reachable from a start (starts included): one column ``id``.

    ``edges`` is ``(src, dst)``; ``starts`` is ``(id)``. Cycles and repeated
    edges are harmless.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = work_database(spark, "graph")
    edges.select("src", "dst").distinct().repartition(buckets, "src").write.bucketBy(buckets, "src").saveAsTable(f"{db}.edges")

    spark.sql(f"CREATE TABLE {db}.reached (id {dict(starts.dtypes)['id']}, round int) USING parquet "
              f"PARTITIONED BY (round) CLUSTERED BY (id) INTO {buckets} BUCKETS")

    def store(nodes: DataFrame, number: int) -> int:
        seen = Observation()
        counted = nodes.observe(seen, F.count(F.lit(1)).alias("n")).withColumn("round", F.lit(number))
        counted.write.insertInto(f"{db}.reached")
        return seen.get["n"]

    store(starts.select("id").distinct().repartition(buckets, "id"), 0)
    for number in range(1, max_rounds + 1):
        if store(newly_reached(spark.table(f"{db}.edges"), spark.table(f"{db}.reached"), number - 1), number) == 0:
            return spark.table(f"{db}.reached").select("id")
    raise TooManyRounds(f"reachability did not settle within {max_rounds} rounds")
