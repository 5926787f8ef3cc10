"""Connected components of a large graph, in a number of rounds logarithmic in its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b), the smallest node that links lead to: (node, smallest).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to the smallest one around it, then its smaller neighbours are.
    Components stay connected and end as stars around their smallest node.
    Each round is written to the shared checkpoint folder. Repeated links and
    links from a node to itself do no harm; a node without links gets no row.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _summary(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("smallest"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        # A node without larger neighbours keeps its links through those neighbours.
        edges = materialize(larger.where("a != b").distinct(), "links")
        smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
        smaller = edges.join(smallest, "a").where("b != smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        edges = materialize(smaller.union(smallest).distinct(), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
    return leaves.union(edges.select("b", "b").distinct())


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
