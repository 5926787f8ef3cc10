"""Traversals and queries over the forest of binary trees in ``tree_nodes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import hierarchy, trees
from tidewater.tables import read_table


def positions(tree_nodes: DataFrame) -> DataFrame:
    return trees.euler_positions(tree_nodes, "node_id", "parent_id", "slot")


def levels(tree_nodes: DataFrame) -> DataFrame:
    """Breadth-first numbering per tree: ``root_id, id, depth, position``."""
    return trees.breadth_first(positions(tree_nodes))


def preorder(tree_nodes: DataFrame) -> DataFrame:
    return positions(tree_nodes).select("root_id", "id", F.col("pre").alias("position"))


def inorder(tree_nodes: DataFrame) -> DataFrame:
    return positions(tree_nodes).select("root_id", "id", F.col("inorder").alias("position"))


def postorder(tree_nodes: DataFrame) -> DataFrame:
    return positions(tree_nodes).select("root_id", "id", F.col("post").alias("position"))


def _values(tree_nodes: DataFrame) -> DataFrame:
    return tree_nodes.select(F.col("node_id").alias("id"), F.col("node_value").alias("value"))


def level_max(tree_nodes: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Largest value at each depth below each chosen node (every root by default).

    From the roots, a node's depth is all that counts, so the traversal order isn't worked out.
    """
    if roots is not None:
        return trees.level_max(positions(tree_nodes), _values(tree_nodes), roots)
    depths = hierarchy.levels(tree_nodes.dropDuplicates(["node_id"]), "node_id", "parent_id")
    return (depths.join(tree_nodes.select("node_id", "node_value"), "node_id")
            .groupBy(F.col("root").alias("root_id"), "depth").agg(F.max("node_value").alias("max_value")))


def contains(tree_nodes: DataFrame, probes: DataFrame) -> DataFrame:
    """For each ``(start_id, target)`` probe, whether the subtree at the start holds the target."""
    return trees.contains_value(positions(tree_nodes), _values(tree_nodes), probes)


def common_ancestor(tree_nodes: DataFrame, pairs: DataFrame, pos: DataFrame | None = None) -> DataFrame:
    """Deepest common ancestor of each ``(a, b)`` pair, NULL across trees or for unknown nodes.

    ``pos`` may pass in positions already computed for ``tree_nodes``.
    """
    pos = positions(tree_nodes) if pos is None else pos
    jumps = trees.ancestor_jumps(tree_nodes, pos)
    return trees.common_ancestor(pos, jumps, pairs)


def every_node_probes(tree_nodes: DataFrame, target: int = 42) -> DataFrame:
    """Probes with every node as a start and one target value."""
    return tree_nodes.select(F.col("node_id").alias("start_id"), F.lit(target).cast("bigint").alias("target"))


def pairs_with_largest_in_tree(pos: DataFrame) -> DataFrame:
    """Every node paired with the largest node id of its own tree (from its positions)."""
    largest = pos.groupBy("root_id").agg(F.max("id").alias("b"))
    return pos.join(largest, "root_id", "inner").select(F.col("id").alias("a"), "b")


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def run_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels(_t(spark, data_dir))


def run_preorder(spark: SparkSession, data_dir: str) -> DataFrame:
    return preorder(_t(spark, data_dir))


def run_inorder(spark: SparkSession, data_dir: str) -> DataFrame:
    return inorder(_t(spark, data_dir))


def run_postorder(spark: SparkSession, data_dir: str) -> DataFrame:
    return postorder(_t(spark, data_dir))


def run_level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_max(_t(spark, data_dir))


def run_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return contains(t, every_node_probes(t, 42))


def run_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    pos = positions(t)
    return common_ancestor(t, pairs_with_largest_in_tree(pos), pos)


# Expected answers in plain SQL over views named after the tables.

_PATHS = """
WITH RECURSIVE t(root_id, id, depth, path) AS (
  SELECT node_id, node_id, 0, CAST([] AS BIGINT[]) FROM tree_nodes WHERE parent_id IS NULL
  UNION ALL
  SELECT t.root_id, n.node_id, t.depth + 1, list_append(t.path, COALESCE(CAST(n.slot AS BIGINT), 1000000))
  FROM t JOIN tree_nodes n ON n.parent_id = t.id)
"""

LEVELS_SQL = _PATHS + """
SELECT root_id, id, CAST(depth AS INT) AS depth,
       ROW_NUMBER() OVER (PARTITION BY root_id ORDER BY depth, path) AS position FROM t
"""

PREORDER_SQL = _PATHS + """
SELECT root_id, id, ROW_NUMBER() OVER (PARTITION BY root_id ORDER BY path) AS position FROM t
"""

INORDER_SQL = _PATHS + """
SELECT root_id, id,
       ROW_NUMBER() OVER (PARTITION BY root_id
                          ORDER BY list_append(list_transform(path, lambda s: 2 * s), 1)) AS position FROM t
"""

POSTORDER_SQL = _PATHS + """
SELECT root_id, id, ROW_NUMBER() OVER (PARTITION BY root_id ORDER BY list_append(path, 2000000000)) AS position FROM t
"""

LEVEL_MAX_SQL = _PATHS + """
SELECT t.root_id, CAST(t.depth AS INT) AS depth, MAX(n.node_value) AS max_value
FROM t JOIN tree_nodes n ON n.node_id = t.id GROUP BY t.root_id, t.depth
"""

_UP = """
WITH RECURSIVE up(id, anc) AS (
  SELECT node_id, node_id FROM tree_nodes
  UNION ALL
  SELECT up.id, n.parent_id FROM up JOIN tree_nodes n ON n.node_id = up.anc WHERE n.parent_id IS NOT NULL)
"""

CONTAINS_SQL = _UP + """
, holders AS (SELECT DISTINCT up.anc FROM up JOIN tree_nodes n ON n.node_id = up.id WHERE n.node_value = 42)
SELECT n.node_id AS start_id, CAST(42 AS BIGINT) AS target, h.anc IS NOT NULL AS found
FROM tree_nodes n LEFT JOIN holders h ON h.anc = n.node_id
"""

COMMON_ANCESTOR_SQL = _UP + """
, depth AS (SELECT id, COUNT(*) - 1 AS d FROM up GROUP BY id),
roots AS (SELECT up.id, up.anc AS root FROM up JOIN tree_nodes n ON n.node_id = up.anc WHERE n.parent_id IS NULL),
pairs AS (SELECT r.id AS a, (SELECT MAX(r2.id) FROM roots r2 WHERE r2.root = r.root) AS b FROM roots r),
shared AS (
  SELECT p.a, p.b, x.anc, d.d FROM pairs p JOIN up x ON x.id = p.a JOIN up y ON y.id = p.b AND y.anc = x.anc
  JOIN depth d ON d.id = x.anc)
SELECT p.a, p.b, (SELECT s.anc FROM shared s WHERE s.a = p.a AND s.b = p.b ORDER BY s.d DESC LIMIT 1) AS ancestor_id
FROM pairs p
"""
