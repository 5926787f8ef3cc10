"""Traversal positions, depths and ancestors over a forest of ordered trees.

A forest is a table ``(id, parent_id, slot)``: roots have a NULL parent and a
node's children are ordered by ``slot`` (0 left, 1 right for binary trees).

Positions come from the Euler tour. Each non-root node ``v`` contributes a
down arc (parent to ``v``) and an up arc (``v`` to parent); each arc's
neighbours on the tour follow from local facts (siblings, first and last
child, parent), so the tour is a set of linked lists, one per tree. Ranking those
lists with pointer jumping (:mod:`tidewater.operators.chains`) takes about
log2(2 * tree size) rounds whatever the trees' shapes, including long
one-sided chains, where walking level by level would take one round per level.
Prefix counts of down arcs give preorder positions and depths, of up arcs
postorder positions and subtree sizes, and of "emission" arcs in-order
positions. No per-node path arrays are built, so work stays linear in the
number of nodes per round.

Joins with a row per node are sort-merge joins by hint: a broadcast would bring the
nodes to Spark's driver in every round, as long as their compressed files are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.chains import jump_to_end
from tidewater.session import checkpoint_root, materialize

# Ranks inside one (tree, level) group are taken within chunks of this many
# preorder positions, so no single task ever sorts more than this many rows.
RANK_CHUNK = 1 << 16


def _nodes(tree: DataFrame, id_col: str, parent_col: str, slot_col: str) -> DataFrame:
    return tree.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.col(slot_col).alias("slot"))


def euler_positions(tree: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                    slot_col: str = "slot") -> DataFrame:
    """Per node: ``root_id, id, depth, pre, post, size, inorder`` (all positions 1-based).

    ``inorder`` treats slot 0 as the left child and any other slot (or none) as the right.
    Arcs are numbered ``2 * id`` (down) and ``2 * id + 1`` (up), so ids must lie
    within +-2^62. A node that no root reaches (a cycle) makes the ranking raise.

    The tour is ranked along each arc's predecessor, so the sums that come back
    are inclusive prefix sums and no per-tree totals are needed.
    """
    checkpoint_root(tree.sparkSession)
    nodes = _nodes(tree, id_col, parent_col, slot_col)
    kids = nodes.where(F.col("parent").isNotNull())
    # A child without a slot sorts after its slotted siblings.
    sib = Window.partitionBy("parent").orderBy(F.col("slot").asc_nulls_last(), "id")
    kids = kids.select("id", "parent", "slot", F.lag("id").over(sib).alias("prev_sib"),
                       F.lead("id").over(sib).alias("next_sib"), F.row_number().over(sib).alias("rn"))
    # Per parent: its last child in sibling order and whether it has a left child.
    per_parent = kids.groupBy(F.col("parent").alias("of")).agg(
        F.max_by("id", "rn").alias("last_child"), F.bool_or(F.col("slot") == 0).alias("has_left"))
    left = per_parent.where(F.col("has_left")).select(F.col("of").alias("lc_of"))
    roots = nodes.where(F.col("parent").isNull()).select(F.col("id").alias("root_of_parent"))

    info = (kids.join(per_parent.hint("merge"), kids["id"] == per_parent["of"], "left")
            .join(roots, kids["parent"] == roots["root_of_parent"], "left"))
    info = info.select("id", "parent", "slot", "prev_sib", "next_sib", "last_child",
                       F.coalesce("has_left", F.lit(False)).alias("has_left"),
                       F.col("root_of_parent").isNotNull().alias("parent_is_root"))

    # Predecessors on the tour: a down arc follows the previous sibling's up arc,
    # or the parent's down arc (nothing, for a root's first child); an up arc
    # follows the last child's up arc, or the node's own down arc for a leaf.
    down_prev = (F.when(F.col("prev_sib").isNotNull(), F.col("prev_sib") * 2 + 1)
                 .when(~F.col("parent_is_root"), F.col("parent") * 2))
    down = info.select(
        (F.col("id") * 2).alias("arc"), down_prev.alias("prev"),
        F.lit(1).cast("bigint").alias("wd"), F.lit(0).cast("bigint").alias("wu"),
        F.when(~F.col("has_left"), 1).otherwise(0).cast("bigint").alias("wi"),
        F.when(~F.col("has_left"), F.col("id")).alias("emit_for"),
        F.lit(None).cast("bigint").alias("tail_of"),
        F.when(down_prev.isNull(), F.col("parent")).alias("root"))
    up = info.select(
        (F.col("id") * 2 + 1).alias("arc"),
        F.when(F.col("last_child").isNotNull(), F.col("last_child") * 2 + 1).otherwise(F.col("id") * 2).alias("prev"),
        F.lit(0).cast("bigint").alias("wd"), F.lit(1).cast("bigint").alias("wu"),
        F.when(F.col("slot") == 0, 1).otherwise(0).cast("bigint").alias("wi"),
        F.when(F.col("slot") == 0, F.col("parent")).alias("emit_for"),
        F.when(F.col("next_sib").isNull() & F.col("parent_is_root"), F.col("parent")).alias("tail_of"),
        F.lit(None).cast("bigint").alias("root"))
    arcs = down.unionByName(up)

    # Inclusive prefix sums of down arcs (pd), up arcs (pu) and in-order
    # emissions (pi) along each tree's tour; the root comes from the first arc.
    ranked = jump_to_end(arcs, "arc", "prev", sums=["wd", "wu", "wi"], carry=["root"], keep=["emit_for", "tail_of"])
    r = ranked.withColumnsRenamed({"wd": "pd", "wu": "pu", "wi": "pi"})
    left_roots = left.select(F.col("lc_of").alias("lr"), F.lit(True).alias("root_has_left"))
    r = r.join(left_roots, r["root"] == left_roots["lr"], "left").withColumn(
        "root_has_left", F.coalesce(F.col("root_has_left"), F.lit(False)))
    offset = F.when(F.col("root_has_left"), 0).otherwise(1)
    is_down = (F.col("arc") % 2) == 0
    node = F.floor(F.col("arc") / 2).cast("bigint")

    per_arc = r.select(
        "root", node.alias("id"),
        F.when(is_down, 1 + F.col("pd")).alias("pre"),
        F.when(is_down, F.col("pd") - F.col("pu")).alias("depth"),
        F.when(~is_down, F.col("pu")).alias("post"),
        F.when(~is_down, F.col("pd")).alias("pd_up"),
        F.when(is_down, F.col("pd")).alias("pd_down"),
        F.lit(None).cast("long").alias("inorder"))
    emits = r.where(F.col("emit_for").isNotNull()).select(
        "root", F.col("emit_for").alias("id"), F.lit(None).cast("long").alias("pre"),
        F.lit(None).cast("long").alias("depth"), F.lit(None).cast("long").alias("post"),
        F.lit(None).cast("long").alias("pd_up"), F.lit(None).cast("long").alias("pd_down"),
        (offset + F.col("pi")).cast("long").alias("inorder"))
    rows = per_arc.unionByName(emits)
    non_root = rows.groupBy("id").agg(
        F.max("root").alias("root_id"), F.max("pre").alias("pre"), F.max("depth").alias("depth"),
        F.max("post").alias("post"), (F.max("pd_up") - F.max("pd_down") + 1).alias("size"),
        F.max("inorder").alias("inorder"))
    non_root = non_root.where(F.col("pre").isNotNull())

    # Roots: preorder 1, depth 0; the tour's last arc has counted every other node
    # of the tree, so the root is last in postorder. In-order from the root's
    # emission arc if it has a left child, else first.
    tails = r.where(F.col("tail_of").isNotNull()).select(F.col("tail_of").alias("t_root"), F.col("pd").alias("T"))
    root_emit = emits.groupBy(F.col("id").alias("rid")).agg(F.max("inorder").alias("root_in"))
    root_rows = (nodes.where(F.col("parent").isNull()).select("id")
                 .join(tails, F.col("id") == F.col("t_root"), "left")
                 .join(root_emit, F.col("id") == F.col("rid"), "left"))
    root_rows = root_rows.select(
        F.col("id").alias("root_id"), "id", F.lit(0).cast("long").alias("depth"), F.lit(1).cast("long").alias("pre"),
        (F.coalesce(F.col("T"), F.lit(0)) + 1).cast("long").alias("post"),
        (F.coalesce(F.col("T"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.col("root_in"), F.lit(1)).cast("long").alias("inorder"))
    cols = ["root_id", "id", "depth", "pre", "post", "size", "inorder"]
    out = non_root.select(*[F.col(c).cast("long").alias(c) if c != "depth" else F.col(c).cast("int") for c in cols])
    root_rows = root_rows.select(*[F.col(c).cast("long").alias(c) if c != "depth" else F.col(c).cast("int") for c in cols])
    # Written out as a plain table: callers join positions with themselves.
    return materialize(out.unionByName(root_rows), "tree-positions")


def running_total(df: DataFrame, by: list[str], key: str, value: str, name: str,
                  tie_order: list[str] = ()) -> DataFrame:
    """Running sum of ``value`` within each group in order of a non-negative integer ``key``.

    Rows are summed inside chunks of ``RANK_CHUNK`` consecutive key values and
    each chunk adds the total of all earlier chunks of its group (itself a
    running sum over one row per chunk), so a group holding a large share of
    all rows is spread over many bounded sort tasks instead of one. Rows with
    equal keys are ordered by ``tie_order``.
    """
    chunked = df.withColumn("__chunk", F.floor(F.col(key) / RANK_CHUNK))
    totals = chunked.groupBy(*by, "__chunk").agg(F.sum(value).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*by).orderBy("__chunk")
                               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*by, "__chunk", F.coalesce(before, F.lit(0)).alias("__off"))
    within = F.sum(value).over(Window.partitionBy(*by, "__chunk").orderBy(key, *tie_order)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = chunked.withColumn("__in", within).join(offsets, [*by, "__chunk"], "inner")
    return summed.withColumn(name, (F.col("__off") + F.col("__in")).cast("long")).drop("__chunk", "__in", "__off")


def rank_in_groups(df: DataFrame, by: list[str], key: str, name: str = "rank") -> DataFrame:
    """1-based rank by a unique non-negative integer ``key`` within each group, skew-safe."""
    return running_total(df.withColumn("__one", F.lit(1)), by, key, "__one", name).drop("__one")


def breadth_first(positions: DataFrame) -> DataFrame:
    """Breadth-first position: all shallower nodes of the tree, then left-to-right within the level.

    Within one level, left-to-right order is preorder order. Both the level
    offsets (a running sum over levels) and the ranks inside a level are
    chunked, so neither a very deep nor a very wide tree lands in one task.
    """
    per_level = positions.groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("n"))
    level_off = running_total(per_level, ["root_id"], "depth", "n", "through").select(
        "root_id", "depth", (F.col("through") - F.col("n")).alias("level_off"))
    ranked = rank_in_groups(positions, ["root_id", "depth"], "pre", "in_level")
    out = ranked.join(level_off, ["root_id", "depth"], "inner")
    return out.select("root_id", "id", "depth", (F.col("level_off") + F.col("in_level")).cast("long").alias("position"))


def level_max(positions: DataFrame, values: DataFrame, roots: DataFrame) -> DataFrame:
    """Largest non-NULL value at each depth below each chosen node.

    ``values`` is ``(id, value)``. A chosen non-root node measures its own
    subtree: nodes whose preorder position lies in [pre, pre + size).
    """
    v = positions.join(values, "id", "inner")
    chosen = roots.select(F.col("id").alias("cid")).join(positions, F.col("cid") == positions["id"], "inner").select(
        F.col("cid"), F.col("root_id").alias("c_root"), F.col("pre").alias("c_pre"),
        F.col("size").alias("c_size"), F.col("depth").alias("c_depth"))
    inside = v.join(chosen, (v["root_id"] == chosen["c_root"]) & (v["pre"] >= chosen["c_pre"])
                    & (v["pre"] < chosen["c_pre"] + chosen["c_size"]), "inner")
    return inside.groupBy(F.col("cid").alias("root_id"), (F.col("depth") - F.col("c_depth")).cast("int").alias("depth")).agg(
        F.max("value").alias("max_value"))


def contains_value(positions: DataFrame, values: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe ``(start_id, target)``: does the subtree at ``start_id`` hold ``target``?

    A subtree is the preorder interval [lo, hi] = [pre, pre + size - 1]. Within
    each (tree, value) the holders' preorder positions are counted with a
    chunked running total; a probe asks for the count just before ``lo`` and the
    count through ``hi``, and it is a hit when they differ. NULL values never
    match; unknown starts give false. One output row per probe row.
    """
    holders = positions.join(values.where(F.col("value").isNotNull()), "id", "inner").select(
        "root_id", F.col("value").alias("v"), F.col("pre").alias("pos"), F.lit(1).alias("kind"),
        F.lit(1).alias("w"), F.lit(None).cast("bigint").alias("start_id"),
        F.lit(None).cast("bigint").alias("target"))
    asked = probes.select("start_id", "target").distinct()
    known = asked.join(positions, asked["start_id"] == positions["id"], "inner")
    # Query points weigh nothing; at an equal position the "before lo" point
    # sorts ahead of holders and the "through hi" point after them.
    lo = known.select("root_id", F.col("target").alias("v"), F.col("pre").alias("pos"), F.lit(0).alias("kind"),
                      F.lit(0).alias("w"), "start_id", "target")
    hi = known.select("root_id", F.col("target").alias("v"), (F.col("pre") + F.col("size") - 1).alias("pos"),
                      F.lit(2).alias("kind"), F.lit(0).alias("w"), "start_id", "target")
    counted = running_total(holders.unionByName(lo).unionByName(hi), ["root_id", "v"], "pos", "w", "upto",
                            tie_order=["kind"])
    answers = counted.where(F.col("kind") != 1).groupBy("start_id", "target").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("upto")))
         > F.max(F.when(F.col("kind") == 0, F.col("upto")))).alias("found"))
    out = probes.join(answers, ["start_id", "target"], "left")
    return out.select("start_id", "target", F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def ancestor_jumps(tree: DataFrame, positions: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                   levels: int | None = None) -> list[DataFrame]:
    """Tables of 2^k-th ancestors, k = 0..levels-1: ``(id, anc, anc_pre, anc_size)`` each.

    Built by doubling (the 2^k-th ancestor is the 2^(k-1)-th ancestor's
    2^(k-1)-th ancestor), one join per level, each level written out once.
    """
    if levels is None:
        deepest = positions.agg(F.max("depth")).first()[0] or 0
        levels = max(1, int(deepest).bit_length())
    info = positions.select(F.col("id").alias("a_id"), F.col("pre").alias("anc_pre"), F.col("size").alias("anc_size"))
    j = tree.select(F.col(id_col).alias("id"), F.col(parent_col).alias("anc")).where(F.col("anc").isNotNull())
    tables = []
    for level in range(levels):
        with_info = materialize(j.join(info.hint("merge"), j["anc"] == info["a_id"], "inner").drop("a_id"), "ancestor-jumps")
        tables.append(with_info)
        if level + 1 < levels:
            # The next level doubles the checkpointed one, so plans never nest.
            x = with_info.select("id", "anc")
            y = with_info.select(F.col("id").alias("y_id"), F.col("anc").alias("y_anc"))
            j = x.join(y.hint("merge"), x["anc"] == y["y_id"], "inner").select("id", F.col("y_anc").alias("anc"))
    return tables


def common_ancestor(positions: DataFrame, jumps: list[DataFrame], pairs: DataFrame) -> DataFrame:
    """Deepest common ancestor of each pair ``(a, b)``; a node is its own ancestor.

    NULL when either node is unknown or they are in different trees. From ``a``
    the search climbs by halving jumps to the highest ancestor that does not
    contain ``b``; the answer is that ancestor's parent (or ``a`` itself when
    it already contains ``b``).
    """
    pa = positions.select(F.col("id").alias("pa_id"), F.col("root_id").alias("ra"), F.col("pre").alias("pre_a"),
                          F.col("size").alias("size_a"))
    pb = positions.select(F.col("id").alias("pb_id"), F.col("root_id").alias("rb"), F.col("pre").alias("pre_b"))
    q = (pairs.join(pa.hint("merge"), pairs["a"] == pa["pa_id"], "left").join(pb.hint("merge"), pairs["b"] == pb["pb_id"], "left"))
    same = F.col("ra").isNotNull() & F.col("rb").isNotNull() & (F.col("ra") == F.col("rb"))
    q = q.select("a", "b", same.alias("same"), "pre_b", F.col("a").alias("x"), F.col("pre_a").alias("x_pre"),
                 F.col("size_a").alias("x_size"))

    def holds_b(pre: str, size: str):
        return (F.col("pre_b") >= F.col(pre)) & (F.col("pre_b") < F.col(pre) + F.col(size))

    done = q.where(~F.col("same") | holds_b("x_pre", "x_size")).select(
        "a", "b", F.when(F.col("same"), F.col("x")).alias("ancestor_id"))
    climbing = q.where(F.col("same") & ~holds_b("x_pre", "x_size")).select("a", "b", "pre_b", "x")
    for step_no, table in enumerate(reversed(jumps), start=1):
        t = table.select(F.col("id").alias("t_id"), "anc", "anc_pre", "anc_size")
        step = climbing.join(t.hint("merge"), climbing["x"] == t["t_id"], "left")
        move = F.col("anc").isNotNull() & ~holds_b("anc_pre", "anc_size")
        climbing = step.select("a", "b", "pre_b", F.when(move, F.col("anc")).otherwise(F.col("x")).alias("x"))
        climbing = materialize(climbing, "ancestor-climb")
    parent = jumps[0].select(F.col("id").alias("t_id"), F.col("anc").alias("ancestor_id"))
    answered = climbing.join(parent.hint("merge"), climbing["x"] == parent["t_id"], "left").select("a", "b", "ancestor_id")
    return done.unionByName(answered)
