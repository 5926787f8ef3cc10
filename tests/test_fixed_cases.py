"""Small hand-drawn trees and graphs with answers worked out by hand."""

from pyspark.sql import functions as F

from tidewater.plans import forest, rooms

DDL = "node_id bigint, parent_id bigint, slot int, node_value bigint"


def _order(df, col="position"):
    return [r.id for r in df.orderBy(col).collect()]


def test_traversals_of_a_five_node_tree(spark):
    # 1(2(4,5),3): node ids equal their values.
    t = spark.createDataFrame([(1, None, None, 1), (2, 1, 0, 2), (3, 1, 1, 3), (4, 2, 0, 4), (5, 2, 1, 5)], DDL)
    assert _order(forest.levels(t)) == [1, 2, 3, 4, 5]
    assert _order(forest.preorder(t)) == [1, 2, 4, 5, 3]
    assert _order(forest.inorder(t)) == [4, 2, 5, 1, 3]
    assert _order(forest.postorder(t)) == [4, 5, 2, 3, 1]
    probes = spark.createDataFrame([(5, 5), (2, 3), (1, 3)], "start_id bigint, target bigint")
    found = {(r.start_id, r.target): r.found for r in forest.contains(t, probes).collect()}
    assert found == {(5, 5): True, (2, 3): False, (1, 3): True}


def test_level_maxima_with_repeated_values(spark):
    # 1(3(5,3),2(-,9)) with ids 10..15; values repeat, so ids differ from values.
    rows = [(10, None, None, 1), (11, 10, 0, 3), (12, 10, 1, 2), (13, 11, 0, 5), (14, 11, 1, 3), (15, 12, 1, 9)]
    t = spark.createDataFrame(rows, DDL)
    from_root = sorted((r.depth, r.max_value) for r in forest.level_max(t).collect())
    assert from_root == [(0, 1), (1, 3), (2, 9)]
    left = spark.createDataFrame([(11,)], "id bigint")
    from_left = sorted((r.root_id, r.depth, r.max_value) for r in forest.level_max(t, left).collect())
    assert from_left == [(11, 0, 3), (11, 1, 5)]


def test_common_ancestor(spark):
    # 3(5(6,2(7,4)),1(0,8)): ids equal values.
    rows = [(3, None, None, 3), (5, 3, 0, 5), (1, 3, 1, 1), (6, 5, 0, 6), (2, 5, 1, 2), (0, 1, 0, 0),
            (8, 1, 1, 8), (7, 2, 0, 7), (4, 2, 1, 4)]
    t = spark.createDataFrame(rows, DDL)
    pairs = spark.createDataFrame([(1, 4), (5, 4), (7, 7), (6, 99)], "a bigint, b bigint")
    got = {(r.a, r.b): r.ancestor_id for r in forest.common_ancestor(t, pairs).collect()}
    assert got == {(1, 4): 3, (5, 4): 5, (7, 7): 7, (6, 99): None}


def test_chain_of_keys_opens_every_room(spark):
    # One building: room 0 holds the key to 1, 1 to 2, 2 to 3.
    rows = [(100, 1, 0, [101]), (101, 1, 1, [102]), (102, 1, 2, [103]), (103, 1, 3, [])]
    df = spark.createDataFrame(rows, "room_id bigint, building_id bigint, room_no int, key_room_ids array<bigint>")
    assert [tuple(r) for r in rooms.all_rooms_reachable(df).collect()] == [(1, 4, 4, True)]
