"""Tree operators against a plain Python model on a random forest of many shapes."""

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from tidewater.operators import trees
from tidewater.plans import forest


def _random_forest(seed: int = 7):
    rng = random.Random(seed)
    rows, next_id = [], 1000
    for t in range(40):
        root = next_id
        next_id += 1
        rows.append((root, None, None, rng.randint(-5, 50)))
        shape = t % 4
        size = rng.choice([1, 2, 3, 7, 20, 60])
        open_slots = [(root, 0), (root, 1)]
        last = root
        for _ in range(size - 1):
            if shape == 0:  # a long left-leaning chain
                parent, slot = last, 0
            elif shape == 1:  # right children only
                parent, slot = last, 1
            else:
                parent, slot = open_slots.pop(rng.randrange(len(open_slots)))
            node = next_id
            next_id += 1
            value = rng.choice([None, 42, rng.randint(-5, 50)])
            rows.append((node, parent, slot, value))
            open_slots += [(node, 0), (node, 1)]
            open_slots = [s for s in open_slots if s != (parent, slot)]
            last = node
    rng.shuffle(rows)
    return rows


class Model:
    def __init__(self, rows):
        self.parent = {r[0]: r[1] for r in rows}
        self.value = {r[0]: r[3] for r in rows}
        self.kids = {}
        for node, parent, slot, _ in rows:
            if parent is not None:
                self.kids.setdefault(parent, {})[slot] = node
        self.roots = [r[0] for r in rows if r[1] is None]

    def children(self, n):
        k = self.kids.get(n, {})
        return [k[s] for s in sorted(k)]

    def orders(self):
        pre, ino, post, bfs, depth, root_of = {}, {}, {}, {}, {}, {}
        for r in self.roots:
            seq_pre, seq_in, seq_post = [], [], []

            def walk(n, d):
                depth[n], root_of[n] = d, r
                seq_pre.append(n)
                k = self.kids.get(n, {})
                if 0 in k:
                    walk(k[0], d + 1)
                seq_in.append(n)
                if 1 in k:
                    walk(k[1], d + 1)
                seq_post.append(n)

            walk(r, 0)
            for seq, out in ((seq_pre, pre), (seq_in, ino), (seq_post, post)):
                for i, n in enumerate(seq):
                    out[n] = i + 1
            q, i = deque([r]), 0
            while q:
                n = q.popleft()
                i += 1
                bfs[n] = i
                q.extend(self.children(n))
        return pre, ino, post, bfs, depth, root_of

    def ancestors(self, n):
        out = []
        while n is not None:
            out.append(n)
            n = self.parent[n]
        return out


@pytest.fixture(scope="module")
def forest_rows():
    return _random_forest()


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(trees, "RANK_CHUNK", 4)


def _df(spark, rows):
    return spark.createDataFrame(rows, "node_id bigint, parent_id bigint, slot int, node_value bigint")


def test_positions_match_model(spark, forest_rows, small_chunks):
    m = Model(forest_rows)
    pre, ino, post, bfs, depth, root_of = m.orders()
    t = _df(spark, forest_rows)
    got = {r.id: r for r in forest.positions(t).collect()}
    assert set(got) == set(pre)
    for n in pre:
        assert (got[n].root_id, got[n].depth, got[n].pre, got[n].inorder, got[n].post) == \
            (root_of[n], depth[n], pre[n], ino[n], post[n]), n
    levels = {r.id: (r.depth, r.position) for r in forest.levels(t).collect()}
    assert levels == {n: (depth[n], bfs[n]) for n in bfs}


def test_contains_and_level_max_match_model(spark, forest_rows, small_chunks):
    m = Model(forest_rows)
    t = _df(spark, forest_rows)
    # Made-up probes: every node with 42, a few with other values, and an unknown start.
    probes = [(n, 42) for n in m.parent] + [(n, 7) for n in list(m.parent)[:30]] + [(1, 42)]
    pdf = spark.createDataFrame(probes, "start_id bigint, target bigint")
    got = {(r.start_id, r.target): r.found for r in forest.contains(t, pdf).collect()}

    def holds(n, target):
        stack = [n]
        while stack:
            x = stack.pop()
            if m.value.get(x) == target:
                return True
            stack.extend(m.children(x))
        return False

    assert got == {(s, v): (s in m.parent and holds(s, v)) for s, v in probes}
    _, _, _, _, depth, root_of = m.orders()
    expected = {}
    for n, d in depth.items():
        key = (root_of[n], d)
        v = m.value[n]
        cur = expected.get(key, None)
        expected[key] = v if cur is None else (cur if v is None else max(cur, v))
    got_max = {(r.root_id, r.depth): r.max_value for r in forest.level_max(t).collect()}
    assert got_max == expected


def test_common_ancestor_matches_model(spark, forest_rows):
    m = Model(forest_rows)
    rng = random.Random(3)
    nodes = list(m.parent)
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)] + [(nodes[0], 1), (nodes[1], nodes[1])]
    t = _df(spark, forest_rows)
    got = {(r.a, r.b): r.ancestor_id for r in
           forest.common_ancestor(t, spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}

    def lca(a, b):
        if a not in m.parent or b not in m.parent:
            return None
        up_a = m.ancestors(a)
        seen = set(m.ancestors(b))
        return next((x for x in up_a if x in seen), None)

    assert got == {(a, b): lca(a, b) for a, b in pairs}


def test_single_node_and_empty_forest(spark):
    one = _df(spark, [(5, None, None, 1)])
    assert [(r.id, r.pre, r.post, r.inorder, r.depth) for r in forest.positions(one).collect()] == [(5, 1, 1, 1, 0)]
    empty = _df(spark, [])
    assert forest.positions(empty).count() == 0
