import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hardnegatives
from tidewater.llm.hardnegatives import hard_negatives, inner_products, whole_components


@pytest.mark.parametrize("size", [1, 90, 5_000, 3_000_000, 2_000_000_000])
def test_packed_products_are_exact(size):
    random = np.random.default_rng(size)
    left, right = random.integers(-size, size + 1, (7, 33)), random.integers(-size, size // 3 + 1, (50, 33))
    wanted = left.astype(object) @ right.astype(object).T
    assert (inner_products(left, right) == np.clip(wanted, -2**63, 2**63 - 1)).all()


def test_scores_out_of_range_stay_at_its_ends():
    top = 2**62
    assert inner_products(np.array([[top, 0]]), np.array([[top, 1], [-top, 1], [0, 5]])).tolist() == [[2**63 - 1, -2**63, 0]]


def by_hand(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for a in filter(is_anchor, rows):
        ranked = sorted((r for r in rows if r[0] != a[0]), key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in ranked if r[1] == a[1]][:positives]:
            s = score(a, p)
            near = [r for r in ranked if r[1] != a[1] and low * s <= 100 * score(a, r) <= high * s][:negatives]
            out += [(a[0], p[0], i, r[0], s, score(a, r)) for i, r in enumerate(near, 1)]
    return sorted(out)


def test_equal_to_comparing_all_rows(spark, monkeypatch):
    # Small tiles, so that anchors and rows lie in several; few values, so that many scores are equal.
    monkeypatch.setattr(hardnegatives, "ANCHORS_PER_TILE", 20)
    monkeypatch.setattr(hardnegatives, "ROWS_PER_TILE", 70)
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(0, 3)), random.integers(-2, 3, 6).tolist()) for i in range(300)]
    rows[7] = (7, 99, rows[7][2])
    frame = spark.createDataFrame(rows + rows[:40], "id bigint, label int, vector array<bigint>").withColumn("anchor", F.lit("x"))
    got = hard_negatives(frame, F.col("id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, lambda r: r[0] % 7 == 0)


def test_odd_vectors(spark):
    # Made up: missing and unequal rows, among them vectors that are empty, short or not finite.
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.5, 0.1]), (3, 2, [nan, 1.0]), (4, 1, [inf, 1.0]), (5, None, [1.0, 1.0]),
            (6, 1, None), (7, 2, []), (8, 1, [None, 1.0]), (None, 1, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "id bigint, label int, v array<float>").select("id", "label", whole_components(F.col("v")).alias("vector"))
    got = [tuple(r) for r in hard_negatives(frame, F.col("id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 65536, 128 * 256 + 25 * 128)]
    assert hard_negatives(frame.limit(0), F.col("id") == 0).collect() == []
