"""Hard negatives: for an anchor and one of its positives, the rows of other labels that come close to it.

Scores are exact integer inner products. Anchors meet all rows in tiles of
bounded size, and in a tile several candidates are multiplied at once: their
components, made non-negative by a bias, stand side by side in the fields of
one wide integer (Kronecker substitution), so one multiplication per anchor
component serves them all, and the fields of the sum are their products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

# Rows of either side in a tile; both sides of one take some 10 MB at 64 components.
ANCHORS_PER_TILE = 8192
ROWS_PER_TILE = 8192
# Scores held at once within a tile.
SCORES_AT_ONCE = 4_000_000
# Integers up to here are exact as doubles, whose matrix product is the fast one; beyond, 64-bit integers serve.
DOUBLE_BITS, LONG_BITS = 53, 63
LONG = np.iinfo(np.int64)


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; NULL for a vector with a missing, infinite or NaN component."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(scaled, lambda x: F.floor(x)))


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of two sets of integer vectors, exact; those outside the range of a long are held at its ends."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    anchor_bias, row_bias = int(anchors.min()), int(rows.min())
    largest = (int(anchors.max()) - anchor_bias) * (int(rows.max()) - row_bias) * anchors.shape[1]
    width = max(1, largest.bit_length())
    sizes = max(abs(anchor_bias), int(anchors.max())) * max(abs(row_bias), int(rows.max())) * anchors.shape[1]
    if max(width, sizes.bit_length() + 2) > LONG_BITS:
        return np.clip(anchors.astype(object) @ rows.astype(object).T, LONG.min, LONG.max).astype(np.int64)
    kind, bits = (np.float64, DOUBLE_BITS) if width <= DOUBLE_BITS else (np.int64, LONG_BITS)
    fields = bits // width
    biased_anchors, biased = anchors - anchor_bias, rows - row_bias
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), dtype=np.int64)
    for k in range(fields):
        part = biased[k::fields]
        packed[:len(part)] += part << (width * k)
    products = (biased_anchors.astype(kind) @ packed.astype(kind).T).astype(np.int64)
    scores = np.empty((len(anchors), len(rows)), dtype=np.int64)
    for k in range(fields):
        count = len(range(k, len(rows), fields))
        scores[:, k::fields] = (products[:, :count] >> (width * k)) & ((1 << width) - 1)
    # (a - p)(r - q) = ar - aq - pr + pq, summed over the components.
    scores += row_bias * biased_anchors.sum(axis=1)[:, None] + anchor_bias * rows.sum(axis=1)[None, :]
    return scores


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _tile(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Every anchor's place and its scores with the rows, which are in order of their ids."""
    width = max((int(pa.compute.max(t["vector"].combine_chunks().value_lengths()).as_py() or 0)) for t in (anchors, rows))
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    step = max(1, SCORES_AT_ONCE // len(right))
    for start in range(0, len(left), step):
        for i, scores in enumerate(inner_products(left[start:start + step], right)):
            yield start + i, scores


def _best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the given places; of equal ones the first."""
    found = scores[among]
    if len(found) > k:
        among = among[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


def _closest(k: int):
    """The ``k`` best other rows of an anchor's label within a tile."""
    def closest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            places = {x: np.flatnonzero(labels == x) for x in np.unique(labels)}
            own, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for i, scores in _tile(anchors, rows):
                among = places.get(own_labels[i], np.empty(0, dtype=np.int64))
                best = _best(scores, among[ids[among] != own[i]], k)
                out["anchor_id"] += [own[i]] * len(best)
                out["positive_id"] += ids[best].tolist()
                out["positive_score"] += scores[best].tolist()
        return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})
    return closest


def _between(k: int, low: int, high: int):
    """The ``k`` best rows of other labels within a tile that score from ``low`` to ``high`` percent of each positive."""
    def between(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            own, own_labels, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
            for i, scores in _tile(anchors, rows):
                others = labels != own_labels[i]
                for positive in positives[i]:
                    score = positive["positive_score"]
                    # The same bounds in whole numbers, so that no product can leave the range of a long.
                    within = (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
                    best = _best(scores, np.flatnonzero(within & others), k)
                    out["anchor_id"] += [own[i]] * len(best)
                    out["positive_id"] += [positive["positive_id"]] * len(best)
                    out["positive_score"] += [score] * len(best)
                    out["negative_id"] += ids[best].tolist()
                    out["negative_score"] += scores[best].tolist()
        return pa.table({name: pa.array(x, pa.int64()) for name, x in out.items()})
    return between


def _in_tiles(anchors: DataFrame, rows: DataFrame, groups: int, parts: int, work, schema: str) -> DataFrame:
    """``work`` for every tile: a group of anchors and a part of the rows."""
    def dealt(frame: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return frame.select("*", number.alias(own), F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    left = dealt(anchors, "group", groups, "part", parts).groupBy("group", "part")
    right = dealt(rows, "part", parts, "group", groups).groupBy("group", "part")
    return left.cogroup(right).applyInArrow(work, schema)


def _first(frame: DataFrame, keys: list[str], score: str, by: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), by)
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of other labels scoring ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``id``, ``label`` and ``vector`` (whole numbers); rows for which
    ``anchor``, a condition on these columns, holds are the anchors, and each of them meets every row.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores; ties go to the smaller id throughout.

    Rows with a NULL id, label or vector are left out. Repeated rows count once,
    and of different rows with one id the one with the smallest label, then vector, counts.
    Shorter vectors are filled up with zeros. Anchors without positives, and
    positives without a row in their range, give no rows; other columns are ignored.
    """
    whole = vectors.select("id", F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"),
                           F.coalesce(anchor, F.lit(False)).alias("anchor"))
    one = whole.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = materialize(one.select("id", "row.*"), "vectors")
    count, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts, groups = max(1, -(-count // ROWS_PER_TILE)), max(1, -(-chosen // ANCHORS_PER_TILE))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    near = _in_tiles(anchors, rows, groups, parts, _closest(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = materialize(anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id"), "positives")
    found = _in_tiles(known, rows, groups, parts, _between(negatives, low, high),
                      "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
