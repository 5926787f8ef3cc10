"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are compared exactly, in tiles: arrays that numpy combines by
exclusive-or and whose set bits it counts. Two tiles meet only if their
fingerprints agree on some block of bits (two fingerprints within the radius
must, there being one block more than differing bits) and if their numbers of
set bits allow a match at all. Each pair of tiles gives back a spanning forest of the
links found, never all pairs, and joined components take their smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import smallest_reachable
from tidewater.llm.encoding import arrow_schema
from tidewater.session import materialize
from tidewater.tables import read_table

SEED = 42
TILE = 4096
PRINTS = "doc_id bigint, print bigint"
LINKS = "a bigint, b bigint"


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    # Only ASCII letters and white space matter here, so bytes do.
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle + 1)]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer, for every row."""
    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], schema=arrow_schema(PRINTS))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_texts, PRINTS)


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between positions of two tiles that join all that lie within ``radius`` bits, and no more links than needed."""
    left, right = left.view(np.uint64), right.view(np.uint64)  # of a negative number, numpy would count the opposite's bits
    roots = np.arange(len(left) + len(right))
    links = []
    for at in range(0, len(left), 256):
        near = np.bitwise_count(left[at:at + 256, None] ^ right[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            mine = roots[at + i]
            hits = np.flatnonzero(near[i]) + len(left)
            others, where = np.unique(roots[hits], return_index=True)
            apart = others != mine
            if apart.any():
                links += [(at + i, int(hits[w]) - len(left)) for w in where[apart]]
                roots[np.isin(roots, others[apart])] = mine
    return links


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct ``print`` values and a ``node`` for each; the links are between nodes.
    """
    blocks = radius + 1
    n = prints.count()
    # Enough bits of each block to make groups of about a tile, and no more.
    wide = 64 // blocks
    bits = min(wide, max(0, math.ceil(math.log2(max(1, n) / TILE))))
    keys = F.array(*(F.shiftrightunsigned("print", i * wide).bitwiseAND((1 << bits) - 1) * blocks + i for i in range(blocks)))
    rows = prints.select("node", "print", F.explode(keys).alias("key"),
                         F.floor(F.bit_count("print") / blocks).alias("level"))
    # A group of any size is cut into tiles, dealt by the fingerprints' own hash.
    sizes = rows.groupBy("key", "level").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (rows.join(sizes, ["key", "level"]).withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
             .groupBy("key", "level", "part").agg(F.collect_list("node").alias("nodes"), F.collect_list("print").alias("prints")))
    tiles = materialize(tiles, "tiles")
    # Levels are as many set bits wide as there are blocks, so only neighbours can match.
    other = tiles.select("key", "nodes", "prints", F.col("part").alias("part_b"), F.col("level").alias("level_b"),
                         F.explode(F.array("level", F.col("level") - 1)).alias("level"))
    pairs = (tiles.withColumnsRenamed({"nodes": "nodes_a", "prints": "prints_a"}).join(other, ["key", "level"])
             .where((F.col("level_b") > F.col("level")) | (F.col("part_b") >= F.col("part")))
             .select("nodes_a", "prints_a", "nodes", "prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes_a, a, nodes_b, b = (c[i].values.to_numpy() for c in batch.columns)
                found = np.array(forest(a, b, radius), dtype=np.int64).reshape(-1, 2)
                apart = nodes_a[found[:, 0]] != nodes_b[found[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(nodes_a[found[apart, 0]]), pa.array(nodes_b[found[apart, 1]])],
                                                 schema=arrow_schema(LINKS))

    return pairs.mapInArrow(compare, LINKS)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for every row.

    Texts link if their fingerprints differ in at most ``radius`` bits, and the
    component is named by the smallest doc_id that links lead to. Null and
    empty texts have fingerprint 0, which links like any other. Rows that share a
    doc_id are one document and join what each is near to; a row with a null doc_id has
    the component of its fingerprint, null if only such rows have it.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    # Equal fingerprints are one node, named by their smallest id, so copies cost nothing further.
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    shared = (prints.join(nodes, "print").where(F.col("doc_id") != F.col("node"))
              .groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("a", "b"))
    found = links(nodes.where("node is not null"), radius).unionByName(shared)
    components = smallest_reachable(found)
    named = (nodes.join(components, "node", "left")
             .select("print", F.coalesce("smallest", "node").alias("component_id")))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate component it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
