"""Passages that repeat across a corpus, cut from every place but the first.

A byte goes if a string of 100 bytes that covers it also starts earlier. Which
strings are equal is found as in building a suffix array by prefix doubling:
positions get names for 1, 2, 4 ... bytes, each made of the pair of names at a position and
half the length further on, until they name 100 bytes. Spark need not sort all
positions, because names come from hashing rather than ranking, and because it
drops those that turn out unique on the way:

1. Within every string of 100 bytes, the 48 bytes with the smallest name are its
   anchor. Neighbouring strings mostly share one, so a stretch of them is one row. Stretches
   whose anchor occurs in no other stretch hold no repeats; copies of a whole stretch repeat it throughout.
2. Only in stretches that share an anchor but differ, at the edges of
   repeated passages, is every position named and sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.tables import read_table

LENGTH = 100
ANCHOR = 48
GROUP_BYTES = 1 << 18
PLACE = pa.struct([("doc_id", pa.int64()), ("twin", pa.int32()), ("start", pa.int32())])
ROWS = pa.schema([("anchor", pa.int64()), ("name", pa.int64()), ("doc_id", pa.int64()), ("twin", pa.int32()), ("start", pa.int32()),
                  ("n", pa.int32()), ("copies", pa.list_(PLACE))])
ROWS_DDL = ("anchor bigint, name bigint, doc_id bigint, twin int, start int, n int, "
            "copies array<struct<doc_id: bigint, twin: int, start: int>>")
SPAN = pa.struct([("start", pa.int32()), ("n", pa.int32())])

_byte_names = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), dtype=np.uint64)


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names for what two names stand for together."""
    name = first * np.uint64(0x9E3779B97F4A7C15)
    name += second
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    return name


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 32 and of the 64 bytes from every position on, by doubling."""
    name, length, short = _byte_names[data], 1, None
    while length < 64:
        short, name = name, pair(name[:-length], name[length:])
        length *= 2
    return short, name


def full_names(name64: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Names of the 100 bytes from the positions ``at`` on: two overlapping names of 64 bytes."""
    return pair(name64[at], name64[at + LENGTH - 64])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of positions whose 100 bytes have one anchor: anchors, names of all bytes covered, first positions, sizes.

    ``data`` is several texts in a row, which end at ``ends``.
    """
    name32, name64 = names(data)
    name48 = pair(name32[:-16], name32[16:])
    smallest = sliding_minimum(name48, LENGTH - ANCHOR + 1)
    n = len(data) - LENGTH + 1
    smallest = smallest[:n]
    # The anchor changes when a smaller one comes in or when it drops out at the front.
    new = np.ones(n + 1, dtype=bool)
    new[1:n] = (smallest[1:] != smallest[:-1]) | (name48[:n - 1] == smallest[:-1])
    inside = np.ones(n + 1, dtype=bool)
    inside[n] = False
    for end in ends[:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
        if end < n:
            new[end] = True
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    size = np.diff(first)
    first = first[:-1][inside[first[:-1]]] if len(first) > 1 else first[:0]
    size = size[inside[np.flatnonzero(new)[:-1]]]
    whole = pair(full_names(name64, first), full_names(name64, first + size - 1)) + size.astype(np.uint64)
    return smallest[first], whole, first, size


def merged(anchor: np.ndarray, name: np.ndarray, place: pa.StructArray, size: np.ndarray) -> pa.RecordBatch:
    """One row per distinct name, at its first place, with the later places as ``copies``; places come in order."""
    _, index, which = np.unique(name, return_index=True, return_inverse=True)
    later = np.ones(len(name), dtype=bool)
    later[index] = False
    later = np.flatnonzero(later)
    later = later[np.argsort(which[later], kind="stable")]
    bounds = np.searchsorted(which[later], np.arange(len(index) + 1)).astype(np.int32)
    firsts = place.take(pa.array(index))
    copies = pa.ListArray.from_arrays(pa.array(bounds), place.take(pa.array(later)))
    return pa.RecordBatch.from_arrays([pa.array(anchor[index].view(np.int64)), pa.array(name[index].view(np.int64)), *firsts.flatten(),
                                       pa.array(size[index].astype(np.int32)), copies], schema=ROWS)


def in_groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's texts of 100 bytes or more, joined in groups: row numbers, bytes, and where each text ends."""
    rows, parts, size = [], [], 0
    for i, text in enumerate(batch.column("text").to_pylist()):
        if text and len(text) >= LENGTH:
            if parts and size + len(text) > GROUP_BYTES:
                yield np.array(rows), np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([len(p) for p in parts])
                rows, parts, size = [], [], 0
            rows.append(i)
            parts.append(text)
            size += len(text)
    if parts:
        yield np.array(rows), np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([len(p) for p in parts])


def places(batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray) -> pa.StructArray:
    rows = pa.array(rows)
    return pa.StructArray.from_arrays([batch.column("doc_id").take(rows), batch.column("twin").take(rows),
                                       pa.array(starts.astype(np.int32))], fields=list(PLACE))


def _named(batches: Iterator[pa.RecordBatch], positions) -> Iterator[pa.RecordBatch]:
    """Rows for what ``positions`` finds in each group of texts, merged per batch."""
    for batch in batches:
        batch = batch.sort_by("doc_id")
        found = []
        for rows, data, ends in in_groups(batch):
            anchor, name, first, size = positions(batch, rows, data, ends)
            text = np.searchsorted(ends, first, side="right")
            found.append((anchor, name, rows[text], first - np.append(0, ends)[text], size))
        if found:
            anchor, name, row, start, size = map(np.concatenate, zip(*found))
            if len(name):
                yield merged(anchor, name, places(batch, row, start), size)


def _all_stretches(batch, rows, data, ends):
    return stretches(data, ends)


def _edge_positions(batch, rows, data, ends):
    """Every position of the stretches listed in the batch's column ``edges``."""
    begins = np.append(0, ends[:-1])
    first, size = [], []
    for row, begin in zip(rows.tolist(), begins.tolist()):
        edges = batch.column("edges")[row].values
        first.append(edges.field("start").to_numpy() + begin)
        size.append(edges.field("n").to_numpy())
    first, size = np.concatenate(first).astype(np.int64), np.concatenate(size).astype(np.int64)
    upto = np.cumsum(size)
    at = np.sort(np.repeat(first - upto + size, size) + np.arange(upto[-1]))
    name = full_names(names(data)[1], at)
    return name, name, at, np.ones(len(at), dtype=np.int64)


def repeated(docs: DataFrame) -> DataFrame:
    """Where strings of 100 bytes start that also start earlier: ``doc_id``, ``twin``, ``start`` and ``n``, for ``n`` starts in a row."""
    later_places = lambda rows: rows.select("n", F.explode("copies").alias("p")).select("p.*", "n").unionByName(
        rows.where("nth > 1").select("doc_id", "twin", "start", "n"))
    nth = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "start"))

    rows = docs.mapInArrow(lambda b: _named(b, _all_stretches), ROWS_DDL).repartition("anchor")
    one_anchor = Window.partitionBy("anchor")
    rows = rows.withColumn("nth", nth("anchor", "name")).withColumn("differ", F.min("name").over(one_anchor) != F.max("name").over(one_anchor))
    rows = materialize(rows.where("nth > 1 or differ or size(copies) > 0").drop("anchor", "name"), "stretches")

    edges = rows.where("differ and nth = 1").groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("edges"))
    texts = docs.join(edges, docs["doc_id"].eqNullSafe(edges["doc_id"]) & (docs["twin"] == edges["twin"])).select(docs["*"], "edges")
    single = texts.mapInArrow(lambda b: _named(b, _edge_positions), ROWS_DDL).drop("anchor")
    single = single.withColumn("nth", nth("name")).where("nth > 1 or size(copies) > 0").drop("name")
    return later_places(rows).unionByName(materialize(later_places(single), "edges"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``bytes`` by what is left of them and ``spans`` by what was cut."""
    for batch in batches:
        left, cut = [], []
        for text, spans in zip(batch.column("bytes").to_pylist(), batch.column("spans")):
            size = len(text)
            if spans.is_valid:
                data, change = np.frombuffer(text, dtype=np.uint8), np.zeros(size + 1, dtype=np.int64)
                first = spans.values.field("start").to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, first + spans.values.field("n").to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                bounds = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                left.append(data[~gone].tobytes())
                cut.append([{"start": a, "n": b - a} for a, b in bounds.reshape(-1, 2).tolist()])
            else:
                left.append(text)
                cut.append([])
        yield (batch.set_column(batch.schema.get_field_index("bytes"), "bytes", pa.array(left, pa.binary()))
               .set_column(batch.schema.get_field_index("spans"), "spans", pa.array(cut, pa.list_(SPAN))))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with, in place of ``text``, ``bytes``: its UTF-8 form without repeats, and ``spans``, the runs cut from it (start, n).

    A text cut within a character isn't valid UTF-8 there; ``replace_text`` drops such halves.
    Earlier means a smaller doc_id, or an earlier start in the same text; what
    is cut doesn't depend on other cuts. All rows and other columns are kept; existing
    columns of these names are replaced. Null texts are read as empty. A null doc_id
    comes before all others. Rows that repeat both doc_id and text are one document; texts
    that share a doc_id are ordered by where their strings start.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("bigint"), text.cast("binary").alias("text"), F.hash(text).alias("twin"))
    spans = repeated(keyed).groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    spans = spans.withColumnsRenamed({"doc_id": "_id", "twin": "_twin"})
    kept = docs.drop("bytes", "spans", "_id", "_twin")
    joined = kept.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash(text) == F.col("_twin")), "left").drop("_id", "_twin")
    joined = joined.select(*(c for c in kept.columns if c != "text"), text.cast("binary").alias("bytes"), "spans")
    return joined.mapInArrow(_cut, joined.schema)


def replace_text(docs: DataFrame) -> DataFrame:
    """``docs`` with every text cut and, if there is such a column, its ``n_chars`` brought up to date.

    Halves of characters at the edges of a cut go too, and with them, in texts that were cut, any replacement characters (U+FFFD).
    """
    whole = F.regexp_replace(F.make_valid_utf8(F.col("bytes").cast("string")), "\uFFFD", "")
    out = cut_repeats(docs).withColumn("text", F.when(F.size("spans") > 0, whole).otherwise(F.col("bytes").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest, and how much was cut."""
    length = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + s["n"])
    return cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("bytes") + length).alias("n_bytes"), length.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("bytes", 256).alias("kept_sha256"))
