"""Packing documents into training sequences of equal length and similar cost.

Attention within a document costs the square of its length, so sequences with
the same number of tokens can differ much in cost. Documents are taken from the
longest to the shortest, each going to the cheapest sequence that has room.
This happens in groups that all have the same mix of lengths; what doesn't fill
a sequence in its group is packed again together with that of other groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.encoding import TextEncoder, arrow_schema, tokenizer_path
from tidewater.session import materialize
from tidewater.tables import read_table

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
DEALT = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, pack bigint"


def balance(lengths: np.ndarray, capacity: int, hidden_size: int = 1024, split_tail: bool = True) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; yields (document, start, length, sequence, offset).

    There are just enough sequences to hold all tokens. The last, partial one
    is made of powers of two, lengths that need no padding, so none is padded;
    without ``split_tail`` it is left as one.
    A token pair within a document costs 1 / (6 x ``hidden_size``) of what a
    token costs by itself: the ratio of attention to all else in a transformer layer.
    A document that fits nowhere whole is cut where the cheapest sequence is full.
    """
    total = int(lengths.sum())
    tail = total % capacity
    tails = [1 << b for b in range(capacity.bit_length())[::-1] if tail >> b & 1] if split_tail else [tail] * (tail > 0)
    room = np.array([capacity] * (total // capacity) + tails)
    used, cost = np.zeros(len(room), dtype=np.int64), np.zeros(len(room))
    # Documents over the capacity are cut into full sequences and a rest first.
    doc = np.repeat(np.arange(len(lengths)), -(-lengths // capacity))
    first = np.searchsorted(doc, np.arange(len(lengths)))
    start = (np.arange(len(doc)) - first[doc]) * capacity
    size = np.minimum(lengths[doc] - start, capacity)
    for placed, i in enumerate(np.argsort(-size, kind="stable")):
        at, left = int(start[i]), int(size[i])
        while left:
            if left == capacity:
                s = placed  # these come first, and each takes the next empty sequence
            else:
                fits = room >= left
                s = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            n = min(left, int(room[s]))
            yield int(doc[i]), at, n, s, int(used[s])
            room[s] -= n
            used[s] += n
            cost[s] += n + n * n / (6 * hidden_size)
            at, left = at + n, left - n


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(Tokenizer.from_str(definition), keeps_spaces=False)


def _deal(docs: DataFrame, definition: str, end_id: int, groups: int) -> DataFrame:
    """The ids of every text and the group to pack it in. Texts of similar length go to all groups in turn."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], dtype="<u4").tobytes()
        task, dealt = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch.column("text"))]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            packs = []
            for size in (4 * np.log2(lengths)).astype(int).tolist():
                packs.append((task * 7919 + size * 104729 + dealt[size]) % groups)
                dealt[size] += 1
            columns = [batch.column("doc_id"), np.zeros(len(ids), np.int64), pa.array(ids, pa.binary()), lengths, pa.array(packs, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=arrow_schema(DEALT))
        encoder.forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, DEALT)


def _fill(capacity: int, step: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs one group; unless it is the ``last``, pieces that fill no sequence get a null sequence_id."""
    schema = arrow_schema(PIECES + ", pack bigint")

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        pack = key[0].as_py()
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        names, starts, ids, tokens = (group.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))
        lengths = np.array([len(x) // 4 for x in ids])
        full = int(lengths.sum()) // capacity
        first = (step << 58) + (pack << 24)
        rows = [(names[d], starts[d] + s, n, ids[d][4 * s:4 * (s + n)], tokens[d], first + q if last or q < full else None, o, pack)
                for d, s, n, q, o in balance(lengths, capacity, split_tail=last)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return fill


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, group_docs: int = 2048) -> DataFrame:
    """Encode every text, append ``end_id``, and pack all ids into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: its ids, where they start in the
    document, how many ids the document has, and the sequence and offset they go to.
    Groups hold about ``group_docs`` documents, so memory doesn't grow with the
    table, and only the table's last sequence isn't full. A null text is
    read as empty and packs as the end id alone. Rows are packed one by one, so
    repeated rows or ids give separate pieces, and a null doc_id stays null.
    ``tokenizer_file`` must have a vocabulary with word ends, which drops spaces.
    """
    groups, step, done = max(1, -(-docs.count() // group_docs)), 0, None
    left = _deal(docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id, groups)
    while True:
        placed = left.groupBy("pack").applyInArrow(_fill(capacity, step, groups == 1), PIECES + ", pack bigint")
        if groups > 1:
            placed = materialize(placed, "sequences")
        full = placed.where("sequence_id is not null").drop("pack")
        done = full if done is None else done.unionByName(full)
        if groups == 1:
            return done
        left = placed.where("sequence_id is null").select("doc_id", "start", "ids", "doc_tokens", F.expr(f"pack div {group_docs}").alias("pack"))
        groups, step = -(-groups // group_docs), step + 1


def run_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    packed = pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir), 1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
