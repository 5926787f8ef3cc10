"""Byte-level BPE from a rank table: ids, character offsets, and exact decoding.

The ``tokenizers`` library works on characters, so each byte has one that stands for it.
Decoding looks each id's bytes up again; a character split between tokens comes
back whole, because bytes are joined before anything is read as text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tidewater.llm.encoding import TextEncoder, arrow_schema, byte_characters, tokenizer_path
from tidewater.tables import read_table

# The pattern that published byte-level vocabularies of this kind split texts by.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "doc_id bigint, ids binary, char_starts binary"
DECODED = "doc_id bigint, ids binary, bytes binary"


class BytePairs:
    """A rank table (base64 token and rank per line) as encoder and decoder."""

    def __init__(self, table: str):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in table.splitlines() if line)}
        self.ranks = ranks
        by_id = sorted(ranks, key=ranks.get)
        # Ids need not be gapless: position of each id in the joined bytes of all tokens.
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[[ranks[t] for t in by_id]] = [len(t) for t in by_id]
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(by_id), dtype=np.uint8)

    @cached_property
    def encoder(self) -> TextEncoder:
        """Built when first asked for, since decoding does without."""
        ranks = self.ranks
        characters = byte_characters()
        named = {token: "".join(characters[b] for b in token) for token in ranks}
        # Any two tokens that together make a token may merge, the lowest rank first.
        merges = [(rank, ranks[token[:i]], named[token[:i]], named[token[i:]]) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        model = models.BPE({named[t]: r for t, r in ranks.items()}, [m[2:] for m in sorted(merges)], ignore_merges=True)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # Encoding and decoding tasks run side by side, so each keeps less in memory.
        return TextEncoder(tokenizer, keeps_spaces=True, cached_pieces=100_000)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return self.encoder.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; a part of a text may begin or end within a character."""
        which = np.frombuffer(ids, dtype="<u4")
        sizes = self.sizes[which]
        upto = np.cumsum(sizes)
        total = int(upto[-1]) if len(upto) else 0
        return self.joined[np.repeat(self.begins[which] - upto + sizes, sizes) + np.arange(total)].tobytes()

    def char_starts(self, ids: bytes) -> np.ndarray:
        """For each id, the index of the character in which it starts."""
        sizes = self.sizes[np.frombuffer(ids, dtype="<u4")]
        leads = np.frombuffer(self.decode(ids), dtype=np.uint8) & 0xC0 != 0x80
        return np.cumsum(leads)[np.cumsum(sizes) - sizes] - 1 if len(sizes) else np.zeros(0, dtype=np.int64)


@lru_cache(maxsize=1)
def _pairs(table: str) -> BytePairs:
    return BytePairs(table)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task holds the ids and bytes of few texts at a time."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Each row's doc_id, its text's ids and the character index where each id starts.

    Both are little-endian unsigned 32-bit integers. A null text is read as
    empty and has no ids. Rows are handled one by one: repeated rows and ids,
    and null ids, stay as they are.
    """
    table = Path(ranks_file).read_text(encoding="ascii")

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(table)
        for batch in _slices(batches):
            ids = list(pairs.encode(batch.column("text")))
            starts = [pairs.char_starts(x).astype("<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(starts, pa.binary())],
                                             schema=arrow_schema(ENCODED))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(to_ids, ENCODED)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Each row's doc_id, ids and the bytes that they stand for."""
    table = Path(ranks_file).read_text(encoding="ascii")

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(table)
        for batch in _slices(batches):
            decoded = [pairs.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())],
                                             schema=arrow_schema(DECODED))

    return encoded.select("doc_id", "ids").mapInArrow(to_bytes, DECODED)


def run_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them."""
    ranks_file = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks_file), ranks_file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
