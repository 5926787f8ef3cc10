"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both token sequences of a text are arrays of byte positions at which tokens
end. Where both have an end, the text can be cut, and what lies between two
cuts is a group: the fewest tokens of either side that cover the same bytes.

Most tokens match one to one, so the two arrays are equal over long stretches
but for a shift of the index. Such a stretch is jumped over in steps that
double (:func:`shared_ends`); only where the arrays part are tokens taken one
by one until they meet again, which gives the next shift.

Neither tokenizer lets a token reach over a lone space, so a text's words are
aligned once for all their occurrences. Texts with other white space beside a space,
or with words that a tokenizer doesn't keep, are aligned as a whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm.encoding import BESIDE_SPACE, TextEncoder, arrow_schema, byte_characters, tokenizer_path
from tidewater.session import materialize, short_batches
from tidewater.tables import read_table

# Texts are aligned in groups of about this many characters.
GROUP_CHARS = 2_000_000
# A worker remembers about twice this many words at most for each side (some 200 bytes each).
CACHED_WORDS = 80_000
# Links are counted and weighed for this many texts at once.
LINKED_TEXTS = 256
# Rows in a batch between Spark and its workers: links take about twice the room of their text.
BATCH_ROWS = 512
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
COUNTS = "pair bigint, count bigint"


def shared_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of ``a`` and of ``b`` lie before each position where tokens of both end.

    ``a`` and ``b`` are rising end positions, and the last of both are equal.
    """
    before_a, before_b = [], []
    i = j = 0
    while i < len(a):
        # One to one at this shift: steps double while all ends agree, then halve to find where they stop.
        start, step = i, 1
        while i + step <= len(a) and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if i + step <= len(a) and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        before_a += range(start + 1, i + 1)
        before_b += range(j - i + start + 1, j + 1)
        if i == len(a):
            break
        # A group of another shape: whichever side is behind goes on until both meet.
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
        before_a.append(i)
        before_b.append(j)
    return before_a, before_b


class Tokens:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.joined[_stretches(self.begins[ids], self.sizes[ids])]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of stretches that begin at ``starts``, one stretch after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _upto(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class Alignment(NamedTuple):
    """What is known of a list of texts; their linked pairs follow one another."""
    kept: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    pairs: np.ndarray


class Aligner:
    """A byte-level vocabulary of the tokenizers library (a) against a sentencepiece model (b)."""

    def __init__(self, tokenizer: Tokenizer, pieces: SentencePieceProcessor):
        self.encoder = TextEncoder(tokenizer, keeps_spaces=True, cached_pieces=CACHED_WORDS)
        self.pieces = pieces
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        names = {i: name for name, i in tokenizer.get_vocab().items()}
        self.a = Tokens([bytes(byte_of.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.b = Tokens([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))])
        # What each id adds to the text of the groups: within its group, as the last of its side, or as the last of all.
        self.written = pa.array([f"{i}{after}" for i in range(len(self.a.sizes)) for after in ",|"]
                                + [f"{i}{after}" for i in range(len(self.b.sizes)) for after in (",", ";", "")])
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the remembered words; a task calls this at its end, since Spark keeps its worker for later ones."""
        self.encoder.forget()
        self.known, self.before = {}, {}

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Of each text in turn, a space put before it: n_a, n_b, n_groups, groups and links."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + GROUP_CHARS)))
            yield from self._group(texts.slice(start, stop - start))
            start = stop

    def _group(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        which, bounds = words.indices.to_numpy(), bounds - bounds[0]
        of_words = self._of_words(words.dictionary.to_pylist())
        apart = np.logical_and.reduceat(of_words.kept[which], bounds[:-1])
        others = np.flatnonzero(~apart)
        whole = texts.take(pa.array(others)).to_pylist()
        of_texts = self._aligned([" " + t if t else "" for t in whole],
                                 [array("I", e.ids).tobytes() for e in self.encoder.tokenizer.encode_batch_fast(
                                     [" " + t if t else "" for t in whole], add_special_tokens=False)],
                                 [array("I", x).tobytes() for x in self.pieces.encode(whole, num_threads=1)])
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), of_words.groups.take(pa.array(which)))
        n_groups = of_words.n_groups[which]
        pairs = of_words.pairs[_stretches(_upto(of_words.n_groups)[which], n_groups)]
        by_words = (*(np.add.reduceat(x[which], bounds[:-1]) for x in (of_words.n_a, of_words.n_b, of_words.n_groups)),
                    pc.binary_join(lists, ";"), pairs, _upto(n_groups)[bounds])
        by_texts = (of_texts.n_a, of_texts.n_b, of_texts.n_groups, of_texts.groups, of_texts.pairs, _upto(of_texts.n_groups))
        places = np.where(apart, np.arange(len(texts)), np.cumsum(~apart) - 1)
        for i, at in zip(apart.tolist(), places.tolist()):
            n_a, n_b, n, groups, pairs, ends = by_words if i else by_texts
            yield int(n_a[at]), int(n_b[at]), int(n[at]), groups[at].as_py(), pairs[ends[at]:ends[at + 1]].tobytes()

    def _of_words(self, words: list[str]) -> Alignment:
        """The alignment of each word with the space before it; words that can't be taken apart from their text aren't kept."""
        ids_a = [b"" if x is BESIDE_SPACE else x for x in self.encoder.after_space(words)]
        if len(self.known) > CACHED_WORDS:
            # What is still in use moves over as it is asked for.
            self.before, self.known = self.known, {}
        known, before = self.known, self.before
        ids_b = [known.get(w) or before.get(w) for w in words]
        new = [i for i, x in enumerate(ids_b) if x is None]
        for i, ids in zip(new, self.pieces.encode([words[i] for i in new], num_threads=1)):
            ids_b[i] = array("I", ids).tobytes()
        known.update(zip(words, ids_b))
        return self._aligned([" " + w for w in words], ids_a, ids_b)

    def _aligned(self, texts: list[str], ids_a: list[bytes], ids_b: list[bytes]) -> Alignment:
        """Alignments of texts with their ids on both sides, found in one pass over all of them.

        Texts other than what the ids of both sides stand for aren't kept and have no tokens.
        """
        raw = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
        sizes = pc.binary_length(pa.array(texts, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)
        a, b = (np.frombuffer(b"".join(x), dtype="<u4").astype(np.int64) for x in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, x), dtype=np.int64, count=len(x)) // 4 for x in (ids_a, ids_b))
        kept = np.ones(len(texts), dtype=bool)
        for side, ids, n in ((self.a, a, n_a), (self.b, b, n_b)):
            kept &= np.diff(_upto(side.sizes[ids])[_upto(n)]) == sizes
        for side, ids, n in ((self.a, a, n_a), (self.b, b, n_b)):
            unlike = side.decode(ids[np.repeat(kept, n)]) != raw[np.repeat(kept, sizes)]
            if unlike.any():
                wrong = np.repeat(np.arange(len(texts)), np.where(kept, sizes, 0))[unlike]
                kept[wrong] = False
        a, b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)]
        n_a, n_b = np.where(kept, n_a, 0), np.where(kept, n_b, 0)
        to_a, to_b = (np.array(x, dtype=np.int64) for x in shared_ends(
            np.cumsum(self.a.sizes[a]).tolist(), np.cumsum(self.b.sizes[b]).tolist()))
        ends = np.searchsorted(to_a, _upto(n_a), side="right")
        # Groups as text: the ids of a group's first side, then those of its second.
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[to_a - 1] = last_b[to_b - 1] = 1
        last_b[_upto(n_b)[1:][n_b > 0] - 1] = 2
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(_upto(np.diff(to_b, prepend=0))[:-1], np.diff(to_a, prepend=0))] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = 2 * len(self.a.sizes) + 3 * b + last_b
        written = self.written.take(pa.array(order))
        starts = np.frombuffer(written.buffers()[1], dtype=np.int32)[:len(order) + 1] if len(order) else np.zeros(1, np.int32)
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts[_upto(n_a + n_b)].tobytes()),
                                             written.buffers()[2] or pa.py_buffer(b""))
        return Alignment(kept, n_a, n_b, np.diff(ends), groups, a[to_a - 1] * len(self.b.sizes) + b[to_b - 1])


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    return Aligner(Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=pieces))


def align(docs: DataFrame, tokenizer_file: str, pieces_file: str, digest: bool = False) -> DataFrame:
    """Each document's groups of tokens that cover the same bytes, and the linked pairs of ids.

    ``tokenizer_file`` is a byte-level vocabulary of the tokenizers library (a),
    ``pieces_file`` a sentencepiece model (b). Each text is read with a space
    before it, as the second kind does; marks such as ``<s>`` in it are plain text.

    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups; groups, as
    ``a1,a2|b1;a3|b2,b3`` in order (with ``digest`` its SHA-256 in lowercase hex);
    and links: for each group the ids of the last tokens, which end together, as
    little-endian 64-bit integers ``a * size of b + b``. Null and empty texts, and those
    that a tokenizer alters, have no tokens: numbers are 0 and groups is ''. Rows are handled
    one by one: repeated rows and null ids stay as they are, other columns are ignored.
    """
    tokenizer, pieces = Path(tokenizer_file).read_text(encoding="utf-8"), Path(pieces_file).read_bytes()

    def to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, pieces)
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                n_a, n_b, n_groups, groups, links = map(list, zip(*aligner.align(batch.column("text"))))
                if digest:
                    groups = [hashlib.sha256(x.encode()).hexdigest() if x else x for x in groups]
                columns = [batch.column("doc_id"), n_a, n_b, n_groups, groups, links]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) if isinstance(x, list) else x for x, f in zip(columns, arrow_schema(ALIGNED))],
                                                 schema=arrow_schema(ALIGNED))
        aligner.forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(to_groups, ALIGNED)


def _linked(links: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The links of some rows of a batch at a time, read in place, and how many of them come before each row and in all."""
    upto = _upto(pc.binary_length(links).to_numpy(zero_copy_only=False).astype(np.int64) // 8)
    every = np.frombuffer(links.buffers()[2] or b"", dtype="<i8", count=int(upto[-1]))
    for at in range(0, len(links), LINKED_TEXTS):
        ends = upto[at:at + LINKED_TEXTS + 1]
        yield every[ends[0]:ends[-1]], ends - ends[0]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each batch with the number of their links."""
    # All texts are aligned by now, but Spark keeps the workers that did it, with their vocabularies.
    _aligner.cache_clear()
    pa.default_memory_pool().release_unused()
    for batch in batches:
        found = [np.unique(links, return_counts=True) for links, _ in _linked(batch.column("links"))]
        if found:
            every, counts = map(np.concatenate, zip(*found))
            pairs, places = np.unique(every, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.bincount(places, counts, len(pairs)).astype(np.int64))],
                                             schema=arrow_schema(COUNTS))


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many links of all documents hold each pair of ids: id_a, id_b, count and whether no other pair of id_b has more.

    Of two tokens that end together, the shorter one is an ending of the longer. So the
    pairs are fewer than the bytes of all tokens in both vocabularies, however many documents there are.
    """
    counts = aligned.select("links").mapInArrow(_counted, COUNTS).groupBy("pair").agg(F.sum("count").alias("count"))
    pairs = counts.select(F.expr(f"pair div {size_b}").alias("id_a"), (F.col("pair") % size_b).alias("id_b"), "count")
    most = pairs.groupBy("id_b").agg(F.max("count").alias("most"))
    return pairs.join(most, "id_b").select("id_a", "id_b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """Aligned documents with n_links, n_best (links whose pair is the most frequent of its id in b) and count_sum in place of links.

    ``counts`` comes from :func:`link_counts`, whose bounded size lets every task have it whole.
    """
    table = counts.select((F.col("id_a") * size_b + F.col("id_b")).alias("pair"), "count", "best").toArrow().sort_by("pair")
    spark = aligned.sparkSession
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "count", "best")])
    names = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*names).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, LongType())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, best = shared.value
        for batch in batches:
            added = [np.zeros((3, 0), dtype=np.int64)]
            for links, ends in _linked(batch.column("links")):
                which = np.searchsorted(pairs, links)
                added.append(np.diff([ends, *(_upto(x[which].astype(np.int64))[ends] for x in (best, numbers))]))
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array(x) for x in np.concatenate(added, axis=1)],
                                             names=names + ["n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(weigh, schema)


def run_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's groups, with how usual its links are among those of all documents."""
    pieces_file = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    size_b = SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    with short_batches(spark, BATCH_ROWS):
        aligned = materialize(align(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
                                    pieces_file, digest=True), "aligned")
        weighed = materialize(link_strength(aligned, link_counts(aligned, size_b), size_b), "weighed")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
