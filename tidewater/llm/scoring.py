"""How probable texts are: a causal attention model over subwords, with the corpus's words as its lexicon.

A text is read as its words in lower case and one end. The model begins each
word by its first subword, given the subwords before it. The rest of the word
comes either from the lexicon, in proportion to how often all training texts
together hold that word, or is spelled subword by subword; the second way has
the more weight the more different words begin alike. So any text has a
probability, and known words aren't spelled.

Counts never pass through one place: texts are read in chunks, each of which
names its different words once; their counts and subwords are joined to them by
word and brought back to the chunk. Tables by subword or class have the size
of the vocabulary, whatever the corpus.

Training goes over every training text. It starts on a bounded sample; then every task
goes on from there with its own part of all texts, and the parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.attention import Attention, windows_of
from tidewater.llm.encoding import BESIDE_SPACE, TextEncoder, arrow_schema, byte_characters, tokenizer_path
from tidewater.session import materialize, materialized
from tidewater.tables import read_table

# Characters of the texts in a chunk, and subwords scored at once.
CHUNK_CHARS = 32_000_000
TOKENS_AT_ONCE = 300_000
# Classes of subwords: the most frequent ones are each their own, the others share the last few.
CLASSES, SHARED = 2048, 128
# Training texts are cut into passages of so many subwords.
PASSAGE = 512
# Passages in the sample that training starts on, its steps, and windows in a step.
FIRST_PASSAGES, FIRST_STEPS, STEP_WINDOWS = 4096, 800, 64
# Taken off each word's count, in favour of words that the lexicon lacks.
DISCOUNT = 0.7
# Parameters travel in rows of so many.
ROW = 64
# Upper case to lower case, and white space to spaces.
PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNKS = "chunk bigint, doc_id bigint, held_out boolean, words binary, place int, word string, count bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, score double"


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, pa.Array]]:
    """Chunks of texts: their first and last row, where each text's words begin, the words' places in a list of different ones, and that list."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    texts = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer((data or b"") and data.to_pybytes().translate(PLAIN)), None, 0, texts.offset)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK_CHARS)))
        split = pc.split_pattern(texts.slice(start, stop - start), " ")
        words = split.flatten().dictionary_encode()
        which, names = words.indices.to_numpy(), words.dictionary
        kept = which != pc.index(names, "").as_py()
        bounds = np.concatenate([[0], np.cumsum(kept)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        yield start, stop, bounds, which[kept].astype("<u4"), names
        start = stop


def _packed(places: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Each text's places, compressed: their lowest bytes, then the next ones, and so on."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(places[a:b].view(np.uint8).reshape(-1, 4).T.tobytes()) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def _unpacked(texts: list[bytes]) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for text in texts:
        yield np.frombuffer(decompress(text), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds for each chunk: its texts, as places in its list of words, and these words with their training counts."""
    schema, number = arrow_schema(CHUNKS), TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, stop, bounds, which, names in _words(batch.column("text")):
            held_out = batch.column("held_out").slice(start, stop - start)
            learned = np.repeat(~held_out.to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
            # Frequent words come first in the list, so that most places are small numbers.
            order = np.argsort(-np.bincount(which, minlength=len(names)), kind="stable")
            rank = np.empty(len(order), dtype="<u4")
            rank[order] = np.arange(len(order))
            which, names = rank[which], names.take(pa.array(order))
            counts = np.bincount(which[learned], minlength=len(names))
            places = _packed(which, bounds)

            def rows(length: int, **columns: pa.Array) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(length, f.type)) for f in schema], schema=schema)

            yield rows(len(places), chunk=pa.array(np.full(len(places), number)), doc_id=batch.column("doc_id").slice(start, stop - start),
                       held_out=held_out, words=pa.array(places, pa.binary()))
            yield rows(len(names), chunk=pa.array(np.full(len(names), number)), place=pa.array(np.arange(len(names), dtype=np.int32)),
                       word=names, count=pa.array(counts, pa.int64()))
            number += 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(Tokenizer.from_str(definition), keeps_spaces=True, cached_pieces=50_000)


def _ids(encoder: TextEncoder, words: list[str]) -> list[bytes]:
    """The subwords of each word with a space before it."""
    ids = encoder.after_space(words)
    # White space of other kinds than those that part words.
    for i in [i for i, x in enumerate(ids) if x is BESIDE_SPACE]:
        ids[i] = np.array(encoder.tokenizer.encode(" " + words[i], add_special_tokens=False).ids, dtype="<u4").tobytes()
    return ids


def _subwords(definition: str):
    """Adds the subwords of each word."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(_encoder(definition), batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(ids, pa.binary())],
                                             names=["word", "count", "ids"])
    return add


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By subword: its occurrences in training texts, those at the beginning of words, and the different words that it begins there."""
    for batch in batches:
        batch = batch.filter(pc.greater(batch.column("count"), 0))
        ids, counts = batch.column("ids").to_pylist(), batch.column("count").to_numpy()
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        first = flat[np.cumsum(sizes) - sizes]
        found = np.unique(flat)
        tallies = [np.bincount(x, w, int(found[-1]) + 1 if len(found) else 0)[found].astype(np.int64)
                   for x, w in ((flat, np.repeat(counts, sizes)), (first, counts), (first, None))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.astype(np.int64), *tallies)], names=["id", "n", "begun", "kinds"])


class Lexicon(NamedTuple):
    """What is known of each subword (arrays by id), and of the training texts as a whole."""
    classes: np.ndarray
    log_share: np.ndarray
    begun: np.ndarray
    kinds: np.ndarray
    opening: np.ndarray
    class_logs: np.ndarray
    end_id: int
    texts: int


def lexicon(tallies: pa.Table, tokenizer: Tokenizer, end_id: int, texts: int) -> Lexicon:
    """Classes of subwords by their counts. Those that begin words and others never share a class."""
    size = max(tokenizer.get_vocab_size(), end_id + 1)
    n, begun, kinds = (np.zeros(size, dtype=np.int64) for _ in range(3))
    for to, name in ((n, "n"), (begun, "begun"), (kinds, "kinds")):
        to[tallies["id"].to_numpy()] = tallies[name].to_numpy()
    n[end_id] = texts
    space = byte_characters()[ord(" ")]
    begins = np.array([i == end_id or (tokenizer.id_to_token(i) or "").startswith(space) for i in range(size)])
    order, classes = np.argsort(-n, kind="stable"), np.empty(size, dtype=np.int64)
    rank = np.arange(size)
    classes[order] = np.where(rank < CLASSES - SHARED, rank, CLASSES - SHARED + rank % (SHARED // 2) * 2 + begins[order])
    totals = np.bincount(classes, n + 1, CLASSES)
    opening = np.zeros(CLASSES, dtype=bool)
    opening[classes[begins]] = True
    return Lexicon(classes, np.log((n + 1) / totals[classes]), begun, kinds, opening, np.log(np.maximum(totals, 1) / totals.sum()), end_id, texts)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _read_back(texts: pa.Table, words: pa.Table, known: Lexicon) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of a chunk's texts: which rows, words per text, and for all words in turn their counts, numbers of subwords and the subwords."""
    words = words.sort_by("place")
    ids = [*words["ids"].to_pylist(), np.array([known.end_id], dtype="<u4").tobytes()]
    counts = np.append(words["count"].to_numpy(), known.texts)
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    # The empty word, if the chunk has one, has no row in the list, so places are looked up.
    where = np.zeros(int(words["place"][-1].as_py()) + 1 if len(words) else 0, dtype=np.int64)
    where[words["place"].to_numpy()] = np.arange(len(words))
    where = np.append(where, len(words))
    end = np.array([len(where) - 1], dtype="<u4").tobytes()
    places = [x.tobytes() + end for x in _unpacked(texts["words"].to_pylist())]
    lengths = np.array([len(x) // 4 for x in places], dtype=np.int64)
    upto, start = np.cumsum(lengths), 0
    while start < len(places):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + TOKENS_AT_ONCE // 3)))
        which = where[np.frombuffer(b"".join(places[start:stop]), dtype="<u4")]
        yield slice(start, stop), lengths[start:stop], counts[which], sizes[which], flat[_stretches(begins[which], sizes[which])]
        start = stop


def _passages(definition: str, known: Lexicon):
    """Cuts texts into passages of classes to learn from."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([known.end_id], dtype="<u4").tobytes()
        for batch in batches:
            for _, _, bounds, which, names in _words(batch.column("text")):
                ids = [*_ids(_encoder(definition), names.to_pylist()), end]
                classes = known.classes[np.frombuffer(b"".join(ids), dtype="<u4")].astype("<u2")
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                begins = np.cumsum(sizes) - sizes
                which, bounds, start = np.insert(which, bounds[1:], len(names)), bounds + np.arange(len(bounds)), 0
                while start < len(bounds) - 1:
                    stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + TOKENS_AT_ONCE // 3, side="right")) - 1)
                    words = which[bounds[start]:bounds[stop]]
                    found = classes[_stretches(begins[words], sizes[words])]
                    ends = np.cumsum(sizes[words])[bounds[start + 1:stop + 1] - bounds[start] - 1].tolist()
                    passages = [found[at:min(at + PASSAGE, b)].tobytes() for a, b in zip([0, *ends], ends) for at in range(a, b, PASSAGE)]
                    yield pa.RecordBatch.from_arrays([pa.array(passages, pa.binary())], names=["classes"])
                    start = stop
    return cut


def _lessons(passages: list[bytes], steps: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over the passages in random order: all of them once, or as many as ``steps`` need."""
    seen, following, counts, _ = windows_of([np.frombuffer(x, dtype="<u2") for x in passages], CLASSES)
    random = np.random.default_rng(len(seen))
    order = random.permutation(len(seen)) if steps is None else random.integers(0, len(seen), steps * STEP_WINDOWS)
    for at in range(0, len(order), STEP_WINDOWS):
        part = order[at:at + STEP_WINDOWS]
        yield seen[part], following[part], counts[part]


def train(passages: DataFrame, known: Lexicon) -> np.ndarray:
    """The attention model's parameters. Without any passages they stay as they begin, with each class as frequent as it is."""
    model = Attention(CLASSES)
    model.p["parts"][:] += known.class_logs[:, None]
    first = passages.orderBy(F.xxhash64("classes"), "classes").limit(FIRST_PASSAGES).toArrow()["classes"].to_pylist()
    if not first:
        return model.values
    for share, rate in ((0.5, 0.04), (0.3, 0.02), (0.2, 0.005)):
        model.train(_lessons(first, int(FIRST_STEPS * share)), rate)
    names = [f"v{i}" for i in range(ROW)]
    schema = arrow_schema(", ".join(["place bigint", "steps bigint", *(f"{n} double" for n in names)]))
    start = model.values

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, steps = Attention(CLASSES, values=start), 0
        for batch in batches:
            if batch.num_rows:
                steps += own.train(_lessons(batch.column("classes").to_pylist(), None), 0.003)
        if steps:
            rows = np.zeros(-(-len(start) // ROW) * ROW)
            rows[:len(start)] = own.values * float(steps)
            rows = rows.reshape(-1, ROW)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), steps)),
                                              *(pa.array(c) for c in rows.T.copy())], schema=schema)

    ddl = ", ".join(["place bigint", "steps bigint", *(f"{n} double" for n in names)])
    learned = passages.mapInArrow(learn, ddl).groupBy("place").agg(*((F.sum(n) / F.sum("steps")).alias(n) for n in names))
    table = learned.toArrow().sort_by("place")
    return np.stack([table[n].to_numpy() for n in names], axis=1).ravel()[:len(start)].astype(np.float32)


def _scored(known: Lexicon, values: np.ndarray):
    """Scores a chunk's texts."""
    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        model, found = Attention(CLASSES, values=values), {"n_tokens": [], "n_known": [], "log_counts": [], "score": []}
        for _, lengths, counts, sizes, ids in _read_back(texts, words, known):
            first = np.cumsum(lengths) - lengths
            begins = np.cumsum(sizes) - sizes
            pieces = np.split(known.classes[ids], begins[first[1:]])
            logs, stops = (x.astype(np.float64) for x in model.log_probabilities(pieces, known.opening))
            logs += known.log_share[ids]
            # A word begins where the one before has stopped; its rest is looked up or spelled up to the next stop.
            upto, begin = np.concatenate([[0], np.cumsum(logs)]), ids[begins]
            spelled = np.exp(upto[begins + sizes] - upto[begins + 1] + np.append(stops, 0)[begins + sizes])
            of_begin = np.maximum(known.begun[begin], 1)
            left = np.where(known.begun[begin] > 0, DISCOUNT * known.kinds[begin] / of_begin, 1)
            rest = np.log(np.maximum(counts - DISCOUNT, 0) * (known.begun[begin] > 0) / of_begin + left * spelled + 1e-300)
            rest[first + lengths - 1] = 0  # nothing follows the end
            found["n_tokens"].append(lengths)
            found["n_known"].append(np.add.reduceat((counts > 0).astype(np.int64), first))
            found["log_counts"].append(np.add.reduceat(np.log10(counts + 1), first))
            found["score"].append(np.add.reduceat(logs[begins] - stops[begins] + rest, first) / np.log(10))
        columns = {name: np.concatenate(x) if x else np.zeros(0) for name, x in found.items()}
        schema = arrow_schema(SCORES)
        return pa.Table.from_arrays([pa.array(columns[f.name]).cast(f.type) if f.name in columns else texts[f.name] for f in schema], schema=schema)
    return score


def score(docs: DataFrame, held_out: Column, tokenizer_file: str, end_id: int) -> DataFrame:
    """How probable each text is to a model that learns from the texts for which ``held_out`` is false.

    Tokens are the text's words (parted by ASCII white space, A-Z in lower case) and one end.
    Returns doc_id; held_out; n_tokens; n_known, the tokens that occur in training
    texts; train_tokens, their number there; base_score, the sum over
    tokens of log10((count + 1) / (train_tokens + different tokens + 1)); and score,
    the model's log10 probability of the text. The tokenizer is a byte-level one, of which ``end_id`` stands for the end.

    Null and empty texts are an end alone. ``held_out`` NULL counts as false. Rows are handled one by
    one: repeated rows and null ids stay as they are, and other columns are ignored. Without training texts
    every token has the same base probability.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    chunks = materialize(texts.mapInArrow(_in_chunks, CHUNKS), "texts")
    chunked = chunks.where("place IS NULL").select("chunk", "doc_id", "held_out", "words")
    words = chunks.where("place IS NOT NULL AND word != ''").select(F.col("chunk").alias("of_chunk"), "place", "word", "count")
    counted = words.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = materialize(counted.mapInArrow(_subwords(definition), "word string, count bigint, ids binary"), "words")
    tallies = vocabulary.select("count", "ids").mapInArrow(_tallied, "id bigint, n bigint, begun bigint, kinds bigint").groupBy("id").agg(
        *(F.sum(c).alias(c) for c in ("n", "begun", "kinds"))).toArrow()
    total, different = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    learned = chunked.where("NOT held_out").count()
    known = lexicon(tallies, Tokenizer.from_str(definition), end_id, learned)
    train_tokens, kinds = total + learned, different + (learned > 0)

    with materialized(texts.where("NOT held_out").select("text").mapInArrow(_passages(definition, known), "classes binary"), "passages") as passages:
        values = train(passages, known)
    told = words.drop("count").join(vocabulary, "word").select("of_chunk", "place", "count", "ids")
    scored = chunked.groupBy("chunk").cogroup(told.groupBy("of_chunk")).applyInArrow(_scored(known, values), SCORES)
    per_token = F.log10(F.lit(float(train_tokens + kinds + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * per_token).alias("base_score"), "score")


def run_scoring(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents by a model that has seen six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(read_table(spark, data_dir, "documents"), held_out, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=50256)
