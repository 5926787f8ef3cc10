"""Language identification by rank order: which n-grams a text uses most, against each language's list.

A profile is a language's most frequent letter n-grams of one to three
characters, in order. A text gets the language whose order its own most
frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import arrow_schema
from tidewater.tables import read_table

LONGEST = 3
PROFILE = 300
GROUP_CHARS = 4_000_000
UNKNOWN = "und"
# Room for any Unicode code point in each of an n-gram's three places.
POINT_BITS = 21
COUNTS = "lang string, gram bigint, n bigint"
PREDICTED = "doc_id bigint, lang_pred string, score double"

_is_letter = np.zeros(0x110000, dtype=bool)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts with every run of other characters as one 0, and each one's text number.

    Every text begins and ends with 0, so no n-gram reaches into the next.
    """
    if not _is_letter[97]:
        _is_letter[[i for i in range(0x110000) if chr(i).isalpha()]] = True
    lower = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    word = _is_letter[points]
    keep = word.copy()
    keep[0] = True
    keep[1:] |= word[:-1] | (doc[1:] != doc[:-1])
    return np.where(word, points, 0)[keep].astype(np.int64), doc[keep]


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's n-grams and how often each occurs: text numbers, n-grams and counts, in that order of sorting.

    An n-gram is its code points in one number, 0 for the edge of a word.
    """
    points, doc = letters(texts)
    # Few different characters occur in a group of texts, so their numbers among those are short.
    alphabet = np.flatnonzero(np.bincount(points))
    short = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    short[alphabet] = np.arange(len(alphabet))
    codes, bits = short[points], max(1, int(len(alphabet)).bit_length())
    sets = []
    for n in range(1, LONGEST + 1):
        gram = np.zeros(len(codes) - n + 1, dtype=np.int64)
        for i in range(n):
            gram = gram << bits | codes[i:len(codes) - n + 1 + i]
        whole = (doc[:len(gram)] == doc[n - 1:]) & (points[:len(gram)] + points[n - 1:] > 0)
        sets.append((doc[:len(gram)] << bits * LONGEST | gram)[whole])
    keys = np.sort(np.concatenate(sets))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    full = np.zeros(len(keys), dtype=np.int64)
    for i in range(LONGEST):
        full |= alphabet[keys >> bits * i & (1 << bits) - 1] << POINT_BITS * i
    return keys >> bits * LONGEST, full, counts


def groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about GROUP_CHARS characters, a longer text alone."""
    part, size = [], 0
    for text in pc.fill_null(texts, "").to_pylist():
        if part and size + len(text) > GROUP_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def learn_profiles(labelled: DataFrame, per_language: int = 2000) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, from at most ``per_language`` documents of it.

    ``labelled`` has doc_id, text and lang; rows without a lang teach nothing.
    The documents are those whose ids have the smallest hashes, so the choice is stable.
    """
    known = labelled.where(F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("i", F.row_number().over(order)).where(F.col("i") <= per_language)
    sample = known.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            which, at = langs.indices.to_numpy(), 0
            for texts in groups(batch.column("text")):
                doc, grams, counts = count_ngrams(texts)
                table = pa.table({"lang": which[at + doc], "gram": grams, "n": counts}).group_by(["lang", "gram"]).aggregate([("n", "sum")])
                at += len(texts)
                yield from (pa.RecordBatch.from_arrays([langs.dictionary.take(b["lang"]), b["gram"], b["n_sum"]], schema=arrow_schema(COUNTS))
                            for b in table.combine_chunks().to_batches())

    counts = sample.select("lang", "text").mapInArrow(count, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "gram"))), lambda x: x["gram"]).alias("grams"))
    return {row["lang"]: row["grams"] for row in top.orderBy("lang").collect()}


def out_of_place(texts: list[str], profiles: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distance to each profile, as a share of the greatest possible; and whether it has a letter."""
    doc, grams, counts = count_ngrams(texts)
    order = np.lexsort((grams, -counts, doc))
    doc, grams = doc[order], grams[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(texts)))[doc]
    top = rank < PROFILE
    doc, grams, rank = doc[top], grams[top], rank[top]
    sizes = np.bincount(doc, minlength=len(texts))
    far = np.zeros((len(texts), len(profiles)))
    for i, profile in enumerate(profiles.values()):
        known = np.argsort(profile)
        places = np.array(profile)[known]
        at = np.minimum(np.searchsorted(places, grams), len(places) - 1)
        apart = np.where(places[at] == grams, np.abs(known[at] - rank), PROFILE)
        far[:, i] = np.bincount(doc, weights=apart, minlength=len(texts)) / np.maximum(1, sizes * PROFILE)
    return far, sizes > 0


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its whole text and nothing else.

    ``score`` runs from 0, where two languages are equally far, to 1, where
    one alone comes in question; equal distances go to the first language by
    name. Texts that are null or have no letter get "und" and 0, as do all texts if there are no profiles.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for texts in groups(batch.column("text")):
                if not profiles:
                    best.append(np.zeros(len(texts), dtype=np.int64))
                    scores.append(np.zeros(len(texts)))
                    continue
                far, lettered = out_of_place(texts, profiles)
                two = np.sort(np.column_stack([far, np.ones(len(far))]), axis=1)
                best.append(np.where(lettered, far.argmin(axis=1), len(profiles)))
                scores.append(np.where(lettered, (two[:, 1] - two[:, 0]) / np.maximum(two[:, 1], 1e-9), 0.0))
            if best:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[np.concatenate(best)], pa.string()),
                                                  pa.array(np.concatenate(scores))], schema=arrow_schema(PREDICTED))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, PREDICTED)


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    profiles = learn_profiles(docs.where(fold != 2))
    return identify(docs, profiles).select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
