"""Document fingerprints from closed syncmers of words.

Among all runs of five words, those are taken whose smallest inner pair of words (by
hash) is the first or the last. Whether a run is taken depends on its own words
alone, so a passage yields the same anchors, at the same distances, in every text
that holds it. A fingerprint is all of a text's anchors with their places. What two
texts share are the anchors that follow each other at the same distance in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.tables import read_table

# Words over 16 characters count as several, for scripts without spaces.
WORD = r"[^\x20\x09-\x0D]{1,16}"
RUN = 5
GROUP_DOCS = 4096


def with_fingerprint(texts: DataFrame, column: str, fingerprint: str) -> DataFrame:
    """Adds ``fingerprint``, an array of a 64-bit number for each run taken from ``column``, in text order.

    The upper half is the run's hash, the lower one the place of its first word. A text
    from which no run is taken is one run; one without words, null or not, has none.
    """
    hashes = F.transform(F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    out = texts.withColumn("_words", hashes)
    pairs = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    out = out.withColumn("_pairs", pairs)
    upper = lambda *parts: F.xxhash64(*parts).bitwiseAND(F.lit(-1 << 32))

    def taken(first: Column, i: Column) -> Column:
        second, third, last = (F.get("_pairs", i + k) for k in range(1, RUN - 1))
        return F.when(F.least(first, last) <= F.least(second, third), upper(first, second, last).bitwiseOR(i.cast("bigint")))

    runs = F.array_compact(F.transform(F.slice("_pairs", 1, F.greatest(F.size("_pairs") - (RUN - 2), F.lit(0))), taken))
    out = out.withColumn("_runs", runs)
    whole = (F.size("_runs") == 0) & (F.size("_words") > 0)
    return out.withColumn(fingerprint, F.when(whole, F.array(upper("_words"))).otherwise(F.col("_runs"))).drop("_words", "_pairs", "_runs")


def likeness(a: str, b: str) -> Column:
    """The share of two texts that is the same, from 0 to 1; 1 for two texts without words.

    Counted are neighbouring anchors with the distance between them, which are equal
    only where a passage is; a text with a single anchor is compared by that.
    """
    single = F.least(F.size(a), F.size(b)) < 2

    def steps(anchors: str) -> Column:
        following = F.transform(F.slice(anchors, 2, F.greatest(F.size(anchors) - 1, F.lit(0))), lambda x, i: F.xxhash64(
            F.shiftright(x, 32), F.shiftright(F.get(anchors, i), 32), x.bitwiseAND(F.lit(0xFFFFFFFF)) - F.get(anchors, i).bitwiseAND(F.lit(0xFFFFFFFF))))
        return F.array_distinct(F.when(single, F.transform(anchors, lambda x: F.shiftright(x, 32))).otherwise(following))

    both = F.array(F.struct(steps(a).alias("a"), steps(b).alias("b")))  # so that each is made once
    share = F.get(F.transform(both, lambda s: 2 * F.size(F.array_intersect(s["a"], s["b"])) / F.greatest(F.size(s["a"]) + F.size(s["b"]), F.lit(1))), F.lit(0))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(share)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the text and fingerprint of the next document by descending doc_id; the last one's next is the first.

    Ids are cut into ranges of a few thousand documents if evenly spread, each
    sorted by itself. A copy of every range's first document stands at the end
    of the range before it, so only one row per range is ever ordered as a whole.
    Rows that share a doc_id follow by descending text; null ids come last.
    """
    stats = docs.agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = stats["low"] or 0, stats["high"] or 0
    step = max(1, (high - low + 1) // -(-max(1, stats["n"]) // GROUP_DOCS))
    ranged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "range", F.coalesce(F.expr(f"(doc_id - {low}L) div {step}L"), F.lit(-1)))
    firsts = ranged.groupBy("range").agg(F.max(F.struct("doc_id", "text")).alias("first"))
    order = Window.orderBy(F.desc("range"))
    before = ranged.select("range").distinct().withColumn("before", F.lag("range").over(order))
    lowest = F.min("range").over(Window.partitionBy())
    before = before.withColumn("before", F.coalesce("before", lowest))
    copies = firsts.join(before, "range").select("first.doc_id", "first.text", F.col("before").alias("range"), F.lit(True).alias("copy"))
    rows = with_fingerprint(ranged.withColumn("copy", F.lit(False)).unionByName(copies), "text", "print")
    within = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("doc_id"), F.desc("text"))
    return (rows.withColumns({"next_text": F.lead("text").over(within), "next_print": F.lead("print").over(within)})
            .where("not copy").drop("copy", "range"))


def run_syncmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, whose second half is the next document's beginning."""
    rows = with_next(read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("bigint"), "text"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.left("text", length - half), F.left("next_text", half))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_print")
    text_of = lambda c: F.array_join(F.transform(c, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return rows.select("doc_id", length.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       text_of("print").alias("fingerprint"), text_of("edited_print").alias("edited_fingerprint"),
                       likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
