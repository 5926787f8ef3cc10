"""Text quality by weak supervision: rules vote, and their accuracies are learned from how they agree.

No rule decides alone. Each votes good or bad where its signal is clear and
abstains elsewhere. Expectation-maximisation over the counts of vote patterns
(at most three to the number of rules, however many documents there are)
estimates how often each rule is right, and a document is kept if the
probability that it is good, given its votes, reaches a threshold.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules read; existing columns of these names are replaced.

    Words are separated by ASCII white space. ``n_repeat_words`` counts words
    within five-word windows that occur twice or more in the text. A null or
    empty text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    out = docs.withColumns({"_words": words, "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint"),
        "n_letters": F.regexp_count(text, F.lit(r"\p{L}")).cast("bigint"),
        "n_symbol_ends": F.regexp_count(text, F.lit(SYMBOLS + r"(?=[\x20\x09-\x0D]|$)")).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_ends": F.regexp_count(text, F.lit(r"[.,;:!?](?=[\x20\x09-\x0D]|$)")).cast("bigint"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("bigint"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    hashes = F.col("_hashes")
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
    out = out.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Only texts that repeat a window pay for finding where.
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    twice = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1)))
    out = out.withColumn("_places", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    out = out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint")))
    return out.drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_places")


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Each rule's vote: true for good, false for bad, null where it abstains."""
    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), None).when(bad, False).when(good, True)

    def share(count: str, of: str) -> Column:
        return F.try_divide(count, of)

    symbols, upper = share("n_symbols", "word_chars"), share("n_upper", "word_chars")
    repeated, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    length, ends, variety = share("word_chars", "n_words"), share("n_ends", "n_words"), share("n_distinct_words", "n_words")
    letters, marked = share("n_letters", "word_chars"), share("n_symbol_ends", "n_words")
    return {
        "few_symbols": vote(symbols, symbols < 0.01, symbols > 0.05),
        "mostly_letters": vote(letters, letters > 0.93, letters < 0.88),
        "plain_word_ends": vote(marked, marked < 0.02, marked > 0.15),
        "mostly_lower_case": vote(upper, upper < 0.15, upper > 0.4),
        "little_repetition": vote(repeated, repeated < 0.05, repeated > 0.2),
        "distinct_lines": vote(lines, (lines == 0) & (F.col("n_lines") > 1), lines > 0.3),
        "usual_word_length": vote(length, length.between(3, 7), ~length.between(2, 10)),
        "punctuated": vote(ends, ends.between(0.04, 0.4), (ends < 0.01) | (ends > 0.7)),
        "varied_words": vote(variety, variety > 0.5, variety < 0.2),
    }


def learn(votes: DataFrame, names: list[str], rounds: int = 30) -> dict[str, tuple[float, float]]:
    """Estimate each rule's accuracy on good and on bad documents by expectation-maximisation.

    The entry "" holds the shares of good and of bad documents. Works on the
    number of documents per pattern of votes; an empty table leaves the starting values.
    """
    patterns = votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    model = {"": (0.7, 0.3)} | dict.fromkeys(names, (0.8, 0.8))
    for _ in range(rounds):
        good = probability(model)
        sums = {"_good": F.sum(good * F.col("n")), "_all": F.sum("n")}
        for name in names:
            sums |= {f"{name}+": F.sum(F.when(F.col(name), good * F.col("n"))), f"{name}+of": F.sum(F.when(F.col(name).isNotNull(), good * F.col("n"))),
                     f"{name}-": F.sum(F.when(~F.col(name), (1 - good) * F.col("n"))), f"{name}-of": F.sum(F.when(F.col(name).isNotNull(), (1 - good) * F.col("n")))}
        found = {k: v or 0 for k, v in patterns.agg(*(v.alias(k) for k, v in sums.items())).first().asDict().items()}
        # One imagined document of either kind per rule keeps every estimate within (0, 1).
        rate = lambda hits, of: (found[hits] + 0.8) / (found[of] + 1)
        share = (found["_good"] + 0.7) / (found["_all"] + 1)
        old, model = model, {"": (share, 1 - share)} | {x: (rate(f"{x}+", f"{x}+of"), rate(f"{x}-", f"{x}-of")) for x in names}
        if max(abs(a - b) for k in model for a, b in zip(model[k], old[k])) < 1e-3:
            break
    return model


def probability(model: dict[str, tuple[float, float]]) -> Column:
    """The probability that a document is good, from the columns with the rules' votes."""
    clip = lambda p: min(max(p, 1e-6), 1 - 1e-6)
    odds = [F.lit(math.log(clip(model[""][0]) / clip(model[""][1])))]
    for name, (on_good, on_bad) in ((k, map(clip, v)) for k, v in model.items() if k):
        odds.append(F.when(F.col(name), math.log(on_good / (1 - on_bad))).when(~F.col(name), math.log((1 - on_good) / on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-reduce(add, odds)))


def judge(docs: DataFrame, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with the signals, ``quality`` (the probability of being good), ``base_failed`` and ``kept``.

    Every row gets a verdict of its own, so repeated rows and null ids are fine;
    null and empty texts fail the base rule.
    """
    votes = rules()
    names = [f"vote_{x}" for x in votes]
    judged = with_signals(docs).withColumns(dict(zip(names, votes.values())))
    judged = materialize(judged if keep_text else judged.drop("text"), "quality")
    # What the base rule rejects would teach the other rules only to repeat it.
    quality = probability(learn(judged.where(~base_failed()), names))
    return (judged.withColumns({"quality": quality, "base_failed": base_failed()})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*names))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, keep_text=False).select("doc_id", *METRICS, "base_failed", "kept", "quality")
