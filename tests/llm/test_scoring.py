import math
import os
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import scoring
from tidewater.llm.attention import Attention, windows_of
from tidewater.llm.scoring import score


def loss(model, seen, following, counts):
    f = model.forward(seen)
    p = (f["mix"] * model.distributions()[following.ravel()]).sum(axis=1) / f["sum"]
    return -(np.log(p.astype(np.float64)) * counts.ravel()).sum() / counts.sum()


def test_gradient_is_the_slope_of_the_loss():
    model, random = Attention(50), np.random.default_rng(1)
    batch = windows_of([random.integers(0, 50, n) for n in (1, 31, 32, 33, 100)], 50)[:3]
    gradient = model.gradient(*batch)
    for name, a, b in zip(model.shapes, model.at, model.at[1:]):
        i, step = a + int(np.abs(gradient[a:b]).argmax()), 3e-3
        value = model.values[i]
        model.values[i] = value + step
        above = loss(model, *batch)
        model.values[i] = value - step
        below = loss(model, *batch)
        model.values[i] = value
        assert gradient[i] == pytest.approx((above - below) / (2 * step), rel=0.05), name


def test_windows_show_each_position_once_and_nothing_after_it():
    texts = [np.arange(1, n + 1) for n in (1, 32, 33, 200)]
    seen, following, counts, owner = windows_of(texts, 0)
    assert [following[owner == i][counts[owner == i]].tolist() for i in range(4)] == [t.tolist() for t in texts]
    assert (seen[:, -following.shape[1]:][counts] == following[counts] - 1).all()
    model, changed = Attention(210), texts[3].copy()
    changed[150:] = 7
    before, after = (model.log_probabilities([t], np.zeros(210, bool))[0] for t in (texts[3], changed))
    assert np.allclose(before[:150], after[:150], atol=1e-5) and not np.allclose(before[151:], after[151:])


def test_probabilities_add_up_to_one():
    model = Attention(30)
    start = np.random.default_rng(2).integers(0, 30, 40)
    found = [model.log_probabilities([np.append(start, x)], np.arange(30) < 10) for x in range(30)]
    assert sum(math.exp(logs[-1]) for logs, _ in found) == pytest.approx(1, rel=1e-4)
    assert sum(math.exp(logs[-1]) for logs, _ in found[:10]) == pytest.approx(math.exp(found[0][1][-1]), rel=1e-4)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_base_scores_and_better_ones_for_unseen_texts(spark, vocabulary, odd_docs):
    # Made up: two languages of few words, so that what came before tells which words follow.
    random = np.random.default_rng(4)
    words = [["the", "cat", "sat", "on", "Mats", "today"], ["le", "chat", "noir", "dort", "ici", "bien"]]
    rows = [(i, " ".join(random.choice(words[i % 2], 60))) for i in range(400)] + [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("count", F.lit("x"))
    got = score(docs, F.col("doc_id") % 5 == 2, vocabulary("byte_bpe_50k.json"), 50256).collect()
    held_out = lambda i: i is not None and i % 5 == 2
    learned = [w for i, t in rows if not held_out(i) for w in [*words_of(t), None]]
    count, base = Counter(learned), Counter()
    for i, t in rows:
        tokens = [*words_of(t), None]
        base[i, held_out(i), len(tokens), sum(count[w] > 0 for w in tokens), len(learned),
             round(sum(math.log10((count[w] + 1) / (len(learned) + len(count) + 1)) for w in tokens), 5)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == base
    unseen = [r for r in got if r.held_out and r.n_tokens == 61]
    assert len(unseen) > 70 and all(r.score > r.base_score + 5 for r in unseen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_no_documents_and_none_to_learn_from(spark, vocabulary, no_docs):
    assert score(no_docs, F.lit(False), vocabulary("byte_bpe_50k.json"), 50256).collect() == []
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    got = score(docs, F.lit(True), vocabulary("byte_bpe_50k.json"), 50256).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_every_training_text_is_learned_from(spark, vocabulary, monkeypatch):
    learned = []

    def train(passages, known):
        learned.extend(passages.collect())
        return Attention(scoring.CLASSES).values

    monkeypatch.setattr(scoring, "train", train)
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    assert scoring.score(docs, F.col("doc_id") % 3 == 0, vocabulary("byte_bpe_50k.json"), 50256).count() == 60
    assert len(learned) == 40


def test_passages_are_removed_once_learned(spark, vocabulary, monkeypatch):
    files = []

    def train(passages, known):
        files.extend(unquote(urlparse(f).path) for f in passages.inputFiles())
        assert files and all(map(os.path.exists, files))
        return Attention(scoring.CLASSES).values

    monkeypatch.setattr(scoring, "train", train)
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    scored = scoring.score(docs, F.lit(False), vocabulary("byte_bpe_50k.json"), 50256)
    assert not any(map(os.path.exists, files)) and scored.count() == 2


def test_passages_hold_whole_texts_and_travel_together(vocabulary, texts):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, classes = Tokenizer.from_str(definition), np.arange(50257) % scoring.CLASSES
    tokenizer.encode_special_tokens = True
    known = scoring.Lexicon(classes, None, None, None, None, None, 50256, len(texts))
    found = list(scoring._passages(definition, known)(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})])))
    expected = []
    for text in texts:
        ids = [i for w in words_of(text) for i in tokenizer.encode(" " + w, add_special_tokens=False).ids] + [50256]
        expected += [classes[ids[at:at + scoring.PASSAGE]].tolist() for at in range(0, len(ids), scoring.PASSAGE)]
    assert [np.frombuffer(x, "<u2").tolist() for batch in found for x in batch["classes"].to_pylist()] == expected
    assert len(found) == 1
