"""The operators on whole texts against brute force, held-out labels and hand-made cases."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tidewater.llm import components, language, maintext, quality, repeats, simhash, surrogates, syncmers
from tidewater.tables import read_table


def test_signals_equal_plain_counts(odd_docs):
    for row in quality.with_signals(odd_docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (row.text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_rules_learn_from_each_other(spark, sf001, odd_docs, no_docs):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels").withColumnRenamed("quality", "good")
    judged = quality.judge(docs).where("not base_failed").join(labels, "doc_id")
    right = judged.groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = {r[0]: r[1] for r in right}
    assert shares[1] > 0.99 and shares[0] < 0.1
    assert quality.judge(odd_docs).count() == odd_docs.count() and quality.judge(no_docs).count() == 0


def test_language_of_held_out_texts(spark, sf001, odd_docs, no_docs):
    found = language.run_language(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id")
    assert found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    profiles = language.learn_profiles(read_table(spark, sf001, "documents"), per_language=20)
    rows = {r.doc_id: r for r in language.identify(odd_docs, profiles).collect()}
    assert {rows[i].lang_pred for i in range(4)} == {"und"} and rows[6].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.identify(no_docs, profiles).count() == 0
    assert language.learn_profiles(no_docs.withColumn("lang", F.lit("en"))) == {}


def test_repeats_equal_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(5)
    passages = ["".join(rng.choice(list("abcdé \n"), n)) for n in (90, 99, 100, 101, 130, 260)]
    made = ["".join(rng.choice(passages + ["x", "yz", "é"], 5)) for _ in range(40)]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(made)], "doc_id bigint, text string")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(extra)
    got = {r.doc_id: (bytes(r.bytes), [(s.start, s.n) for s in r.spans]) for r in repeats.cut_repeats(docs).collect()}
    seen = set()
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        runs = [(k, len(list(g))) for k, g in itertools.groupby(gone.tolist())]
        starts = np.cumsum([0] + [n for _, n in runs])
        assert got[row.doc_id] == (np.frombuffer(data, np.uint8)[~gone].tobytes(), [(int(s), n) for s, (k, n) in zip(starts, runs) if k])
    assert repeats.replace_text(odd_docs).count() == odd_docs.count() and repeats.replace_text(no_docs).count() == 0


def test_simhash_components_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.integers(-2**63, 2**63 - 1, 30)
    prints = {int(c) for c in centres} | {int(c ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, 3))) for c in np.repeat(centres, 20)}
    prints = sorted(prints)
    monkeypatch.setattr(simhash, "TILE", 16)  # so that many tiles meet
    df = spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint")
    found = {r.node: r.smallest for r in components.smallest_reachable(simhash.links(df, 4)).collect()}
    names = list(range(len(prints)))
    unsigned = np.array(prints, dtype=np.int64).view(np.uint64)
    for i, j in itertools.combinations(range(len(prints)), 2):
        if np.bitwise_count(unsigned[i] ^ unsigned[j]) <= 4 and names[i] != names[j]:
            low, high = sorted((names[i], names[j]))
            names = [low if n == high else n for n in names]
    assert [found.get(i, i) for i in range(len(prints))] == names


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    named = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_docs.count()
    assert {named[i] for i in range(4)} == {0} and named[7] == 6 and named[10] == 6
    assert simhash.near_duplicates(no_docs).count() == 0


def test_long_chains_join(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a bigint, b bigint")
    found = {r.node: r.smallest for r in components.smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_fingerprints_follow_what_is_shared(spark, odd_docs, no_docs):
    words = [f"w{i}" for i in range(400)]
    texts = [words, words[:300] + [f"x{i}" for i in range(100)], words[200:] + [f"y{i}" for i in range(200)], words]
    df = spark.createDataFrame([(" ".join(texts[0]), " ".join(t)) for t in texts], "a string, b string")
    df = syncmers.with_fingerprint(syncmers.with_fingerprint(df, "a", "x"), "b", "y")
    near = [r[0] for r in df.select(syncmers.likeness("x", "y")).collect()]
    assert near[0] == near[3] == 1 and abs(near[1] - 0.75) < 0.15 and abs(near[2] - 0.5) < 0.2
    following = {r.doc_id: r.next_text for r in syncmers.with_next(odd_docs.select("doc_id", "text")).collect()}
    assert following[5] == "a" and following[1] == "" and following[None] == odd_docs.where("doc_id = 16").first().text
    assert syncmers.with_next(no_docs).count() == 0


def test_short_passages_in_long_texts_count(spark):
    long, other = ([f"{c}{i}" for i in range(20000)] for c in "ab")
    passage = long[7000:7100]
    shuffled = [w for i in range(0, 20000, 5) for w in long[(i * 7) % 20000:(i * 7) % 20000 + 5]]
    texts = [other[:500] + passage + other[600:], long[:500] + other[:100] + long[600:], shuffled]
    df = spark.createDataFrame([(" ".join(long), " ".join(t)) for t in texts] + [("a b c d e f", "g h i j k l")], "a string, b string")
    df = syncmers.with_fingerprint(syncmers.with_fingerprint(df, "a", "x"), "b", "y")
    shared, edited, mixed, short = df.select("x", "y", syncmers.likeness("x", "y").alias("near")).collect()
    assert 0.003 < shared.near < 0.006 and 0.99 < edited.near < 0.997 and edited.x != edited.y
    assert mixed.near < 0.01 and short.near == 0  # the same runs of five words in another order are no passage


PRIVATE = ["Write to ann.lee42@mail.example.org now", "Call +1 (212) 555-0187.", "Card 4111 1111 1111 1111 or 4111111111111111!", "Not a card: 1234567890123456",
           "Host 10.20.30.40.", 'token = "0123456789abcdef0123456789abcdef"', "Mr. John Smith met Mrs. Smith and Frau Müller", "Господин Иван Петров", "Nothing here, version 1.2.3"]


def test_surrogates_keep_kind_and_identity(spark, odd_docs, no_docs):
    # The personal data above and here is made up.
    df = spark.createDataFrame(list(enumerate(PRIVATE + PRIVATE[:1])), "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_private(df, "key").orderBy("doc_id").collect()]
    assert got[9] == got[0] != PRIVATE[0] and re.fullmatch(r"Write to [a-z]{3}\.[a-z]{3}\d\d@[a-z]{4}\.[a-z]{7}\.org now", got[0])
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}\.", got[1]) and got[1] != PRIVATE[1]
    for card in re.findall(r"\d[\d ]{14,}\d", got[2]):
        digits = [int(c) for c in card if c != " "][::-1]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0 and digits[-1] == 4
    assert got[3] == PRIVATE[3] and got[8] == PRIVATE[8]
    assert re.fullmatch(r"Host (\d{1,3}\.){3}\d{1,3}\.", got[4]) and re.fullmatch(r'token = "[0-9a-f]{32}"', got[5])
    he, she = re.fullmatch(r"Mr\. (\w+ \w+) met Mrs\. (\w+) and Frau \w+", got[6]).groups()
    assert he.split()[1] == she != "Smith" and he.split()[0] in surrogates.GIVEN["Latin"]["male"]
    assert re.fullmatch(r"Господин [А-Яа-я]+ [А-Яа-я]+", got[7]) and got[7] != PRIVATE[7]
    same = surrogates.replace_private(odd_docs, "key")
    assert same.count() == odd_docs.count() and same.agg(F.sum("n_replaced")).first()[0] == 0
    assert surrogates.replace_private(no_docs, "key").count() == 0


# Made up for the test, with the form that a replacement must have; account and card numbers have valid check digits.
FORMS = [("Call (212) 555-0187 now", r"Call \(\d{3}\) \d{3}-\d{4} now"), ("or 212-555-0187.", r"or \d{3}-\d{3}-\d{4}\."),
         ("Tel. +33 1 23 45 67 89", r"Tel\. \+33 \d \d\d \d\d \d\d \d\d"), ("Card 3782 822463 10005", r"Card 3\d{3} \d{6} \d{5}"),
         ("At 2001:db8::ff00:42:8329.", r"At \d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d:\d{4}\."), ("SSN 078-05-1120", r"SSN \d{3}-\d\d-\d{4}"),
         ("IBAN DE89 3704 0044 0532 0130 00", r"IBAN DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"), ("password=hunter2secret ok", r"password=[a-z]{6}\d[a-z]{6} ok"),
         ("почта иван@пример.рф", r"почта [а-я]{4}@[а-я]{6}\.рф"), ("Dr. Jane Miller's car", r"Dr\. \p{L}+ \p{L}+'s car"),
         ("Herr Müller-Lüdenscheidt kam", r"Herr \p{L}+ kam"), ("Mr O'Neil left", r"Mr \p{L}+ left"), ("Mme Dupont", r"Mme \p{L}+"), ("Sr. García", r"Sr\. \p{L}+")]
CLEAN = ["Order DE12 3456 7890 1234 5678 90", "std::cout at 10:30:45, a::b", "token = count", "From 2019-05-1120 to 12-34-56", "He's Smith's friend"]


def test_forms_of_private_data(spark):
    texts = [t for t, _ in FORMS] + CLEAN + ["Mr Smith", "Mr. Smith's dog", "MR SMITH"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_private(df, "key").orderBy("doc_id").collect()]
    for (text, form), new in zip(FORMS, got):
        assert new != text and regex.fullmatch(form, new), (text, new)
    assert got[len(FORMS):-3] == CLEAN
    name = got[-3].removeprefix("Mr ")
    assert name != "Smith" and got[-2:] == [f"Mr. {name}'s dog", f"MR {name.upper()}"]
    account = got[6].removeprefix("IBAN ").replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_names_never_run_out_and_stay_the_same(spark):
    # Made-up names: more surnames than there are short surrogates, each with and without a given name.
    surname = lambda i: "Q" + "".join(chr(97 + i // 26**k % 26) for k in range(4))
    texts = [f"Mr Given{chr(97 + i % 26)} {surname(i)} and Mr {surname(i)}" for i in range(9000)] + ['password = "********"']
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_private(df, "key").orderBy("doc_id").collect()]
    assert got.pop() == texts.pop()
    pairs = [re.fullmatch(r"Mr (\S+) (\w+) and Mr (\w+)", t).groups() for t in got]
    assert all(full == bare for _, full, bare in pairs) and len({full for _, full, _ in pairs}) == 9000
    assert len({given for given, _, _ in pairs}) == 26 and all(pairs[i][0] == pairs[i % 26][0] for i in range(9000))


def test_taken_surrogates_are_drawn_again(spark, monkeypatch):
    # A made-up generator with few values: all entities must still get one of their own.
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, value, key, attempt: F.concat(F.lit("s"), F.pmod(F.xxhash64(value, F.lit(attempt)), F.lit(12)).cast("string")))
    entities = spark.createDataFrame([("person", f"p{i}") for i in range(8)] + [("person", "s3")], "kind string, value string")
    mapping = [tuple(r) for r in surrogates.assign(entities, "key").collect()]
    assert len(mapping) == 9 and len({s for _, s in mapping}) == 9 and "s3" not in {s for _, s in mapping}


PAGE = """<body><header><h1>Site</h1></header><ul class="menu"><li><a href="/a">Home</a><li><a href="/b">News</a></ul>
<div class="cookie-notice">We use cookies, and this is a long notice about them that goes on and on for quite a while.</div>
<div><h2>Fish &amp; chips</h2><p>A first <i>par</i>agraph\n with enough text in it to be the content of a page, and then some more of it.
<p>Short.<br>Line<p>Another paragraph with enough text in it, <a href=x>one</a> would think, to be content as well.</div>
<script>var p = "<p>no</p>";</script><section id="comments"><p>Nice article, I liked it very much and would read it again.</p></section>
<form>Mail <button>Go</button></form><footer>&copy; all</footer>"""


@pytest.mark.parametrize("wrap", ["{}", "<main>{}</main>"])
def test_main_text_without_boilerplate(wrap):
    page = PAGE.replace("<div><h2>", wrap.split("{}")[0] + "<div><h2>").replace("well.</div>", "well.</div>" + wrap.split("{}")[1])
    assert maintext.main_text(page) == ("Fish & chips\nA first paragraph with enough text in it to be the content of a page, and then some more of it.\n"
                                        "Short. Line\nAnother paragraph with enough text in it, one would think, to be content as well.")


@pytest.mark.parametrize("start, end", [('<body class="single has-sidebar">', ""), ('<body><div class="fixed-header">', "</div>"), ("<body><form>", "</form>")])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div><h1>Title</h1>{}</div>"])
def test_names_of_page_wide_elements_say_nothing(start, end, around):
    text = "A paragraph with enough text in it to be the content of a page, and then some more of it."
    page = (start + '<nav><a href="/">Home</a></nav>' + around.format(f"<p>{text}</p><p>{text}</p>") +
            f'<div id="comments"><p>Nice.</p></div><aside><article>{text}</article></aside><footer>All</footer>' + end)
    assert maintext.main_text(page).removeprefix("Title\n") == f"{text}\n{text}"


def test_text_and_siblings_outweigh_a_name():
    text = "A paragraph with enough text in it to be the content of a page, and then some more of it, up to the end."
    page = f'<article><p>{text}</p><p class="notice">{text}</p><p>{text}</p><p class="share">Share this</p></article>'
    assert maintext.main_text(page) == "\n".join([text] * 3)


def test_odd_pages(spark):
    pages = [(1, "u", None), (1, "u", ""), (None, None, "<p"), (2, "u", "just text that is long enough to be seen as the content of this page by its length"), (3, "u", "</p></b>< 3 <!-- x")]
    rows = maintext.extract(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert len(rows) == 5 and rows[0].text == rows[1].text == "" and rows[3].text == pages[3][2]
    assert maintext.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_cut_equals_exhaustive_search():
    rng = np.random.default_rng(11)
    for _ in range(30):
        row = [maintext.Block("x" * int(rng.integers(1, 250)), int(rng.integers(0, 3)), 0, float(rng.random() < 0.4)) for _ in range(8)]

        def cost(labels):
            total, last = 0, {}
            for i, b in enumerate(row):
                c = maintext.gain(b)
                total += max(0, -c) if labels[i] else max(0, c)
                total += maintext.NEXT_COST * (i > 0 and labels[i] != labels[i - 1])
                total += maintext.SIBLING_COST * (b.parent in last and labels[i] != labels[last[b.parent]])
                last[b.parent] = i
            return total

        assert cost(maintext.content(row)) == min(map(cost, itertools.product([False, True], repeat=8)))
