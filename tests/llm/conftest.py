import os

import pytest

# Made up for the tests: nulls, empty and blank texts, ties, repeats, long and accented words, odd white space.
SENTENCE = "The quick brown fox jumps over the lazy dog while seven wizards box with five new jugs of very old liquid."
TEXTS = [None, "", " ", "\n\n", "a", "One two three.", SENTENCE, SENTENCE, SENTENCE + " End", "Intro. " + SENTENCE, SENTENCE.upper(),
         "été déjà vu, naïve façade 日本語 😀", "x" * 3000, "ab " * 2000, "a  b \n c\t", "line one\nline one\nline two " * 3, "don't <|endoftext|> 12"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a column whose name clashes with those that operators add; the last row repeats, and one id is null."""
    rows = [(i, t, 1.0) for i, t in enumerate(TEXTS)] + [(len(TEXTS) - 1, TEXTS[-1], 1.0), (None, "no id at all", 2.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
