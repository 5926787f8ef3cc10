from tidewater.operators import text


def test_grep_lines_and_characters(spark):
    # Made-up payloads: several lines, an empty text, and non-ASCII words.
    rows = [(0, 1, "first line\nCafé au lait\nlast"), (0, 2, ""), (1, 3, "東京 tower\n\ncafé")]
    df = spark.createDataFrame(rows, "`partition` int, `offset` bigint, body string")
    got = sorted(tuple(r) for r in text.grep(df, "body", "Café|東京", ["partition", "offset"]).collect())
    assert got == [(0, 1, 2, "Café au lait"), (1, 3, 1, "東京 tower")]
    numbered = sorted((r.offset, r.line_no, r.line) for r in text.lines(df, "body", ["offset"]).collect())
    assert numbered[:3] == [(1, 1, "first line"), (1, 2, "Café au lait"), (1, 3, "last")]
    assert (2, 1, "") in numbered and (3, 2, "") in numbered


def test_count_matches_is_case_sensitive_and_non_overlapping(spark):
    df = spark.createDataFrame([("aaa A",), ("banana",), (None,)], "body string")
    assert text.count_matches(df, "body", "a").first().matches == 6
    assert text.count_matches(df, "body", "aa").first().matches == 1
    assert text.count_matches(spark.createDataFrame([], "body string"), "body", "a").first().matches == 0
