"""Ranking helpers and chunked running totals against plain Python, on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import trees
from tidewater.operators.ranking import extreme_rows, top_k_per_group

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame(rows, "g string, n int")


@SETTINGS
@given(rows=ROWS, k=st.integers(1, 4))
def test_rank_with_ties_matches_python(spark, rows, k):
    ranked = top_k_per_group(_df(spark, rows), ["g"], [F.col("n").desc()], k).collect()
    got = sorted(((r.g, r.n, r.rk) for r in ranked), key=repr)

    def order_key(n):  # descending with NULLs last
        return (1, n) if n is not None else (0, 0)

    want = []
    for g, n in rows:
        same_group = [m for g2, m in rows if g2 == g]
        rank = 1 + sum(1 for m in same_group if order_key(m) > order_key(n))
        if rank <= k:
            want.append((g, n, rank))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(rows=ROWS)
def test_extreme_rows_matches_python(spark, rows):
    got = sorted(map(tuple, extreme_rows(_df(spark, rows), ["g"], "n").collect()), key=repr)
    lows = {}
    for g, n in rows:
        if n is not None:
            lows[g] = n if g not in lows else min(lows[g], n)
    want = [(g, n) for g, n in rows if n is not None and lows.get(g) == n]
    assert got == sorted(want, key=repr)


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), unique=True, max_size=60))
def test_chunked_running_total_matches_python(spark, keys):
    old = trees.RANK_CHUNK
    trees.RANK_CHUNK = 4
    try:
        df = spark.createDataFrame([(g, k, k % 3) for g, k in keys], "g int, k long, w long")
        got = {(r.g, r.k): r.total for r in trees.running_total(df, ["g"], "k", "w", "total").collect()}
    finally:
        trees.RANK_CHUNK = old
    want = {(g, k): sum(k2 % 3 for g2, k2 in keys if g2 == g and k2 <= k) for g, k in keys}
    assert got == want


DAYS = st.tuples(st.integers(1, 31), st.sampled_from(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep",
                                                        "Oct", "Nov", "Dec"]), st.integers(0, 99),
                 st.sampled_from(["", " "]))


@SETTINGS
@given(dates=st.lists(DAYS, min_size=1, max_size=30))
def test_two_digit_years_match_python(spark, dates):
    import datetime as dt

    from tidewater.functions.parsing import two_digit_year

    texts = [f"{d}-{m}-{y:02d}{pad}" for d, m, y, pad in dates]

    def expected(text):
        try:
            dt.datetime.strptime(text.strip(), "%d-%b-%y")
        except ValueError:
            return None
        year = 2000 + int(text.strip()[-2:])
        return year - 100 if year > 2049 else year

    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(two_digit_year("d")).collect()]
    assert got == [expected(t) for t in texts]
