"""The keyed table against a plain Python model on generated batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.streaming import keyed

RECORD = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 1),
                   st.integers(0, 10_000), st.integers(0, 99))
BATCHES = st.lists(st.lists(RECORD, min_size=0, max_size=8), min_size=1, max_size=4)
DDL = "k bigint, mtime bigint, part int, off bigint, payload int"
VERSION = ("mtime", "part", "off", "payload")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=BATCHES, replay=st.integers(0, 3))
def test_table_holds_the_newest_row_per_key(spark, tmp_path_factory, batches, replay):
    root = str(tmp_path_factory.mktemp("keyed"))
    for rows in [*batches, batches[replay % len(batches)]]:
        keyed.append_rows(spark.createDataFrame(rows, DDL), root, "k", 2)
    newest = {}
    for row in (r for rows in batches for r in rows):
        rank = (row[1] is not None, *row[1:]) if row[1] is not None else (False, 0, *row[2:])
        newest[row[0]] = max(newest.get(row[0], (rank, row)), (rank, row), key=lambda x: x[0])
    got = keyed.newest_per_key(keyed.all_versions(spark, root, DDL), "k", VERSION).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [newest[k][1] for k in sorted(newest)]


def test_nothing_has_arrived(spark, scratch):
    assert keyed.all_versions(spark, f"{scratch}/none", DDL).collect() == []
