import pyarrow.parquet as pq
import pytest

from tidewater.plans import feed
from tests.support import assert_matches_sql

CASES = [
    (feed.run_archive, feed.ARCHIVE_SQL),
    (feed.run_volume, feed.VOLUME_SQL),
    (feed.run_by_country, feed.BY_COUNTRY_SQL),
    (feed.run_event_time, feed.EVENT_TIME_SQL),
    (feed.run_upsert, feed.UPSERT_SQL),
    (feed.run_group_leaderboard, feed.GROUP_LEADERBOARD_SQL),
    (feed.run_event_attendance, feed.EVENT_ATTENDANCE_SQL),
    (feed.run_history, feed.HISTORY_SQL),
    (feed.run_clean_ingest, feed.CLEAN_INGEST_SQL),
    (feed.run_top_topics, feed.TOP_TOPICS_SQL),
    (feed.run_stream_tail, feed.STREAM_TAIL_SQL),
    (feed.run_publish, feed.PUBLISH_SQL),
    (feed.run_text_count_matches, feed.TEXT_COUNT_MATCHES_SQL),
    (feed.run_text_grep, feed.TEXT_GREP_SQL),
    (feed.run_fan_out, feed.FAN_OUT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parquet_runners_equal_a_batch_parse(spark, request, which):
    from tidewater.streaming import rsvp
    data_dir = request.getfixturevalue(which)
    batch = rsvp.decode(spark.read.parquet(f"{data_dir}/rsvp_records.parquet")).drop("__ok")
    for run in (feed.run_to_parquet, feed.run_archive_replay):
        got = run(spark, data_dir)
        assert got.columns == list(rsvp.PAYLOAD_COLUMNS)
        assert got.count() == batch.count()
        assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()


def test_append_counts_are_a_subset_of_complete_counts(spark, sf001):
    appended = feed.run_volume_append(spark, sf001)
    complete = feed.run_volume(spark, sf001)
    assert appended.count() > 0
    assert appended.exceptAll(complete).isEmpty()


@pytest.fixture(scope="module")
def stored_twice(spark, tmp_path_factory):
    """The same made-up records in two data folders: as one file, and as a folder of three."""
    payload = """{"rsvp_id": %d, "mtime": 5, "response": "yes", "group": {"group_country": "de", "group_topics": [{"urlkey": "tea"}]}}"""
    records = spark.range(60).selectExpr(
        "CAST(NULL AS BINARY) AS key", f"CAST(format_string('{payload}', id) AS BINARY) AS value", "'rsvps' AS topic", "0 AS partition",
        "id AS offset", "timestamp_seconds(1577836800 + 240 * id) AS timestamp", "0 AS timestampType")
    root = tmp_path_factory.mktemp("stored")
    records.repartition(3).write.parquet(f"{root}/folder/rsvp_records.parquet")
    pq.write_table(records.toArrow(), root / "rsvp_records.parquet")
    return str(root), f"{root}/folder"


@pytest.mark.parametrize("run", [
    feed.run_archive_replay,
    feed.run_clean_ingest,
    feed.run_by_country,
    feed.run_fan_out,
    feed.run_publish,
    feed.run_stream_tail,
    feed.run_to_parquet,
    feed.run_top_topics,
    feed.run_volume,
    feed.run_volume_append,
])
def test_a_table_of_several_files_is_read_whole(spark, stored_twice, run):
    one_file, folder = (run(spark, data_dir) for data_dir in stored_twice)
    assert one_file.count() > 0
    assert folder.exceptAll(one_file).isEmpty() and one_file.exceptAll(folder).isEmpty()
