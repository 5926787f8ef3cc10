import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.streaming import jobs, keyed, rsvp
from tidewater.streaming.sources import RECORD_DDL, file_records
from tidewater.plans import feed
from tests.support import assert_same_rows, run_sql


def _split_records(src: str, folder: str, parts: int) -> list[str]:
    """Copy the record table into ``parts`` files with rising modification times."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"records-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture()
def split_dir(sf001, scratch):
    staging = f"{scratch}/staging"
    _split_records(f"{sf001}/rsvp_records.parquet", staging, 4)
    return staging


def _move_in(staging, folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        os.link(os.path.join(staging, n), os.path.join(folder, n))


def test_archive_resumes_without_loss_or_duplicates(spark, sf001, split_dir, scratch):
    src = f"{scratch}/incoming"
    names = sorted(os.listdir(split_dir))
    _move_in(split_dir, src, names[:2])
    out, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    jobs.wait(jobs.archive(file_records(spark, src, max_files=1), out, ckpt, available_now=True))
    first = spark.read.schema("value string").json(out).count()
    _move_in(split_dir, src, names[2:])
    jobs.wait(jobs.archive(file_records(spark, src, max_files=1), out, ckpt, available_now=True))
    got = spark.read.schema("value string").json(out)
    assert first < got.count()
    assert_same_rows(got, run_sql(sf001, feed.ARCHIVE_SQL))


def test_parquet_and_replay_agree_with_batch_parse(spark, sf001, split_dir, scratch):
    records = file_records(spark, split_dir, max_files=1)
    jobs.wait(jobs.parse_to_parquet(records, f"{scratch}/p", f"{scratch}/c1", available_now=True))
    jobs.wait(jobs.archive(file_records(spark, split_dir), f"{scratch}/a", f"{scratch}/c2", available_now=True))
    jobs.wait(jobs.replay_archive(spark, f"{scratch}/a", f"{scratch}/r", f"{scratch}/c3", available_now=True))
    batch = rsvp.decode(spark.read.parquet(f"{sf001}/rsvp_records.parquet")).drop("__ok")
    streamed, replayed = spark.read.parquet(f"{scratch}/p"), spark.read.parquet(f"{scratch}/r")
    assert streamed.schema.simpleString() == batch.schema.simpleString()
    for df in (streamed, replayed):
        assert df.count() == batch.count()
        assert df.exceptAll(batch).count() == 0 and batch.exceptAll(df).count() == 0
    # Unparseable payloads keep their row with every payload column NULL.
    empties = streamed.where(F.col("rsvp_id").isNull() & F.col("event").isNull() & F.col("group").isNull())
    assert empties.count() > 0


def test_upsert_over_batches_and_replays(spark, sf001, split_dir, scratch):
    root = f"{scratch}/table"
    jobs.wait(jobs.upsert(file_records(spark, split_dir, max_files=1), root, f"{scratch}/ckpt", available_now=True))
    expected = run_sql(sf001, feed.UPSERT_SQL)
    assert_same_rows(jobs.read_upserted(spark, root), expected)
    assert {"__bucket=0", "__bucket=1"} <= set(os.listdir(root))
    # Everything once more from a new checkpoint changes nothing, nor does leaving out old versions.
    jobs.wait(jobs.upsert(file_records(spark, split_dir), root, f"{scratch}/ckpt2", available_now=True))
    assert_same_rows(jobs.read_upserted(spark, root), expected)
    keyed.rewrite(spark, root, f"{scratch}/new", jobs.STORED_DDL, "rsvp_id", jobs.VERSION, 2)
    assert keyed.all_versions(spark, f"{scratch}/new", jobs.STORED_DDL).count() == len(expected)
    assert_same_rows(jobs.read_upserted(spark, f"{scratch}/new"), expected)


def payload(rsvp_id, mtime, response="yes", event="1", guests=0, topics=()):
    """The text of an RSVP made up for the tests."""
    return json.dumps({"rsvp_id": rsvp_id, "mtime": mtime, "response": response, "guests": guests, "event": {"event_id": event, "event_name": f"n{event}"},
                       "group": {"group_id": 1, "group_topics": [{"urlkey": t} for t in topics]}})


@pytest.fixture()
def deliver(spark, scratch):
    """Adds a file of made-up payloads to a feed, each with its minute, and returns the feed's stream."""
    def add(*texts, minutes=None):
        folder = f"{scratch}/feed"
        os.makedirs(folder, exist_ok=True)
        at = len(os.listdir(folder))
        start = dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc)
        n = len(texts)
        pq.write_table(pa.table({
            "key": pa.nulls(n, pa.binary()), "value": pa.array([t.encode() for t in texts], pa.binary()), "topic": ["t"] * n,
            "partition": pa.array([0] * n, pa.int32()), "offset": pa.array([100 * at + i for i in range(n)], pa.int64()),
            "timestamp": pa.array([start + dt.timedelta(minutes=m) for m in minutes or [0] * n], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32())}), f"{folder}/r{at}.parquet")
        os.utime(f"{folder}/r{at}.parquet", (1_700_000_000 + at, 1_700_000_000 + at))
        return file_records(spark, folder, max_files=1)
    return add


def test_clean_ingest_across_restarts(spark, scratch, deliver):
    """A payload is written once, also if it comes again after a restart; each reason for rejection occurs."""
    good, update = payload(7, 1), payload(7, 2)
    outputs = f"{scratch}/accepted", f"{scratch}/quarantine"
    runs = [[good, good, "", '{"rsvp_id": 1'], [good, update, "", '{"mtime": 5}', '{"rsvp_id": 2.5}', '{"rsvp_id": null}'], [update, "[1]", '{"rsvp_id": 3, "x": NaN}']]
    for texts in runs:
        jobs.wait(jobs.clean_ingest(deliver(*texts), *outputs, f"{scratch}/ckpt", available_now=True))
    got = {r.value: (r.reason, r.rsvp_id) for r in jobs.read_ingested(spark, *outputs).collect()}
    assert got == {good: (None, 7), update: (None, 7), "": ("empty", None), '{"rsvp_id": 1': ("malformed", None), '{"mtime": 5}': ("no_id", None),
                   '{"rsvp_id": 2.5}': ("no_id", None), '{"rsvp_id": null}': ("no_id", None), "[1]": ("malformed", None),
                   '{"rsvp_id": 3, "x": NaN}': ("malformed", None)}
    assert jobs.read_ingested(spark, *outputs).count() == len(got)
    assert spark.read.parquet(outputs[0]).count() == 2


def test_attendance_and_history_follow_changes(spark, scratch, deliver):
    """From yes to no, to another event, and an old version that arrives late."""
    runs = [[payload(1, 10, guests=2), payload(2, 10), payload(3, 10, event="2")], [payload(1, 20, "no"), payload(2, 20, event="2", guests=1)],
            [payload(1, 15, guests=9), payload(3, None, "no"), payload(1, 10, guests=2)]]
    for texts in runs:
        jobs.wait(jobs.upsert(deliver(*texts), f"{scratch}/t", f"{scratch}/ckpt", available_now=True))
    attendance = sorted(map(tuple, jobs.event_attendance(jobs.current_rsvps(spark, f"{scratch}/t")).collect()))
    assert attendance == [("1", "n1", 0, 1, 0), ("2", "n2", 2, 0, 3)]
    history = sorted(map(tuple, jobs.rsvp_history(keyed.all_versions(spark, f"{scratch}/t", jobs.STORED_DDL)).collect()))
    assert history == [(1, 10, 15, "yes", 2), (1, 15, 20, "yes", 9), (1, 20, None, "no", 0), (2, 10, 20, "yes", 0), (2, 20, None, "yes", 1), (3, 10, None, "yes", 0)]


def test_topics_count_each_rsvp_once(spark, scratch, deliver):
    """Redeliveries, updates and repeated topics add nothing; ties for the last rank all stay; a late record still counts."""
    first = [payload(i, 1, topics=["a", "a"]) for i in range(3)] + [payload(5, 1, topics="bcdefg")]
    runs = [(first, [0] * 4), ([first[0], payload(0, 2, topics=["a", "b"]), payload(9, 1, topics=["z"])], [59, 5, 300]), ([payload(8, 1, topics=["b"])], [1])]
    for texts, minutes in runs:
        jobs.wait(jobs.write_complete(jobs.topic_counts(deliver(*texts, minutes=minutes)), f"{scratch}/c", f"{scratch}/ckpt", available_now=True))
    got = sorted((r.window_start.hour, r.rk, r.topic, r.rsvps) for r in jobs.top_topics(jobs.read_complete(spark, f"{scratch}/c"), k=3).collect())
    assert got == [(10, 1, "a", 3), (10, 1, "b", 3), *((10, 3, t, 1) for t in "cdefg"), (15, 1, "z", 1)]


def test_append_mode_drops_late_records(spark, scratch):
    src = f"{scratch}/late"
    os.makedirs(src)
    base = dt.datetime(2026, 5, 4, 10, 0, 30, tzinfo=dt.timezone.utc)
    # Made-up records: an on-time one, one an hour later that moves the watermark,
    # one more batch (Spark drops rows behind the previous batch's watermark),
    # then one behind the watermark that must be dropped.
    times = [base, base + dt.timedelta(hours=1), base + dt.timedelta(hours=1, seconds=5),
             base + dt.timedelta(minutes=1)]
    for i, t in enumerate(times):
        tbl = pa.table({"key": pa.array([None], pa.binary()), "value": pa.array([b"{}"]),
                        "topic": ["t"], "partition": pa.array([0], pa.int32()), "offset": pa.array([i], pa.int64()),
                        "timestamp": pa.array([t], pa.timestamp("us", tz="UTC")),
                        "timestampType": pa.array([0], pa.int32())})
        path = f"{src}/r{i}.parquet"
        pq.write_table(tbl, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    out = f"{scratch}/out"
    jobs.wait(jobs.volume_append(file_records(spark, src, max_files=1), out, f"{scratch}/ckpt", available_now=True))
    rows = spark.read.parquet(out).collect()
    assert [(r.window_start.hour, r.window_start.minute, r["count"]) for r in rows] == [(10, 0, 1)]


def test_complete_mode_counts_late_records(spark, sf001):
    got = feed.run_volume(spark, sf001)
    total = got.agg(F.sum("count")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/rsvp_records.parquet").count()


def test_publish_and_window_counts_resume_from_checkpoints(spark, sf001, split_dir, scratch):
    src = f"{scratch}/incoming"
    names = sorted(os.listdir(split_dir))
    _move_in(split_dir, src, names[:2])
    pub, pub_ckpt = f"{scratch}/published", f"{scratch}/pub_ckpt"
    counts, counts_ckpt = f"{scratch}/counts", f"{scratch}/counts_ckpt"

    def run_both():
        jobs.wait(jobs.publish(file_records(spark, src, max_files=1), pub_ckpt, path=pub, available_now=True))
        jobs.wait(jobs.write_complete(jobs.volume(file_records(spark, src, max_files=1)), counts, counts_ckpt,
                                      order=("window_start",), available_now=True))

    run_both()
    _move_in(split_dir, src, names[2:])
    run_both()
    total = spark.read.parquet(f"{sf001}/rsvp_records.parquet")
    published = spark.read.parquet(pub)
    assert published.count() == total.count()
    assert published.select("value").exceptAll(total.select("value")).isEmpty()
    assert published.where(F.col("key").isNotNull()).isEmpty()
    restored = jobs.read_complete(spark, counts)
    assert restored.agg(F.sum("count")).first()[0] == total.count()
    assert_same_rows(restored.select("window_start", "window_end", "count"), run_sql(sf001, feed.VOLUME_SQL))


def test_upsert_resumes_without_loss(spark, sf001, split_dir, scratch):
    src = f"{scratch}/incoming"
    names = sorted(os.listdir(split_dir))
    _move_in(split_dir, src, names[:1])
    root, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    jobs.wait(jobs.upsert(file_records(spark, src, max_files=1), root, ckpt, available_now=True))
    _move_in(split_dir, src, names[1:])
    jobs.wait(jobs.upsert(file_records(spark, src, max_files=1), root, ckpt, available_now=True))
    assert_same_rows(jobs.read_upserted(spark, root), run_sql(sf001, feed.UPSERT_SQL))


def test_bare_line_archive_and_several_record_files(spark, sf001, split_dir, scratch):
    out = f"{scratch}/bare"
    jobs.wait(jobs.archive(file_records(spark, split_dir, max_files=2), out, f"{scratch}/ckpt", envelope=False,
                           available_now=True))
    lines = spark.read.option("lineSep", "\n").text(out)
    values = spark.read.parquet(f"{sf001}/rsvp_records.parquet").select(F.col("value").cast("string").alias("value"))
    # Payload text holds no newlines here, so each record is exactly one line.
    assert values.where(F.col("value").contains("\n")).isEmpty()
    assert lines.count() == values.count()
    assert lines.exceptAll(values).isEmpty()


def test_kafka_source_needs_its_connector(spark):
    from tidewater.streaming.sources import kafka_records
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_records(spark, "localhost:1", "rsvp")
