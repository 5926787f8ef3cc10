"""Hand-made edge cases: CSV quoting, ranking ties, payload decoding, room keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators.ranking import extreme_rows, top_k, top_k_per_group
from tidewater.plans import rooms
from tidewater.streaming import jobs, rsvp
from tidewater.streaming.sources import RECORD_DDL


def test_ranking_ties_nulls_and_small_groups(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2), ("c", None)], "g string, n int")
    ranked = top_k_per_group(df, ["g"], [F.col("n").desc()], 2).collect()
    assert sorted((r.g, r.n, r.rk) for r in ranked if r.g == "a") == [("a", 5, 1), ("a", 5, 1)]
    assert [(r.g, r.rk) for r in ranked if r.g == "b"] == [("b", 1)]
    exact = top_k(df.where(F.col("n").isNotNull()), [F.col("n").desc(), F.col("g")], 3).collect()
    assert len(exact) == 3
    lows = extreme_rows(df, ["g"], "n").collect()
    assert sorted((r.g, r.n) for r in lows) == [("a", 1), ("b", 2)]


def test_payload_decoding(spark):
    # Made-up payloads: complete, truncated, empty, not an object, missing venue and key.
    texts = ['{"rsvp_id": 1, "mtime": 5, "group": {"group_country": "us"}, "venue": {"venue_id": 9}}',
             '{"rsvp_id": 2, "mti', '', '[1, 2]', '{"mtime": 3}', '{"rsvp_id": "x", "guests": 2}']
    recs = spark.createDataFrame([(None, t.encode(), "t", 0, i, dt.datetime(2026, 5, 4), 0)
                                  for i, t in enumerate(texts)], RECORD_DDL)
    got = rsvp.decode(recs, keep=("offset",)).orderBy("offset").collect()
    assert [r["__ok"] for r in got] == [True, False, False, False, True, True]
    assert got[0].venue.venue_id == 9 and got[0]["group"].group_country == "us"
    assert all(r.rsvp_id is None and r.mtime is None for r in got[1:4])
    assert got[4].mtime == 3 and got[4].venue is None
    assert got[5].rsvp_id is None and got[5].guests == 2
    flat = jobs.upsert_rows(recs).collect()
    assert [r.rsvp_id for r in flat] == [1]


def test_window_boundaries(spark):
    # Made-up records exactly on a window start, just before it, and one unparseable payload.
    t0 = dt.datetime(2026, 5, 4, 10, 2, 0, tzinfo=dt.timezone.utc)
    stamps = [t0, t0 - dt.timedelta(microseconds=1), t0 + dt.timedelta(seconds=59)]
    recs = spark.createDataFrame([(None, b"{", "t", 0, i, s, 0) for i, s in enumerate(stamps)], RECORD_DDL)
    counts = {(r.window_start.minute, r["count"]) for r in jobs.volume(recs).collect()}
    assert counts == {(0, 1), (2, 2)}
    by = jobs.by_country(recs).collect()
    assert sum(r["count"] for r in by) == 9 and {r.group_country for r in by} == {None}


def test_room_keys_cycles_and_bad_keys(spark):
    # Made-up building 1: 0 -> 1 -> 2 -> 0 cycle, a self-key, a key to a missing
    # room and to another building's room; room 3 unreachable; building 2 has a NULL list.
    rows = [(10, 1, 0, [11]), (11, 1, 1, [12, 11, 999]), (12, 1, 2, [10, 20]), (13, 1, 3, [10]),
            (20, 2, 0, None), (21, 2, 1, [])]
    df = spark.createDataFrame(rows, "room_id bigint, building_id bigint, room_no int, key_room_ids array<bigint>")
    got = {r.room_id: r.reached for r in rooms.reachable_rooms(df).collect()}
    assert got == {10: True, 11: True, 12: True, 13: False, 20: True, 21: False}
    per = {r.building_id: (r.rooms, r.reached, r.all_reached) for r in rooms.all_rooms_reachable(df).collect()}
    assert per == {1: (4, 3, False), 2: (2, 1, False)}


def test_inferred_schema_decodes_a_sample(spark, scratch):
    # A made-up sample record: fields come back sorted by name, nested structs kept.
    with open(f"{scratch}/sample.json", "w") as fh:
        fh.write('{"rsvp_id": 3, "group": {"group_country": "de", "group_id": 7}, "mtime": 9}\n')
    ddl = rsvp.infer_schema(spark, f"{scratch}/sample.json")
    assert ddl.startswith("`group` struct<group_country:string,group_id:bigint>")
    recs = spark.createDataFrame([(None, b'{"rsvp_id": 4, "mtime": 1, "guests": 2}', "t", 0, 0,
                                   dt.datetime(2026, 5, 4), 0)], RECORD_DDL)
    parsed = recs.select(F.from_json(F.col("value").cast("string"), ddl).alias("p")).select("p.*").first()
    assert parsed.rsvp_id == 4 and "guests" not in parsed.asDict()
