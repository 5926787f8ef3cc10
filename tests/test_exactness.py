"""Values, restarts and odd inputs that must come through unchanged, on small made-up rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.parsing import to_number
from tidewater.operators.chains import ChainTooLong
from tidewater.operators.hierarchy import levels
from tidewater.plans import banks, crime
from tidewater.streaming import jobs, rsvp
from tidewater.streaming.sources import RECORD_DDL

ODD_TEXTS = ["", " lead and trail ", 'a "quoted" word', "back\\slash", "one, two: three", "two\nlines", "two\r\nlines", None, "plain", '"', "\\"]


def test_bank_text_survives_staging(spark, scratch):
    os.makedirs(f"{scratch}/in")
    rows = [(t if t else "x", t, "TX", str(i), t, "5-Jan-01", "1") for i, t in enumerate(ODD_TEXTS)]
    ddl = ", ".join(f"{c} string" for c in banks.RAW_COLUMNS)
    spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/in/bank_failures.parquet")
    got = banks.run_load_typed(spark, f"{scratch}/in").select("bank_name", "city", "cert", "acquiring_institution").collect()
    assert {tuple(r) for r in got} == {(r[0], r[1], r[3], r[4]) for r in rows}
    assert tuple(banks.run_external_table_drop(spark, f"{scratch}/in").first()) == (len(rows), len(rows))


def test_only_plain_numbers_parse_as_floats(spark):
    texts = ["1.5", " -2 ", ".5", "3.", "1e3", "NaN", "Infinity", "-inf", "12d", "1.5f", "0x1p3", "", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t", "double").alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [1.5, -2.0, 0.5, 3.0, 1000.0] + [None] * 9 and not any(math.isnan(x) for x in got if x is not None)


@pytest.mark.parametrize("text, ok", [
    ('{"rsvp_id": 1}', True), (' {"rsvp_id": 1}\n', True), ("{}", True), ('{"rsvp_id": 1, "venue": {"lon": 2}}', True),
    ('{"rsvp_id": 1, "response": "a } b"}', True), ('{"rsvp_id": 1, "guests": "many"}', True),
    ('{"rsvp_id": 1, "guests": NaN}', False), ('{"rsvp_id": 1, "z": Infinity}', False), ('{"rsvp_id": 1, "venue": {"lon": -INF}}', False),
    ('{"rsvp_id": 1} trailing', False), ('{"rsvp_id": 1}{"rsvp_id": 2}', False), ('{"rsvp_id": 1} {}', False), ('{"rsvp_id": 1}]', False),
    ("{'rsvp_id': 1}", False), ('{"rsvp_id": 1, "venue": {"lon": 2}', False), ('{"rsvp_id": 1,}', False), ("", False), ("[]", False),
    ("null", False), ('"text"', False)])
def test_only_complete_objects_parse(spark, text, ok):
    row = (None, text.encode(), "t", 0, 0, None, 0)
    got = rsvp.decode(spark.createDataFrame([row], RECORD_DDL)).first()
    assert got["__ok"] == ok
    assert got["rsvp_id"] == (1 if ok and "rsvp_id" in text else None)


def _feed(spark, path, ids):
    rows = [(None, f'{{"rsvp_id": {i}, "mtime": {i}}}'.encode(), "t", 0, i, None, 0) for i in ids]
    spark.createDataFrame(rows, RECORD_DDL).withColumn("timestamp", F.timestamp_seconds(F.lit(1_800_000_000))).coalesce(1).write.mode(
        "append").parquet(path)
    return spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", 1).parquet(path)


def test_nothing_is_lost_with_a_new_checkpoint(spark, scratch):
    for run, ids in enumerate([[1, 2], [3], [4, 5]]):
        records = _feed(spark, f"{scratch}/feed", ids)
        jobs.wait(jobs.upsert(records, f"{scratch}/table", f"{scratch}/upsert{run}", available_now=True))
        jobs.wait(jobs.write_complete(jobs.volume(records), f"{scratch}/counts", f"{scratch}/volume{run}", available_now=True))
        seen = {r.rsvp_id for r in jobs.read_upserted(spark, f"{scratch}/table").collect()}
        assert seen == set(range(1, ids[-1] + 1))
        assert jobs.read_complete(spark, f"{scratch}/counts").agg(F.sum("count")).first()[0] == ids[-1]


def test_a_cycle_raises(spark):
    staff = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "empno bigint, mgr bigint")
    with pytest.raises(ChainTooLong):
        levels(staff)


def test_report_options(spark):
    rows = [("a", "x", True)] * 2 + [("b", "y", False)] * 2 + [("c", "x", False)]
    crimes = spark.createDataFrame(rows, "district string, primary_type string, arrest boolean").withColumn("yr", F.lit(2016))
    assert [r.district for r in crime.top_districts(crimes, 1).collect()] == ["a"]
    assert [r.district for r in crime.top_districts(crimes, 1, ties=True).collect()] == ["a", "b"]
    assert [tuple(r)[1] for r in crime.lowest_arrest_ratio(crimes).collect()] == ["x"]
    assert [tuple(r)[1:] for r in crime.lowest_arrest_ratio(crimes, keep_zero=True).collect()] == [("y", 0.0)]
