import json

from pyspark.sql import functions as F

from tidewater.functions.parsing import epoch_seconds, format_epoch_seconds, epoch_millis_to_timestamp
from tidewater.operators.sets import union_all, union_distinct
from tidewater.plans import crime, warehouse
from tidewater.session import work_database
from tidewater.streaming import jobs
from tidewater.streaming.sources import RECORD_DDL


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(2,), (3,)], "w int")
    assert sorted(r[0] for r in union_all(a, b).collect()) == [1, 1, 2, 2, 3]
    assert sorted(r[0] for r in union_distinct(a, b).collect()) == [1, 2, 3]


def test_epoch_round_trip(spark):
    df = spark.createDataFrame([("01/02/2020 01:02:03 PM",), ("bad",)], "d string")
    out = df.select(epoch_seconds("d").alias("s")).select("s", format_epoch_seconds("s").alias("back")).collect()
    assert out[0].s == 1577970123 and out[0].back == "01/02/2020 01:02:03 PM"
    assert out[1].s is None
    ms = spark.createDataFrame([(1577970123456,)], "m bigint").select(epoch_millis_to_timestamp("m")).first()[0]
    assert ms.microsecond == 456000


def test_load_files_and_regex_projection(spark, sf001, scratch):
    db = work_database(spark, "loads")
    typed = crime.load_typed(spark.read.parquet(f"{sf001}/crime_reports.parquet"))
    crime.create_year_table(spark, f"{db}.years")
    part = typed.where(F.col("yr") == 2017).select(warehouse.all_but(typed, "yr"), "yr")
    assert "yr" == part.columns[-1] and len(part.columns) == 22
    part.write.parquet(f"{scratch}/y2017")
    warehouse.load_files(spark, f"{db}.years", f"{scratch}/y2017")
    warehouse.load_files(spark, f"{db}.years", f"{scratch}/y2017")
    assert spark.table(f"{db}.years").count() == 2 * part.count()


def test_console_tail(spark, sf001, scratch):
    recs = spark.readStream.schema(RECORD_DDL).option("pathGlobFilter", "rsvp_records.parquet").parquet(sf001)
    q = jobs.show_tail(recs, f"{scratch}/ckpt", available_now=True)
    jobs.wait(q)
    assert q.lastProgress["numInputRows"] > 0
