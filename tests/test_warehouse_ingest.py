import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import warehouse
from tidewater.tables import table_path


def test_rerun_flow_replaces(spark, sf001):
    from tidewater.session import work_database
    db = work_database(spark, "flow_twice")
    raw = table_path(sf001, "crime_reports")
    first = warehouse.warehouse_flow(spark, raw, db).collect()
    second = warehouse.warehouse_flow(spark, raw, db).collect()
    assert sorted(first) == sorted(second)
    n_typed = spark.table(f"{db}.crimes_typed").count()
    assert n_typed == spark.read.parquet(raw).count()


def test_flow_report_prunes_partitions(spark, sf001):
    df = warehouse.run_warehouse_flow(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yr" in plan


def test_create_tables_in_several_formats(spark, scratch):
    from tidewater.session import work_database
    db = work_database(spark, "formats")
    warehouse.create_table(spark, f"{db}.gauges", "station string, read_at date, level double", fmt="avro")
    spark.sql(f"INSERT INTO {db}.gauges VALUES ('north pier', DATE'2024-02-29', 0.75), ('lock', NULL, -1.5)")
    warehouse.create_table(spark, f"{db}.ferries", "ship string, seats bigint", fmt="csv",
                           options={"sep": ";"}, location=f"{scratch}/ferries")
    spark.sql(f"INSERT INTO {db}.ferries VALUES ('Petrel', 120)")
    with open(next(f"{scratch}/ferries/{f}" for f in sorted(os.listdir(f"{scratch}/ferries")) if f.startswith("part-"))) as fh:
        assert fh.read().strip() == "Petrel;120"
    warehouse.create_table(spark, f"{db}.tides", "high boolean, metres double, season string", partitioned_by=("season",))
    spark.sql(f"INSERT INTO {db}.tides PARTITION (season = 'spring') VALUES (true, 4.25)")
    rows = {(r.station, str(r.read_at), r.level) for r in spark.table(f"{db}.gauges").collect()}
    assert rows == {("north pier", "2024-02-29", 0.75), ("lock", "None", -1.5)}
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {db}.tides").collect()] == ["season=spring"]
    spark.sql(f"DROP TABLE {db}.ferries")
    assert any(f.startswith("part-") for f in os.listdir(f"{scratch}/ferries"))
