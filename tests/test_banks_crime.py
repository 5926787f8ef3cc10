import pytest
from pyspark.sql import functions as F

from tidewater.functions.parsing import two_digit_year, to_timestamp_or_null
from tidewater.plans import banks, crime
from tests.support import assert_matches_sql

CASES = [
    (banks.run_top_states, banks.TOP_STATES_SQL),
    (banks.run_closures_by_year, banks.CLOSURES_BY_YEAR_SQL),
    (banks.run_load_typed, banks.LOAD_TYPED_SQL),
    (banks.run_external_table_drop, banks.EXTERNAL_TABLE_DROP_SQL),
    (crime.run_load_typed, crime.TYPED_SQL),
    (crime.run_load_years, crime.LOAD_YEARS_SQL),
    (crime.run_top_types_per_year, crime.TOP_TYPES_PER_YEAR_SQL),
    (crime.run_top_districts, crime.TOP_DISTRICTS_SQL),
    (crime.run_top_types_per_district, crime.TOP_TYPES_PER_DISTRICT_SQL),
    (crime.run_top_pairs, crime.TOP_PAIRS_SQL),
    (crime.run_arrest_ratio, crime.ARREST_RATIO_SQL),
    (crime.run_arrest_ratio_by_type, crime.ARREST_RATIO_BY_TYPE_SQL),
    (crime.run_lowest_arrest_ratio, crime.LOWEST_ARREST_RATIO_SQL),
    (crime.run_arrest_ratio_by_district, crime.ARREST_RATIO_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(run(spark, data_dir), data_dir, sql)


def test_two_digit_years(spark):
    df = spark.createDataFrame([("5-Jan-01",), ("12-Mar-99 ",), ("1-Jun-00",), ("31-Feb-10",), ("",),
                                ("7-Jul-49",), ("7-Jul-50",)], "d string")
    got = [r[0] for r in df.select(two_digit_year("d")).collect()]
    assert got == [2001, 1999, 2000, None, None, 2049, 1950]


def test_twelve_hour_clock(spark):
    df = spark.createDataFrame([("01/02/2020 12:02:03 AM",), ("01/02/2020 12:02:03 PM",), ("02/30/2020 01:00:00 AM",)],
                               "d string")
    got = [r[0] for r in df.select(F.date_format(to_timestamp_or_null("d"), "HH:mm:ss")).collect()]
    assert got == ["00:02:03", "12:02:03", None]


def test_ratio_keep_zero(spark):
    # Made-up incidents: 2019 has no arrest at all.
    rows = [(2018, "THEFT", True), (2018, "THEFT", False), (2019, "THEFT", False), (None, "THEFT", True)]
    df = spark.createDataFrame(rows, "yr int, primary_type string, arrest boolean")
    assert sorted(crime.arrest_ratio(df).collect()) == [(2018, 0.5)]
    assert sorted(crime.arrest_ratio(df, keep_zero=True).collect()) == [(2018, 0.5), (2019, 0.0)]


def test_year_table_prunes_partitions(spark, sf001):
    df = crime.run_load_years(spark, sf001)
    plan = df.where(F.col("yr") == 2018)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "yr" in plan


def test_year_table_has_one_partition_per_year(spark, sf001):
    from tidewater.session import work_database
    db = work_database(spark, "years_check")
    typed = crime.typed_utc(spark, spark.read.parquet(f"{sf001}/crime_reports.parquet"))
    crime.load_years(spark, typed, f"{db}.crimes_by_year")
    listed = sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {db}.crimes_by_year").collect())
    present = sorted({r.yr for r in crime.in_years(typed).select("yr").distinct().collect()})
    assert listed == [f"yr={y}" for y in present]
    crime.load_years(spark, typed, f"{db}.crimes_by_year")
    assert spark.table(f"{db}.crimes_by_year").count() == crime.in_years(typed).count()
