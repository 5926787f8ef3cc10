"""Crime loads and reports.

The export is all text. :func:`load_typed` turns it into numbers, flags and
UTC timestamps with tolerant parsing; the reports read the typed rows of
2016-2020. Every report is one aggregate over (year, type, district) keys,
which map-side partial aggregation shrinks to a few thousand rows before any
shuffle, followed by a rank or top-k over that small result. Arrest ratios
come from a single scan with ``count_if`` instead of joining two counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import to_flag, to_number, to_timestamp_or_null
from tidewater.operators.ranking import extreme_rows, share, top_k, top_k_per_group
from tidewater.session import utc, work_database, work_dir
from tidewater.tables import read_table

TYPED_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description", "loc_desc",
    "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code",
    "x_coordinate", "y_coordinate", "yr", "updated_on", "latitude", "longitude", "loc",
)
TYPED_DDL = (
    "id bigint, case_number string, date timestamp, block string, iucr string, primary_type string, "
    "description string, loc_desc string, arrest boolean, domestic boolean, beat string, "
    "district string, ward int, community_area string, fbi_code string, x_coordinate int, "
    "y_coordinate int, yr int, updated_on timestamp, latitude float, longitude float, loc string"
)
FIRST_YEAR, LAST_YEAR = 2016, 2020


def load_typed(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: integers, floats, flags and UTC timestamps; bad text is NULL."""
    return raw.select(
        to_number("id", "bigint").alias("id"),
        "case_number",
        to_timestamp_or_null("date").alias("date"),
        "block", "iucr", "primary_type", "description", "loc_desc",
        to_flag("arrest").alias("arrest"),
        to_flag("domestic").alias("domestic"),
        "beat", "district",
        to_number("ward", "int").alias("ward"),
        "community_area", "fbi_code",
        to_number("x_coordinate", "int").alias("x_coordinate"),
        to_number("y_coordinate", "int").alias("y_coordinate"),
        to_number("yr", "int").alias("yr"),
        to_timestamp_or_null("updated_on").alias("updated_on"),
        to_number("latitude", "float").alias("latitude"),
        to_number("longitude", "float").alias("longitude"),
        "loc",
    )


def in_years(typed: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Typed rows of years ``lo`` to ``hi`` inclusive; NULL years are dropped."""
    return typed.where(F.col("yr").between(lo, hi))


def top_types_per_year(crimes: DataFrame, k: int = 10, ties: bool = True) -> DataFrame:
    """The commonest types of each year, ranked with shared ranks and gaps."""
    counts = crimes.groupBy("yr", "primary_type").agg(F.count(F.lit(1)).alias("number"))
    order = [F.col("number").desc()] if ties else [F.col("number").desc(), F.col("primary_type").asc()]
    return top_k_per_group(counts, ["yr"], order, k, ties=ties).select("yr", "primary_type", "number", "rk")


def top_districts(crimes: DataFrame, k: int = 10, ties: bool = False) -> DataFrame:
    """Exactly ``k`` districts with the most crimes, ties by district; with ``ties``, all that share the last place too."""
    counts = crimes.groupBy("district").agg(F.count(F.lit(1)).alias("number"))
    if ties:
        # One row per district is ranked, never the crimes.
        ranked = counts.withColumn("rk", F.rank().over(Window.orderBy(F.col("number").desc())))
        return ranked.where(F.col("rk") <= k).drop("rk").orderBy(F.col("number").desc(), F.col("district").asc_nulls_first())
    return top_k(counts, [F.col("number").desc(), F.col("district").asc_nulls_first()], k)


def top_types_per_district(crimes: DataFrame, k: int = 3) -> DataFrame:
    """The commonest types in each district, ties kept."""
    counts = crimes.groupBy("district", "primary_type").agg(F.count(F.lit(1)).alias("number"))
    ranked = top_k_per_group(counts, ["district"], [F.col("number").desc()], k, ties=True)
    return ranked.select("district", "primary_type", "number", "rk")


def top_pairs(crimes: DataFrame, k: int = 10) -> DataFrame:
    """The commonest (district, type) pairs overall, ties by district then type."""
    counts = crimes.groupBy("district", "primary_type").agg(F.count(F.lit(1)).alias("number"))
    order = [F.col("number").desc(), F.col("district").asc_nulls_first(), F.col("primary_type").asc_nulls_first()]
    return top_k(counts, order, k)


def _ratios(crimes: DataFrame, keys: list[str], keep_zero: bool) -> DataFrame:
    grouped = crimes.dropna(subset=keys)
    agg = grouped.groupBy(*keys).agg(F.count_if(F.col("arrest")).alias("arrests"),
                                     F.count(F.lit(1)).alias("total"))
    if not keep_zero:
        agg = agg.where(F.col("arrests") > 0)
    return agg.select(*keys, share(F.col("arrests"), F.col("total")).alias("ratio"))


def arrest_ratio(crimes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Share of crimes ending in arrest per year; years without arrests only with ``keep_zero``."""
    return _ratios(crimes, ["yr"], keep_zero)


def arrest_ratio_by_type(crimes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Share of crimes ending in arrest per (year, type)."""
    return _ratios(crimes, ["yr", "primary_type"], keep_zero)


def arrest_ratio_by_district(crimes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Share of crimes ending in arrest per (year, district), from the same single scan."""
    return _ratios(crimes, ["yr", "district"], keep_zero)


def lowest_arrest_ratio(crimes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Each year's types with the lowest ratio, ties kept; types without arrests only with ``keep_zero``."""
    ratios = arrest_ratio_by_type(crimes, keep_zero)
    lowest = extreme_rows(ratios, ["yr"], "ratio")
    return lowest.select("yr", F.col("primary_type").alias("type"), F.col("ratio").alias("min_ratio"))


# Runners.

def typed_utc(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """:func:`load_typed` with the export's wall-clock times read as UTC."""
    with utc(spark):
        return load_typed(raw)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_utc(spark, read_table(spark, data_dir, "crime_reports"))


def _years(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_years(_typed(spark, data_dir))


def district_trend(crimes: DataFrame) -> DataFrame:
    """Each district's crimes per year, the change from the calendar year before, its rank in the year and its arrest share.

    The change is NULL after a year without crimes in the district; ranks are shared with gaps.
    """
    counts = crimes.where("yr IS NOT NULL AND district IS NOT NULL").groupBy("yr", "district").agg(
        F.count("*").alias("crimes"), F.count_if("arrest").alias("arrests"))
    # By value of the year, not by row: the row before may be of an earlier year.
    before = F.sum("crimes").over(Window.partitionBy("district").orderBy("yr").rangeBetween(-1, -1))
    rank = F.rank().over(Window.partitionBy("yr").orderBy(F.col("crimes").desc()))
    return counts.select("yr", "district", "crimes", (F.col("crimes") - before).alias("change"), rank.alias("rk"),
                         share(F.col("arrests"), F.col("crimes")).alias("arrest_ratio"))


def run_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_trend(_typed(spark, data_dir))


def run_top_types_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_types_per_year(_years(spark, data_dir))


def run_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_districts(_years(spark, data_dir))


def run_top_types_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_types_per_district(_years(spark, data_dir))


def run_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pairs(_years(spark, data_dir))


def run_arrest_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_ratio(_typed(spark, data_dir))


def run_arrest_ratio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_ratio_by_type(_typed(spark, data_dir))


def run_arrest_ratio_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_ratio_by_district(_typed(spark, data_dir))


def run_lowest_arrest_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_arrest_ratio(_typed(spark, data_dir))


def run_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed table as Parquet and return it as read back."""
    out = work_dir(spark, "crime_load_typed")
    _typed(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def create_year_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """An empty Parquet table partitioned by ``yr`` (kept as the last column), if absent."""
    cols = TYPED_DDL.replace(" yr int,", "")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, yr int) USING parquet PARTITIONED BY (yr){where}")


def load_years(spark: SparkSession, typed: DataFrame, table: str,
               lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> None:
    """Replace ``table``'s partitions with the typed rows of ``lo``..``hi``, each routed by its own yr.

    There is no shuffle by year: a year can hold a tenth of all rows, which
    would land in one task. Each task writes one file per year it holds (the
    writer sorts its rows by partition value), so file counts stay at
    tasks x years and the write is as parallel as the scan.
    """
    create_year_table(spark, table)
    rows = in_years(typed, lo, hi)
    ordered = rows.select(*[c for c in TYPED_COLUMNS if c != "yr"], "yr")
    # Static overwrite replaces all partitions, and only once the new files are complete.
    ordered.write.option("partitionOverwriteMode", "static").insertInto(table, overwrite=True)


def read_years(spark: SparkSession, table: str) -> DataFrame:
    """A year table's rows with columns in the typed order."""
    return spark.table(table).select(*TYPED_COLUMNS)


def run_load_years(spark: SparkSession, data_dir: str) -> DataFrame:
    db = work_database(spark, "crime")
    load_years(spark, _typed(spark, data_dir), f"{db}.crimes_by_year")
    return read_years(spark, f"{db}.crimes_by_year")


# Expected answers in plain SQL over views named after the tables.

TYPED_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS id, case_number,
       CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS date,
       block, iucr, primary_type, description, loc_desc,
       COALESCE(arrest = 'true', false) AS arrest, COALESCE(domestic = 'true', false) AS domestic,
       beat, district, TRY_CAST(ward AS INT) AS ward, community_area, fbi_code,
       TRY_CAST(x_coordinate AS INT) AS x_coordinate, TRY_CAST(y_coordinate AS INT) AS y_coordinate,
       TRY_CAST(yr AS INT) AS yr,
       CAST(try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS updated_on,
       TRY_CAST(latitude AS FLOAT) AS latitude, TRY_CAST(longitude AS FLOAT) AS longitude, loc
FROM crime_reports
"""

_YEARS = f"(SELECT * FROM ({TYPED_SQL}) WHERE yr BETWEEN 2016 AND 2020)"

LOAD_YEARS_SQL = f"SELECT * FROM {_YEARS}"

TOP_TYPES_PER_YEAR_SQL = f"""
SELECT * FROM (
  SELECT yr, primary_type, COUNT(*) AS number,
         CAST(RANK() OVER (PARTITION BY yr ORDER BY COUNT(*) DESC) AS INT) AS rk
  FROM {_YEARS} GROUP BY yr, primary_type) WHERE rk <= 10
"""

TOP_DISTRICTS_SQL = f"""
SELECT district, COUNT(*) AS number FROM {_YEARS}
GROUP BY district ORDER BY number DESC, district ASC NULLS FIRST LIMIT 10
"""

TOP_TYPES_PER_DISTRICT_SQL = f"""
SELECT * FROM (
  SELECT district, primary_type, COUNT(*) AS number,
         CAST(RANK() OVER (PARTITION BY district ORDER BY COUNT(*) DESC) AS INT) AS rk
  FROM {_YEARS} GROUP BY district, primary_type) WHERE rk <= 3
"""

TOP_PAIRS_SQL = f"""
SELECT district, primary_type, COUNT(*) AS number FROM {_YEARS}
GROUP BY district, primary_type
ORDER BY number DESC, district ASC NULLS FIRST, primary_type ASC NULLS FIRST LIMIT 10
"""

ARREST_RATIO_SQL = f"""
SELECT yr, SUM(CASE WHEN arrest THEN 1 ELSE 0 END) / COUNT(*) AS ratio
FROM ({TYPED_SQL}) WHERE yr IS NOT NULL GROUP BY yr HAVING SUM(CASE WHEN arrest THEN 1 ELSE 0 END) > 0
"""

ARREST_RATIO_BY_TYPE_SQL = f"""
SELECT yr, primary_type, SUM(CASE WHEN arrest THEN 1 ELSE 0 END) / COUNT(*) AS ratio
FROM ({TYPED_SQL}) WHERE yr IS NOT NULL AND primary_type IS NOT NULL
GROUP BY yr, primary_type HAVING SUM(CASE WHEN arrest THEN 1 ELSE 0 END) > 0
"""

LOWEST_ARREST_RATIO_SQL = f"""
WITH r AS ({ARREST_RATIO_BY_TYPE_SQL})
SELECT yr, primary_type AS type, ratio AS min_ratio FROM r
WHERE ratio = (SELECT MIN(ratio) FROM r r2 WHERE r2.yr = r.yr)
"""

ARREST_RATIO_BY_DISTRICT_SQL = f"""
SELECT yr, district, SUM(CASE WHEN arrest THEN 1 ELSE 0 END) / COUNT(*) AS ratio
FROM ({TYPED_SQL}) WHERE yr IS NOT NULL AND district IS NOT NULL
GROUP BY yr, district HAVING SUM(CASE WHEN arrest THEN 1 ELSE 0 END) > 0
"""

DISTRICT_TREND_SQL = f"""
WITH c AS (SELECT yr, district, COUNT(*) AS crimes, COUNT(*) FILTER (arrest) AS arrests
           FROM ({TYPED_SQL}) WHERE yr IS NOT NULL AND district IS NOT NULL GROUP BY yr, district)
SELECT c.yr, c.district, c.crimes, c.crimes - b.crimes AS change,
       CAST(RANK() OVER (PARTITION BY c.yr ORDER BY c.crimes DESC) AS INT) AS rk, c.arrests / c.crimes AS arrest_ratio
FROM c LEFT JOIN c b ON b.district = c.district AND b.yr = c.yr - 1
"""
