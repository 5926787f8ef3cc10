"""Crimes close to each other in space and time.

Time is cut into stretches as long as the time looked back, and space into a grid
whose cells are as wide as the distance. Reports are first summed up by place and
moment; each place then meets the moments of the cells around it, but only those of the
stretches in which it has reports itself and of the ones before. A running sum
over these counts them, so the reports of a crowded place never meet each other one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import to_number, to_timestamp_or_null
from tidewater.session import materialize, utc
from tidewater.tables import read_table

DAY = 86_400


def near_repeats(reports: DataFrame, distance: int = 2640, days: int = 30) -> DataFrame:
    """For each report (id, moment, x, y), how many others lie within ``distance`` at the same moment or up to ``days`` before.

    Both limits are inclusive, and reports of one moment count each other.
    """
    span = days * DAY
    own = F.floor(F.col("at") / span)
    cell = lambda c: F.floor(F.col(c) / distance)
    moments = materialize(reports.groupBy("x", "y", F.unix_seconds("moment").alias("at")).agg(F.count("*").alias("n")), "moments")
    # A place in a cell of the grid can only be near those of the nine cells around it.
    around = F.explode(F.expr("flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(i, j))))"))
    active = moments.select("x", "y", own.alias("stretch")).distinct().select("*", around.alias("step")).select(
        "x", "y", "stretch", (cell("x") + F.col("step.i")).alias("cell_x"), (cell("y") + F.col("step.j")).alias("cell_y"))
    events = moments.select(F.col("x").alias("near_x"), F.col("y").alias("near_y"), "at", "n", own.alias("own"), cell("x").alias("cell_x"),
                            cell("y").alias("cell_y"), F.explode(F.array(own, own + 1)).alias("stretch"))
    apart = [(F.col(c) - F.col(f"near_{c}")).cast("double") for c in "xy"]
    near = active.join(events, ["cell_x", "cell_y", "stretch"]).where(apart[0] * apart[0] + apart[1] * apart[1] <= distance * distance)
    # All events of the stretch before count at first; each is taken off again once it is too old.
    earlier = F.col("own") < F.col("stretch")
    changes = near.select("x", "y", "stretch", F.when(earlier, F.col("at") + span + 1).otherwise(F.col("at")).alias("at"),
                          F.when(earlier, -F.col("n")).otherwise(F.col("n")).alias("change"),
                          (~earlier & (F.col("x") == F.col("near_x")) & (F.col("y") == F.col("near_y"))).alias("here"))
    place = Window.partitionBy("x", "y", "stretch")
    upto = place.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.select("x", "y", "at", "here", (F.sum("change").over(upto) - F.sum(F.least("change", F.lit(0))).over(place)).alias("near"))
    keyed = reports.withColumn("at", F.unix_seconds("moment"))
    return keyed.join(counted.where("here"), ["x", "y", "at"]).select("id", (F.col("near") - 1).alias("near_before"))


def placed_reports(raw: DataFrame, primary_type: str) -> DataFrame:
    """Reports of one type that have a time and a place, each once."""
    typed = raw.where(F.col("primary_type") == primary_type).select(
        "id", to_timestamp_or_null("date").alias("moment"), to_number("x_coordinate", "int").alias("x"), to_number("y_coordinate", "int").alias("y"))
    return typed.dropna().dropDuplicates(["id"])


def run_near_repeats(spark: SparkSession, data_dir: str, primary_type: str = "BURGLARY") -> DataFrame:
    with utc(spark):
        return near_repeats(placed_reports(read_table(spark, data_dir, "crime_reports"), primary_type))


# Expected answers in plain SQL over views named after the tables.

NEAR_REPEATS_SQL = """
WITH b AS (
  SELECT DISTINCT ON (id) id, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS t, TRY_CAST(x_coordinate AS INT) AS x,
         TRY_CAST(y_coordinate AS INT) AS y
  FROM crime_reports WHERE primary_type = 'BURGLARY')
SELECT a.id, COUNT(o.id) AS near_before
FROM (SELECT * FROM b WHERE t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL) a
LEFT JOIN b o ON o.id != a.id AND o.t BETWEEN a.t - INTERVAL 30 DAY AND a.t
     AND (a.x - o.x) * CAST(a.x - o.x AS BIGINT) + (a.y - o.y) * CAST(a.y - o.y AS BIGINT) <= 2640 * 2640
GROUP BY a.id
"""
