"""Which rooms of each building can be opened from its entrance.

Every building starts with room 0 open; an open room's keys open the rooms
they name within the same building. Keys to rooms that are not in the table,
or that belong to another building, open nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import reachable
from tidewater.tables import read_table


def key_edges(rooms: DataFrame) -> DataFrame:
    """``(src, dst)``: the room holding a key and the room it opens, both in one building."""
    held = rooms.select(F.col("room_id").alias("src"), F.col("building_id").alias("b"),
                        F.explode(F.col("key_room_ids")).alias("dst"))
    known = rooms.select(F.col("room_id").alias("r"), F.col("building_id").alias("rb"))
    return held.join(known, (held["dst"] == known["r"]) & (held["b"] == known["rb"]), "inner").select("src", "dst")


def reachable_rooms(rooms: DataFrame) -> DataFrame:
    """One row per room: ``room_id, building_id, reached``."""
    entrances = rooms.where(F.col("room_no") == 0).select(F.col("room_id").alias("id"))
    reached = reachable(key_edges(rooms), entrances).select(F.col("id").alias("rid"), F.lit(True).alias("hit"))
    out = rooms.join(reached, rooms["room_id"] == reached["rid"], "left")
    return out.select("room_id", "building_id", F.coalesce("hit", F.lit(False)).alias("reached"))


def all_rooms_reachable(rooms: DataFrame) -> DataFrame:
    """Per building: rooms, rooms reached, and whether every room is reached."""
    r = reachable_rooms(rooms)
    per = r.groupBy("building_id").agg(F.count(F.lit(1)).alias("rooms"),
                                       F.count_if(F.col("reached")).alias("reached"))
    return per.select("building_id", "rooms", "reached", (F.col("rooms") == F.col("reached")).alias("all_reached"))


def run_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    return reachable_rooms(read_table(spark, data_dir, "room_keys"))


def run_all_rooms_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_rooms_reachable(read_table(spark, data_dir, "room_keys"))


# Expected answers in plain SQL over views named after the tables.

_REACH = """
WITH RECURSIVE keys AS (
  SELECT r.room_id AS src, k.room_id AS dst
  FROM room_keys r, unnest(r.key_room_ids) AS u(key_id)
  JOIN room_keys k ON k.room_id = u.key_id AND k.building_id = r.building_id),
reach(room_id) AS (
  SELECT room_id FROM room_keys WHERE room_no = 0
  UNION
  SELECT keys.dst FROM reach JOIN keys ON keys.src = reach.room_id)
"""

REACHABLE_SQL = _REACH + """
SELECT r.room_id, r.building_id, r.room_id IN (SELECT room_id FROM reach) AS reached FROM room_keys r
"""

ALL_ROOMS_REACHABLE_SQL = _REACH + """
SELECT building_id, COUNT(*) AS rooms, SUM(CASE WHEN hit THEN 1 ELSE 0 END) AS reached,
       COUNT(*) = SUM(CASE WHEN hit THEN 1 ELSE 0 END) AS all_reached
FROM (SELECT r.building_id, r.room_id IN (SELECT room_id FROM reach) AS hit FROM room_keys r)
GROUP BY building_id
"""
