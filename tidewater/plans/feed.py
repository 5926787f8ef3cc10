"""Runners for the RSVP feed jobs over a data folder's ``rsvp_records`` table.

Each runner streams the table's files through the job in a bounded
(available-now) run with its own output and checkpoint folders, then returns
what the job's sink holds, read back as a batch DataFrame. In production the
same job functions run continuously on a 60-second trigger against Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text
from tidewater.session import materialize, unique_name, work_dir
from tidewater.streaming import jobs, keyed, rsvp
from tidewater.streaming.sources import table_records
from tidewater.tables import read_table



def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_records(spark, data_dir)


def run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_archive")
    jobs.wait(jobs.archive(_records(spark, data_dir), f"{root}/archive", f"{root}/_checkpoint",
                           name=unique_name("rsvp_archive"), available_now=True))
    return spark.read.schema("value string").json(f"{root}/archive")


def run_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_to_parquet")
    jobs.wait(jobs.parse_to_parquet(_records(spark, data_dir), f"{root}/parquet", f"{root}/_checkpoint",
                                    name=unique_name("rsvp_to_parquet"), available_now=True))
    return spark.read.parquet(f"{root}/parquet")


def run_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_replay")
    jobs.wait(jobs.archive(_records(spark, data_dir), f"{root}/archive", f"{root}/_checkpoint_archive",
                           name=unique_name("rsvp_archive"), available_now=True))
    jobs.wait(jobs.replay_archive(spark, f"{root}/archive", f"{root}/parquet", f"{root}/_checkpoint_replay",
                                  files_per_batch=2, name=unique_name("rsvp_replay"), available_now=True))
    return spark.read.parquet(f"{root}/parquet")


def run_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_volume")
    counts = jobs.volume(_records(spark, data_dir))
    jobs.wait(jobs.write_complete(counts, f"{root}/counts", f"{root}/_checkpoint", order=("window_start",),
                                  name=unique_name("rsvp_volume"), available_now=True))
    return jobs.read_complete(spark, f"{root}/counts").orderBy("window_start")


def run_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_by_country")
    counts = jobs.by_country(_records(spark, data_dir))
    jobs.wait(jobs.write_complete(counts, f"{root}/counts", f"{root}/_checkpoint",
                                  order=("window_start", "group_country"),
                                  name=unique_name("rsvp_by_country"), available_now=True))
    return jobs.read_complete(spark, f"{root}/counts")


def run_volume_append(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_volume_append")
    jobs.wait(jobs.volume_append(_records(spark, data_dir), f"{root}/counts", f"{root}/_checkpoint",
                                 name=unique_name("rsvp_volume_append"), available_now=True))
    return spark.read.parquet(f"{root}/counts")


def _upserted(spark: SparkSession, data_dir: str, label: str) -> str:
    """The folder of a keyed table that has taken in the whole feed."""
    root = work_dir(spark, label)
    jobs.wait(jobs.upsert(_records(spark, data_dir), f"{root}/table", f"{root}/_checkpoint",
                          name=unique_name(label), available_now=True))
    return f"{root}/table"


def run_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_upserted(spark, _upserted(spark, data_dir, "rsvp_upsert"))


def run_group_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.group_leaderboard(jobs.read_upserted(spark, _upserted(spark, data_dir, "rsvp_groups")))


def run_event_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.event_attendance(jobs.current_rsvps(spark, _upserted(spark, data_dir, "rsvp_events")))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all RSVPs as a table and return it as read back."""
    table = _upserted(spark, data_dir, "rsvp_history")
    return materialize(jobs.rsvp_history(keyed.all_versions(spark, table, jobs.STORED_DDL)), "rsvp-history")


def run_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_clean_ingest")
    outputs = f"{root}/accepted", f"{root}/quarantine"
    jobs.wait(jobs.clean_ingest(_records(spark, data_dir), *outputs, f"{root}/_checkpoint",
                                name=unique_name("rsvp_clean_ingest"), available_now=True))
    return jobs.read_ingested(spark, *outputs)


def run_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_topics")
    jobs.wait(jobs.write_complete(jobs.topic_counts(_records(spark, data_dir)), f"{root}/counts", f"{root}/_checkpoint",
                                  name=unique_name("rsvp_topics"), available_now=True))
    return jobs.top_topics(jobs.read_complete(spark, f"{root}/counts"))


def run_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.event_time(read_table(spark, data_dir, "rsvp_records"))


def run_stream_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_tail")
    shown = jobs.tail(_records(spark, data_dir))
    writer = shown.writeStream.format("parquet").outputMode("append").option("checkpointLocation",
                                                                            f"{root}/_checkpoint")
    jobs.wait(writer.queryName(unique_name("rsvp_tail")).trigger(availableNow=True).start(f"{root}/tail"))
    return spark.read.parquet(f"{root}/tail")


def run_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "rsvp_publish")
    jobs.wait(jobs.publish(_records(spark, data_dir), f"{root}/_checkpoint", path=f"{root}/published",
                           name=unique_name("rsvp_publish"), available_now=True))
    return spark.read.parquet(f"{root}/published")


def run_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both queries of the fan-out, each summarised by how many input records it accounts for."""
    root = work_dir(spark, "rsvp_fan_out")
    queries = jobs.fan_out(_records(spark, data_dir), f"{root}/archive", f"{root}/counts", f"{root}/_checkpoints",
                           name_prefix=unique_name("rsvp"), available_now=True)
    for q in queries:
        jobs.wait(q)
    archived = spark.read.schema("value string").json(f"{root}/archive").agg(
        F.count(F.lit(1)).alias("records")).select(F.lit("archive").alias("query"), "records")
    counted = jobs.read_complete(spark, f"{root}/counts").agg(F.sum("count").cast("bigint").alias("records")).select(
        F.lit("volume").alias("query"), "records")
    return archived.unionByName(counted)


def run_text_grep(spark: SparkSession, data_dir: str, pattern: str = "Café|東京") -> DataFrame:
    recs = read_table(spark, data_dir, "rsvp_records")
    return text.grep(recs.select("partition", "offset", rsvp.payload_text().alias("text")),
                     "text", pattern, ["partition", "offset"])


def run_text_count_matches(spark: SparkSession, data_dir: str, pattern: str = "a") -> DataFrame:
    recs = read_table(spark, data_dir, "rsvp_records")
    return text.count_matches(recs.select(rsvp.payload_text().alias("text")), "text", pattern)


# Expected answers in plain SQL over views named after the tables.

_TEXT = "decode(value)"

ARCHIVE_SQL = f"SELECT {_TEXT} AS value FROM rsvp_records"

VOLUME_SQL = """
SELECT time_bucket(INTERVAL 2 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 2 MINUTE, "timestamp") + INTERVAL 2 MINUTE AS window_end, COUNT(*) AS count
FROM rsvp_records GROUP BY 1, 2
"""

BY_COUNTRY_SQL = """
WITH r AS (
  SELECT "timestamp" AS ts,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.group.group_country') END AS group_country
  FROM rsvp_records),
s AS (SELECT ts, group_country, time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL 1 MINUTE * k AS window_start
      FROM r, range(0, 3) t(k))
SELECT window_start, window_start + INTERVAL 3 MINUTE AS window_end, group_country, COUNT(*) AS count
FROM s GROUP BY 1, 2, 3
"""

EVENT_TIME_SQL = """
WITH r AS (SELECT decode(value) AS v FROM rsvp_records)
SELECT TRY_CAST(json_extract(v, '$.rsvp_id') AS BIGINT) AS rsvp_id,
       TRY_CAST(json_extract(v, '$.event.time') AS BIGINT) AS event_time_ms,
       make_timestamp(TRY_CAST(json_extract(v, '$.event.time') AS BIGINT) * 1000) AS event_time
FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
"""

UPSERT_SQL = """
WITH r AS (
  SELECT decode(value) AS v, "partition" AS p, "offset" AS o FROM rsvp_records),
ok AS (
  SELECT TRY_CAST(json_extract(v, '$.rsvp_id') AS BIGINT) AS rsvp_id,
         TRY_CAST(json_extract(v, '$.mtime') AS BIGINT) AS mtime, p, o,
         TRY_CAST(json_extract(v, '$.member.member_id') AS BIGINT) AS member_id,
         json_extract_string(v, '$.member.member_name') AS member_name,
         TRY_CAST(json_extract(v, '$.group.group_id') AS BIGINT) AS group_id,
         json_extract_string(v, '$.group.group_name') AS group_name,
         json_extract_string(v, '$.group.group_city') AS group_city,
         json_extract_string(v, '$.group.group_country') AS group_country,
         json_extract_string(v, '$.event.event_name') AS event_name,
         TRY_CAST(json_extract(v, '$.event.time') AS BIGINT) AS event_time
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC NULLS LAST, p DESC, o DESC) AS rn
  FROM ok WHERE rsvp_id IS NOT NULL)
SELECT rsvp_id, member_id, member_name, group_id, group_name, group_city, group_country, event_name, event_time
FROM ranked WHERE rn = 1
"""

GROUP_LEADERBOARD_SQL = f"""
WITH t AS ({UPSERT_SQL})
SELECT group_id, MAX(group_name) AS group_name, COUNT(*) AS rsvps FROM t WHERE group_id IS NOT NULL
GROUP BY group_id ORDER BY rsvps DESC, group_id ASC LIMIT 10
"""

STREAM_TAIL_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, {_TEXT} AS value FROM rsvp_records
"""

PUBLISH_SQL = "SELECT CAST(NULL AS BLOB) AS key, value FROM rsvp_records"

TEXT_COUNT_MATCHES_SQL = f"""
SELECT CAST(SUM(len(regexp_extract_all({_TEXT}, 'a'))) AS BIGINT) AS matches FROM rsvp_records
"""

TEXT_GREP_SQL = f"""
WITH l AS (
  SELECT "partition", "offset", generate_subscripts(string_split({_TEXT}, chr(10)), 1) AS line_no,
         unnest(string_split({_TEXT}, chr(10))) AS line
  FROM rsvp_records)
SELECT "partition", "offset", CAST(line_no AS INT) AS line_no, line FROM l
WHERE regexp_matches(line, 'Café|東京')
"""

FAN_OUT_SQL = """
SELECT 'archive' AS query, COUNT(*) AS records FROM rsvp_records
UNION ALL SELECT 'volume', COUNT(*) FROM rsvp_records
"""

_PARSED = """
SELECT decode(value) AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts,
       CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM rsvp_records
"""
_VERSIONS = f"""
SELECT TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT) AS rsvp_id, TRY_CAST(json_extract(j, '$.mtime') AS BIGINT) AS mtime, p, o,
       json_extract_string(j, '$.response') AS response, TRY_CAST(json_extract(j, '$.guests') AS BIGINT) AS guests,
       json_extract_string(j, '$.event.event_id') AS event_id, json_extract_string(j, '$.event.event_name') AS event_name
FROM ({_PARSED}) WHERE TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT) IS NOT NULL
"""

CLEAN_INGEST_SQL = f"""
SELECT DISTINCT v AS value, CASE WHEN v = '' THEN 'empty' WHEN j IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id' END AS reason, id AS rsvp_id
FROM (SELECT v, j, TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT) AS id FROM ({_PARSED}))
"""

EVENT_ATTENDANCE_SQL = f"""
WITH c AS (SELECT * FROM ({_VERSIONS}) QUALIFY ROW_NUMBER() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC NULLS LAST, p DESC, o DESC) = 1),
n AS (SELECT event_id, event_name FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY mtime DESC NULLS LAST, p DESC, o DESC) = 1)
SELECT c.event_id, MAX(n.event_name) AS event_name, COUNT(*) FILTER (response = 'yes') AS yes_count,
       COUNT(*) FILTER (response = 'no') AS no_count,
       CAST(COALESCE(SUM(1 + COALESCE(guests, 0)) FILTER (response = 'yes'), 0) AS BIGINT) AS expected
FROM c JOIN n USING (event_id) GROUP BY c.event_id
"""

HISTORY_SQL = f"""
WITH l AS (SELECT * FROM ({_VERSIONS}) WHERE mtime IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY rsvp_id, mtime ORDER BY p DESC, o DESC) = 1),
b AS (SELECT *, ROW_NUMBER() OVER w AS n, LAG(response) OVER w AS r, LAG(guests) OVER w AS g FROM l
      WINDOW w AS (PARTITION BY rsvp_id ORDER BY mtime))
SELECT rsvp_id, mtime AS valid_from, LEAD(mtime) OVER (PARTITION BY rsvp_id ORDER BY mtime) AS valid_to, response, guests
FROM b WHERE n = 1 OR r IS DISTINCT FROM response OR g IS DISTINCT FROM guests
"""

TOP_TOPICS_SQL = f"""
WITH t AS (
  SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT) AS rsvp_id,
         unnest(json_extract_string(j, '$.group.group_topics[*].urlkey')) AS topic
  FROM ({_PARSED}) WHERE j IS NOT NULL),
c AS (SELECT window_start, topic, COUNT(*) AS rsvps FROM t WHERE rsvp_id IS NOT NULL AND topic IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, topic, rsvps,
       CAST(RANK() OVER (PARTITION BY window_start ORDER BY rsvps DESC) AS INT) AS rk
FROM c QUALIFY rk <= 5
"""
