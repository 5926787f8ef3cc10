"""The RSVP feed jobs.

Each job is a function from a record stream to either a running query (for
sinks) or a streaming DataFrame (for aggregates). Every query keeps its own
checkpoint folder, so a stopped job resumes where it left off: file sinks
commit each micro-batch atomically through their metadata log, and rows of the
keyed table may be written twice without harm.

Windowed counts use the record time (``timestamp``) by default, declare a
30-minute watermark, and run in complete mode, which re-emits the whole result
table on every trigger and still counts late records. :func:`volume_append`
is the bounded-state variant: each window is emitted once, after the
watermark passes it, and records behind the watermark are dropped.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.operators.ranking import top_k_per_group
from tidewater.session import note_written, remove_written
from tidewater.streaming import keyed, rsvp

TRIGGER = "60 seconds"
WATERMARK = "30 minutes"
# What the keyed table stores of each RSVP version: its flat columns, its answer, and what orders the versions.
STORED_DDL = ("rsvp_id bigint, member_id bigint, member_name string, group_id bigint, group_name string, "
              "group_city string, group_country string, event_name string, event_time bigint, event_id string, "
              "response string, guests bigint, mtime bigint, partition int, offset bigint")
VERSION = ("mtime", "partition", "offset")


def _trigger(writer: DataStreamWriter, trigger: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or TRIGGER)


def _start(writer: DataStreamWriter, checkpoint: str, name: str | None, trigger: str | None,
           available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = _trigger(writer.option("checkpointLocation", checkpoint), trigger, available_now)
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until a bounded (available-now) run ends; re-raise its failure."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


# Archive, parse, publish, tail.

def archive(records: DataFrame, path: str, checkpoint: str, envelope: bool = True, name: str | None = None,
            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append every payload, unparsed, to JSON files as ``{"value": text}`` (or bare lines)."""
    text = records.select(rsvp.payload_text().alias("value"))
    fmt = "json" if envelope else "text"
    writer = text.writeStream.format(fmt).outputMode("append")
    return _start(writer, checkpoint, name, trigger, available_now, path)


def parse_to_parquet(records: DataFrame, path: str, checkpoint: str, name: str | None = None,
                     trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append every record's payload as nested Parquet columns (NULLs when it does not parse)."""
    parsed = rsvp.decode(records).drop("__ok")
    writer = parsed.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, name, trigger, available_now, path)


def archived_payloads(spark: SparkSession, archive_path: str, files_per_batch: int = 2) -> DataFrame:
    """The archive as a stream of new files, ``files_per_batch`` per trigger, unwrapped to payload text.

    Returned with a ``value`` column of text, so :func:`rsvp.decode` applies unchanged.
    """
    return (spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_batch)
            .json(archive_path))


def replay_archive(spark: SparkSession, archive_path: str, path: str, checkpoint: str,
                   files_per_batch: int = 2, name: str | None = None, trigger: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Parse the archived payloads into the same Parquet form as :func:`parse_to_parquet`."""
    return parse_to_parquet(archived_payloads(spark, archive_path, files_per_batch), path, checkpoint,
                            name, trigger, available_now)


def tail(records: DataFrame) -> DataFrame:
    """Records as text with their log positions; nothing parsed or filtered."""
    return records.select("partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def show_tail(records: DataFrame, checkpoint: str, truncate: bool = False, name: str | None = None,
              trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Print each batch of :func:`tail` rows to the driver's console (for watching a feed)."""
    writer = tail(records).writeStream.format("console").option("truncate", truncate).outputMode("append")
    return _start(writer, checkpoint, name, trigger, available_now)


def publish(records: DataFrame, checkpoint: str, path: str | None = None, servers: str | None = None,
            topic: str | None = None, name: str | None = None, trigger: str | None = None,
            available_now: bool = False) -> StreamingQuery:
    """Send each payload unchanged as a new keyless record.

    With ``servers`` and ``topic`` the records go to Kafka; otherwise they are
    appended to Parquet files at ``path`` with the same ``key``/``value`` columns.
    """
    out = records.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
    if servers:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
        return _start(writer, checkpoint, name, trigger, available_now)
    writer = out.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, name, trigger, available_now, path)


# Windowed counts.

def _flat_window(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     *cols, "count")


def volume(records: DataFrame, size: str = "2 minutes", time_col: str = "timestamp",
           watermark: str = WATERMARK) -> DataFrame:
    """Records per tumbling window, parseable or not; empty windows have no row."""
    counted = (records.withWatermark(time_col, watermark)
               .groupBy(F.window(time_col, size)).count())
    return _flat_window(counted)


def by_country(records: DataFrame, size: str = "3 minutes", slide: str = "1 minute",
               time_col: str = "timestamp", watermark: str = WATERMARK) -> DataFrame:
    """Records per sliding window and group country; unparsed or country-less records form NULL."""
    decoded = rsvp.decode(records, keep=(time_col,), schema=rsvp.COUNTRY_DDL, columns=("group",))
    country = decoded.select(time_col, F.col("group.group_country").alias("group_country"))
    counted = (country.withWatermark(time_col, watermark)
               .groupBy(F.window(time_col, size, slide), "group_country").count())
    return _flat_window(counted, "group_country")


def write_complete(result: DataFrame, path: str, checkpoint: str, order: tuple[str, ...] = (),
                   name: str | None = None, trigger: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Keep the whole result table of a complete-mode aggregate as Parquet snapshots.

    Each trigger's full result is written to its own ``epoch=<n>`` folder and
    then named in ``_committed``; :func:`read_complete` reads the newest one.
    Epochs count commits, so a query that starts again with a new checkpoint goes
    on counting. The query keeps its last two snapshots and deletes older ones that it wrote.
    """
    written = []

    def save(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        last = _last_epoch(spark, path)
        epoch = 0 if last is None else last + 1
        snapshot = batch.orderBy(*order) if order else batch
        snapshot.write.mode("overwrite").parquet(note_written(f"{path}/epoch={epoch}"))
        spark.createDataFrame([(epoch,)], "epoch bigint").write.mode("append").json(f"{path}/_committed")
        written.append(f"{path}/epoch={epoch}")
        if len(written) > 2:
            remove_written(spark, written.pop(0))

    writer = result.writeStream.outputMode("complete").foreachBatch(save)
    return _start(writer, checkpoint, name, trigger, available_now)


def read_complete(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot written by :func:`write_complete`."""
    return spark.read.parquet(f"{path}/epoch={_last_epoch(spark, path)}")


def _last_epoch(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.schema("epoch bigint").json(f"{path}/_committed").agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return None


def volume_append(records: DataFrame, path: str, checkpoint: str, size: str = "2 minutes",
                  time_col: str = "timestamp", watermark: str = WATERMARK, name: str | None = None,
                  trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Tumbling counts emitted once per window after the watermark passes; late records dropped."""
    counted = volume(records, size, time_col, watermark)
    writer = counted.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, name, trigger, available_now, path)


# Keyed table of RSVPs, and what is read from it.

def upsert_rows(records: DataFrame) -> DataFrame:
    """RSVP versions as the keyed table stores them; unparsed records and NULL keys dropped."""
    decoded = rsvp.decode(records, keep=("partition", "offset"), schema=rsvp.FLAT_SOURCE_DDL,
                          columns=("rsvp_id", "mtime", "response", "guests", "member", "group", "event"))
    kept = decoded.where(F.col("__ok") & F.col("rsvp_id").isNotNull())
    flat = [F.col(src).alias(dst) for dst, src in rsvp.FLAT_FIELDS]
    return kept.select(*flat, "event.event_id", "response", "guests", *VERSION)


def upsert(records: DataFrame, root: str, checkpoint: str, buckets: int = 2, name: str | None = None,
           trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the RSVPs by ``rsvp_id``; of each, the version with the highest (mtime, partition, offset) is the current one."""
    def store(batch: DataFrame, _: int) -> None:
        keyed.append_rows(batch, root, "rsvp_id", buckets)

    writer = upsert_rows(records).writeStream.outputMode("append").foreachBatch(store)
    return _start(writer, checkpoint, name, trigger, available_now)


def current_rsvps(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every RSVP in the keyed table."""
    return keyed.newest_per_key(keyed.all_versions(spark, root, STORED_DDL), "rsvp_id", VERSION)


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The keyed RSVP table's current rows in their nine flat columns."""
    return current_rsvps(spark, root).select(*[c for c, _ in rsvp.FLAT_FIELDS])


def event_attendance(current: DataFrame) -> DataFrame:
    """Per event: its latest name, how many said yes and no, and how many people are expected, guests included.

    Only current versions count, so what an earlier answer had added is gone, also where the RSVP has moved to another event.
    """
    yes = F.col("response") == "yes"
    return current.where("event_id IS NOT NULL").groupBy("event_id").agg(
        F.max_by("event_name", F.struct(*VERSION)).alias("event_name"), F.count_if(yes).alias("yes_count"),
        F.count_if(F.col("response") == "no").alias("no_count"),
        F.coalesce(F.sum(F.when(yes, 1 + F.coalesce("guests", F.lit(0)))), F.lit(0)).alias("expected"))


def rsvp_history(versions: DataFrame) -> DataFrame:
    """What each RSVP answered, and from when until when: one row for every change of response or guests.

    Versions without ``mtime`` are left out; of several with the same one, the last in the log counts.
    """
    last = versions.where("mtime IS NOT NULL").groupBy("rsvp_id", "mtime").agg(
        F.max_by(F.struct("response", "guests"), F.struct("partition", "offset")).alias("answer"))
    of_rsvp = Window.partitionBy("rsvp_id").orderBy("mtime")
    before = F.lag("answer").over(of_rsvp)
    changes = last.select("*", before.alias("before")).where("before IS NULL OR NOT before <=> answer")
    return changes.select("rsvp_id", F.col("mtime").alias("valid_from"), F.lead("mtime").over(of_rsvp).alias("valid_to"), "answer.*")


# Clean intake.

def clean_ingest(records: DataFrame, accepted: str, quarantine: str, checkpoint: str, name: str | None = None,
                 trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Write every different payload once: usable ones to ``accepted``, the others to ``quarantine`` with the reason.

    A payload is known by a digest that the stream's state keeps for good, so it is
    found again whenever it is redelivered; with many payloads, Spark's RocksDB state store
    holds them on disk. Each batch has folders of its own, which it replaces when it is repeated after a failure.
    """
    text = rsvp.payload_text()
    payloads = (records.select(text.alias("value")).withColumn("digest", F.unhex(F.sha2("value", 256)))
                .dropDuplicates(["digest"]).drop("digest"))
    decoded = rsvp.decode(payloads, keep=("value",), schema="rsvp_id bigint", columns=("rsvp_id",))
    reason = (F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "empty").when(~F.col("__ok"), "malformed")
              .when(F.col("rsvp_id").isNull(), "no_id"))
    checked = decoded.select("value", reason.alias("reason"), "rsvp_id")

    def store(batch: DataFrame, number: int) -> None:
        # Spark writes the stream's own id there when the checkpoint is new.
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        batch = batch.persist()
        batch.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{accepted}/stream={stream}/batch={number}")
        batch.where("reason IS NOT NULL").drop("rsvp_id").write.mode("overwrite").parquet(f"{quarantine}/stream={stream}/batch={number}")
        batch.unpersist()

    writer = checked.writeStream.outputMode("append").foreachBatch(store)
    return _start(writer, checkpoint, name, trigger, available_now)


def read_ingested(spark: SparkSession, accepted: str, quarantine: str) -> DataFrame:
    """Both outputs of :func:`clean_ingest` together; the reason is NULL for accepted payloads."""
    good = spark.read.schema("value string, rsvp_id bigint").parquet(accepted)
    bad = spark.read.schema("value string, reason string").parquet(quarantine)
    return good.unionByName(bad, allowMissingColumns=True).select("value", "reason", "rsvp_id")


# Topics.

def topic_counts(records: DataFrame, size: str = "1 hour", time_col: str = "timestamp") -> DataFrame:
    """How many different RSVPs each group topic drew per window of record time.

    A topic counts once per RSVP and window, however often the record is redelivered, updated or lists it.
    """
    decoded = rsvp.decode(records, keep=(time_col,), schema=rsvp.TOPICS_DDL, columns=("rsvp_id", "group"))
    topics = decoded.where(F.col("__ok") & F.col("rsvp_id").isNotNull()).select(
        F.window(time_col, size).alias("window"), "rsvp_id", F.explode("group.group_topics.urlkey").alias("topic"))
    once = topics.where("topic IS NOT NULL").dropDuplicates(["window", "topic", "rsvp_id"])
    return _flat_window(once.groupBy("window", "topic").count(), "topic")


def top_topics(counts: DataFrame, k: int = 5) -> DataFrame:
    """The topics ranked at most ``k`` in their window; equal numbers share a rank and the next one skips."""
    ranked = top_k_per_group(counts.withColumnRenamed("count", "rsvps"), ["window_start"], [F.col("rsvps").desc()], k)
    return ranked.select("window_start", "window_end", "topic", "rsvps", "rk")


def group_leaderboard(table: DataFrame, k: int = 10) -> DataFrame:
    """Groups with the most RSVPs in the keyed table, ties by group id."""
    per = (table.where(F.col("group_id").isNotNull()).groupBy("group_id")
           .agg(F.max("group_name").alias("group_name"), F.count(F.lit(1)).alias("rsvps")))
    return per.orderBy(F.col("rsvps").desc(), F.col("group_id").asc()).limit(k)


def event_time(records: DataFrame) -> DataFrame:
    """Each parsed RSVP's event start in epoch milliseconds and as a timestamp."""
    decoded = rsvp.decode(records, schema=rsvp.EVENT_TIME_DDL, columns=("rsvp_id", "event")).where(F.col("__ok"))
    return decoded.select("rsvp_id", F.col("event.time").alias("event_time_ms"),
                          F.timestamp_millis(F.col("event.time")).alias("event_time"))


def fan_out(records: DataFrame, archive_path: str, counts_path: str, checkpoint_root: str,
            name_prefix: str = "rsvp", trigger: str | None = None,
            available_now: bool = False) -> list[StreamingQuery]:
    """Two independent queries over one source definition: the raw archive and the window count."""
    archive_q = archive(records, archive_path, f"{checkpoint_root}/archive", name=f"{name_prefix}_archive",
                        trigger=trigger, available_now=available_now)
    counts_q = write_complete(volume(records), counts_path, f"{checkpoint_root}/volume",
                              order=("window_start",), name=f"{name_prefix}_volume", trigger=trigger,
                              available_now=available_now)
    return [archive_q, counts_q]
