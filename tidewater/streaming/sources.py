"""Streams of message-log records.

:func:`kafka_records` subscribes to a topic. :func:`file_records` streams
Parquet files holding the same columns, oldest first, which is how the jobs
are run where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_DDL = ("key binary, value binary, topic string, `partition` int, `offset` bigint, "
              "`timestamp` timestamp, timestampType int")


def kafka_records(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, tolerating offsets that aged out."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def file_records(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A stream of the record files in ``folder`` (optionally those matching ``glob``), oldest first."""
    reader = spark.readStream.schema(RECORD_DDL).option("latestFirst", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_records(spark: SparkSession, data_dir: str, name: str = "rsvp_records",
                  max_files: int | None = None) -> DataFrame:
    """The record stream of one table of a data folder, be it one file or a folder of them."""
    # A stream may start at a single file only if the path is a pattern, here one that matches nothing but the table.
    return file_records(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", max_files=max_files)
