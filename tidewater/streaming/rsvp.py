"""The RSVP payload: its schema and how records are decoded.

The schema is declared, not inferred from a sample, so fields that a sample
lacks are never lost. A payload "parses" when its text is one JSON object;
then its fields are matched by name (absent or unknown ones are NULL). Text
that is truncated, empty or not an object gives NULL in every payload column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOAD_DDL = (
    "rsvp_id bigint, mtime bigint, visibility string, response string, guests bigint, "
    "venue struct<venue_id:bigint,venue_name:string,lon:double,lat:double>, "
    "member struct<member_id:bigint,member_name:string,photo:string>, "
    "event struct<event_id:string,event_name:string,time:bigint,event_url:string>, "
    "`group` struct<group_id:bigint,group_name:string,group_urlname:string,group_city:string,"
    "group_country:string,group_lon:double,group_lat:double,"
    "group_topics:array<struct<urlkey:string,topic_name:string>>>"
)
PAYLOAD_COLUMNS = ("rsvp_id", "mtime", "visibility", "response", "guests", "venue", "member", "event", "group")

# Narrower payload schemas for jobs that read a few fields: the parser then
# builds only those values. Whether a payload parses does not depend on them.
COUNTRY_DDL = "`group` struct<group_country:string>"
EVENT_TIME_DDL = "rsvp_id bigint, event struct<time:bigint>"
FLAT_SOURCE_DDL = ("rsvp_id bigint, mtime bigint, response string, guests bigint, member struct<member_id:bigint,member_name:string>, "
                   "`group` struct<group_id:bigint,group_name:string,group_city:string,group_country:string>, "
                   "event struct<event_id:string,event_name:string,time:bigint>")
TOPICS_DDL = "rsvp_id bigint, `group` struct<group_topics:array<struct<urlkey:string>>>"

# The flat, keyed form of an RSVP: target column and the payload field it comes from.
FLAT_FIELDS = (
    ("rsvp_id", "rsvp_id"),
    ("member_id", "member.member_id"),
    ("member_name", "member.member_name"),
    ("group_id", "group.group_id"),
    ("group_name", "group.group_name"),
    ("group_city", "group.group_city"),
    ("group_country", "group.group_country"),
    ("event_name", "event.event_name"),
    ("event_time", "event.time"),
)


def infer_schema(spark: SparkSession, sample_path: str) -> str:
    """A payload schema inferred from sample JSON lines, as a DDL string.

    For exploring a new feed only: fields the sample lacks are missing from the
    result, so the jobs use the declared :data:`PAYLOAD_DDL`.
    """
    fields = spark.read.json(sample_path).schema.fields
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def payload_text(value: Column | str = "value") -> Column:
    """The record value decoded as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


COMPLETE = "__complete"


def _parsed(text: Column, schema: str) -> Column:
    """The text's fields and COMPLETE, true if the text is one complete JSON object and nothing else.

    The parser stops at the end of the first value. So a last field is put in
    before the text's last brace; the parser meets it in the outermost object only if
    that brace ends the object it has been reading from the start.
    """
    body = F.regexp_extract(text, r"(?s)^\s*(\{.*)\}\s*$", 1)
    comma = F.when(body.rlike(r"^\{\s*$"), "").otherwise(",")
    marked = F.when(body != "", F.concat(body, comma, F.lit(f'"{COMPLETE}":true}}')))
    return F.from_json(marked, f"{schema}, {COMPLETE} boolean", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def decode(records: DataFrame, keep: tuple[str, ...] = (), schema: str = PAYLOAD_DDL,
           columns: tuple[str, ...] = PAYLOAD_COLUMNS) -> DataFrame:
    """Records to payload ``columns`` plus ``__ok`` (the payload parsed), with any ``keep`` columns.

    ``schema`` may name only the fields a job reads (``columns`` are its top-level names).

    Complete objects keep the fields that fit the schema; text that is truncated, empty, not an
    object or goes on after it gives NULL in every payload column.
    """
    text = payload_text()
    parsed = records.select(*keep, _parsed(text, schema).alias("__p"))
    ok = F.coalesce(F.col(f"__p.{COMPLETE}"), F.lit(False))
    flagged = parsed.select(*keep, "__p", ok.alias("__ok"))
    return flagged.select(*keep, "__ok", *[F.when(F.col("__ok"), F.col(f"__p.`{c}`")).alias(c)
                                          for c in columns])
