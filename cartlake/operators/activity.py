"""Message- and event-level analytics: duplicates, lateness, sessions, versions, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.functions.text import sha256_hex
from cartlake.operators import events as E


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Readable payload texts published more than once, told apart by their SHA-256 digests.

    Digest and readability are found where a payload is read. Only the digest is shuffled,
    never the text, and copies are partly counted before that.
    """
    readable = E.readable_messages(records, "msg_value").select(
        "message_id", "topic", "published_at", sha256_hex(F.col("msg_value")).alias("digest"))
    return readable.groupBy("digest").agg(
        F.min_by("message_id", F.struct("published_at", "message_id")).alias("first_message_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.size(F.collect_set("topic")).cast("bigint").alias("n_topics"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ).where(F.col("n_copies") > 1).drop("digest")


def late_messages(messages: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Messages published more than ``max_delay_seconds`` after their latest event time."""
    m = E.with_events(messages.select("message_id", "published_at", "value"),
                      event_schema=S.ACTIVITY_VIEW)
    event_at = F.array_max(F.transform(E.EVENTS, lambda e: R.epoch_ms_to_timestamp(
        e["properties"]["timestamp"])))
    r = m.select("message_id", "published_at", event_at.alias("event_at")) \
        .where(F.col("event_at").isNotNull())
    delay = (F.unix_micros("published_at") - F.unix_micros("event_at"))
    # whole seconds, rounded toward zero
    delay_s = F.when(delay >= 0, F.floor(delay / 1_000_000)).otherwise(F.ceil(delay / 1_000_000))
    return (r.withColumn("delay_seconds", delay_s.cast("bigint"))
            .where(F.col("delay_seconds") > max_delay_seconds))


def shopper_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each shopper's events, split by more than ``gap_minutes`` of inactivity.

    ``events`` has ``user_id``, ``event_at`` and ``tracking_type``. To keep a
    very active shopper from landing in one task, events are first sessioned
    within (shopper, clock hour): a window per hour bucket flags gaps and
    numbers segments. The segments (at most a few per shopper-hour, so bounded
    by time, not by event count) are then stitched per shopper: a segment
    continues the previous session when it starts within ``gap_minutes`` of
    the previous segment's end.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    e = (events.where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
         .select("user_id", "event_at", "tracking_type",
                 F.date_trunc("hour", "event_at").alias("bucket")))
    w = Window.partitionBy("user_id", "bucket").orderBy("event_at")
    prev = F.lag("event_at").over(w)
    starts = F.when(prev.isNull() | (F.unix_micros("event_at") - F.unix_micros(prev) > gap_us), 1) \
        .otherwise(0)
    segments = (e.withColumn("seg", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_id", "bucket", "seg")
                .agg(F.min("event_at").alias("seg_start"), F.max("event_at").alias("seg_end"),
                     F.count(F.lit(1)).alias("n_events"),
                     F.count_if(F.col("tracking_type") == "FinalReceipt").alias("n_receipts")))
    ws = Window.partitionBy("user_id").orderBy("seg_start")
    prev_end = F.lag("seg_end").over(ws)
    new_session = F.when(prev_end.isNull()
                         | (F.unix_micros("seg_start") - F.unix_micros(prev_end) > gap_us), 1).otherwise(0)
    numbered = segments.withColumn(
        "session", F.sum(new_session).over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("seg_start").alias("session_start"),
        F.max("seg_end").alias("session_end"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.sum("n_receipts").cast("bigint").alias("n_receipts"),
    ).drop("session")


def event_rows(messages: DataFrame) -> DataFrame:
    """One row per event with typed time, shopper, app version and tracking type."""
    ev = E.explode_events(E.with_events(messages, event_schema=S.ACTIVITY_VIEW))
    p = F.col("p")
    return ev.select(
        "message_id", "event_pos",
        p["userId"].alias("user_id"),
        p["trackingType"].alias("tracking_type"),
        p["appVersion"].alias("app_version"),
        R.epoch_ms_to_timestamp(p["timestamp"]).alias("event_at"),
    )


def app_version_usage(events: DataFrame) -> DataFrame:
    """Daily events, distinct shoppers and receipts per app version."""
    return events.groupBy("app_version", F.to_date("event_at").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.count_if(F.col("tracking_type") == "FinalReceipt").alias("n_receipts"),
    )


def schema_drift_fields(messages: DataFrame, known: T.StructType) -> DataFrame:
    """Property names that ``known`` (an event schema) does not declare, with counts and times.

    The properties object is read as a string map so its keys are visible
    whatever they are; declared names are removed with ``array_except``.
    A key repeated within one object counts once.
    """
    props = known["properties"].dataType
    declared = F.array(*[F.lit(n) for n in props.fieldNames()])
    loose = T.StructType([T.StructField(
        "properties", T.MapType(T.StringType(), T.StringType()), True)])
    # One parse: the same readability rule as every job, with the properties
    # object read as a map so that any key is visible.
    ev = E.explode_events(E.with_events(messages, event_schema=loose),
                          keep=["message_id", "published_at"])
    fields = ev.select("message_id", "published_at", F.explode(
        F.array_distinct(F.array_except(F.map_keys("p"), declared))).alias("field_name"))
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("message_id").alias("n_messages"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )
