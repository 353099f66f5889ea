"""The analysts' sales table: every receipt line of three sources, each purchase once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import events as E
from cartlake.operators.validate import line_fields

FACT_COLUMNS = ["source", "message_id", "event_pos", "store_id", "user_id", "sold_at", "ean",
                "product_name", "quantity", "amount"]


def receipt_events(messages: DataFrame) -> DataFrame:
    """Each event that has receipt lines, with shopper, time and its validated lines as one array.

    ``messages`` needs ``message_id``, ``value``, ``source`` and ``delivered_at``. Unreadable
    messages give one row with ``event_pos`` null and their text in ``rejected_value``, so
    that a payload is parsed once for both.
    """
    parsed = E.with_events(messages, event_schema=S.SALES_FACT_VIEW)
    readable = F.col(E.EVENTS).isNotNull()
    rows = parsed.select("message_id", "source", "delivered_at", readable.alias("readable"),
                         F.when(~readable, F.col("value")).alias("rejected_value"),
                         F.posexplode_outer(E.EVENTS).alias("event_pos", "event"))
    p = F.col("event.properties")

    def line(row: Column) -> Column:
        f = line_fields(p["storeId"], row["ean"], row["amount"], row["quantity"])
        return F.struct(*(f[c].alias(c) for c in ("ean", "quantity", "amount")))

    return (rows.where(~F.col("readable") | (F.size(p["finalReceipt"]["entities"]) > 0))
            .select("message_id", "source", "delivered_at", "readable", "rejected_value",
                    F.col("event_pos").cast("int").alias("event_pos"),
                    R.int_rule(p["storeId"]).alias("store_id"), p["userId"].alias("user_id"),
                    R.epoch_ms_to_timestamp(p["timestamp"]).alias("sold_at"),
                    F.transform(p["finalReceipt"]["entities"], line).alias("lines")))


def first_deliveries(events: DataFrame) -> DataFrame:
    """The events of :func:`receipt_events` without purchases delivered again.

    Events with the same shopper and time are one purchase; the one delivered first stays
    (of equals, the least message id, then the least position). Events without a shopper or
    time always stay. The first delivery is found by an aggregation, partly on the map
    side, so a purchase sent very often does not gather in one task.
    """
    known = F.col("user_id").isNotNull() & F.col("sold_at").isNotNull()
    order = F.struct("delivered_at", "message_id", "event_pos")
    rest = [c for c in events.columns if c not in ("user_id", "sold_at")]
    first = (events.where(known).groupBy("user_id", "sold_at")
             .agg(F.min_by(F.struct(*rest), order).alias("first"))
             .select("user_id", "sold_at", "first.*"))
    return events.where(~known).unionByName(first)


def sales_facts(events: DataFrame, stored_lines: DataFrame, stored_scans: DataFrame,
                catalog: DataFrame) -> DataFrame:
    """One row per receipt line of delivered events and of the stored tables.

    A stored line carries no time; it takes the latest scan time of its event. ``catalog``
    gives each barcode's ``product_name``.
    """
    delivered = first_deliveries(events).select(
        "source", "message_id", "event_pos", "store_id", "user_id", "sold_at", F.inline("lines"))
    times = stored_scans.groupBy("message_id", "event_pos").agg(F.max("scanned_at").alias("sold_at"))
    stored = (stored_lines.join(times, ["message_id", "event_pos"], "left")
              .select(F.lit("stored").alias("source"), "message_id", "event_pos", "store_id",
                      F.lit(None).cast("string").alias("user_id"), "sold_at", "ean", "quantity", "amount"))
    return (delivered.unionByName(stored).join(catalog.select("ean", "product_name"), "ean", "left")
            .select(*FACT_COLUMNS))
