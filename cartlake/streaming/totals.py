"""Streaming sales totals: running per-store totals and hourly event-time windows.

Both aggregate per receipt event first, inside the message row (an event's
lines are in its own payload), so the stateful aggregation sees one row per
receipt rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import events as E
from cartlake.operators.receipts import _sum_valid

#: How far a device clock may run ahead of the publish time.
CLOCK_TOLERANCE = "1 hour"


def receipt_sales(messages: DataFrame) -> DataFrame:
    """Per event with receipt lines: store, receipt time (FinalReceipt only), value and lines."""
    ev = E.explode_events(E.with_events(messages.select("message_id", "published_at", "value"),
                                        event_schema=S.SALES_VIEW), ["message_id", "published_at"])
    p = F.col("p")
    entities = p["finalReceipt"]["entities"]
    return ev.where(F.size(entities) > 0).select(
        "message_id", "event_pos", "published_at",
        R.int_rule(p["storeId"]).alias("store_id"),
        F.when(p["trackingType"] == "FinalReceipt",
               R.epoch_ms_to_timestamp(p["timestamp"])).alias("receipt_at"),
        _sum_valid(F.transform(entities, lambda l: R.amount_rule(l["amount"]))).alias("amount"),
        F.size(entities).cast("bigint").alias("n_lines"),
    )


def running_totals(sales: DataFrame) -> DataFrame:
    """Running count-once total and line count per store (state kept per store)."""
    return sales.groupBy("store_id").agg(
        F.sum("amount").cast(S.MONEY_SUM).alias("total_amount"),
        F.sum("n_lines").cast("bigint").alias("n_lines"))


def dated_ahead() -> Column:
    """Whether a receipt is dated more than ``CLOCK_TOLERANCE`` after its message was published."""
    limit = F.col("published_at") + F.expr(f"INTERVAL {CLOCK_TOLERANCE}")
    return F.coalesce(F.col("receipt_at") > limit, F.lit(False))


def receipts_dated_ahead(sales: DataFrame) -> DataFrame:
    """Receipts dated more than ``CLOCK_TOLERANCE`` after their message was published."""
    return sales.where(dated_ahead())


def hourly_windows(sales: DataFrame, watermark: str | None = None) -> DataFrame:
    """Count-once value and receipts per store and UTC clock hour of the receipt.

    Without ``watermark`` every window stays open, so late records of any age
    still count. With it (for example ``"2 hours"``), a window is finalised and
    emitted once the watermark passes its end, and later records are dropped.
    Receipts that :func:`receipts_dated_ahead` returns are then left out, since one
    wrong clock would close the windows of all others.
    """
    s = sales.where(F.col("store_id").isNotNull() & F.col("receipt_at").isNotNull())
    if watermark:
        s = s.where(~dated_ahead()).withWatermark("receipt_at", watermark)
    return s.groupBy("store_id", F.window("receipt_at", "1 hour").alias("w")).agg(
        F.sum("amount").cast(S.MONEY_SUM).alias("total_amount"),
        F.count(F.lit(1)).alias("n_receipts"),
    ).select("store_id", F.col("w.start").alias("window_start"), "total_amount", "n_receipts")


def append_changes(path: str):
    """``foreachBatch`` writer for update-mode aggregations: append changed rows.

    Each micro-batch appends only the groups it changed, tagged with its
    batch id, so a batch's write follows its input rather than the size of
    the whole result. :func:`latest_rows` reads the current result back.
    Overwriting by batch id makes a replayed batch replace its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current result of an update-mode aggregation: each group's row from its latest batch."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
