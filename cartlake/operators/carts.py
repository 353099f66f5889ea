"""Cart analytics: net quantities, reconciliation with receipts, removals, pace, names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.functions.text import display_form
from cartlake.operators import events as E


def net_cart_quantities(scans: DataFrame) -> DataFrame:
    """Per event and barcode: units added, removed, unknown, and net units."""
    return scans.groupBy("message_id", "event_pos", "ean").agg(
        F.count_if(F.col("added")).alias("n_added"),
        F.count_if(~F.col("added")).alias("n_removed"),
        F.count_if(F.col("added").isNull()).alias("n_unknown"),
    ).withColumn("net_units", F.col("n_added") - F.col("n_removed"))


def _reconcile(units: DataFrame) -> DataFrame:
    """Status per key from per-key ``net_units``, ``billed_units`` and store."""
    return units.withColumn(
        "status",
        F.when(F.col("net_units") == F.col("billed_units"), "match")
        .when(F.col("net_units") > F.col("billed_units"), "unbilled")
        .otherwise("unscanned"),
    )


def scan_receipt_reconciliation(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Net scanned units against billed quantity per receipt event and barcode.

    For separate scan and line tables: both sides are tagged and unioned, and
    one aggregation on ``(message_id, event_pos, ean)`` produces both counts,
    so there is one shuffle and no join.
    """
    key = ["message_id", "event_pos", "ean"]
    s = scans.where(F.col("ean").isNotNull()).select(
        *key, "store_id", F.when(F.col("added"), 1).when(~F.col("added"), -1).otherwise(0)
        .alias("unit"), F.lit(None).cast("int").alias("quantity"))
    ln = lines.where(F.col("ean").isNotNull()).select(
        *key, "store_id", F.lit(0).alias("unit"), "quantity")
    return _reconcile(s.unionByName(ln).groupBy(*key).agg(
        F.max("store_id").alias("store_id"),
        F.sum("unit").cast("bigint").alias("net_units"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("billed_units")))


def reconcile_in_messages(frame: DataFrame) -> DataFrame:
    """As :func:`scan_receipt_reconciliation`, from the per-message scan and line arrays.

    Scans and lines of a message are tagged inside its row and exploded
    together, so the payload is parsed once and the only shuffle is the
    aggregation (partially aggregated on the map side).
    """
    key = ["message_id", "event_pos", "ean"]
    tagged = F.concat(
        F.transform("scans", lambda s: F.struct(
            s["event_pos"].alias("event_pos"), s["ean"].alias("ean"),
            s["store_id"].alias("store_id"),
            F.when(s["added"], 1).when(~s["added"], -1).otherwise(0).alias("unit"),
            F.lit(None).cast("int").alias("quantity"))),
        F.transform("lines", lambda l: F.struct(
            l["event_pos"].alias("event_pos"), l["ean"].alias("ean"),
            l["store_id"].alias("store_id"), F.lit(0).alias("unit"),
            l["quantity"].alias("quantity"))))
    rows = frame.select("message_id", F.inline(tagged)).where(F.col("ean").isNotNull())
    return _reconcile(rows.groupBy(*key).agg(
        F.max("store_id").alias("store_id"),
        F.sum("unit").cast("bigint").alias("net_units"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("billed_units"))
    ).select(*key, "store_id", "net_units", "billed_units", "status")


def trip_units(frame: DataFrame) -> DataFrame:
    """Per event with scans: scans, removals, and units scanned but not billed or the reverse.

    ``frame`` holds each message's scans and lines as arrays, so an event is counted inside
    its message's row, without a join or a shuffle.
    """
    def of_event(rows: str, pos: Column) -> Column:
        return F.filter(rows, lambda r: r["event_pos"] == pos)

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0).cast("bigint"), lambda n, r: n + F.coalesce(value(r), F.lit(0)))

    events = frame.select("message_id", "scans", "lines", F.explode(
        F.array_distinct(F.transform("scans", lambda s: s["event_pos"]))).alias("event_pos"))
    events = events.select("message_id", "event_pos", of_event("scans", F.col("event_pos")).alias("scans"),
                           of_event("lines", F.col("event_pos")).alias("lines"))
    eans = F.array_distinct(F.filter(F.concat(F.transform("scans", lambda s: s["ean"]),
                                              F.transform("lines", lambda l: l["ean"])), lambda e: e.isNotNull()))

    def surplus(ean: Column) -> Column:
        scanned = total(F.filter("scans", lambda s: s["ean"] == ean),
                        lambda s: F.when(s["added"], 1).when(~s["added"], -1))
        return scanned - total(F.filter("lines", lambda l: l["ean"] == ean), lambda l: l["quantity"])

    none = F.lit(0).cast("bigint")
    return (events.withColumn("surplus", F.transform(eans, surplus)).select(
        "message_id", "event_pos", F.array_max(F.transform("scans", lambda s: s["store_id"])).alias("store_id"),
        F.size("scans").cast("bigint").alias("n_scans"),
        F.size(F.filter("scans", lambda s: ~s["added"])).cast("bigint").alias("n_removed"),
        total(F.col("surplus"), lambda n: F.greatest(n, none)).alias("unbilled_units"),
        total(F.col("surplus"), lambda n: F.greatest(-n, none)).alias("unscanned_units")))


def _mode_then_least(value: str, count: str):
    # Most frequent value; ties go to the least in code point order.
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("n"), F.col(value).alias("v")))


def removal_rates_by_product(scans: DataFrame) -> DataFrame:
    """Per barcode: added and removed scans, removal rate and the usual product name."""
    s = scans.where(F.col("ean").isNotNull() & F.col("added").isNotNull())
    per_name = s.groupBy("ean", "product_name").agg(
        F.count_if(F.col("added")).alias("a"), F.count_if(~F.col("added")).alias("r"),
        F.count(F.lit(1)).alias("n"))
    # Non-null names first, then the most frequent, then the least text.
    usual_name = F.min_by(F.col("product_name"), F.struct(
        F.col("product_name").isNull().alias("missing"), (-F.col("n")).alias("n"),
        F.col("product_name").alias("v")))
    return per_name.groupBy("ean").agg(
        usual_name.alias("product_name"),
        F.sum("a").alias("n_added"), F.sum("r").alias("n_removed"),
    ).select(
        "ean", "product_name",
        F.col("n_added").cast("bigint").alias("n_added"),
        F.col("n_removed").cast("bigint").alias("n_removed"),
        F.when(F.col("n_added") > 0, F.col("n_removed") / F.col("n_added")).cast("double")
        .alias("removal_rate"),
    )


def scan_intervals_by_store(messages: DataFrame) -> DataFrame:
    """Median and greatest gap in seconds between consecutive scans of a trip, per store.

    Each event's scan times are sorted and differenced inside the event row, so
    no window over a shuffled scan table is needed.
    """
    ev = E.explode_events(E.with_events(messages, event_schema=S.SCAN_TIMES_VIEW))
    p = F.col("p")
    times = F.array_sort(F.filter(
        F.transform(p["shoppingCartEvents"],
                    lambda c: F.unix_seconds(R.epoch_ms_to_timestamp(c["timestamp"]))),
        lambda t: t.isNotNull()))
    per_event = ev.select(R.int_rule(p["storeId"]).alias("store_id"), times.alias("t"))
    gaps = F.transform(F.slice("t", 2, F.size("t") - 1),
                       lambda x, i: x - F.element_at("t", i + 1))
    g = per_event.where(F.size("t") > 1).select("store_id", F.explode(gaps).alias("gap"))
    return g.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile("gap", 0.5).cast("double").alias("median_gap_seconds"),
        F.max("gap").cast("bigint").alias("max_gap_seconds"),
    )


def product_name_catalog(scans: DataFrame) -> DataFrame:
    """One display name per barcode: the most frequent normalised name of its scans.

    Names are compared in Unicode NFC form without surrounding white space
    (an Arrow-batched pandas UDF, since Spark has no Unicode normalisation).
    Counting per (barcode, form) first keeps the per-barcode step small.
    """
    # Count raw spellings first (map-side partial aggregation), so the Python
    # normaliser sees each distinct (barcode, name) once, not every scan.
    raw = (scans.where(F.col("ean").isNotNull() & F.col("product_name").isNotNull())
           .groupBy("ean", "product_name").agg(F.count(F.lit(1)).alias("n_raw")))
    s = (raw.select("ean", "n_raw", display_form(F.col("product_name")).alias("form"))
         .where(F.length("form") > 0))
    per_form = s.groupBy("ean", "form").agg(F.sum("n_raw").alias("n"))
    return per_form.groupBy("ean").agg(
        _mode_then_least("form", "n").alias("product_name"),
        F.count(F.lit(1)).alias("n_names"),
        F.sum("n").cast("bigint").alias("n_scans"),
    )


__all__ = ["net_cart_quantities", "scan_receipt_reconciliation", "reconcile_in_messages", "trip_units",
           "removal_rates_by_product",
           "scan_intervals_by_store", "product_name_catalog"]
