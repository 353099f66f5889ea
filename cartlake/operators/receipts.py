"""Receipt headers and the store, shopper and product analytics built on them.

A receipt header is one FinalReceipt event. Its line total is summed inside
the event's row from the event's own lines, so headers need no join with the
line table. Per-store statistics group by store (a shuffle after map-side
partial aggregation); exact medians use ``percentile``, whose buffer holds a
count per distinct value, so it is bounded by the value domain, not by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import events as E


def _sum_valid(amounts: Column) -> Column:
    """Sum of non-null decimals of an array; null when none is valid."""
    valid = F.filter(amounts, lambda a: a.isNotNull())
    total = F.aggregate(valid, F.lit(0).cast(S.MONEY_SUM),
                        lambda acc, a: (acc + a).cast(S.MONEY_SUM))
    return F.when(F.size(valid) > 0, total)


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def receipt_headers(messages: DataFrame) -> DataFrame:
    """One row per FinalReceipt event with store, shopper, times, stated totals and counts."""
    ev = E.explode_events(E.with_events(messages, event_schema=S.RECEIPT_HEADER_VIEW))
    p = F.col("p")
    entities = p["finalReceipt"]["entities"]
    return ev.where(p["trackingType"] == "FinalReceipt").select(
        "message_id", "event_pos",
        R.int_rule(p["storeId"]).alias("store_id"),
        p["userId"].alias("user_id"),
        R.epoch_ms_to_timestamp(p["timestamp"]).alias("receipt_at"),
        R.epoch_ms_to_timestamp(p["shoppingTripStartedTimestamp"]).alias("trip_started_at"),
        R.epoch_ms_to_timestamp(p["shoppingTripEndedTimestamp"]).alias("trip_ended_at"),
        R.amount_rule(p["finalReceipt"]["totalAmount"]).alias("stated_total"),
        R.amount_rule(p["finalReceipt"]["totalDiscount"]).alias("stated_discount"),
        _sum_valid(F.transform(entities, lambda l: R.amount_rule(l["amount"]))).alias("line_total"),
        _count(entities).alias("n_lines"),
        _count(p["shoppingCartEvents"]).alias("n_cart_events"),
    )


def receipt_total_check(messages: DataFrame) -> DataFrame:
    """Receipts whose stated total differs from line amounts minus the stated discount.

    Only receipts with a stated total and discount and no invalid line amount
    are checked; a receipt with no lines has a line sum of 0.
    """
    ev = E.explode_events(E.with_events(messages, event_schema=S.RECEIPT_HEADER_VIEW))
    p = F.col("p")
    amounts = F.transform(p["finalReceipt"]["entities"], lambda l: R.amount_rule(l["amount"]))
    r = ev.where(p["trackingType"] == "FinalReceipt").select(
        "message_id", "event_pos",
        R.int_rule(p["storeId"]).alias("store_id"),
        R.amount_rule(p["finalReceipt"]["totalAmount"]).alias("stated_total"),
        R.amount_rule(p["finalReceipt"]["totalDiscount"]).alias("stated_discount"),
        F.coalesce(_sum_valid(amounts), F.lit(0).cast(S.MONEY_SUM)).alias("line_sum"),
        F.coalesce(F.exists(amounts, lambda a: a.isNull()), F.lit(False)).alias("has_invalid"),
    )
    expected = (F.col("line_sum") - F.col("stated_discount")).cast(S.MONEY_SUM)
    return (
        r.where(F.col("stated_total").isNotNull() & F.col("stated_discount").isNotNull()
                & ~F.col("has_invalid"))
        .select("message_id", "event_pos", "store_id", "stated_total",
                expected.alias("expected_total"))
        .withColumn("difference", (F.col("stated_total") - F.col("expected_total")).cast(S.MONEY_SUM))
        .withColumn("matches", F.col("difference") == 0)
    )


def daily_store_totals(headers: DataFrame) -> DataFrame:
    """Count-once value and receipt count per store and UTC calendar day of the receipt."""
    return headers.groupBy("store_id", F.to_date("receipt_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("line_total").cast(S.MONEY_SUM).alias("total_amount"),
    )


def rolling_7day_store_sales(daily: DataFrame) -> DataFrame:
    """Each store-day's total and the total of the trailing seven calendar days.

    A range window over the day number, partitioned by store: days without
    rows add nothing, and each store's days are sorted once.
    """
    d = daily.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    day = F.unix_date("sale_date")
    w = Window.partitionBy("store_id").orderBy(day).rangeBetween(-6, 0)
    return d.select("store_id", "sale_date", "total_amount",
                    F.sum("total_amount").over(w).cast(S.MONEY_SUM).alias("total_7d"))


def store_daily_rank(daily: DataFrame) -> DataFrame:
    """Stores ranked by count-once value per day (ties share a rank, next rank skips)."""
    d = daily.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull()
                    & F.col("total_amount").isNotNull())
    w = Window.partitionBy("sale_date").orderBy(F.col("total_amount").desc())
    return d.select("sale_date", "store_id", "total_amount",
                    F.rank().over(w).cast("int").alias("day_rank"))


def top_products_per_store(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest count-once value per store (ties by barcode)."""
    per = (lines.where(F.col("store_id").isNotNull() & F.col("ean").isNotNull()
                       & F.col("amount").isNotNull())
           .groupBy("store_id", "ean").agg(F.sum("amount").cast(S.MONEY_SUM).alias("total_amount")))
    w = Window.partitionBy("store_id").orderBy(F.col("total_amount").desc(), F.col("ean").asc())
    return (per.withColumn("sales_rank", F.row_number().over(w).cast("int"))
            .where(F.col("sales_rank") <= n)
            .select("store_id", "sales_rank", "ean", "total_amount"))


def _median(c: str) -> Column:
    return F.percentile(F.col(c), 0.5)


def trip_durations_by_store(headers: DataFrame) -> DataFrame:
    """Trips, mean and median trip minutes per store."""
    h = headers.where(F.col("trip_started_at").isNotNull() & F.col("trip_ended_at").isNotNull()
                      & (F.col("trip_ended_at") >= F.col("trip_started_at")))
    minutes = ((F.unix_seconds("trip_ended_at") - F.unix_seconds("trip_started_at")) / 60.0)
    return h.select("store_id", minutes.alias("m")).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("m").alias("mean_minutes"),
        _median("m").cast("double").alias("median_minutes"),
    )


def checkout_latency(messages: DataFrame) -> DataFrame:
    """Seconds from a trip's last scan (not after its end) to the trip end, per store.

    A receipt's scans are in the same event, so the last scan time is taken
    inside the event row: no join between receipts and scans is needed.
    """
    ev = E.explode_events(E.with_events(messages, event_schema=S.CHECKOUT_VIEW))
    p = F.col("p")
    r = ev.where(p["trackingType"] == "FinalReceipt").select(
        R.int_rule(p["storeId"]).alias("store_id"),
        R.epoch_ms_to_timestamp(p["shoppingTripEndedTimestamp"]).alias("ended"),
        F.transform(p["shoppingCartEvents"],
                    lambda c: R.epoch_ms_to_timestamp(c["timestamp"])).alias("times"),
    )
    last = F.array_max(F.filter("times", lambda t: t.isNotNull() & (t <= F.col("ended"))))
    lat = r.where(F.col("ended").isNotNull()).select(
        "store_id", (F.unix_seconds("ended") - F.unix_seconds(last)).alias("s"))
    return lat.where(F.col("s").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        _median("s").cast("double").alias("median_seconds"),
        # ceil(0.9 n)-th smallest value: the discrete (nearest-rank) percentile,
        # aggregated as value counts rather than a list of every latency
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY s)").cast("bigint").alias("p90_seconds"),
    )


def shopper_visits(headers: DataFrame) -> DataFrame:
    """Per shopper: receipts, distinct stores, first and last visit and total value."""
    return headers.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.countDistinct("store_id").alias("n_stores"),
        F.min("receipt_at").alias("first_visit"),
        F.max("receipt_at").alias("last_visit"),
        F.sum("line_total").cast(S.MONEY_SUM).alias("total_value"),
    )


def discount_share_by_store(headers: DataFrame) -> DataFrame:
    """Share of gross line value given away as receipt discounts, per store."""
    h = headers.where(F.col("stated_discount").isNotNull() & F.col("line_total").isNotNull())
    agg = h.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.sum("line_total").cast(S.MONEY_SUM).alias("gross"),
        F.sum("stated_discount").cast(S.MONEY_SUM).alias("discount"),
    )
    share = F.when(F.col("gross") != 0, F.col("discount").cast("double") / F.col("gross").cast("double"))
    return agg.withColumn("discount_share", share)


def sold_lines(messages: DataFrame) -> DataFrame:
    """Validated lines of FinalReceipt events with their event's receipt time.

    A line and its receipt time are in the same event, so they are read
    together from the event row: no join between lines and headers.
    """
    ev = E.explode_events(E.with_events(messages, event_schema=S.SOLD_LINES_VIEW))
    p = F.col("p")
    per_event = ev.where(p["trackingType"] == "FinalReceipt").select(
        "message_id", "event_pos", R.int_rule(p["storeId"]).alias("store_id"),
        R.epoch_ms_to_timestamp(p["timestamp"]).alias("receipt_at"),
        F.explode(p["finalReceipt"]["entities"]).alias("l"))
    return per_event.select(
        "message_id", "event_pos", "store_id", "receipt_at",
        R.amount_rule(F.col("l.amount")).alias("amount"),
        R.long_rule(F.col("l.ean")).alias("ean"),
        R.int_rule(F.col("l.quantity")).alias("quantity"))


def shopper_products(messages: DataFrame) -> DataFrame:
    """``user_id`` and ``ean`` of every line of FinalReceipt events that has both."""
    ev = E.explode_events(E.with_events(messages, event_schema=S.SHOPPER_PRODUCTS_VIEW))
    p = F.col("p")
    eans = F.array_distinct(F.transform(p["finalReceipt"]["entities"], lambda l: R.long_rule(l["ean"])))
    return (ev.where((p["trackingType"] == "FinalReceipt") & p["userId"].isNotNull())
            .select(p["userId"].alias("user_id"), F.explode(eans).alias("ean"))
            .where(F.col("ean").isNotNull()))


def priced_lines(sold: DataFrame) -> DataFrame:
    """The :func:`sold_lines` whose unit price, store and time are known, with ``unit_price``."""
    unit = F.round(F.col("amount") / F.col("quantity"), 2).cast(S.MONEY)
    return sold.where(F.col("store_id").isNotNull() & F.col("ean").isNotNull()
                      & F.col("amount").isNotNull() & (F.col("quantity") >= 1)
                      & F.col("receipt_at").isNotNull()).withColumn("unit_price", unit)


def unit_price_changes(sold: DataFrame) -> DataFrame:
    """Every change of a product's unit price in a store over time.

    ``sold`` is :func:`sold_lines`. Lines are ordered per (store, barcode) by
    time, then price. A common product at a busy store can hold a large share
    of all lines, so the order is not built in one task: changes are found
    within (store, barcode, clock hour) with ``lag``, and each hour's first
    price is then compared with the previous hour's last price on one summary
    row per hour (bounded by time, not by line count).
    """
    j = priced_lines(sold).select("store_id", "ean", "receipt_at", "unit_price",
                                  F.date_trunc("hour", "receipt_at").alias("bucket"))
    key = ["store_id", "ean"]
    w = Window.partitionBy(*key, "bucket").orderBy("receipt_at", "unit_price")
    inside = (j.select(*key, F.col("receipt_at").alias("changed_at"),
                       F.lag("unit_price").over(w).alias("old_price"),
                       F.col("unit_price").alias("new_price"))
              .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price"))))
    order = F.struct("receipt_at", "unit_price")
    hours = j.groupBy(*key, "bucket").agg(
        F.min_by("unit_price", order).alias("first_price"),
        F.min("receipt_at").alias("first_at"),
        F.max_by("unit_price", order).alias("last_price"))
    wh = Window.partitionBy(*key).orderBy("bucket")
    across = (hours.select(*key, F.col("first_at").alias("changed_at"),
                           F.lag("last_price").over(wh).alias("old_price"),
                           F.col("first_price").alias("new_price"))
              .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price"))))
    return inside.unionByName(across)


def screen_views(messages: DataFrame) -> DataFrame:
    """ScreenView events with screen, navigation type and item count."""
    ev = E.explode_events(E.with_events(messages, event_schema=S.SCREEN_VIEW))
    p = F.col("p")
    return ev.where(p["trackingType"] == "ScreenView").select(
        "message_id", "event_pos",
        R.int_rule(p["storeId"]).alias("store_id"),
        p["userId"].alias("user_id"),
        R.epoch_ms_to_timestamp(p["timestamp"]).alias("viewed_at"),
        p["screenName"].alias("screen_name"),
        p["navigationType"].alias("navigation_type"),
        R.int_rule(p["items"]).alias("items"),
        p["appVersion"].alias("app_version"),
    )


def basket_size_by_store(messages: DataFrame) -> DataFrame:
    """Lines and units per receipt, per store: mean, median and 90th percentile.

    Each FinalReceipt event is one receipt; its line count is the length of
    its entities (0 when absent) and its units the sum of its valid quantities
    (0 when none is valid). Counted inside the event row, then one
    aggregation per store with value-count buffers for the exact percentiles.
    """
    ev = E.explode_events(E.with_events(messages, event_schema=S.BASKET_SIZE_VIEW))
    p = F.col("p")
    entities = p["finalReceipt"]["entities"]
    qty = F.filter(F.transform(entities, lambda l: R.int_rule(l["quantity"]).cast("bigint")),
                   lambda q: q.isNotNull())
    r = ev.where(p["trackingType"] == "FinalReceipt").select(
        R.int_rule(p["storeId"]).alias("store_id"),
        _count(entities).alias("lines"),
        F.coalesce(F.aggregate(qty, F.lit(0).cast("bigint"), lambda a, q: a + q),
                   F.lit(0).cast("bigint")).alias("units"))
    return r.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.avg("lines").alias("mean_lines"),
        F.percentile("lines", 0.5).cast("double").alias("median_lines"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lines)").cast("int").alias("p90_lines"),
        F.avg("units").alias("mean_units"),
    )
