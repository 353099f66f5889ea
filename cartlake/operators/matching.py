"""Match scans to receipt lines within each message, and total the matched value.

Scans and receipt lines are matched only within one message, so a message is
the unit of locality. Instead of exploding both sides and shuffling them on
``(message_id, ean)``, each message row carries its validated ``scans`` and
``lines`` as arrays and the match is computed inside the row with higher-order
functions. The match, the unmatched lists and the first-scan hour of a line
are therefore narrow, map-only steps: no shuffle, no skew from hot stores or
barcodes, and the work per row is bounded by one payload's size. Only the final
totals shuffle, after a partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import events as E
from cartlake.operators.validate import line_fields, scan_fields

SCAN_STRUCT = ("struct<event_pos:int,store_id:int,added:boolean,ean:bigint,"
               "product_name:string,scanned_at:timestamp>")
LINE_STRUCT = "struct<event_pos:int,store_id:int,amount:decimal(18,2),ean:bigint,quantity:int>"


def _scan_struct(event: Column, pos: Column, c: Column) -> Column:
    p = event["properties"]
    f = scan_fields(p["storeId"], c["timestamp"], c["ean"], c["productName"], c["added"],
                    c["productId"], c["productScanned"])
    return F.struct(pos.cast("int").alias("event_pos"), *[v.alias(k) for k, v in f.items()])


def _line_struct(event: Column, pos: Column, l: Column) -> Column:
    p = event["properties"]
    f = line_fields(p["storeId"], l["ean"], l["amount"], l["quantity"])
    return F.struct(pos.cast("int").alias("event_pos"), f["store_id"].alias("store_id"),
                    f["amount"].alias("amount"), f["ean"].alias("ean"),
                    f["quantity"].alias("quantity"))


def _flat(per_event) -> Column:
    nested = F.transform(E.EVENTS, per_event)
    return F.flatten(F.filter(nested, lambda a: a.isNotNull()))


def message_frame(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per readable message with its validated ``scans`` and ``lines`` arrays.

    Array elements hold exactly the columns of the scan and transaction tables
    (without ``message_id``), built with the same rules as
    :func:`cartlake.operators.validate.validated_scans`.
    """
    keep = keep or ["message_id"]
    # Unreadable payloads have null events and so yield empty arrays; no filter is
    # needed (a filter on the parse result could be pushed below a repartition).
    parsed = E.with_events(messages, event_schema=S.MATCH_VIEW)
    return parsed.select(*keep, *frame_columns())


def frame_columns() -> list[Column]:
    """``scans`` and ``lines`` arrays built from an ``events`` column parsed with MATCH_VIEW."""
    scans = _flat(lambda e, i: F.transform(e["properties"]["shoppingCartEvents"],
                                           lambda c: _scan_struct(e, i, c)))
    lines = _flat(lambda e, i: F.transform(e["properties"]["finalReceipt"]["entities"],
                                           lambda l: _line_struct(e, i, l)))
    return [scans.alias("scans"), lines.alias("lines")]


def scan_rows(frame: DataFrame) -> DataFrame:
    """Scan-table rows of a message frame."""
    return frame.select("message_id", F.inline("scans")).select(*S.SCAN_COLUMNS)


def line_rows(frame: DataFrame) -> DataFrame:
    """Transaction-table rows of a message frame."""
    return frame.select("message_id", F.inline("lines")).select(*S.TRANSACTION_COLUMNS)


def _same_ean(a: Column, b: Column) -> Column:
    # Null barcodes never match; comparison with null counts as no match.
    return F.coalesce(a["ean"] == b["ean"], F.lit(False))


def _with_matched_eans(frame: DataFrame) -> DataFrame:
    """Add ``matched_eans``: the barcodes that a message's scans and lines share.

    A set intersection finds them in one pass over both, before any row is judged.
    """
    matched = F.array_intersect(F.col("scans.ean"), F.col("lines.ean"))
    return frame.select("message_id", "scans", "lines", matched.alias("matched_eans"))


def _unmatched(rows: str) -> Column:
    # Null barcodes never match; a search for null, or among nulls, gives null.
    return F.filter(rows, lambda r: ~F.coalesce(F.array_contains("matched_eans", r["ean"]), F.lit(False)))


def _pairs() -> Column:
    no_line = F.lit(None).cast(LINE_STRUCT)
    no_scan = F.lit(None).cast(SCAN_STRUCT)

    def per_scan(s: Column) -> Column:
        partners = F.filter("lines", lambda l: s["ean"] == l["ean"])
        return F.transform(partners, lambda l: F.struct(s.alias("s"), l.alias("l")))

    return F.concat(
        F.flatten(F.transform("scans", per_scan)),
        F.transform(_unmatched("scans"), lambda s: F.struct(s.alias("s"), no_line.alias("l"))),
        F.transform(_unmatched("lines"), lambda l: F.struct(no_scan.alias("s"), l.alias("l"))))


JOIN_COLUMNS = ["message_id", "ean", "store_id", "added", "product_name", "scanned_at",
                "amount", "quantity", "receipt_store_id", "receipt_event_pos"]


def scan_receipt_join(frame: DataFrame) -> DataFrame:
    """Full outer join of scans and lines on barcode, scoped to one message.

    m scans and n lines of one barcode give m x n rows with the full line
    amount; a scan or line without a partner gives one row with the other side
    null; null barcodes never match.
    """
    return (
        _with_matched_eans(frame).select("message_id", F.inline(_pairs()))
        .select(
            "message_id",
            F.coalesce(F.col("s.ean"), F.col("l.ean")).alias("ean"),
            F.col("s.store_id").alias("store_id"),
            F.col("s.added").alias("added"),
            F.col("s.product_name").alias("product_name"),
            F.col("s.scanned_at").alias("scanned_at"),
            F.col("l.amount").alias("amount"),
            F.col("l.quantity").alias("quantity"),
            F.col("l.store_id").alias("receipt_store_id"),
            F.col("l.event_pos").alias("receipt_event_pos"),
        )
    )


def unmatched_scans(frame: DataFrame) -> DataFrame:
    """Scans whose barcode has no receipt line in the same message (null barcodes included)."""
    lonely = F.filter("scans", lambda s: ~F.exists("lines", lambda l: _same_ean(s, l)))
    return frame.select("message_id", F.inline(lonely)).select(*S.SCAN_COLUMNS)


def unmatched_receipt_lines(frame: DataFrame) -> DataFrame:
    """Receipt lines whose barcode was never scanned in the same message."""
    lonely = F.filter("lines", lambda l: ~F.exists("scans", lambda s: _same_ean(s, l)))
    return frame.select("message_id", F.inline(lonely)).select(*S.TRANSACTION_COLUMNS)


def _sum_amount(c: str = "amount") -> Column:
    return F.sum(c).cast(S.MONEY_SUM).alias("total_amount")


def total_by_store(joined: DataFrame) -> DataFrame:
    """Matched value per scan-side store; a line counts once per matching scan."""
    return joined.groupBy("store_id").agg(_sum_amount())


def total_by_product(joined: DataFrame) -> DataFrame:
    """Matched value per barcode; a line counts once per matching scan."""
    return joined.groupBy("ean").agg(_sum_amount())


def total_by_hour(joined: DataFrame) -> DataFrame:
    """Matched value per UTC hour of day of the scan, pooled over dates."""
    return joined.groupBy(R.hour_of_day("scanned_at").alias("hour")).agg(_sum_amount())


def _summaries(joined: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Store, product and hour totals in one pass with GROUPING SETS.

    One shuffle instead of three, and ``grouping_id`` tells a null group apart
    from the columns a grouping set leaves out.
    """
    j = joined.select(*extra_keys, "store_id", "ean",
                      R.hour_of_day("scanned_at").alias("hour"), "amount")
    sets = [[*extra_keys, k] for k in ("store_id", "ean", "hour")]
    agg = j.groupingSets(sets, *extra_keys, "store_id", "ean", "hour").agg(
        F.sum("amount").cast(S.MONEY_SUM).alias("total_amount"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: store_id=4, ean=2, hour=1 (extra keys are in every set, so
    # their bits are 0); a set keeps its own column's bit at 0.
    summary = (F.when(F.col("gid") == 3, F.lit("store"))
               .when(F.col("gid") == 5, F.lit("product"))
               .otherwise(F.lit("hour")))
    value = (F.when(F.col("gid") == 3, F.col("store_id").cast("string"))
             .when(F.col("gid") == 5, F.col("ean").cast("string"))
             .otherwise(F.col("hour").cast("string")))
    return agg.select(*extra_keys, summary.alias("summary"), value.alias("group_value"),
                      "total_amount")


def summary_report(joined: DataFrame) -> DataFrame:
    """The three value summaries (store, product, hour) as one table."""
    return _summaries(joined, [])


def totals_per_message(joined: DataFrame) -> DataFrame:
    """The three summaries of each message computed on its own."""
    return _summaries(joined, ["message_id"])


def lines_with_first_scan_hour(frame: DataFrame) -> DataFrame:
    """Transaction rows plus ``hour``: UTC hour of the earliest added scan of the line's product.

    The scan must share the line's message, event and non-null barcode, have
    ``added`` true and a time; otherwise the hour is null. Computed inside the
    message row, so no join is needed.
    """
    def first_scan(l: Column) -> Column:
        hits = F.filter("scans", lambda s: F.coalesce(
            (s["event_pos"] == l["event_pos"]) & (s["ean"] == l["ean"]) & s["added"]
            & s["scanned_at"].isNotNull(), F.lit(False)))
        return F.array_min(F.transform(hits, lambda s: s["scanned_at"]))

    with_hour = F.transform("lines", lambda l: F.struct(
        l["event_pos"].alias("event_pos"), l["store_id"].alias("store_id"),
        l["amount"].alias("amount"), l["ean"].alias("ean"), l["quantity"].alias("quantity"),
        R.hour_of_day(first_scan(l)).alias("hour")))
    return frame.select("message_id", F.inline(with_hour))


def receipt_total_by(lines: DataFrame, key: str) -> DataFrame:
    """Count-once sales value per ``key`` of validated receipt lines."""
    return lines.groupBy(key).agg(_sum_amount())


def store_hour_totals(lines_with_hour: DataFrame) -> DataFrame:
    """Count-once value and line count per store and first-scan hour."""
    return lines_with_hour.groupBy("store_id", "hour").agg(
        F.count(F.lit(1)).alias("n_lines"), _sum_amount())


GROUPINGS = ("store", "product", "hour")


def value_totals(frame: DataFrame, by: str, attribution: str = "scan",
                 per_message: bool = False) -> DataFrame:
    """Sales value per store, product or hour from a message frame.

    ``attribution="scan"`` sums the matched rows, so a line counts once per
    matching scan (the original consumer's totals; not revenue).
    ``attribution="receipt"`` counts each line once: the store is the
    receipt's and the hour is that of the product's first added scan. Both are
    before discount. ``per_message`` adds ``message_id`` to the grouping.
    """
    if by not in GROUPINGS:
        raise ValueError(f"by must be one of {GROUPINGS}")
    if attribution == "scan":
        rows = scan_receipt_join(frame).withColumn("hour", R.hour_of_day("scanned_at"))
    elif attribution == "receipt":
        rows = lines_with_first_scan_hour(frame)
    else:
        raise ValueError("attribution must be 'scan' or 'receipt'")
    key = {"store": "store_id", "product": "ean", "hour": "hour"}[by]
    keys = (["message_id"] if per_message else []) + [key]
    return rows.groupBy(*keys).agg(_sum_amount())
