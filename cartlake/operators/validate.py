"""Type and validate raw scans and receipt lines into the stored tables' columns.

Validation nulls a bad value and keeps the row. The raw input columns, known or
unknown, are all dropped: the output holds only the derived columns.

The same field builders serve two shapes of the data: exploded rows (one row
per scan or line) and arrays inside one message row, where they run as
higher-order-function lambdas. Both shapes therefore apply identical rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R


def scan_fields(store_raw: Column, ts_raw: Column, ean_raw: Column, product_name: Column,
                added_raw: Column, product_id_raw: Column,
                product_scanned_raw: Column) -> dict[str, Column]:
    """Validated scan columns from raw text; older apps' field names fill gaps."""
    return {
        "store_id": R.int_rule(store_raw),
        "added": R.strict_boolean(F.coalesce(added_raw, product_scanned_raw)),
        "ean": R.long_rule(F.coalesce(ean_raw, product_id_raw)),
        "product_name": product_name.cast("string"),
        "scanned_at": R.epoch_ms_to_timestamp(ts_raw),
    }


def line_fields(store_raw: Column, ean_raw: Column, amount_raw: Column,
                quantity_raw: Column) -> dict[str, Column]:
    """Validated receipt-line columns from raw text."""
    return {
        "store_id": R.int_rule(store_raw),
        "amount": R.amount_rule(amount_raw),
        "ean": R.long_rule(ean_raw),
        "quantity": R.int_rule(quantity_raw),
    }


def validated_scans(cart: DataFrame) -> DataFrame:
    """Scan-table rows from :func:`cartlake.operators.events.cart_events` rows, one per row."""
    f = scan_fields(F.col("store_raw"), F.col("ts_raw"), F.col("ean_raw"),
                    F.col("product_name"), F.col("added_raw"), F.col("product_id_raw"),
                    F.col("product_scanned_raw"))
    return cart.select("message_id", "event_pos", *[c.alias(n) for n, c in f.items()]) \
        .select(*S.SCAN_COLUMNS)


def validated_transactions(lines: DataFrame) -> DataFrame:
    """Transaction-table rows from :func:`cartlake.operators.events.receipt_lines` rows."""
    f = line_fields(F.col("store_raw"), F.col("ean_raw"), F.col("amount_raw"),
                    F.col("quantity_raw"))
    return lines.select("message_id", "event_pos", *[c.alias(n) for n, c in f.items()]) \
        .select(*S.TRANSACTION_COLUMNS)


def scans_with_sources(cart: DataFrame) -> DataFrame:
    """Validated scans next to the raw text each column was derived from."""
    f = scan_fields(F.col("store_raw"), F.col("ts_raw"), F.col("ean_raw"),
                    F.col("product_name"), F.col("added_raw"), F.col("product_id_raw"),
                    F.col("product_scanned_raw"))
    return cart.select(
        "message_id", "event_pos", "store_raw",
        F.coalesce("ean_raw", "product_id_raw").alias("ean_src"),
        F.coalesce("added_raw", "product_scanned_raw").alias("added_src"),
        "ts_raw", "product_name",
        *[f[n].alias(n) for n in ("store_id", "ean", "added", "scanned_at")],
    )


def _nulled(source: str, value: str) -> Column:
    return F.col(source).isNotNull() & F.col(value).isNull()


SCAN_CHECKS = [("store_id", "store_raw"), ("ean", "ean_src"), ("added", "added_src"),
               ("scanned_at", "ts_raw")]


def scan_validation_report(cart: DataFrame) -> DataFrame:
    """Per validated store and column: scans, values nulled by validation, missing values.

    One aggregation with a partial (map-side) step; the rows are then unpivoted
    with ``stack`` so each store gives four rows.
    """
    s = scans_with_sources(cart)
    aggs = [F.count(F.lit(1)).alias("n_scans")]
    for col, src in SCAN_CHECKS:
        aggs.append(F.count_if(_nulled(src, col)).alias(f"{col}__nulled"))
        aggs.append(F.count_if(F.col(src).isNull()).alias(f"{col}__missing"))
    per_store = s.groupBy("store_id").agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__nulled`, `{c}__missing`" for c, _ in SCAN_CHECKS)
    return per_store.select(
        "store_id", "n_scans",
        F.expr(f"stack({len(SCAN_CHECKS)}, {stack_args}) as (column_name, n_nulled, n_missing)"),
    ).select("store_id", "column_name", "n_scans",
             F.col("n_nulled").cast("bigint").alias("n_nulled"),
             F.col("n_missing").cast("bigint").alias("n_missing"))


def quarantine_invalid_scans(cart: DataFrame) -> DataFrame:
    """Scans with at least one present raw value that validation turned into null."""
    s = scans_with_sources(cart)
    bad = None
    for col, src in SCAN_CHECKS:
        cond = _nulled(src, col)
        bad = cond if bad is None else (bad | cond)
    return s.where(bad).select(
        "message_id", "event_pos", "store_raw",
        F.col("ean_src").alias("ean_raw"), F.col("added_src").alias("added_raw"), "ts_raw",
        "store_id", "ean", "added", "scanned_at",
    )


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Receipt lines with at least one present raw value that validation turned into null."""
    f = line_fields(F.col("store_raw"), F.col("ean_raw"), F.col("amount_raw"),
                    F.col("quantity_raw"))
    s = lines.select("message_id", "event_pos", "store_raw", "ean_raw", "amount_raw",
                     "quantity_raw", *[c.alias(n) for n, c in f.items()])
    bad = (_nulled("store_raw", "store_id") | _nulled("ean_raw", "ean")
           | _nulled("amount_raw", "amount") | _nulled("quantity_raw", "quantity"))
    return s.where(bad).select(
        "message_id", "event_pos", "store_raw", "ean_raw", "amount_raw", "quantity_raw",
        "store_id", "ean", "amount", "quantity",
    )
