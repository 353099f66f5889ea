"""Sketch-based aggregates for dashboards over the full stream.

All three run as ordinary aggregations whose partial buffers are fixed-size
sketches, so a hot store or product costs one sketch per task, not a list of
its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps the estimate within a
# few percent even for a store with a tenth of all shoppers.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error below n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_shoppers(headers: DataFrame) -> DataFrame:
    """Exact receipts and estimated distinct shoppers per store and UTC day."""
    h = headers.where(F.col("user_id").isNotNull() & F.col("store_id").isNotNull()
                      & F.col("receipt_at").isNotNull())
    return h.groupBy("store_id", F.to_date("receipt_at").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("approx_shoppers"),
    )


def approx_basket_value_quantiles(headers: DataFrame) -> DataFrame:
    """Exact receipt count and approximate median and 90th percentile of receipt value per store."""
    h = headers.where(F.col("line_total").isNotNull())
    q = F.percentile_approx("line_total", [0.5, 0.9], QUANTILE_ACCURACY)
    return h.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_receipts"), q.alias("q")) \
        .select("store_id", "n_receipts",
                F.col("q")[0].cast("decimal(38,2)").alias("p50"),
                F.col("q")[1].cast("decimal(38,2)").alias("p90"))


def approx_heavy_hitters(scans: DataFrame, share: float = 0.01,
                         max_items_tracked: int = 20000) -> DataFrame:
    """Barcodes with at least ``share`` of all added scans, with estimated counts, in one pass.

    ``approx_top_k`` keeps a frequent-items sketch of ``max_items_tracked``
    counters per task (error about 3.5 / max_items_tracked of the scans); the
    scan total comes from the same aggregation. At most ``1 / share`` items
    can reach the share, so ``k`` is bounded by that.
    """
    k = int(round(1 / share)) + 1
    s = scans.where(F.col("ean").isNotNull() & F.col("added"))
    agg = s.agg(F.count(F.lit(1)).alias("n"),
                F.expr(f"approx_top_k(ean, {k}, {max_items_tracked})").alias("top"))
    return (agg.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").cast("bigint").alias("ean"),
                    F.col("t.count").cast("bigint").alias("est_scans"), "n")
            # the cut sits between the 0.9% and 1% bounds, at 0.95%
            .where(F.col("est_scans") >= F.col("n") * (share * 0.95))
            .select("ean", "est_scans"))
