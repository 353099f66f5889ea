"""Chain-wide weekly product prices and what sales did around each price change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.operators.receipts import priced_lines

SPAN_DAYS = 28


def price_change_effects(sold: DataFrame) -> DataFrame:
    """Units and value sold in the four weeks before and after each weekly price change.

    ``sold`` is :func:`cartlake.operators.receipts.sold_lines`. A product's price in a week
    (Monday to Sunday, UTC) is its most frequent unit price, the lower one of equals; a
    change is a week whose price differs from the product's week with sales before it.

    Lines are summed per product, day and price before anything else, so what is shuffled
    and ordered is bounded by days and prices, however often a product is sold. The sums
    around a change come from one range window over a product's days, into which each
    change is placed as a day of its own without sales; lines are never joined to lines.
    """
    day = F.to_date("receipt_at")
    daily = (priced_lines(sold).groupBy("ean", day.alias("day"), "unit_price")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"),
                  F.sum("amount").cast(S.MONEY_SUM).alias("value")))
    by_price = (daily.groupBy("ean", F.to_date(F.date_trunc("week", "day")).alias("week_start"), "unit_price")
                .agg(F.sum("n").alias("n")))
    weekly = by_price.groupBy("ean", "week_start").agg(
        F.max_by("unit_price", F.struct("n", -F.col("unit_price"))).alias("new_price"))
    changes = (weekly.withColumn("old_price", F.lag("new_price").over(
        Window.partitionBy("ean").orderBy("week_start")))
        .where(F.col("old_price") != F.col("new_price")))

    days = daily.groupBy("ean", "day").agg(F.sum("units").alias("units"),
                                           F.sum("value").cast(S.MONEY_SUM).alias("value"))
    marked = days.unionByName(changes.withColumnRenamed("week_start", "day"), allowMissingColumns=True)
    around = Window.partitionBy("ean").orderBy(F.unix_date("day"))
    before, after = around.rangeBetween(-SPAN_DAYS, -1), around.rangeBetween(0, SPAN_DAYS - 1)

    def total(column: str, window: WindowSpec, type_name) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast(type_name)

    return (marked.select(
        "ean", F.col("day").alias("week_start"), "old_price", "new_price",
        total("units", before, "bigint").alias("units_before"),
        total("units", after, "bigint").alias("units_after"),
        total("value", before, S.MONEY_SUM).alias("value_before"),
        total("value", after, S.MONEY_SUM).alias("value_after"))
        .where(F.col("new_price").isNotNull()))
