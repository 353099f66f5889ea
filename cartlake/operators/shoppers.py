"""Shopper analytics: retention by first month, and product recommendations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 30
#: Candidates that a task ranks together.
WAYS_AT_ONCE = 1 << 20


def retention_cohorts(headers: DataFrame) -> DataFrame:
    """How many shoppers who started in a month come back in each later month.

    ``headers`` is :func:`cartlake.operators.receipts.receipt_headers`. Each shopper is
    reduced to the set of months with a receipt (partly on the map side), so one shuffle by
    shopper is enough and re-sent receipts change nothing.
    """
    month = F.to_date(F.date_trunc("month", "receipt_at"))
    active = (headers.where(F.col("user_id").isNotNull() & F.col("receipt_at").isNotNull())
              .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = (active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
               .groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("n_shoppers")))
    # All shoppers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_shoppers"))).over(
        Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_size", size)
            .withColumn("retention", F.col("n_shoppers") / F.col("cohort_size")))


def ratio_order(part: str, whole: str) -> Column:
    """Sort key that orders the fractions ``part / whole`` exactly (0 <= part <= whole < 2**33).

    Doubles cannot tell close fractions of large counts apart. The key is the fraction's
    first 90 binary places, by long division; different fractions differ in the first 67.
    """
    digits, rest = [], part
    for i in range(3):
        scaled = f"(({rest}) * {1 << DIGIT_BITS})"
        digits.append(F.expr(f"{scaled} div {whole}").alias(f"d{i}"))
        rest = f"{scaled} % {whole}"
    return F.struct(*digits)


class _Ways:
    """From each bought product to the products often bought with it, as sorted arrays.

    Products are numbered in ascending order of their barcode.
    """

    def __init__(self, ways: pd.DataFrame):
        ways = ways.sort_values(["ean", "candidate"])
        self.products = np.unique(ways["ean"].to_numpy(np.int64))
        self.source = np.searchsorted(self.products, ways["ean"])
        self.candidate = np.searchsorted(self.products, ways["candidate"])
        self.score = ways["score"].to_numpy(float)
        digits = np.array([ways[c] for c in ("d0", "d1", "d2")], np.int64)
        #: Equal fractions have equal ranks; the greatest fraction has the least.
        self.rank = -np.unique(digits, axis=1, return_inverse=True)[1].reshape(-1)

    def best(self, user: np.ndarray, product: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """User, place, barcode and score of each user's ``n`` best candidates."""
        low = np.searchsorted(self.source, product)
        counts = np.searchsorted(self.source, product, side="right") - low
        way = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        key = np.repeat(user, counts) * len(self.products) + self.candidate[way]
        new = ~np.isin(key, user * len(self.products) + product)
        way, key = way[new], key[new]
        order = np.lexsort((self.rank[way], key))
        order = order[np.unique(key[order], return_index=True)[1]]
        way, user = way[order], key[order] // max(len(self.products), 1)
        order = np.lexsort((self.candidate[way], self.rank[way], user))
        way, user = way[order], user[order]
        place = np.arange(len(user)) - np.searchsorted(user, user) + 1
        use = place <= n
        return user[use], place[use], self.products[self.candidate[way[use]]], self.score[way[use]]


def _recommendations(ways: _Ways, n: int):
    def recommendations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # No shopper has more candidates than there are ways, so few shoppers are taken at once.
            step = max(1, WAYS_AT_ONCE // max(len(ways.source), 1))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                eans = np.asarray(part.column("eans").flatten(), np.int64)
                user = np.repeat(np.arange(part.num_rows), np.asarray(part.column("eans").value_lengths()))
                known = np.isin(eans, ways.products)
                user, place, ean, score = ways.best(
                    user[known], np.searchsorted(ways.products, eans[known]), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("user_id").take(pa.array(user)), pa.array(place.astype(np.int32)),
                     pa.array(ean), pa.array(score)], ["user_id", "place", "ean", "score"])
    return recommendations


def recommend_products(bought: DataFrame, pairs: DataFrame, baskets_with: DataFrame,
                       n: int = 10) -> DataFrame:
    """Up to ``n`` products per shopper that often go with what they bought.

    ``bought`` holds ``user_id`` and ``ean``, ``pairs`` frequent pairs (``ean_a``, ``ean_b``,
    ``support``) and ``baskets_with`` the ``baskets`` that hold each ``ean``. A product's
    score is the greatest share, over the products the shopper bought, of that product's
    baskets that also hold this one. Equal scores are ordered by ``ean``.

    The pair table does not grow with the sales (a pair must be in a fixed share of all
    baskets), so every task gets it whole. Only the products each shopper bought are
    shuffled; candidates, which are many more, are ranked where they arise.
    """
    both = pairs.select("ean_a", "ean_b", "support").unionByName(
        pairs.select(F.col("ean_b").alias("ean_a"), F.col("ean_a").alias("ean_b"), "support"))
    ways = (both.join(baskets_with.withColumnRenamed("ean", "ean_a"), "ean_a")
            .select(F.col("ean_a").alias("ean"), F.col("ean_b").alias("candidate"),
                    ratio_order("support", "baskets").alias("order"),
                    (F.col("support") / F.col("baskets")).alias("score"))
            .select("ean", "candidate", "order.*", "score"))
    return (bought.where(F.col("user_id").isNotNull() & F.col("ean").isNotNull())
            .groupBy("user_id").agg(F.collect_set("ean").alias("eans"))
            .mapInArrow(_recommendations(_Ways(ways.toPandas()), n),
                        "user_id string, place int, ean long, score double"))
