"""Market-basket analytics: frequent product sets, rules and co-purchase clusters.

Frequent sets are found level by level (Apriori). Level k extends each
basket's frequent (k-1)-sets by the basket's larger frequent items and counts
the extensions; by anti-monotonicity every frequent k-set is reached from its
frequent (k-1)-prefix, so the result is exact. Each level is a join on
``basket_id`` and an aggregation with map-side partial counts; the per-basket
sets are checkpointed every level so that lineage stays short and a lost
executor recomputes one level, not the whole search.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root


def baskets(lines: DataFrame) -> DataFrame:
    """(basket_id, ean): distinct non-null barcodes per receipt event."""
    return (lines.where(F.col("ean").isNotNull())
            .select(F.concat_ws("#", "message_id", F.col("event_pos").cast("string"))
                    .alias("basket_id"), "ean")
            .distinct())


def min_support(n_baskets: int, share: float) -> int:
    """Support threshold: at least ``share`` of the baskets and at least 2."""
    return max(2, math.ceil(share * n_baskets - 1e-9))


def frequent_itemsets(basket_items: DataFrame, threshold: int,
                      max_size: int | None = None) -> DataFrame:
    """All sets of barcodes held by at least ``threshold`` baskets, with their support.

    Returns ``items`` (ascending array), ``n_items`` and ``support``.
    """
    spark = basket_items.sparkSession
    checkpoint_root(spark)
    singles = (basket_items.groupBy("ean").agg(F.count(F.lit(1)).alias("support"))
               .where(F.col("support") >= threshold))
    # Keep only frequent items in the baskets; no larger set can hold another.
    items = basket_items.join(singles.select("ean"), "ean", "left_semi").checkpoint()
    levels = [singles.select(F.array("ean").alias("items"), F.lit(1).alias("n_items"), "support")]
    current = items.select("basket_id", F.array("ean").alias("items"),
                           F.col("ean").alias("last"))
    size = 1
    while max_size is None or size < max_size:
        size += 1
        extended = (current.join(items, "basket_id")
                    .where(F.col("ean") > F.col("last"))
                    .select("basket_id", F.concat("items", F.array("ean")).alias("items"),
                            F.col("ean").alias("last")))
        counts = (extended.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
                  .where(F.col("support") >= threshold)).checkpoint()
        if counts.isEmpty():
            break
        levels.append(counts.select("items", F.lit(size).alias("n_items"), "support"))
        current = extended.join(counts.select("items"), "items", "left_semi").checkpoint()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", F.col("n_items").cast("int"), F.col("support").cast("bigint"))


def frequent_pairs(basket_items: DataFrame, threshold: int, n_baskets: int) -> DataFrame:
    """Pairs of barcodes bought together in at least ``threshold`` baskets.

    Each basket's frequent barcodes are gathered in one row, and its pairs are made there, so
    that only partial counts of pairs are shuffled. A basket is bounded by its receipt.
    """
    frequent = (basket_items.groupBy("ean").agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= threshold).select("ean"))
    gathered = (basket_items.join(frequent, "ean", "left_semi").groupBy("basket_id")
                .agg(F.array_sort(F.collect_set("ean")).alias("eans")))
    pairs = F.flatten(F.transform("eans", lambda a, i: F.transform(
        F.slice("eans", i + 2, F.size("eans")), lambda b: F.struct(a.alias("ean_a"), b.alias("ean_b")))))
    return (gathered.select(F.inline(pairs)).groupBy("ean_a", "ean_b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= threshold)
            .withColumn("support_share", (F.col("support") / F.lit(n_baskets)).cast("double")))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules 'antecedent -> consequent' from frequent sets, with confidence and lift.

    Each set of two or more items yields one candidate per member; the
    antecedent's and the consequent's supports are looked up by equi-joins on
    the (sorted) item arrays.
    """
    multi = itemsets.where(F.col("n_items") >= 2).select(
        "items", "support", F.explode("items").alias("consequent"))
    cand = multi.select(F.array_except("items", F.array("consequent")).alias("antecedent"),
                        "consequent", "support")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("s_ante"))
    single = itemsets.where(F.col("n_items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("s_cons"))
    r = cand.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("support") / F.col("s_ante")
    return (r.select("antecedent", "consequent", "support",
                     conf.cast("double").alias("confidence"),
                     (conf / (F.col("s_cons") / F.lit(n_baskets))).cast("double").alias("lift"))
            .where(F.col("confidence") >= min_confidence))


def connected_components(edges: DataFrame, src: str = "ean_a", dst: str = "ean_b") -> DataFrame:
    """Connected components of an undirected graph by min-label propagation.

    Every vertex starts with its own id as label and repeatedly takes the least
    label among itself and its neighbours, until no label changes (at most the
    graph's diameter plus one rounds). Labels are checkpointed each round.
    Returns ``ean``, ``component_id`` (least id of the component) and
    ``component_size``.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct() \
        .checkpoint()
    labels = both.select(F.col("a").alias("v")).distinct().withColumn("label", F.col("v")) \
        .checkpoint()
    while True:
        via = (both.join(labels.withColumnRenamed("v", "b"), "b")
               .groupBy("a").agg(F.min("label").alias("nl")))
        new = (labels.join(via.withColumnRenamed("a", "v"), "v", "left")
               .select("v", F.least("label", F.coalesce("nl", "label")).alias("label"))
               .checkpoint())
        changed = new.join(labels.withColumnRenamed("label", "old"), "v") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("ean"), F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint"))
