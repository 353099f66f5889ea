"""Connected components of large graphs by alternating star contractions.

Each round hangs every neighbour on the least vertex seen around it, first for
larger and then for smaller neighbours. The rounds needed grow with the
logarithm of the longest path. Only minima are aggregated, so a vertex with
very many links is no burden, and every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) for each vertex of an edge; component_id is the least id reachable.

    Repeated edges are allowed; loops and edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a) != F.col(b)).distinct().checkpoint())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(both), "u")
                 .where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = (large.join(_least(large), "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e"))
                 .select("e.u", "e.v").where(F.col("u") > F.col("v")).distinct())
        links = small.checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")),
                          F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
