"""Routes through the shop: which product is scanned after which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import events as E
from cartlake.operators.validate import scan_fields


def scan_route_transitions(messages: DataFrame) -> DataFrame:
    """Moves from one scanned product to the next, per store, with each move's share.

    Added scans with a barcode count, in the order in which the scanner listed them (its
    clock may be wrong). A repeated unit of one product is no move, and moves never cross
    events. Neighbours are paired inside the event's own row, so only counts are shuffled;
    the shares need one row per pair of products and store.
    """
    p = F.col("p")

    def barcode(c):
        f = scan_fields(p["storeId"], c["timestamp"], c["ean"], c["productName"], c["added"],
                        c["productId"], c["productScanned"])
        return F.when(f["added"], f["ean"])

    events = E.explode_events(E.with_events(messages, event_schema=S.CART_VIEW)).select(
        R.int_rule(p["storeId"]).alias("store_id"),
        F.filter(F.transform(p["shoppingCartEvents"], barcode), lambda e: e.isNotNull()).alias("eans"))
    nexts = F.slice("eans", 2, F.greatest(F.size("eans") - 1, F.lit(0)))
    moves = F.filter(
        F.transform(nexts, lambda to, i: F.struct(F.get("eans", i).alias("from_ean"), to.alias("to_ean"))),
        lambda m: m["from_ean"] != m["to_ean"])
    counted = (events.select("store_id", F.inline(moves))
               .groupBy("store_id", "from_ean", "to_ean").agg(F.count(F.lit(1)).alias("n_moves")))
    leaving = F.sum("n_moves").over(Window.partitionBy("store_id", "from_ean"))
    return counted.withColumn("move_share", F.col("n_moves") / leaving)
