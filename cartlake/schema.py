"""Schemas of the scanner payloads and of the stored tables.

Every payload leaf is declared as a nullable string, so that validation, not
the JSON reader, decides which values are invalid. A JSON number or boolean in
a string leaf keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


CART_EVENT = T.StructType(_strings(
    "timestamp", "ean", "productName", "added",
    # older app versions name the barcode and the flag differently
    "productId", "productScanned",
))

RECEIPT_LINE = T.StructType(_strings("ean", "amount", "quantity"))

FINAL_RECEIPT = T.StructType(
    _strings("totalAmount", "totalDiscount")
    + [T.StructField("entities", T.ArrayType(RECEIPT_LINE, True), True)]
)

PROPERTIES = T.StructType(
    _strings("storeId", "userId", "timestamp", "trackingType", "appName", "appVersion",
             "screenName", "navigationType", "items")
    + [T.StructField("finalReceipt", FINAL_RECEIPT, True)]
    + _strings("shoppingTripStartedTimestamp", "shoppingTripEndedTimestamp")
    + [T.StructField("shoppingCartEvents", T.ArrayType(CART_EVENT, True), True)]
    + [T.StructField(n, T.ArrayType(S, True), True)
       for n in ("shoppingListEvents", "multiOfferEvents", "bulkDiscountDisplayedEvents")]
)

EVENT = T.StructType([T.StructField("properties", PROPERTIES, True)])

# Raw Kafka-shaped messages as every source yields them.
MESSAGE_COLUMNS = ["message_id", "key", "value"]

SCAN_TABLE = T.StructType([
    T.StructField("message_id", S, True),
    T.StructField("event_pos", T.IntegerType(), True),
    T.StructField("store_id", T.IntegerType(), True),
    T.StructField("added", T.BooleanType(), True),
    T.StructField("ean", T.LongType(), True),
    T.StructField("product_name", S, True),
    T.StructField("scanned_at", T.TimestampType(), True),
])

TRANSACTION_TABLE = T.StructType([
    T.StructField("message_id", S, True),
    T.StructField("event_pos", T.IntegerType(), True),
    T.StructField("store_id", T.IntegerType(), True),
    T.StructField("amount", T.DecimalType(18, 2), True),
    T.StructField("ean", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
])

SCAN_COLUMNS = SCAN_TABLE.fieldNames()
TRANSACTION_COLUMNS = TRANSACTION_TABLE.fieldNames()

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

# Kafka record columns used by the broker adapters (subset of Spark's Kafka source).
KAFKA_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])


LENGTH_ONLY = "#"


def prune(dtype: T.DataType, paths: list[str]) -> T.DataType:
    """Keep only the dotted ``paths`` of a (nested) schema.

    Parsing JSON into a narrower schema skips the unused values instead of
    materialising them, which is several times faster on these payloads.
    A path ending in ``#`` keeps an array of objects only for its length.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    return _prune(dtype, tree)


def _prune(dtype: T.DataType, tree: dict) -> T.DataType:
    if isinstance(dtype, T.ArrayType):
        if LENGTH_ONLY in tree and isinstance(dtype.elementType, T.StructType):
            return T.ArrayType(T.StructType([]), True)
        return T.ArrayType(_prune(dtype.elementType, tree), True)
    if isinstance(dtype, T.StructType) and tree:
        return T.StructType([T.StructField(f.name, _prune(f.dataType, tree[f.name]), True)
                             for f in dtype.fields if f.name in tree])
    return dtype


def event_view(*paths: str) -> T.StructType:
    """Event schema reduced to the given ``properties`` paths."""
    return T.StructType([T.StructField("properties", prune(PROPERTIES, list(paths)), True)])


# Views of the event used by the jobs.
VALIDITY_VIEW = T.StructType([])
CART_VIEW = event_view("storeId", "shoppingCartEvents")
LINES_VIEW = event_view("storeId", "finalReceipt.entities")
MATCH_VIEW = event_view("storeId", "shoppingCartEvents", "finalReceipt.entities")
EVENT_ROW_VIEW = event_view("trackingType", "storeId", "userId", "timestamp", "appVersion",
                            "shoppingCartEvents.#", "finalReceipt.entities.#")
SCREEN_VIEW = event_view("trackingType", "storeId", "userId", "timestamp", "screenName",
                         "navigationType", "items", "appVersion")
SOLD_LINES_VIEW = event_view("trackingType", "storeId", "timestamp", "finalReceipt.entities")
BASKET_SIZE_VIEW = event_view("trackingType", "storeId", "finalReceipt.entities.quantity")
RECEIPT_HEADER_VIEW = event_view("trackingType", "storeId", "userId", "timestamp",
                                 "shoppingTripStartedTimestamp", "shoppingTripEndedTimestamp",
                                 "finalReceipt.totalAmount", "finalReceipt.totalDiscount",
                                 "finalReceipt.entities.amount", "shoppingCartEvents.#")
ACTIVITY_VIEW = event_view("userId", "trackingType", "appVersion", "timestamp")
SCAN_TIMES_VIEW = event_view("storeId", "shoppingCartEvents.timestamp")
CHECKOUT_VIEW = event_view("trackingType", "storeId", "shoppingTripEndedTimestamp",
                           "shoppingCartEvents.timestamp")
SALES_VIEW = event_view("trackingType", "storeId", "timestamp", "finalReceipt.entities.amount")
SALES_FACT_VIEW = event_view("storeId", "userId", "timestamp", "finalReceipt.entities")
SHOPPER_PRODUCTS_VIEW = event_view("trackingType", "userId", "finalReceipt.entities.ean")
