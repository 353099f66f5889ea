"""Parse message payloads into events, and flatten cart scans and receipt lines.

A message is one payload: a JSON array of events or one bare event object.
Parsing is one ``from_json`` per message with a declared schema, so it is a
narrow, map-only step that runs in the scan's stage; nothing here shuffles.

A payload is readable when it is one JSON document whose top level is an
object or an array of objects. Everything else (truncated text, a trailing
comma, HTML, an empty string, the literal null, bare strings and numbers) is
unreadable and goes to :func:`rejected_messages` instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import schema as S

EVENTS = "events"
JSON_SPACE = " \t\r\n"


def clean_payload(value: Column) -> Column:
    # A leading byte-order mark is not part of the JSON text. Only payloads
    # that carry one are copied.
    return F.when(value.startswith("\ufeff"), F.substr(value, F.lit(2))).otherwise(value)


def _read_events(value: Column, event_schema: T.StructType) -> Column:
    return F.from_json(clean_payload(value), T.ArrayType(event_schema, True))


def parse_payload(value: Column, event_schema: T.StructType = S.EVENT,
                  parsed: Column | None = None) -> Column:
    """Array of event structs of a payload; null when the payload is unreadable.

    ``from_json`` with an array schema also reads a bare object as a
    one-element array, and ignores text after a complete document, so the
    trimmed text must also end with the bracket it starts with and hold a
    single document. An array holding a non-object element is unreadable as
    a whole. ``parsed`` is a column that already holds the events read from the
    text; without it, the text is read again for each use below.
    """
    text = clean_payload(value)
    if parsed is None:
        parsed = _read_events(value, event_schema)
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    whole_document = (
        (trimmed.startswith("{") & trimmed.endswith("}"))
        | (trimmed.startswith("[") & trimmed.endswith("]"))
    )
    objects_only = ~F.exists(parsed, lambda e: e.isNull())
    return F.when(parsed.isNotNull() & whole_document & objects_only & _single_document(text),
                  parsed)


def _single_document(text: Column) -> Column:
    """True when the whole text is exactly one valid JSON document.

    The parser stops after a complete document, so the text is parsed once as
    the value of an object and once as the element of an array: extra closing
    brackets or further documents break at least one of the two.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return in_object.isNotNull() & in_array.isNotNull()


def with_events(messages: DataFrame, value_col: str = "value",
                event_schema: T.StructType = S.EVENT) -> DataFrame:
    """Add the parsed ``events`` array column (null for unreadable payloads).

    Reading and checking are separate projections, so each payload is read once.
    """
    value = F.col(value_col)
    read = messages.withColumn(EVENTS, _read_events(value, event_schema))
    return read.withColumn(EVENTS, parse_payload(value, event_schema, F.col(EVENTS)))


def is_readable(value: Column) -> Column:
    """True when the payload reads as events (parsed for validity only, no fields)."""
    return parse_payload(value, S.VALIDITY_VIEW).isNotNull()


def rejected_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose payload cannot be read as events, with their text unchanged."""
    return messages.where(~is_readable(F.col(value_col)))


def readable_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose payload reads as events; the complement of :func:`rejected_messages`."""
    return messages.where(is_readable(F.col(value_col)))


def explode_events(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event: ``keep`` columns, ``event_pos`` (0-based) and ``p``, the properties."""
    keep = keep or ["message_id"]
    # The outer form plus a filter on the generated position gives the same rows
    # as posexplode, but keeps Catalyst from inferring a filter on the parsed
    # array and pushing it (and so the parse) below an earlier repartition.
    return (
        parsed.select(*keep, F.posexplode_outer(EVENTS).alias("event_pos", "event"))
        .where(F.col("event_pos").isNotNull())
        .select(*keep, F.col("event_pos").cast("int").alias("event_pos"),
                F.col("event.properties").alias("p"))
    )


def _length(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per event with its position and main raw fields."""
    events = explode_events(with_events(messages, event_schema=S.EVENT_ROW_VIEW))
    return events.select(
        "message_id", "event_pos",
        F.col("p.trackingType").alias("tracking_type"),
        F.col("p.storeId").alias("store_raw"),
        F.col("p.userId").alias("user_id"),
        F.col("p.timestamp").alias("event_ms_raw"),
        _length(F.col("p.shoppingCartEvents")).alias("n_cart_events"),
        _length(F.col("p.finalReceipt.entities")).alias("n_receipt_lines"),
    )


def cart_events(messages: DataFrame) -> DataFrame:
    """One row per cart scan of every event, leaves kept as raw text."""
    events = explode_events(with_events(messages, event_schema=S.CART_VIEW))
    return (
        events.select("message_id", "event_pos", F.col("p.storeId").alias("store_raw"),
                      F.explode(F.col("p.shoppingCartEvents")).alias("c"))
        .select(
            "message_id", "event_pos", "store_raw",
            F.col("c.timestamp").alias("ts_raw"),
            F.col("c.ean").alias("ean_raw"),
            F.col("c.productName").alias("product_name"),
            F.col("c.added").alias("added_raw"),
            F.col("c.productId").alias("product_id_raw"),
            F.col("c.productScanned").alias("product_scanned_raw"),
        )
    )


def receipt_lines(messages: DataFrame) -> DataFrame:
    """One row per receipt line of every event, leaves kept as raw text."""
    events = explode_events(with_events(messages, event_schema=S.LINES_VIEW))
    return (
        events.select("message_id", "event_pos", F.col("p.storeId").alias("store_raw"),
                      F.explode(F.col("p.finalReceipt.entities")).alias("l"))
        .select(
            "message_id", "event_pos", "store_raw",
            F.col("l.ean").alias("ean_raw"),
            F.col("l.amount").alias("amount_raw"),
            F.col("l.quantity").alias("quantity_raw"),
        )
    )
