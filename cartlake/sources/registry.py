"""Event schemas from the schema registry table, chosen at run time."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaRegistryError(ValueError):
    """The requested schema id is unknown or its text is not a valid schema."""


def load_event_schema(registry: DataFrame, schema_id: int) -> T.StructType:
    """The event StructType registered under ``schema_id``.

    Reads one registry row on the driver, once per run, before any message is
    read. Fails on an unknown id or on text that is not a Spark schema.
    """
    rows = registry.where(F.col("schema_id") == schema_id).select("schema_json").limit(2).collect()
    if len(rows) != 1:
        raise SchemaRegistryError(f"schema id {schema_id} is not registered exactly once")
    text = rows[0]["schema_json"]
    try:
        parsed = T.StructType.fromJson(json.loads(text))
    except (TypeError, ValueError, KeyError) as err:
        raise SchemaRegistryError(f"schema id {schema_id} is not a valid schema: {err}") from err
    if "properties" not in parsed.fieldNames():
        raise SchemaRegistryError(f"schema id {schema_id} has no properties struct")
    return parsed
