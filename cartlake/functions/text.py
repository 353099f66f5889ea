"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def display_form(names: pd.Series) -> pd.Series:
    """Unicode NFC form of a name without leading and trailing white space.

    Arrow-batched: one call per batch of rows, not per row.
    """
    return names.str.normalize("NFC").str.strip()


def sha256_hex(c: Column) -> Column:
    """Hex SHA-256 of the UTF-8 text; a fixed-size stand-in for long payloads."""
    return F.sha2(c, 256)
