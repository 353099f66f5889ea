"""A table of fixed size that orders hashed values from rare to common.

Prefix filters need one order of all values that every task agrees on; the
rarer the values it puts first, the fewer candidates arise. Counts are kept for
a fixed number of hash buckets, so the table that is broadcast never grows with
the data; sharing a bucket can only worsen the order, never lose a match.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import hashing

BUCKETS = 1 << 18


def bucket_of(values: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of each 64-bit value; ``buckets`` is a power of two."""
    return (values.astype(np.uint64) & np.uint64(buckets - 1)).astype(np.int64)


def collect_counts(partial: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Sum (bucket, n) rows into an array of counts on the driver (4 bytes a bucket)."""
    rows = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.uint32)
    counts[rows["bucket"].to_numpy(np.int64)] = np.minimum(rows["n"].to_numpy(np.int64), 0xFFFFFFFF)
    return counts


def rare_first(counts: np.ndarray, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order that sorts by row and, within a row, from rare to common; ``rows`` ascend.

    Counts that differ by less than a sixteenth may tie; ties go by value.
    """
    level = counts[bucket_of(values, len(counts))].astype(np.float32).view(np.uint32) >> np.uint32(19)
    return hashing.ordered(rows, level.astype(np.uint64) << np.uint64(52) | values.astype(np.uint64) >> np.uint64(12))
