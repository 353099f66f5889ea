"""A fixed-size bit table that tells tasks which keys may matter.

It holds every given key and a few others (a one-hash Bloom filter of 512 KB).
A scan uses it to leave out rows before they are shuffled to an exact join; when
far more keys are added than it has bits for, it lets everything through, and the
join alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.hashing import BASE, mix

WORDS = 1 << 16


def row_keys(columns: list[pa.Array]) -> np.ndarray:
    """One 64-bit key per row of non-null integer columns."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mix(key * np.uint64(BASE) + np.asarray(column).astype(np.int64).view(np.uint64))
    return key


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((keys >> np.uint64(6)) & np.uint64(WORDS - 1)).astype(np.int64), keys & np.uint64(63)


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(WORDS, np.uint64)
    for batch in batches:
        word, bit = _place(row_keys(batch.columns))
        np.bitwise_or.at(bits, word, np.uint64(1) << bit)
    used = np.flatnonzero(bits)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].view(np.int64))],
                                     ["word", "bits"])


def build(keys: DataFrame) -> np.ndarray:
    """Bit table of all rows of ``keys`` (non-null integer columns)."""
    rows = (keys.mapInArrow(_partial, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(WORDS, np.uint64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, columns: list[pa.Array]) -> np.ndarray:
    """For each row, whether its key may be in the table."""
    word, bit = _place(row_keys(columns))
    return (bits[word] >> bit) & np.uint64(1) == 1
