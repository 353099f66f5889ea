"""Vectorised word splitting and substring hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space, so they are the same for
bytes and for code points. A substring's 64-bit hash comes from prefix sums of
``value[byte] * BASE**position`` (arithmetic modulo 2**64; BASE is odd and so
has an inverse), which hashes every word or every q-gram of a text without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SEGMENT = 1 << 17
BATCH_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SEGMENT + 64), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; starts and ends must both ascend."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, first + SEGMENT, side="right")))
        last = int(ends[j - 1])
        terms = BYTE_VALUES[data[first:last]] * powers(BASE, last - first)
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        at = starts[i:j] - first
        shift = powers(BASE_INVERSE, last - first + 1)
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * shift[at]
        i = j
    return mix(out)


def runs(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
         ) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes not in ``breaks`` (a mask of 256), row by row."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = breaks[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before = np.concatenate(([True], gap[:-1]))
    before[filled] = True
    after = np.concatenate((gap[1:], [True]))
    after[filled[1:] - 1] = True
    return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row that holds each byte position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ordered(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order that sorts by row, then by 64-bit key; ``rows`` ascend.

    One sort of both packed into 64 bits is several times as fast as a sort by two columns.
    """
    if len(rows) and rows[-1] < 1 << 20:
        packed = rows.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20)
        order = np.argsort(packed, kind="stable")
        packed, sorted_keys = packed[order], keys[order]
        if not ((packed[1:] == packed[:-1]) & (sorted_keys[1:] < sorted_keys[:-1])).any():
            return order
    return np.lexsort((keys, rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of the rows in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    if where is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``limit`` bytes or are one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
            j = min(max(j, i + 1), batch.num_rows)
            yield batch.slice(i, j - i)
            i = j
    # Workers live on after a task; what Arrow keeps for them would count for the next one.
    pa.default_memory_pool().release_unused()


def small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; Spark hands them to Python in batches of bounded size, however long the texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    where = (np.asarray(offsets, np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(where) - 1,
                                 [None, pa.py_buffer(where.tobytes()), pa.py_buffer(values.tobytes())])
