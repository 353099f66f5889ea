"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are turned into integers, so that distances, sums and codebooks are exact and the
result does not depend on how Spark deals the rows out. A codebook of each part is trained by
rounds of assigning all parts to their nearest entries and averaging them.

Vectors are stored once in chunks. Within a chunk, each part's points are sorted along a
Hilbert curve and cut into flat blocks, with the box around each block's points and their sum.
In every round, the distances from an entry to a box bound those to all points in it. That
leaves a short list of entries per block. If it has one entry, the stored sum stands for the
whole block; otherwise the block's points are compared with the listed entries only.
Only sums and counts per entry leave the tasks, so a round moves a few kilobytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import new_work_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Beyond this, squared distances would not fit in 64 bits.
LARGEST = 32768.0
CHUNK, BLOCK = 16384, 128
HILBERT_BITS = 6


def part_edges(length: int) -> np.ndarray:
    """Where each of the ``PARTS`` consecutive parts of a vector begins and ends."""
    return np.arange(PARTS + 1) * length // PARTS


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of the points along a Hilbert curve through the box around them."""
    n, dims = points.shape
    dims = min(dims, 63)
    if not n or not dims:
        return np.arange(n)
    bits = max(1, min(HILBERT_BITS, 63 // dims))
    low = points[:, :dims].min(axis=0)
    width = np.maximum(points[:, :dims].max(axis=0) - low, 1)
    x = ((points[:, :dims] - low) * ((1 << bits) - 1) // width).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            upper = x[i] >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turned = np.zeros(n, np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros(n, np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | x[i] >> bit & 1
    return np.argsort(key, kind="stable")


def _chunk(ids: list, labels: list, vectors: np.ndarray) -> dict:
    """One stored chunk: for each part, the order of its points, the points, boxes and sums."""
    out = {"ids": ids, "labels": labels, "order": [], "points": [], "low": [], "high": [], "sums": []}
    edges, starts = part_edges(vectors.shape[1]), np.arange(0, len(vectors), BLOCK)
    for a, b in zip(edges[:-1], edges[1:]):
        order = hilbert_order(vectors[:, a:b])
        points = np.ascontiguousarray(vectors[order, a:b])
        out["order"].append(order.astype(np.int32).tobytes())
        out["points"].append(points.astype(np.int32).tobytes())
        for name, reduce in (("low", np.minimum), ("high", np.maximum), ("sums", np.add)):
            out[name].append(reduce.reduceat(points, starts, axis=0).tobytes())
    return out


_PARTS_OF = pa.list_(pa.binary())
_STORED = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                     *((c, _PARTS_OF) for c in ("order", "points", "low", "high", "sums"))])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(at, CHUNK)
            values = np.asarray(rows.column("vector").flatten(), np.float64).reshape(rows.num_rows, -1)
            yield pa.RecordBatch.from_pylist([_chunk(
                rows.column("vec_id").to_pylist(), rows.column("label").to_pylist(),
                np.floor(values * SCALE).astype(np.int64))], schema=_STORED)


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, and which blocks lie wholly with one entry."""
    to_low, to_high = low[:, None] - entries, high[:, None] - entries
    least = (np.maximum(np.maximum(to_low, -to_high), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(to_low), np.abs(to_high)) ** 2).sum(axis=2)
    listed = least <= most.min(axis=1, keepdims=True)
    single = listed.sum(axis=1) == 1
    found = np.repeat(listed.argmax(axis=1), BLOCK)[:len(points)]
    for block in np.flatnonzero(~single).tolist():
        short = np.flatnonzero(listed[block])
        rows = slice(block * BLOCK, (block + 1) * BLOCK)
        distances = ((points[rows, None] - entries[short]) ** 2).sum(axis=2)
        found[rows] = short[distances.argmin(axis=1)]
    return found, single


def _stored_parts(row: dict, codebooks: list[np.ndarray]):
    """The arrays of each part of a chunk with that part's codebook."""
    for i, entries in enumerate(codebooks):
        shape = (-1, entries.shape[1]) if entries.shape[1] else (len(row["ids"]), 0)
        blocks = shape if entries.shape[1] else (-(-len(row["ids"]) // BLOCK), 0)
        yield (np.frombuffer(row["points"][i], np.int32).reshape(shape).astype(np.int64),
               *(np.frombuffer(row[c][i], np.int64).reshape(blocks) for c in ("low", "high", "sums")), entries)


def _sum_assigned(codebooks: list[np.ndarray]):
    """Count and component sums of the points assigned to each entry."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in codebooks]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for total, (points, low, high, sums, entries) in zip(totals, _stored_parts(row, codebooks)):
                    found, single = nearest(points, low, high, entries)
                    total[:, 0] += np.bincount(found, minlength=len(entries))
                    np.add.at(total[:, 1:], found[::BLOCK][single], sums[single])
                    rest = ~np.repeat(single, BLOCK)[:len(points)]
                    np.add.at(total[:, 1:], found[rest], points[rest])
        flat = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])
    return assigned


def _encode(codebooks: list[np.ndarray]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                codes = np.zeros((len(row["ids"]), PARTS), np.uint8)
                errors = np.zeros(len(row["ids"]), np.int64)
                for part, (points, low, high, _, entries) in enumerate(_stored_parts(row, codebooks)):
                    order = np.frombuffer(row["order"][part], np.int32)
                    found, _ = nearest(points, low, high, entries)
                    codes[order, part] = found
                    errors[order] += ((points - entries[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()),
                     pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                    ["vec_id", "label", "code", "error"])
    return encode


def train(chunks: DataFrame, first: np.ndarray) -> list[np.ndarray]:
    """Codebooks after ``ROUNDS`` rounds, starting from the parts of the vectors ``first``."""
    edges = part_edges(first.shape[1])
    codebooks = [first[:, a:b] for a, b in zip(edges[:-1], edges[1:])]
    for _ in range(ROUNDS):
        rows = (chunks.mapInArrow(_sum_assigned(codebooks), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).toPandas().sort_values("place"))
        totals, at = rows["total"].to_numpy(np.int64), 0
        for i, entries in enumerate(codebooks):
            size = len(entries) * (entries.shape[1] + 1)
            part = totals[at:at + size].reshape(len(entries), -1)
            at += size
            used = part[:, :1] > 0
            codebooks[i] = np.where(used, part[:, 1:] // np.maximum(part[:, :1], 1), entries)
    return codebooks


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(str(x) for e in codebooks for x in e.ravel().tolist()).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.coalesce(
        F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))), F.lit(False))


def compress(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector; returns ``vec_id``, ``label``, ``code`` and ``error``, and the codebooks.

    ``vectors`` needs ``vec_id``, ``label`` and ``vector`` (an array of numbers). ``code`` has
    two hex digits per part, ``error`` the summed squared distances. Left out are vectors that
    are null, hold null, NaN, infinite or very large components (``LARGEST`` or more), or have
    another length than most. Rows that repeat a ``vec_id`` or have none are coded like any
    other. Equal distances go to the entry listed first.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("vector").cast("array<double>").alias("vector")).where(_usable(F.col("vector"))))
    length = (usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "length").first())
    columns = "vec_id long, label long, code string, error long"
    if length is None:
        return spark.createDataFrame([], columns), []
    usable = usable.where(F.size("vector") == length["length"])
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    start = np.floor(np.array([r["vector"] for r in first], float) * SCALE).astype(np.int64)
    folder = new_work_dir(spark, "vector-chunks")
    usable.mapInArrow(_chunks, "ids array<long>, labels array<long>, order array<binary>, points array<binary>, "
                               "low array<binary>, high array<binary>, sums array<binary>").write.parquet(folder)
    chunks = spark.read.parquet(folder)
    codebooks = train(chunks, start)
    return chunks.mapInArrow(_encode(codebooks), columns), codebooks


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and the codebooks' digest."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    coded, codebooks = compress(embeddings.withColumnRenamed("embedding", "vector"))
    folder = new_work_dir(spark, "vector-codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
