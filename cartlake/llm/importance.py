"""Importance resampling: draw the documents that look most like a target collection.

A text's features are its words and pairs of neighbouring words, counted in hash buckets.
Each bucket's gain is the logarithm of how much more common it is in the target than in the
documents. A document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, in proportion to them.

1. One pass counts the buckets of all documents and of the target (arrays of fixed size).
2. A second pass scores every document and stores the scores.
3. The lowest score drawn is found by bisection: each job counts the stored scores above a
   few thresholds. Documents tied at that score are split by ``doc_id`` in the same way.
4. The drawn rows are range-partitioned by score, so that ranks follow from partition sizes.

No step sorts all documents or brings more than bucket counts to the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.session import new_work_dir

BUCKETS = 10_000
LEAST_WORDS = 20
#: Thresholds counted in one job, plus one: 16 make up for four halvings.
SECTIONS = 16
#: Bytes of a word that are checksummed for all words at once; longer ones are finished singly.
SHARED_BYTES = 48
#: Words are made of letters a-z, digits and everything beyond ASCII.
BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: What each value of the lowest byte adds to a CRC-32 as it is shifted out.
CRC_STEPS = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each pair, continuing the checksums ``before``."""
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    state = ~(np.zeros(len(order), np.uint32) if before is None else before[order])
    for i in range(min(int(sizes.max(initial=0)), SHARED_BYTES)):
        n = int(np.searchsorted(-sizes, -i))
        now = state[:n]
        state[:n] = CRC_STEPS[(now ^ data[starts[:n] + i]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    state = ~state
    for i in range(int(np.searchsorted(-sizes, -SHARED_BYTES))):
        rest = data[starts[i] + SHARED_BYTES:starts[i] + sizes[i]]
        state[i] = zlib.crc32(rest.tobytes(), int(state[i]))
    out = np.empty_like(state)
    out[order] = state
    return out


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every feature of a column of texts, and the number of words per row."""
    data, offsets = hashing.text_bytes(column)
    data = hashing.LOWER[data]
    starts, ends = hashing.runs(data, offsets, BREAKS)
    words = checksums(data, starts, ends)
    rows = hashing.rows_of(starts, offsets)
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    spaced = checksums(np.array([32], np.uint8), np.zeros(len(pairs), np.int64),
                       np.ones(len(pairs), np.int64), words[pairs])
    both = checksums(data, starts[pairs + 1], ends[pairs + 1], spaced)
    return (np.concatenate((words, both)) % BUCKETS, np.concatenate((rows, rows[pairs])),
            np.bincount(rows, minlength=len(offsets) - 1))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in hashing.slices(batches):
        counts += np.bincount(_features(batch.column("text"))[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts per bucket."""
    rows = (texts.select(F.col("text").cast("string")).mapInArrow(_count_buckets, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    n, m = int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n + BUCKETS) / ((s + 1) * (m + BUCKETS))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            buckets, rows, n_words = _features(batch.column("text"))
            n = np.bincount(rows, minlength=batch.num_rows)
            sums = np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, rows, gains[buckets])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(sums // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(drawn)))


def lowest_drawn(rows: DataFrame, column: str, wanted: int) -> int:
    """Greatest value that at least ``wanted`` rows reach, found by counting rows above thresholds."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = -(-(high - low) // SECTIONS)
        tried = range(low + step, high + 1, step)
        counts = rows.agg(*(F.count_if(F.col(column) >= F.lit(t)) for t in tried)).first()
        low = max([low, *(t for t, n in zip(tried, counts) if n >= wanted)])
        high = min(high, low + step - 1)
    return low


def _ranked(drawn: DataFrame) -> DataFrame:
    """Add ``rank`` by falling score, then rising ``doc_id``, from the sizes of range partitions."""
    spark = drawn.sparkSession
    folder = new_work_dir(spark, "drawn")
    (drawn.repartitionByRange(F.desc("score"), F.asc("doc_id")).withColumn("part", F.spark_partition_id())
     .write.parquet(folder))
    parts = spark.read.parquet(folder)
    before = (parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), "doc_id"))
    return (parts.withColumn("within", within).join(F.broadcast(before), "part")
            .withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``LEAST_WORDS`` words, by their weights.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are
    ignored. Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; null if not drawn). Null and empty texts have no features
    and weight 0. Rows without ``doc_id`` count in the statistics, but have no score and are
    never drawn. Rows that repeat a ``doc_id`` are drawn one by one. With an empty target, the
    documents' own common features lower a weight.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target))
    folder = new_work_dir(spark, "scores")
    (texts.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
     .withColumn("score", F.col("weight") + _noise(seed)).write.parquet(folder))
    scores = spark.read.parquet(folder)
    able = scores.where((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull())
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    wanted = percent * able.count() // 100
    if not wanted:
        return scores.select(*columns, unranked)
    cut = lowest_drawn(able, "score", wanted)
    tied = able.where(F.col("score") == cut).withColumn("turned", F.bitwise_not("doc_id"))
    last = ~lowest_drawn(tied, "turned", wanted - able.where(F.col("score") > cut).count())
    chosen = F.coalesce((F.col("n_words") >= LEAST_WORDS) & (
        (F.col("score") > cut) | ((F.col("score") == cut) & (F.col("doc_id") <= last))), F.lit(False))
    ranked = _ranked(scores.where(chosen))
    # Copies of the last document's id can exceed the number to draw.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionByName(scores.where(~chosen).select(*columns, unranked))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn towards the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                    spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
