"""Packing of documents into fixed-length training sequences by column generation.

Documents are cut every ``CAPACITY`` tokens and the pieces counted by length class
(lengths rounded up to a multiple of ``STEP``). Which classes to combine in one
sequence is a cutting-stock problem on this histogram, whose size does not depend
on the corpus:

- a linear program chooses how often to use each pattern (a list of classes that
  fit together), starting from one-class patterns;
- a knapsack dynamic program prices new patterns with the program's dual values,
  until no pattern lowers the number of sequences;
- the counts are rounded down and the pieces left over are placed largest first.

Each piece then finds its place from its rank among the pieces of its class,
which Spark computes from counts per partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.llm.token_ids import encoder, tokenizer_path
from cartlake.session import new_work_dir

CAPACITY = 4096
STEP = 16


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes within the capacity, and its value (knapsack)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fits:
            gains = values[:fits] + best[room - sizes[:fits]]
            top = int(np.argmax(gains))
            if gains[top] > best[room]:
                best[room], chosen[room] = gains[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return best[capacity], pattern


def relaxed_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, by the revised simplex method."""
    basis = np.diag((capacity // sizes).astype(float))
    used = demand / np.diag(basis)
    for _ in range(40 * len(sizes)):
        duals = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = best_pattern(duals, sizes, capacity)
        if value <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, pattern)
        falls = change > 1e-9
        ratio = np.full(len(sizes), np.inf)
        ratio[falls] = used[falls] / change[falls]
        leaves = int(np.argmin(ratio))
        used = np.maximum(used - ratio[leaves] * change, 0)
        used[leaves] = ratio[leaves]
        basis[:, leaves] = pattern
    return basis, used


def plan(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pieces taken of each class, number of sequences) that place every piece.

    ``counts[i]`` pieces have size i + 1, in units of which a sequence holds ``capacity``.
    """
    left = counts.astype(np.int64).copy()
    present = np.flatnonzero(left)
    out = []
    if len(present):
        basis, used = relaxed_patterns(present + 1, left[present].astype(float), capacity)
        for column, times in zip(basis.T, np.floor(used + 1e-6).astype(np.int64)):
            pattern = np.zeros(len(counts), np.int64)
            pattern[present] = np.rint(column).astype(np.int64)
            taken = pattern > 0
            times = min(int(times), int((left[taken] // pattern[taken]).min()))
            if times > 0:
                out.append((pattern, times))
                left -= pattern * times
    while left.any():
        pattern, room = np.zeros(len(counts), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        taken = pattern > 0
        times = int((left[taken] // pattern[taken]).min())
        out.append((pattern, times))
        left -= pattern * times
    return out


def _slots(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int]]:
    """(class, first rank, pieces per sequence, first sequence) of each pattern's classes."""
    rows, sequence = [], 0
    ranks = np.zeros(len(patterns[0][0]) if patterns else 0, np.int64)
    for pattern, times in patterns:
        rows += [(int(i), int(ranks[i]), int(pattern[i]), sequence) for i in np.flatnonzero(pattern)]
        ranks += pattern * times
        sequence += times
    return rows


def _pieces(path: str, end_id: int, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(path).encode
        seen = np.zeros(capacity // STEP, np.int64)
        for batch in hashing.slices(batches):
            ids, offsets = encode(batch.column("text"), end_id)
            sizes = np.diff(offsets)
            cuts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), cuts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * capacity
            length = np.minimum(sizes[row] - start, capacity)
            kind = -(-length // STEP) - 1
            order = np.argsort(kind, kind="stable")
            ranked = kind[order]
            within = np.arange(len(order)) - np.searchsorted(ranked, ranked)
            rank = np.empty(len(order), np.int64)
            rank[order] = within + seen[ranked]
            seen += np.bincount(kind, minlength=len(seen))
            ids, ends = ids.astype("<u4"), np.concatenate(([0], np.cumsum(length)))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            small = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), part, np.int32)), pa.array(kind.astype(np.int32)),
                 pa.array(rank), batch.column("doc_id").take(pa.array(row)), pa.array(start),
                 pa.array(length), pa.array(sizes[row]), pa.array(sums, pa.int64()),
                 pa.array(np.full(len(row), small.itemsize, np.int32)),
                 hashing.binary_column(small, ends)],
                ["part", "kind", "rank", "doc_id", "start", "length", "doc_tokens", "ids_crc32",
                 "id_bytes", "ids"])
    return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all texts into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length`` (of the
    piece in the document), ``doc_tokens``, ``sequence_id``, ``offset`` (of the piece in the
    sequence), ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes each) and
    ``ids_crc32`` (checksum of the ids as 32-bit integers). Every text is followed by
    ``end_id``, so a null or empty text is one piece of one token. Rows that repeat a
    ``doc_id`` or have none are packed like any other. ``capacity`` is a multiple of 16.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pieces")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
     .mapInArrow(_pieces(tokenizer, end_id, capacity),
                 "part int, kind int, rank long, doc_id long, start long, length long, "
                 "doc_tokens long, ids_crc32 long, id_bytes int, ids binary").write.parquet(folder))
    pieces = spark.read.parquet(folder)
    by_part = pieces.groupBy("part", "kind").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity // STEP, np.int64)
    for row in by_part.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        counts[row["kind"]] = row["n"]
    slots = spark.createDataFrame(_slots(plan(counts, capacity // STEP)) or [(-1, 0, 1, 0)],
                                  "kind int, first long, per_sequence long, sequence long")
    segments = slots.groupBy("kind").agg(F.array_sort(F.collect_list(
        F.struct("first", "per_sequence", "sequence"))).alias("segments"))
    before = by_part.select("part", "kind", (F.sum("n").over(
        Window.partitionBy("kind").orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("rank") + F.col("before")
    placed = (pieces.join(before.join(F.broadcast(segments), "kind"), ["part", "kind"])
              .withColumn("at", rank)
              .withColumn("s", F.element_at(F.filter("segments", lambda s: s["first"] <= F.col("at")),
                                            -1))
              .withColumn("sequence_id", F.col("s.sequence") + F.floor(
                  (F.col("at") - F.col("s.first")) / F.col("s.per_sequence"))))
    order = Window.partitionBy("sequence_id").orderBy("kind", "at")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(order) - F.col("length")).alias("offset"), "id_bytes", "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; give each piece's place and checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, tokenizer_path("word_bpe_49k.json")).drop("id_bytes", "ids")
