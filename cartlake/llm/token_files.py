"""Token files: frequency-ranked ids in a byte-aligned code with separate control bytes.

Ids are replaced by their rank in the corpus (0: most frequent), so frequent ones
take one byte. Each value is written little-endian in 1 to 4 bytes; a control byte
holds the lengths of four values, two bits each, lowest first. Control bytes lie
apart from data bytes, so a block is decoded with table lookups and no branch.

A token table is a Parquet folder of blocks in ascending ``doc_id`` order, written
by Spark's committer to any store: ``start`` is the number of ids before a block,
``doc_ids`` and ``lengths`` give the documents, ``control`` and ``data`` the code. The
id of each rank is the folder ``ranks`` beside the folder ``blocks``. Every block can be
read on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.llm.token_ids import encoder, tokenizer_path
from cartlake.session import new_work_dir

LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) bytes of unsigned 32-bit values."""
    values = np.concatenate((values, np.zeros(-len(values) % 4, np.uint32))).astype("<u4", copy=False)
    size = np.ones(len(values), np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        size += values > limit
    quads = (size - 1).reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) < size[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first n values behind the control and data bytes."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    starts = np.cumsum(size, dtype=np.int64) - size
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 4)[starts] if len(size) \
        else np.empty((0, 4), np.uint8)
    return (np.ascontiguousarray(words).view("<u4").ravel() & MASKS[size])[:n]


def _tokenize(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, before = TaskContext.get().partitionId(), encoder(path).encode, 0
        for batch in hashing.slices(batches):
            ids, offsets = encode(batch.column("text"), end_id)
            small = ids.astype("<u2") if len(ids) and ids.max() < 1 << 16 else ids
            yield pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "doc_ids": batch.column("doc_id").to_pylist(),
                "lengths": np.diff(offsets).tolist(), "width": small.itemsize,
                "ids": small.tobytes()}], schema=_RAW)
            before += len(ids)
    return tokenize


_DOCUMENTS = [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
_RAW = pa.schema([("part", pa.int32()), ("before", pa.int64()), *_DOCUMENTS, ("width", pa.int32()),
                  ("ids", pa.binary())])
_CODED = pa.schema([("start", pa.int64()), *_DOCUMENTS, ("control", pa.binary()), ("data", pa.binary())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids")):
            found = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"))
            if len(found) > len(counts):
                counts, found = found, counts
            counts[:len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _code(rank_of: np.ndarray, part_starts: dict[int, int]):
    """Coded blocks; ``part_starts`` gives the ids before each part, of which a block has its place."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                control, data = encode_values(rank_of[np.frombuffer(one["ids"], f"<u{one['width']}")])
                yield pa.RecordBatch.from_pylist([{
                    "start": part_starts[one["part"]] + one["before"], "doc_ids": one["doc_ids"],
                    "lengths": one["lengths"], "control": control, "data": data}], schema=_CODED)
    return code


def write_token_table(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all texts to a new folder, in ascending ``doc_id`` order.

    Every text is followed by ``end_id``; a null text counts as empty. Rows with a
    null ``doc_id`` come first; rows that repeat one are all written. The ids are
    kept in a work folder until their ranks are known. Only the counts of the
    vocabulary's ids and of the ids per partition come to the driver.
    """
    spark = docs.sparkSession
    raw = new_work_dir(spark, "token-ids")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_tokenize(tokenizer, end_id),
                 "part int, before long, doc_ids array<long>, lengths array<long>, width int, "
                 "ids binary").write.parquet(raw))
    blocks = spark.read.parquet(raw)
    counts = (blocks.select("width", "ids").mapInArrow(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values(
                  ["n", "id"], ascending=[False, True]))
    ids = counts["id"].to_numpy(np.int64)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    ranks = spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids}).to_pandas(),
                                  "rank long, id long")
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n")).toPandas().sort_values("part")
    starts = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))
    blocks.mapInArrow(_code(rank_of, starts), "start long, doc_ids array<long>, lengths array<long>, "
                                              "control binary, data binary").write.parquet(f"{folder}/blocks")


def _decode(id_of: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                ends = np.cumsum(one["lengths"])
                ids = id_of[decode_values(one["control"], one["data"], int(ends[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one["doc_ids"], pa.int64()), pa.array(one["start"] + ends - one["lengths"]),
                     pa.array(one["lengths"], pa.int64()),
                     hashing.binary_column(ids, np.concatenate(([0], ends)))],
                    ["doc_id", "start", "n_tokens", "ids"])
    return decode


def read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(
        _decode(ranks["id"].to_numpy("<u4")), "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token table, read it back, and give each one's place and checksum."""
    folder = new_work_dir(spark, "token-table")
    write_token_table(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder,
                      tokenizer_path("byte_bpe_50k.json"))
    return read_token_table(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
