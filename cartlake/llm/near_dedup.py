"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its distinct five-word shingles. Two documents are
linked when the Jaccard similarity of their sets reaches the threshold; a
duplicate group is a connected component of these links.

1. One pass hashes every shingle of every text and keeps, per document, the k
   least hashes (its sketch) and a digest of the whole set. Documents with equal
   sets form a class, and only its least id goes on.
2. Inverted lists of retained values propose pairs. A similar pair shares so many
   retained values that it also shares one of the rarest few of each sketch, so
   only these are listed; passages that many documents quote stay out.
3. A sketch of the pair's union estimates its similarity and discards pairs that
   share too few values.
4. The full shingle sets of the pairs left are intersected.

How many of k values a pair at the threshold shares is a matter of chance. The number
asked for is so low that such a pair falls short of it once in ``1 / MISSED`` cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing, rarity
from cartlake.llm.components import connected_components
from cartlake.llm.shared_lists import list_links, lists, parities, row_sums, shingle_sets, stored
from cartlake.session import checkpoint_root

SHINGLE_WORDS = 5
SKETCH = 32
MISSED = 1e-9
#: Turned over, this bit makes signed integers sort like the unsigned hashes.
TOP_BIT = np.uint64(1 << 63)


def least_shared(percent: int) -> int:
    """Values of a full union sketch that a pair of this similarity shares, but for ``MISSED`` of cases."""
    share, below = percent / 100, 0.0
    for n in range(SKETCH + 1):
        below += math.comb(SKETCH, n) * share ** n * (1 - share) ** (SKETCH - n)
        if below > MISSED:
            return n
    return SKETCH


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches):
        values, offsets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        sizes = np.diff(offsets)
        at = np.arange(len(values)) - np.repeat(offsets[:-1], sizes)
        ends = np.concatenate(([0], np.cumsum(np.minimum(sizes, SKETCH))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), row_sums(values, offsets),
             row_sums(hashing.mix(values ^ np.uint64(hashing.BASE)), offsets), parities(values, offsets),
             lists((values[at < SKETCH] ^ TOP_BIT).view(np.int64), ends)],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "parity", "sketch"])


def _prefixes(counts: np.ndarray, share: float):
    """The rarest retained values of each sketch, enough to meet every similar sketch."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = batch.column("sketch")
            values, sizes = np.asarray(sketches.flatten()), np.asarray(sketches.value_lengths(), np.int64)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            order = rarity.rare_first(counts, values, rows)
            at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            needed = np.ceil(share * sizes - 1e-9).astype(np.int64)
            use = at < np.repeat(sizes - needed + 1, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[order][use]), batch.column("doc_id").take(pa.array(rows[use]))],
                ["value", "doc_id"])
    return prefixes


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(rarity.BUCKETS, np.int64)
    for batch in batches:
        values = np.asarray(batch.column("sketch").flatten())
        counts += np.bincount(rarity.bucket_of(values), minlength=rarity.BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _similar_sketches(share: float) -> Column:
    """Whether the union's sketch holds at least the given share of common values."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return F.size(common) >= share * F.size(union) - 1e-9


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (least id of the
    group) and ``kept`` (true for the group's least id). Texts that are null or
    without words have no shingles and stand alone. Rows that repeat a ``doc_id``
    count as one document. Rows with a null ``doc_id`` stand alone, are kept and
    have a null component.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    sketched = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, parity array<long>, "
                   "sketch array<long>"), "sketches")
    alike = ["digest_a", "digest_b"]
    classes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy(alike)
               .agg(F.min("doc_id").alias("class_id")))
    members = stored(sketched.select("doc_id", "n_shingles", *alike).join(classes, alike, "left").drop(*alike),
                     "sketch-members")
    firsts = members.where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    sets = stored(sketched.select("doc_id", F.col("n_shingles").alias("n"), "parity", "sketch")
                  .join(firsts, "doc_id", "left_semi"), "sketched-classes")

    share = least_shared(percent) / SKETCH
    counts = rarity.collect_counts(sets.select("sketch").mapInArrow(_bucket_counts, "bucket long, n long"))
    listed = sets.select("doc_id", "sketch").mapInArrow(_prefixes(counts, share), "value long, doc_id long")
    links = list_links(texts.where("doc_id is not null"), listed, sets, percent, SHINGLE_WORDS,
                       _similar_sketches(share))
    groups = connected_components(links).withColumnRenamed("id", "class_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "class_id", "doc_id"))
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def deduplicate(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The input rows without the later members of each near-duplicate group."""
    dropped = near_duplicates(docs, percent).where("not kept").select(
        F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
