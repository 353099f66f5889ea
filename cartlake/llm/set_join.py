"""Similarity join of documents' n-gram sets by signatures of enumerated parts.

Two documents link when the Jaccard similarity of their sets of three-word shingles reaches a
threshold. Similar sets differ in few elements, and how few follows from their sizes.

1. Documents with equal sets form a class; only its least id goes on.
2. Sizes are cut into bands. In a band, similar sets differ in at most k elements. All possible
   shingles are dealt by hash into groups of ``GROUP_PARTS`` parts, more groups than half of k,
   so some group sees at most one difference. Leaving out each part of a group in turn gives
   signatures of the remaining parts; similar sets agree on at least one of them. A set is also
   signed for the band below if its smaller partners lie there.
3. Sets that share a signature are candidates. Parity bits of each set rule out most that differ
   too much; the others are verified on their full sets.

A signature without elements would be common to unrelated sets. One group more than needed is
used, so that such signatures can be left out; only sets that lack elements in several groups
are also listed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.llm.components import connected_components
from cartlake.llm.shared_lists import list_links, lists, parities, row_sums, shingle_sets, stored
from cartlake.session import checkpoint_root

SHINGLE_WORDS = 3
GROUP_PARTS = 3
BAND_GROWTH = 1.3


class Bands:
    """Size bands, and the number of part groups that each needs for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
        self.starts = np.array(starts)
        largest = self.starts[1:] - 1
        together = largest + 100 * largest // percent
        self.differences = together * (100 - percent) // (100 + percent)
        # Groups with two or more differences are at most half of them; one group is to spare.
        self.groups = np.where(self.differences > 0, self.differences // 2 + 2, 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1

    def lowest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return self.of(-(-self.percent * sizes // 100))


def signatures(values: np.ndarray, offsets: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the rows they belong to."""
    sizes = np.diff(offsets)
    own, lowest = bands.of(np.maximum(sizes, 1)), bands.lowest_partner(np.maximum(sizes, 1))
    out = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for below in range(int((own - lowest).max(initial=0)) + 1):
        band = own - below
        groups = np.where((band >= lowest) & (sizes > 0), bands.groups[band], 0)
        first = np.concatenate(([0], np.cumsum(groups * GROUP_PARTS)))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        use = groups[rows] > 0
        rows, kept = rows[use], values[use]
        cell = first[rows] + (hashing.mix(kept) % (groups[rows] * GROUP_PARTS).astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(sums, cell, hashing.mix(kept ^ np.uint64(hashing.BASE)))
        filled[cell] = True
        sums, filled = sums.reshape(-1, GROUP_PARTS), filled.reshape(-1, GROUP_PARTS)
        owner = np.repeat(np.arange(len(sizes)), groups)
        number = np.arange(len(owner)) - (first[:-1] // GROUP_PARTS)[owner]
        salt = hashing.mix((band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))
        rest = filled.sum(axis=1, keepdims=True) - filled > 0
        signed = hashing.mix((sums.sum(axis=1, keepdims=True) - sums)
                             + salt[:, None] * np.arange(1, 2 * GROUP_PARTS, 2, dtype=np.uint64))
        out.append((signed[rest], np.repeat(owner, GROUP_PARTS)[rest.ravel()]))
        sparse = np.flatnonzero(np.bincount(owner[~rest.all(axis=1)], minlength=len(sizes)) > 1)
        out.append((hashing.mix(~band[sparse].astype(np.uint64)), sparse))
    found, rows = (np.concatenate(x) for x in zip(*out))
    order = np.argsort(rows, kind="stable")
    return found[order], rows[order]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.slices(batches):
        values, offsets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), row_sums(values, offsets),
             row_sums(hashing.mix(values ^ np.uint64(hashing.BASE)), offsets), parities(values, offsets)],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "parity"])


def _signed(bands: Bands):
    """Signatures of each text."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            values, offsets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            found, rows = signatures(values, offsets, bands)
            ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=batch.num_rows))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(found.view(np.int64), ends)], ["doc_id", "signatures"])
    return signed


def _links(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) that join the classes of each component."""
    sets = members.where(F.col("doc_id") == F.col("class_id")).select(
        "doc_id", F.col("n_shingles").alias("n"), "parity").distinct()
    copies = members.where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    signed = (texts.mapInArrow(_signed(Bands(percent)), "doc_id long, signatures array<long>")
              .join(copies, "doc_id", "left_anti").select(F.explode("signatures").alias("value"), "doc_id"))
    return list_links(texts, signed, sets, percent, SHINGLE_WORDS)


def similar_sets(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` % or more (80 at least).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id`` (least id reachable by links).
    Texts that are null or without words have no shingles and stand alone. Rows that repeat a
    ``doc_id`` count as one document; rows without one have a null component.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    summaries = stored(texts.mapInArrow(
        _summaries, "doc_id long, n_shingles long, digest_a long, digest_b long, parity array<long>"), "set-summaries")
    classes = (summaries.where("n_shingles > 0 and doc_id is not null").groupBy("digest_a", "digest_b")
               .agg(F.min("doc_id").alias("class_id")))
    members = stored(summaries.join(classes, ["digest_a", "digest_b"], "left").drop("digest_a", "digest_b"),
                      "set-members")
    links = _links(texts.where("doc_id is not null"), members.where("doc_id is not null and n_shingles > 0"), percent)
    groups = connected_components(links).withColumnRenamed("id", "class_id")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "component_id", "class_id", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document, linked by shared three-word shingles of 90 % or more."""
    return similar_sets(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=90)
