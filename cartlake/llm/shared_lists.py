"""Links between documents whose shingle sets meet in inverted lists.

Operators that find similar documents differ in what they list: documents under one list value
are candidates. What follows is the same for all: candidates are compared cheaply, then on
their full sets, without expanding a list of similar documents into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm import bit_table, hashing
from cartlake.llm.components import connected_components
from cartlake.session import new_work_dir

PARITY_WORDS = 4


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``size`` words, ascending, and the rows' offsets in them.

    Letters A-Z are lower-cased first. A text with fewer words than a shingle has its whole
    word sequence as its one shingle; a text without words has none.
    """
    data, offsets = hashing.text_bytes(column)
    data = hashing.LOWER[data]
    starts, ends = hashing.runs(data, offsets, hashing.SPACES)
    words = hashing.substring_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    rows = np.repeat(np.arange(len(count)), count)
    left = first[1:][rows] - np.arange(len(words))
    factors = hashing.mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    values = left.clip(max=size).astype(np.uint64)
    for i, factor in enumerate(factors):
        values[:len(words) - i] += np.where(left[:len(words) - i] > i, words[i:], np.uint64(0)) * factor
    begins = np.arange(len(words)) == first[:-1][rows]
    use = (left >= size) | begins
    values, rows = hashing.mix(values[use]), rows[use]
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    sizes = np.bincount(rows[new], minlength=len(count))
    return values[new], np.concatenate(([0], np.cumsum(sizes)))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def parities(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Parity of the number of elements on each of 64 * PARITY_WORDS bits."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = values >> np.uint64(40)
    words = np.zeros((len(offsets) - 1) * PARITY_WORDS, np.uint64)
    at = rows * PARITY_WORDS + (place // np.uint64(64) % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(words, at, np.uint64(1) << place % np.uint64(64))
    return lists(words.view(np.int64), np.arange(len(offsets)) * PARITY_WORDS)


def _wanted_sets(wanted: np.ndarray, size: int):
    """Shingle sets of the documents whose id may be wanted."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maybe = pa.array(bit_table.may_hold(wanted, [batch.column("doc_id")]))
            for part in hashing.slices(iter([batch.filter(maybe)])):
                values, offsets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(values.view(np.int64), offsets)],
                                                 ["doc_id", "shingles"])
    return sets


def _differing_bits() -> Column:
    return sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)),
               F.lit(0))


def may_link(percent: int) -> Column:
    """Length and parity filters: similar sets have few differences, and each flips one bit."""
    smaller, larger, together = F.least("n_a", "n_b"), F.greatest("n_a", "n_b"), F.col("n_a") + F.col("n_b")
    return ((100 * smaller >= percent * larger)
            & ((100 + percent) * _differing_bits() <= (100 - percent) * together))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    folder = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def side(rows: DataFrame, name: str) -> DataFrame:
    """The same columns, named for one side of a pair; ``doc_id`` becomes the side's name."""
    return rows.toDF(*(name if c == "doc_id" else f"{c}_{name}" for c in rows.columns))


def verified(texts: DataFrame, pairs: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    pairs = stored(pairs.select("a", "b").distinct(), "set-pairs")
    wanted = bit_table.build(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    sets = texts.mapInArrow(_wanted_sets(wanted, size), "doc_id long, shingles array<long>")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return stored(pairs.join(side(sets, "b"), "b").join(side(sets, "a"), "a").withColumn("common", common)
                   .where(100 * F.col("common") >= percent * (
                       F.size("shingles_a") + F.size("shingles_b") - F.col("common")))
                   .select("a", "b").distinct(), "set-links")


def list_links(texts: DataFrame, listed: DataFrame, sets: DataFrame, percent: int, size: int,
               alike: Column | None = None) -> DataFrame:
    """Verified links (a, b) that join all similar documents meeting in a list.

    ``listed`` holds ``value`` and ``doc_id``, ``sets`` one row per listed document with
    ``doc_id``, ``n`` (size of its set), ``parity`` and whatever the filter ``alike`` compares
    (columns ending in ``_a`` and ``_b``). Members of a list are first compared with its least
    member. Only lists whose members are then still in different groups are searched for more.
    """
    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(side(sets, "a"), "a").join(side(sets, "b"), "b").where(may_link(percent))
        return verified(texts, both if alike is None else both.where(alike), percent, size)

    members = Window.partitionBy("value")
    shared = stored(listed.select("value", "doc_id", F.min("doc_id").over(members).alias("head"),
                                  F.max("doc_id").over(members).alias("last"))
                    .where(F.col("head") != F.col("last")).drop("last"), "set-lists")
    links = compared(shared.where(F.col("doc_id") != F.col("head"))
                     .select(F.col("head").alias("a"), F.col("doc_id").alias("b")))

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    grouped = shared.join(groups, "doc_id", "left").select(
        "value", "doc_id", F.coalesce("component_id", "doc_id").alias("group"))
    split = (grouped.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("value"))
    left = stored(grouped.join(split, "value", "left_semi").join(sets.select("doc_id", "n", "parity"), "doc_id"),
                  "open-set-lists")
    rest = (side(left, "a").join(side(left, "b"), F.col("value_a") == F.col("value_b"))
            .where((F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & may_link(percent)))
    return links.unionByName(compared(rest.select("a", "b")))
