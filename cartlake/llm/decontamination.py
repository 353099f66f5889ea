"""Documents that contain benchmark passages, found by the q-gram lemma.

A benchmark text is cut into overlapping fragments of 100 characters. A copy of a
fragment with at most k edits still shares ``length - q + 1 - k * q`` of its
character q-grams, on diagonals (document position minus fragment position) that
differ by at most 2k. Shared q-grams are therefore counted in overlapping bands of
diagonals; bands that reach this count are regions that may hold a copy, and a
banded alignment decides.

Texts shorter than ``SHORTEST`` are too common to allow for edits. Only exact copies between
word boundaries count for them, found by an automaton of all such texts.

The fragments' q-grams are sent to every task. They are taken in blocks of bounded
size, one pass over the documents each, so a benchmark of any size can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing

Q = 8
FRAGMENT = 100
SHORTEST = 40
EDIT_SHARE = 10
BLOCK_CHARS = 8_000_000
#: Edits that rule out an alignment.
TOO_MANY = 2 * FRAGMENT
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

#: Lower case of Latin, Greek and Cyrillic letters by code point; white space is a space.
FOLDED = np.array([32 if chr(i).isspace() else ord(chr(i).lower()[0]) for i in range(0x600)],
                  np.uint32)


def characters(text: str) -> np.ndarray:
    """Code points in lower case, with white space as a plain space."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.where(codes < len(FOLDED), FOLDED.take(codes, mode="clip"), codes)


def as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that begins at each position (q = 8), by doubling."""
    h = codes.astype(np.uint64)
    for step, factor in zip((1, 2, 4), FACTORS):
        if len(h) <= step:
            return np.empty(0, np.uint64)
        h = h[:-step] * factor + h[step:]
        h ^= h >> np.uint64(29)
    return h


class Fragments:
    """Fragments of a block of benchmark texts, with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.codes = [], []
        self.short: dict[str, list[int]] = {}
        for item, text in items:
            codes = characters(" ".join((text or "").replace("\0", " ").split()))
            last = max(len(codes) - FRAGMENT, 0)
            if 0 < len(codes) < SHORTEST:
                self.short.setdefault(as_text(codes), []).append(item)
            if len(codes) >= SHORTEST:
                for at in sorted({*range(0, last, FRAGMENT // 2), last}):
                    self.items.append(item)
                    self.codes.append(codes[at:at + FRAGMENT])
        self.sizes = np.array([len(c) for c in self.codes], np.int64)
        self.budgets = self.sizes // EDIT_SHARE
        self.needed = np.maximum(self.sizes - Q + 1 - self.budgets * Q, 1)
        grams = [gram_hashes(c) for c in self.codes]
        lengths = np.array([len(g) for g in grams], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owner = np.repeat(np.arange(len(grams)), lengths)[order]
        self.place = (np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.hashes >> np.uint64(40)).astype(np.int64) & ((1 << 22) - 1)] = True

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for text in self.short:
            out.add_word(text, text)
        out.make_automaton()
        return out

    def short_copies(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, begin, end) of exact copies of short texts that do not begin or end within a word."""
        if not self.short:
            return []
        text, out = as_text(codes), []
        for last, found in self.automaton.iter(text):
            begin, end = last + 1 - len(found), last + 1
            if not (text[begin - 1:begin] + found[0]).isalnum() or begin == 0:
                if end == len(text) or not (found[-1] + text[end]).isalnum():
                    out += [(item, begin, end) for item in self.short[found]]
        return out

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fragment, lowest diagonal, width) of the bands with enough shared q-grams."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(40)).astype(np.int64) & ((1 << 22) - 1)])
        low = np.searchsorted(self.hashes, hashes[at], side="left")
        counts = np.searchsorted(self.hashes, hashes[at], side="right") - low
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        fragment = self.owner[entry]
        step = 2 * self.budgets[fragment] + 1
        # Shifted so that band numbers are not negative.
        band = (np.repeat(at, counts) - self.place[entry] + 2 * FRAGMENT) // step
        width = np.int64(len(codes) + 4 * FRAGMENT)
        keys, found = np.unique(np.concatenate((fragment * width + band, fragment * width + band - 1)),
                                return_counts=True)
        keys = keys[found >= self.needed[keys // width]]
        fragment, band = keys // width, keys % width
        step = 2 * self.budgets[fragment] + 1
        return fragment, band * step - 2 * FRAGMENT, 2 * step

    def align(self, codes: np.ndarray, fragment: np.ndarray, low: np.ndarray, width: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Least edits of each fragment within its band, and where its match ends.

        ``codes`` holds texts that each end with a NUL, which no match takes in: what a text
        lacks at its bounds is left out of the fragment instead.
        """
        wide = int(width.max(initial=1))
        tall = int(self.sizes[fragment].max(initial=0))
        pattern = np.zeros((len(fragment), tall), np.uint32)
        for i, f in enumerate(fragment):
            pattern[i, :self.sizes[f]] = self.codes[f]
        column = np.arange(wide)
        outside = column >= width[:, None]
        # The part of the texts that each band covers, and the edits it takes to pass its characters.
        at = low[:, None] + np.arange(wide + tall + 1)
        window = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], np.uint32(0))
        bar = np.where(window == 0, np.int32(TOO_MANY), np.int32(0))
        way = np.cumsum(bar + 1, axis=1, dtype=np.int32) - bar - 1
        cost = np.where(outside, np.int32(TOO_MANY), np.int32(0))
        edits, ends = np.full(len(fragment), TOO_MANY), np.zeros(len(fragment), np.int64)
        for i in range(tall):
            taken = cost + bar[:, i:i + wide] + (window[:, i:i + wide] != pattern[:, i:i + 1])
            taken[:, :-1] = np.minimum(taken[:, :-1], cost[:, 1:] + 1)
            taken[outside] = TOO_MANY
            passed = way[:, i + 1:i + 1 + wide]
            cost = np.minimum.accumulate(taken - passed, axis=1) + passed
            done = self.sizes[fragment] == i + 1
            if done.any():
                edits[done] = cost[done].min(axis=1)
                ends[done] = low[done] + cost[done].argmin(axis=1) + i + 1
        return edits, ends


_SCHEMA = "doc_id long, item_id long, first_char long, last_char long, edits int"


def _search(fragments: Fragments):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=1 << 20):
            ids = batch.column("doc_id")
            # Texts are searched together; no match crosses the NUL after each.
            texts = [t.replace("\0", " ") for t in batch.column("text").fill_null("").to_pylist()]
            starts = np.cumsum([0] + [len(t) + 1 for t in texts])
            codes = characters("".join(t + "\0" for t in texts))
            fragment, low, width = fragments.regions(codes)
            edits, ends = fragments.align(codes, fragment, low, width)
            good = edits <= fragments.budgets[fragment]
            fragment, edits, ends = fragment[good], edits[good], ends[good]
            short = fragments.short_copies(codes)
            items = [fragments.items[f] for f in fragment] + [item for item, _, _ in short]
            begins = np.concatenate((ends - fragments.sizes[fragment], [b for _, b, _ in short])).astype(np.int64)
            ends = np.concatenate((ends, [e for _, _, e in short])).astype(np.int64)
            edits = np.concatenate((edits, np.zeros(len(short)))).astype(np.int32)
            row = np.searchsorted(starts, ends - 1, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), pa.array(items, pa.int64()),
                 pa.array(np.maximum(begins, starts[row]) - starts[row]), pa.array(ends - starts[row]),
                 pa.array(edits)],
                ["doc_id", "item_id", "first_char", "last_char", "edits"])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items whose passages occur in documents, with one edit per ten characters or fewer.

    Returns one row per document and item: ``doc_id``, ``item_id``, the characters
    from ``first_char`` to ``last_char`` of the text that hold the passages (exact to
    the number of edits), and the ``edits`` of the best fragment. Documents without
    such passages have no row. Null and empty texts hold none. Items with fewer than
    ``SHORTEST`` characters are found only as exact copies between word boundaries. Case and
    kind of white space make no difference.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        fragments = Fragments([(r["item_id"], r["text"]) for r in part.distinct().collect()])
        found.append(texts.mapInArrow(_search(fragments), _SCHEMA))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id")
            .agg(F.min("first_char").alias("first_char"), F.max("last_char").alias("last_char"),
                 F.min("edits").alias("edits")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The input rows whose ``doc_id`` holds no benchmark passage; rows without an id stay."""
    leaked = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
