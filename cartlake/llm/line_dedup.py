"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its distinct lower-cased words. It is removed when an
earlier line, by (doc_id, line number), has a Jaccard similarity of 0.8 or more,
whether or not that earlier line stays. Lines without words are never removed.

Words are ordered from rare to common. Two similar lines share one of the first
``n - ceil(0.8 n) + 1`` words of each (prefix filter), at positions that leave
room for enough common words (positional filter), and have similar sizes (length
filter). Pairs that pass are verified on their whole word sets. Lines so short that
one word more or less makes them dissimilar repeat only equal sets and need no prefix.

Equal word sets are collapsed to their earliest line before the join. Each line
carries 128 parity bits of its words: sets that differ in d words differ in at most
d bits, which rules out most pairs in the join without loss (bitmap filter).

One similar line is enough to remove a line. So the join first stops at the first few
partners of a line under each word, and large groups of near copies never expand into
all their pairs. Lines for which none of those few is similar are then joined in full.

Lines and words travel between tasks in blocks, each a row that holds many of them
as arrays, because there are far more prefix words than a row for each would allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from cartlake.llm import bit_table, hashing, rarity
from cartlake.session import checkpoint_root, new_work_dir

#: Partners of a line under one word that are checked before the line is compared with all others.
PARTNERS = 4
#: Words of text for each block that a task holds at once (about 400,000 prefix words).
BLOCK_WORDS = 1 << 21
#: Lines that are gathered before they are dealt out to blocks.
DEALT_LINES = 1 << 16
#: What is known of a line besides its prefix, and of each word of a prefix.
LINE = {"doc_id": np.int64, "line": np.int32, "n": np.int32, "low": np.uint64, "high": np.uint64}
FULL_LINE = LINE | {"digest": np.uint64}
WORD = LINE | {"word": np.int32, "place": np.int32}
#: Counters for the order of words. The more there are, the fewer rare words share one with a
#: common word, and the fewer lines meet under a word that only seems rare.
WORD_BUCKETS = 1 << 20
NEWLINE = np.arange(256) == 10
#: Names of the joined columns; no input column is called so.
LOSING, LOST = "document losing lines", "numbers of lost lines"


class _Lines:
    """Distinct word hashes of every line with words in a batch of texts."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = hashing.text_bytes(batch.column("text"))
        data = hashing.LOWER[data]
        starts, ends = hashing.runs(data, offsets, hashing.SPACES)
        values = hashing.substring_hashes(data, starts, ends)
        breaks = np.flatnonzero(NEWLINE[data])
        rows = hashing.rows_of(starts, offsets)
        # Lines count on through the batch; each text also begins a new one.
        line = np.searchsorted(breaks, starts) + rows
        before = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(offsets) - 1)
        order = hashing.ordered(line, values)
        values, line, rows = values[order], line[order], rows[order]
        new = np.ones(len(values), bool)
        new[1:] = (line[1:] != line[:-1]) | (values[1:] != values[:-1])
        values, line, rows = values[new], line[new], rows[new]
        first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) \
            else np.empty(0, np.int64)
        self.values = values
        self.starts, self.ends = first, np.concatenate((first[1:], [len(line)]))[:len(first)]
        self.sizes = self.ends - self.starts
        self.rows = rows[first]
        self.numbers = line[first] - before[self.rows]

    def sums(self) -> np.ndarray:
        total = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, out=total[1:])
        return total[self.ends] - total[self.starts]

    def parities(self, half: int) -> np.ndarray:
        """Parity of the number of words that fall on each of 64 of the 128 bits."""
        place = self.values >> np.uint64(57)
        bits = np.where(place >> np.uint64(6) == half,
                        np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
        return np.bitwise_xor.reduceat(bits, self.starts) if len(self.starts) else bits


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts above the mean of all buckets; lower ones do not tell a common word from a rare one."""
    counts = np.zeros(WORD_BUCKETS, np.int64)
    for batch in hashing.slices(batches):
        data, offsets = hashing.text_bytes(batch.column("text"))
        data = hashing.LOWER[data]
        words = hashing.substring_hashes(data, *hashing.runs(data, offsets, hashing.SPACES))
        np.add.at(counts, rarity.bucket_of(words, WORD_BUCKETS), 1)
    used = np.flatnonzero(counts > counts.mean())
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _schema(*names: str) -> str:
    return ", ".join(["block int", *(f"{name} binary" for name in names)])


def _dealt(of: np.ndarray, blocks: int, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Binary columns with a row for each block, which holds the values that ``of`` assigns to it."""
    order = np.argsort(of.astype(np.uint16), kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=blocks))))
    return {name: hashing.binary_column(values[order], offsets) for name, values in columns.items()}


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The blocks that hold anything."""
    rows = pa.RecordBatch.from_pydict({"block": pa.array(np.arange(len(columns["n"]), dtype=np.int32)), **columns})
    return rows.filter(pc.greater(pc.binary_length(rows.column("n")), 0))


def _values(batches: list[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(x for b in batches for x in b.column(name).to_pylist()), kind)
            for name, kind in kinds.items()}


def _whole_blocks(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[dict[str, np.ndarray]]:
    """Values of one or more whole blocks at a time; rows come sorted by block."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut or (held and block[0] != last):
            yield _values([*held, batch.slice(0, cut)], kinds)
            held, batch = [], batch.slice(cut)
        held.append(batch)
        last = block[-1]
    if held:
        yield _values(held, kinds)


def _gathered(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")


def _prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    n = n.astype(np.int64)
    return np.where(100 * n < percent * (n + 1), 0, n - -(-percent * n // 100) + 1)


def _line_blocks(counts: np.ndarray, percent: int, blocks: int):
    """Lines with their digest, parity bits and rarest words (as 32-bit hashes); equal word sets share a block."""
    def dealt(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        lines = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        words = lines.pop("words")
        of = (hashing.mix(lines["digest"]) % np.uint64(blocks)).astype(np.int64)
        return _rows(_dealt(of, blocks, lines)
                     | _dealt(np.repeat(of, _prefix_length(lines["n"], percent)), blocks, {"words": words}))

    def line_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in hashing.slices(batches):
            lines = _Lines(batch)
            owner = np.repeat(np.arange(len(lines.sizes)), lines.sizes)
            ordered = lines.values[rarity.rare_first(counts, lines.values, owner)]
            at = np.arange(len(ordered)) - lines.starts[owner]
            short = (ordered >> np.uint64(20)).astype(np.uint32).view(np.int32)
            parts.append({
                "doc_id": batch.column("doc_id").to_numpy()[lines.rows], "line": lines.numbers.astype(np.int32),
                "n": lines.sizes.astype(np.int32), "low": lines.parities(0), "high": lines.parities(1),
                "digest": lines.sums(), "words": short[at < _prefix_length(lines.sizes, percent)[owner]]})
            size += len(lines.sizes)
            if size >= DEALT_LINES:
                yield dealt(parts)
                parts, size = [], 0
        if parts:
            yield dealt(parts)
    return line_blocks


def _split_repeats(percent: int):
    """Blocks of the earliest line of each word set (1) and of the lines that repeat it (0)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _whole_blocks(batches, FULL_LINE | {"words": np.int32}):
            words = lines.pop("words")
            order = np.lexsort([lines[c] for c in ("line", "doc_id", "high", "low", "digest")])
            digest, low, high, doc, line = (lines[c][order] for c in ("digest", "low", "high", "doc_id", "line"))
            new = np.ones(len(order), bool)
            new[1:] = (digest[1:] != digest[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            head = np.flatnonzero(new)[np.cumsum(new) - 1]
            first = np.empty(len(order), np.int64)
            # Rows that share a doc_id may hold the same line twice: both are the earliest.
            first[order] = (doc == doc[head]) & (line == line[head])
            of_words = np.repeat(first, _prefix_length(lines["n"], percent))
            yield _rows(_dealt(first, 2, {c: lines[c] for c in LINE}) | _dealt(of_words, 2, {"words": words}))
    return split


def _lines_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = _values([batch], {c: LINE[c] for c in ("doc_id", "line")})
        yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in lines.items()})


def _listed(batch: pa.RecordBatch, percent: int) -> dict[str, np.ndarray]:
    """Each word of the prefixes in a batch of line blocks, with its place and its line."""
    lines = _values([batch], LINE | {"words": np.int32})
    word, length = lines.pop("words"), _prefix_length(lines["n"], percent)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    return {name: np.repeat(values, length) for name, values in lines.items()} | {
        "word": word, "place": place.astype(np.int32)}


def _word_blocks(percent: int, blocks: int, words: np.ndarray | None = None):
    """Words of all prefixes, those that may be in the bit table ``words`` if one is given; equal words share a block."""
    def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = _listed(batch, percent)
            if words is not None:
                use = bit_table.may_hold(words, [pa.array(listed["word"])])
                listed = {name: values[use] for name, values in listed.items()}
            of = (hashing.mix(listed["word"].astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
            yield _rows(_dealt(of, blocks, listed))
    return word_blocks


def _words_of(lines: np.ndarray, percent: int):
    """Prefix words of the lines that may be in a bit table."""
    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = _listed(batch, percent)
            use = bit_table.may_hold(lines, [pa.array(listed[c]) for c in ("doc_id", "line")])
            yield pa.RecordBatch.from_pydict({"word": pa.array(listed["word"][use])})
    return words_of


def _word_sets(documents: np.ndarray, wanted: np.ndarray):
    """Word sets of the lines that may be wanted; other documents' texts are not split at all."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(b.filter(pa.array(bit_table.may_hold(documents, [b.column("doc_id")])))
                                    for b in batches):
            lines = _Lines(batch)
            ids, numbers = batch.column("doc_id").take(pa.array(lines.rows)), pa.array(lines.numbers)
            use = np.flatnonzero(bit_table.may_hold(wanted, [ids, numbers]))
            sizes = lines.sizes[use]
            pick = np.repeat(lines.starts[use] - np.cumsum(sizes) + sizes, sizes) \
                + np.arange(sizes.sum())
            words = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                pa.array(lines.values[pick].view(np.int64)))
            at = pa.array(use)
            yield pa.RecordBatch.from_arrays(
                [ids.take(at), numbers.take(at).cast(pa.int32()), words], ["doc_id", "line", "words"])
    return sets


def _partners(percent: int, most: int | None, searched: np.ndarray | None = None):
    """Pairs of lines under a common word that pass the filters.

    Of each line only the last ``most`` earlier partners under a word are listed; ``full``
    marks the pair after which the search ended. Given a bit table ``searched``, only the
    lines that it may hold get partners.
    """
    def compared(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        order = np.lexsort([rows[c] for c in ("line", "doc_id", "word")])
        word, doc, line, n, place, low, high = (
            rows[c][order] for c in ("word", "doc_id", "line", "n", "place", "low", "high"))
        # The first word that two lines share has enough words from it on in both of them. So a
        # line's partners have at most so many words (this includes the length filter).
        limit = ((100 + percent) * (n - place).astype(np.int64) // percent - n).astype(np.int32)
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))[:len(word)])
        before = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
        found, pairs, back = np.zeros(len(word), np.int64), [], 1
        later = np.arange(len(word)) if searched is None else np.flatnonzero(
            bit_table.may_hold(searched, [pa.array(doc), pa.array(line)]))
        while len(later := later[before[later] >= back]):
            a = later[n[later - back] <= limit[later]]
            a = a[n[a] <= limit[a - back]]
            b = a - back
            bits = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
            use = (((100 + percent) * bits <= (100 - percent) * (n[a].astype(np.int64) + n[b]))
                   & ((doc[a] != doc[b]) | (line[a] != line[b])))
            if use.any():
                a, b = a[use], b[use]
                found[a] += 1
                pairs.append((a, b, bits[use], found[a] == most))
                if most:
                    later = later[found[later] < most]
            back += 1
        a, b, bits, full = (np.concatenate(x) for x in zip(*pairs)) if pairs else np.zeros((4, 0), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[a], line[a], doc[b], line[b], bits.astype(np.int32), full.astype(bool))],
            ["doc_id", "line", "earlier_doc_id", "earlier_line", "bits", "full"])

    return lambda batches: map(compared, _whole_blocks(batches, WORD))


def _among(keys: np.ndarray):
    """Column function that tells which rows of integer columns may be in a bit table."""
    @F.arrow_udf(BooleanType())
    def among(*columns: pa.Array) -> pa.Array:
        return pa.array(bit_table.may_hold(keys, list(columns)))
    return among


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written as columns to the shared folder and read back."""
    folder = new_work_dir(rows.sparkSession, "lines")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _earlier(rows: DataFrame) -> DataFrame:
    """The same columns under names for the earlier line of a pair."""
    return rows.toDF(*(f"earlier_{c}" for c in rows.columns))


def _verified(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, line) of the later lines that are similar enough to an earlier one.

    Each line is compared with the partner whose parity bits are closest; only lines
    that this does not settle are compared with their other partners.
    """
    later, earlier = ["doc_id", "line"], ["earlier_doc_id", "earlier_line"]
    if pairs.isEmpty():
        return pairs.select(later)

    def lines_of(pairs: DataFrame) -> DataFrame:
        return pairs.select(later).unionByName(pairs.select(earlier).toDF(*later))

    wanted = lines_of(pairs)
    sets = _stored(texts.mapInArrow(_word_sets(bit_table.build(wanted.select("doc_id")), bit_table.build(wanted)),
                                    "doc_id long, line int, words array<long>"))

    def similar(compared: DataFrame) -> DataFrame:
        # Each side takes only the word sets that it needs through the shuffle.
        def side(columns: list[str]) -> DataFrame:
            return sets.where(_among(bit_table.build(compared.select(columns)))(*later))

        common = F.size(F.array_intersect("words", "earlier_words"))
        return _stored(compared.join(side(later), later).join(_earlier(side(earlier)), earlier)
                       .withColumn("common", common)
                       .where(100 * F.col("common")
                              >= percent * (F.size("words") + F.size("earlier_words") - F.col("common")))
                       .select(later).distinct())

    closest = _stored(pairs.groupBy(later).agg(F.min(F.struct("bits", *earlier)).alias("to"))
                      .select(*later, "to.earlier_doc_id", "to.earlier_line"))
    settled = similar(closest)
    others = _stored(pairs.select(*later, *earlier).join(settled, later, "left_anti")
                     .join(closest, [*later, *earlier], "left_anti"))
    return settled if others.isEmpty() else settled.unionByName(similar(others))


def _similar_lines(texts: DataFrame, lines: DataFrame, percent: int, blocks: int) -> DataFrame:
    """(doc_id, line) of every line that is similar to an earlier one; no two have equal word sets."""
    def pairs(words: np.ndarray | None, most: int | None, searched: np.ndarray | None) -> DataFrame:
        listed = _gathered(lines.mapInArrow(_word_blocks(percent, blocks, words), _schema(*WORD)))
        return _stored(listed.mapInArrow(
            _partners(percent, most, searched),
            "doc_id long, line int, earlier_doc_id long, earlier_line int, bits int, full boolean")
            .groupBy("doc_id", "line", "earlier_doc_id", "earlier_line")
            .agg(F.min("bits").alias("bits"), F.max("full").alias("full")))

    few = pairs(None, PARTNERS, None)
    similar = _verified(texts, few, percent)
    left = _stored(few.where("full").select("doc_id", "line").distinct()
                   .join(similar, ["doc_id", "line"], "left_anti"))
    if left.isEmpty():
        return similar
    # Only what shares a word with the lines that are left is listed again.
    searched = bit_table.build(left)
    words = bit_table.build(lines.mapInArrow(_words_of(searched, percent), "word int"))
    more = pairs(words, None, searched).join(left, ["doc_id", "line"], "left_semi")
    return similar.unionByName(_verified(texts, more.join(few, more.columns[:4], "left_anti"), percent))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line) of every line to remove; lines count from 0."""
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("string").alias("text"))
    counts = rarity.collect_counts(
        texts.select("text").mapInArrow(_word_counts, "bucket long, n long"), WORD_BUCKETS)
    blocks = int(min(max(counts.sum(dtype=np.int64) // BLOCK_WORDS, 16), 1 << 16))
    lines = _gathered(texts.mapInArrow(_line_blocks(counts, percent, blocks), _schema(*FULL_LINE, "words")))
    lines = _stored(lines.mapInArrow(_split_repeats(percent), _schema(*LINE, "words")))
    return (lines.where("block = 0").mapInArrow(_lines_in_blocks, "doc_id long, line int")
            .unionByName(_similar_lines(texts, lines.where("block = 1"), percent, blocks)))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def cut(text, lines):
        if lines is None or text is None:
            return text
        gone = set(lines)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return pa.array([cut(t, r) for t, r in zip(texts.to_pylist(), removed.to_pylist())], pa.string())


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The input rows with repeated lines cut from ``text``, and ``lines_removed`` added.

    All other columns are kept as they are (an input column ``lines_removed`` is
    replaced). Null and empty texts stay. Rows that share a ``doc_id`` are treated
    as one document: a line number removed in one is removed in all. Rows with a
    null ``doc_id`` take no part and stay as they are.
    """
    gone = _stored(repeated_lines(docs, percent).groupBy(F.col("doc_id").alias(LOSING))
                   .agg(F.collect_set("line").alias(LOST)))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    touched = F.col("doc_id").isNotNull() & _among(bit_table.build(gone.select(LOSING)))(ids)
    columns = [c for c in docs.columns if c != "lines_removed"]
    # Only documents that may lose lines are shuffled.
    cut = docs.where(touched).join(gone, F.col("doc_id") == F.col(LOSING), "left").select(
        *(_without("text", LOST).alias("text") if c == "text" else F.col(c) for c in columns),
        F.greatest(F.size(LOST), F.lit(0)).cast("long").alias("lines_removed"))
    return cut.unionByName(docs.where(~touched).select(*columns, F.lit(0).cast("long").alias("lines_removed")))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = hashing.small_batches(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return remove_repeated_lines(docs).select("doc_id", "text", "lines_removed")
