"""Language identification with interpolated Kneser-Ney character models.

One model per language gives each character a probability after the three before
it. Texts are reduced to lower-case letters with single spaces between runs. The
n-grams of all languages lie in one sorted array of hashes per order, with a
column of log-probabilities per language, so a text is scored for all languages
with one binary search per character. The language with the lowest cross-entropy
per character is chosen.

A text is rejected when this cross-entropy is further above that of the language's
own texts than any held-back training text is, with a margin; short texts vary
more and get more room.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing

if TYPE_CHECKING:  # Python workers need no pandas: it would take 44 MB of each.
    import pandas as pd

ORDER = 4
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 2000
LONGEST_TRAINING_TEXT = 20_000
CHARS_PER_LANGUAGE = 1_500_000
SHORT = 200
MARGIN, TYPICAL = 3.0, 0.99
PAD = ORDER - 1
#: Scoring keeps several numbers per character and language.
SLICE_BYTES = 1 << 18
#: Letters in lower case by code point, up to the last script with letters; anything else is a space.
LETTERS = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x32400)]
                   + [32], np.uint32)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single spaces between runs, and the offsets of the texts in them.

    Every text begins with ``PAD`` spaces, so no character's context reaches another text.
    """
    joined = "".join("\n" * PAD + t for t in texts)
    codes = LETTERS.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip")
    starts = np.cumsum([0] + [len(t) + PAD for t in texts])
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    for i in range(PAD):
        keep[starts[:-1] + i] = True
    return codes[keep].astype(np.uint64), np.concatenate(([0], np.cumsum(keep)))[starts]


def grams(codes: np.ndarray, order: int, at: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that ends at each given position."""
    h = np.zeros(len(at), np.uint64)
    for back, factor in zip(range(order), hashing.powers(hashing.BASE, ORDER)):
        h += (codes[at - back] + np.uint64(1)) * factor
    return h


def _places(offsets: np.ndarray) -> np.ndarray:
    """Positions of all characters but the pads."""
    sizes = np.diff(offsets)
    position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    return np.flatnonzero(position >= PAD)


def fit(texts: list[str]) -> pa.Table:
    """Interpolated Kneser-Ney model of one language: a row for each n-gram seen.

    ``log_p`` is the probability of the n-gram's last character after its ``context``
    (the n-gram without it); ``log_weight`` is what the context leaves to ``below`` (the
    n-gram without its first character) for unseen characters.
    """
    codes, offsets = letters(texts)
    places, below_p, tables = _places(offsets), {}, []
    alphabet = len(np.unique(codes)) + 1
    for order in range(1, ORDER + 1):
        at = places
        if order < ORDER:
            # Below the highest order an n-gram counts once for each character seen before it.
            at = places[np.unique(grams(codes, order + 1, places), return_index=True)[1]]
        keys, first, counts = np.unique(grams(codes, order, at), return_index=True,
                                        return_counts=True)
        context = grams(codes, order - 1, at[first] - 1)
        below = grams(codes, order - 1, at[first])
        group = np.unique(context, return_inverse=True)[1]
        totals = np.bincount(group, counts)
        weight = (DISCOUNT * np.bincount(group) / totals)[group]
        rest = np.full(len(keys), 1 / alphabet) if order == 1 else \
            np.array([below_p[k] for k in below.tolist()])
        p = (counts - DISCOUNT) / totals[group] + weight * rest
        below_p = dict(zip(keys.tolist(), p.tolist()))
        tables.append(pa.table({
            "n": np.full(len(keys), order, np.int32), "gram": keys.view(np.int64), "context": context.view(np.int64),
            "below": below.view(np.int64), "log_p": np.log(p), "log_weight": np.log(weight)}))
    return pa.concat_tables(tables)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the keys in a sorted table, and which of them it holds."""
    have, values = table
    if not len(have):
        return np.zeros((len(keys), *values.shape[1:]), values.dtype), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(have, keys), len(have) - 1)
    return values[at], have[at] == keys


class LanguageModels:
    """Models of all languages over shared sorted arrays of n-gram hashes."""

    def __init__(self, rows: pd.DataFrame):
        self.languages = sorted(rows["lang"].unique())
        self.limits = np.full(len(self.languages), np.inf)
        self.means = np.zeros(len(self.languages))
        self.unseen = np.full(len(self.languages), np.log(1e-4), np.float32)
        self.grams, self.contexts = {}, {}
        for order in range(1, ORDER + 1):
            part = rows[rows["n"] == order]
            lang = np.searchsorted(self.languages, part["lang"].to_numpy())

            def table(name: str, value: str, empty: float) -> tuple:
                keys, first, at = np.unique(part[name].to_numpy(np.int64).view(np.uint64),
                                            return_index=True, return_inverse=True)
                values = np.full((len(keys), len(self.languages)), empty, np.float32)
                values[at, lang] = part[value]
                return keys, values, first

            keys, weights, _ = table("context", "log_weight", 0)
            self.contexts[order] = keys, weights
            keys, values, first = table("gram", "log_p", np.nan)
            # What a language gives to n-grams that only other languages have seen.
            hashes = [part[c].to_numpy(np.int64).view(np.uint64)[first] for c in ("below", "context")]
            rest = self._weight(order, hashes[1]) + (
                self.unseen if order == 1 else _find(self.grams[order - 1], hashes[0])[0])
            self.grams[order] = keys, np.where(np.isnan(values), rest, values).astype(np.float32)

    def _weight(self, order: int, context: np.ndarray) -> np.ndarray:
        weight, known = _find(self.contexts[order], context)
        return np.where(known[:, None], weight, np.float32(0))

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text and language, and the characters scored."""
        codes, offsets = letters(texts)
        places = _places(offsets)
        logs = np.zeros((len(places), len(self.languages)), np.float32)
        todo = np.arange(len(places))
        for order in range(ORDER, 0, -1):
            values, known = _find(self.grams[order], grams(codes, order, places[todo]))
            logs[todo[known]] += values[known]
            todo = todo[~known]
            logs[todo] += self._weight(order, grams(codes, order - 1, places[todo] - 1))
        logs[todo] += self.unseen
        sizes = np.diff(offsets) - PAD
        ends = np.concatenate((np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=float)))
        after = np.concatenate(([0], np.cumsum(sizes)))
        return -(ends[after[1:]] - ends[after[:-1]]) / np.maximum(sizes, 1)[:, None], sizes

    def excess(self, entropy: np.ndarray, language: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How far an entropy is above the language's mean, in the measure of a long text."""
        return (entropy - self.means[language]) / np.sqrt(1 + SHORT / np.maximum(sizes, 1))

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language (-1: none), score from 0 to 1 and acceptance of each text."""
        some = np.array([any(c.isalpha() for c in t[:200]) or any(map(str.isalpha, t)) for t in texts],
                        bool)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), some
        entropy, sizes = self.score(texts)
        rows, best = np.arange(len(texts)), entropy.argmin(axis=1)
        odds = np.exp(-(entropy - entropy[rows, best][:, None]) * np.minimum(sizes, 50)[:, None])
        accepted = self.excess(entropy[rows, best], best, sizes) <= self.limits[best]
        return np.where(some, best, -1), np.where(some, 1 / odds.sum(axis=1), 0), accepted & some


def _sampled(labelled: DataFrame) -> DataFrame:
    """About ``DOCS_PER_LANGUAGE`` texts of each language, chosen by a hash of their id."""
    usable = labelled.where("lang is not null and text is not null").where(
        F.length("text") <= LONGEST_TRAINING_TEXT).select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    # One row per language: the texts stay where they are.
    return (usable.join(F.broadcast(sizes), "lang").where(drawn * F.col("n") < DOCS_PER_LANGUAGE)
            .withColumn("held_back", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0))


def _fit_language(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    texts = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"]
    chars = np.cumsum(np.asarray(pc.utf8_length(texts), np.int64))
    table = fit(texts.filter(pa.array(chars <= CHARS_PER_LANGUAGE)).to_pylist())
    return table.append_column("lang", pa.array([key[0].as_py()] * len(table), pa.string()))


def train(labelled: DataFrame) -> LanguageModels:
    """Fit a model for every ``lang`` of the labelled texts.

    Each language is fitted on a sample of about ``DOCS_PER_LANGUAGE`` texts with at most
    ``CHARS_PER_LANGUAGE`` characters; a fifth of the sample calibrates the rejection.
    Without labelled texts there are no models: every text is then ``und``, and all with a
    letter are accepted.
    """
    sample = _sampled(labelled).persist()
    rows = (sample.where("not held_back").groupBy("lang")
            .applyInArrow(_fit_language, "n int, gram long, context long, below long, log_p double, "
                                          "log_weight double, lang string").toPandas())
    models = LanguageModels(rows)
    held = (sample.where("held_back").select("text", "lang")
            .mapInArrow(_own_entropy(models), "lang int, entropy double, size long").toPandas())
    sample.unpersist()
    for i in range(len(models.languages)):
        own = held[(held["lang"] == i) & (held["size"] > 0)]
        if len(own):
            models.means[i] = own["entropy"].median()
            room = models.excess(own["entropy"].to_numpy(), np.full(len(own), i), own["size"].to_numpy())
            # A few odd or mislabelled texts do not widen the limit.
            models.limits[i] = max(MARGIN * np.quantile(room, TYPICAL), 0.5)
    return models


def _own_entropy(models: LanguageModels):
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=SLICE_BYTES):
            names = batch.column("lang").to_pylist()
            known = [i for i, x in enumerate(names) if x in models.languages]
            texts = batch.column("text").to_pylist()
            lang = np.array([models.languages.index(names[i]) for i in known], np.int32)
            entropy, sizes = models.score([texts[i] for i in known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(entropy[np.arange(len(lang)), lang]), pa.array(sizes)],
                ["lang", "entropy", "size"])
    return own


def _predictions(models: LanguageModels):
    names = np.array([*models.languages, "und"], dtype=object)

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=SLICE_BYTES):
            language, score, accepted = models.predict(batch.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[language], pa.string()), pa.array(score),
                 pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])
    return predictions


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for each row.

    Texts that are null or have no letter get ``und`` and are not accepted. Only
    ``text`` decides; rows that repeat a ``doc_id`` or have none are answered one by one.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _predictions(models), "doc_id long, lang_pred string, score double, accepted boolean")


def _accepted_rows(models: LanguageModels):
    def accepted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=SLICE_BYTES):
            texts = batch.column("text").fill_null("").to_pylist()
            yield batch.filter(pa.array(models.predict(texts)[2]))
    return accepted_rows


def keep_identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The input rows, all columns unchanged, whose text is accepted as one of the languages."""
    return docs.mapInArrow(_accepted_rows(models), docs.schema)


def fold(doc_id: str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, which splits rows into fixed folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    return identify(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
