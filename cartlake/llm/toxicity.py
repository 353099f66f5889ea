"""Toxicity scores from compression lengths with two zstandard dictionaries.

One dictionary holds the wording typical of toxic texts, the other the wording typical of
ordinary texts. Both are built the same way and share the most common words, so that a window
of plain text compresses about equally well with either. A window that compresses better with
the toxic dictionary is cut into short pieces, which are compared again: a toxic phrase stands
out more in a piece of its own size. A logistic model calibrated on labelled texts of both
classes turns a text's gains into a score.

Wording is typical of a class when it holds letter sequences that occur there in far more
contexts than in the other class. Sequences within words also cover forms of a word that no
labelled text has. Texts that are copied many times add no contexts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.llm.language_id import fold

DOCS_PER_CLASS = 3000
LONGEST_TRAINING_TEXT = 20_000
WINDOW, WINDOW_STEP = 192, 176
PIECE, PIECE_STEP = 32, 12
SEQUENCE = 5
LEAST_CONTEXTS = 12
TIMES_AS_OFTEN = 20
COMMON_WORDS = 2000
WORD = re.compile(r"[^\W\d_]+")


def _contexts(texts: list[str]) -> Counter:
    """For each word, the number of distinct pairs of words around it."""
    seen = set()
    for text in texts:
        words = ["", *WORD.findall(text.lower()), ""]
        seen.update(zip(words, words[1:], words[2:]))
    return Counter(word for _, word, _ in seen)


def _sequences(word: str) -> list[str]:
    """Runs of ``SEQUENCE`` letters of a word, in order; its beginning counts as a letter."""
    return [f" {word}"[i:i + SEQUENCE] for i in range(len(word) + 2 - SEQUENCE)]


def _sequence_contexts(words: Counter) -> Counter:
    found = Counter()
    for word, n in words.items():
        for sequence in set(_sequences(word)):
            found[sequence] += n
    return found


def _typical(of: Counter, other: Counter) -> list[str]:
    """Parts of words made of sequences much more frequent in the first class, most frequent first."""
    mine, others = _sequence_contexts(of), _sequence_contexts(other)
    total, other_total = max(sum(of.values()), 1), max(sum(other.values()), 1)
    marks = {s for s, n in mine.items() if n >= LEAST_CONTEXTS
             and n / total > TIMES_AS_OFTEN * (others[s] + 0.5) / other_total}
    parts = Counter()
    for word, n in of.items():
        at = [i for i, s in enumerate(_sequences(word)) if s in marks]
        if at:
            parts[f" {word}"[at[0]:at[-1] + SEQUENCE]] += n
    return [p for p, n in sorted(parts.items(), key=lambda x: (-x[1], x[0])) if n >= LEAST_CONTEXTS]


class CompressionModel:
    """Two dictionaries and the calibration of their compression gains."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        bad, good = _contexts(toxic), _contexts(ordinary)
        typical = _typical(bad, good)
        common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0]))
                  if len(w) >= SEQUENCE and w not in typical]
        shared = common[:COMMON_WORDS]
        # In place of toxic wording, the other dictionary holds as many more ordinary words.
        self.toxic_wording, self.ordinary_wording = (
            " ".join(["", *shared[::-1], *own[::-1], ""]).encode()
            for own in (typical, common[COMMON_WORDS:COMMON_WORDS + len(typical)]))
        self.weights = np.zeros(4)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for size in (WINDOW, PIECE):
            for wording in (self.ordinary_wording, self.toxic_wording):
                settings = zstandard.ZstdCompressionParameters.from_level(
                    4, source_size=size, dict_size=len(wording), min_match=6,
                    write_content_size=False, write_dict_id=False)
                out.append(zstandard.ZstdCompressor(compression_params=settings,
                           dict_data=zstandard.ZstdCompressionDict(
                               wording, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
        return out

    def gains(self, text: str) -> tuple[float, float, float]:
        """Greatest window gain, greatest piece gain and sum of piece gains, in bytes."""
        plain, toxic, plain_piece, toxic_piece = (c.compress for c in self.compressors)
        data = text.lower().encode()
        most = top = total = 0
        for i in range(0, max(len(data) - WINDOW + WINDOW_STEP, 1), WINDOW_STEP):
            window = data[i:i + WINDOW]
            gain = len(plain(window)) - len(toxic(window))
            if gain > 0:
                most = max(most, gain)
                for j in range(0, max(len(window) - PIECE + PIECE_STEP, 1), PIECE_STEP):
                    piece = window[j:j + PIECE]
                    gain = len(plain_piece(piece)) - len(toxic_piece(piece))
                    top = max(top, gain)
                    total += gain if gain > 1 else 0
        return most, top, total

    def _inputs(self, texts: list[str]) -> np.ndarray:
        gains = np.array([self.gains(t) for t in texts], float).reshape(-1, 3)
        return np.column_stack((np.ones(len(gains)), gains[:, :2] / 5, np.log1p(gains[:, 2])))

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit the logistic model by Newton's method with a slight penalty."""
        x, penalty = self._inputs(texts), np.diag([1e-3, 0.1, 0.1, 0.1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (toxic - p) - penalty @ self.weights
            self.weights = self.weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty,
                                                          slope)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(texts) @ self.weights))


def train(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Train on a bounded sample of the labelled texts.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1; other
    rows are ignored). About ``DOCS_PER_CLASS`` labels of each class are drawn by a hash of
    ``doc_id``, and only their texts are fetched, if not longer than ``LONGEST_TRAINING_TEXT``
    characters. Two thirds build the dictionaries, the rest calibrates the scores to the share
    of toxic labels. Without labels every text gets a score of 0.5.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = {k: min(1.0, DOCS_PER_CLASS / sizes.get(k, 1)) for k in (0, 1)}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    drawn = usable.where(place < F.when(F.col("toxic") == 1, taken[1]).otherwise(taken[0]))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST_TRAINING_TEXT)
            .join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("part"))
            .orderBy("doc_id", "text").toPandas())
    part = rows["part"].to_numpy(bool)
    toxic = rows["toxic"].to_numpy(float)
    texts = rows["text"].to_numpy(object)
    model = CompressionModel(texts[~part & (toxic == 1)].tolist(), texts[~part & (toxic == 0)].tolist())
    if part.any():
        model.calibrate(texts[part].tolist(), toxic[part])
        # The sample holds more toxic texts than the labels do.
        model.weights[0] += np.log(taken[0] / taken[1])
    return model


def _scores(model: CompressionModel):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            found = model.score(batch.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             ["doc_id", "score"])
    return scores


def score_texts(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row; null and empty texts get the score of no gain."""
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _scores(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    return score_texts(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
