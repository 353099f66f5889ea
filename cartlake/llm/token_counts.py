"""Token counts under a unigram vocabulary, scored over a trie of distinct pre-tokens.

A text's pre-tokens are its words, each with the vocabulary's word-start mark. The
tokens of a pre-token are its best-scored split into vocabulary pieces. The distinct
pre-tokens of a batch are put into a trie whose nodes keep the best score and token
count of their prefix, so a prefix shared by many words is scored once; the count at a
word's last node is the word's count.

Pieces come from a SentencePiece file. A piece's log-probability is taken from its
rank r in the file as -ln(r + 2) (Zipf's law). A character that no piece covers costs
one token per UTF-8 byte, as with byte fallback.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import hashing
from cartlake.llm.token_ids import tokenizer_path

WORD_START = "▁"
BYTE_SCORE = -20.0


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a SentencePiece file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                     or model.is_unused(i))]
    return {model.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(plain)}


def _hash_step(codes: np.ndarray, back: int) -> np.ndarray:
    """Share of the character ``back`` places before the end in a piece's hash."""
    return (codes.astype(np.uint64) + np.uint64(1)) * hashing.powers(hashing.BASE, back + 1)[back]


class PieceTable:
    """Scores of pieces in a sorted array of hashes."""

    def __init__(self, scores: dict[str, float]):
        hashes = np.zeros(len(scores), np.uint64)
        for i, piece in enumerate(scores):
            codes = np.frombuffer(piece[::-1].encode("utf-32-le"), "<u4")
            factors = hashing.powers(hashing.BASE, len(codes))
            hashes[i] = np.sum((codes.astype(np.uint64) + np.uint64(1)) * factors, dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.array(list(scores.values()))[order]
        self.longest = max(map(len, scores))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Score of each hash, minus infinity if it is no piece."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.scores[at], -np.inf)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens in the best split of each word; of equal scores, the fewest.

        Builds the words' trie level by level. A level's nodes are its distinct (parent,
        character) pairs, and each is scored once from the levels above it.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        out = np.zeros(len(words), np.int64)
        active = np.flatnonzero(sizes > 0)
        # Per level above: the node of each active word, and the nodes' scores and counts.
        above = [(np.zeros(len(active), np.int64), np.zeros(1), np.zeros(1, np.int64))]
        depth = 0
        while len(active):
            parent, best, counts = above[-1]
            key = parent << 21 | codes[starts[active] + depth].astype(np.int64)
            _, first, place = np.unique(key, return_index=True, return_inverse=True)
            end = starts[active[first]] + depth
            size = 1 + (codes[end] > 0x7F) + (codes[end] > 0x7FF) + (codes[end] > 0xFFFF)
            top = best[parent[first]] + size * BYTE_SCORE
            tokens = counts[parent[first]] + size
            hashes = np.zeros(len(first), np.uint64)
            for back, (nodes, best, counts) in enumerate(reversed(above)):
                hashes += _hash_step(codes[end - back], back)
                score = self.find(hashes) + best[nodes[first]]
                count = counts[nodes[first]] + 1
                better = (score > top) | (score == top) & (count < tokens)
                top, tokens = np.where(better, score, top), np.where(better, count, tokens)
            above = [*above[-self.longest + 1:], (place, top, tokens)]
            depth += 1
            going = sizes[active] > depth
            if not going.all():
                out[active[~going]] = tokens[place[~going]]
                active = active[going]
                above = [(nodes[going], best, counts) for nodes, best, counts in above]
        return out


@functools.lru_cache(maxsize=1)
def _table(path: str) -> PieceTable:
    return PieceTable(piece_scores(path))


def _counts(path: str):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(path)
        for batch in hashing.slices(batches, limit=16 << 20):
            data, offsets = hashing.text_bytes(batch.column("text"))
            starts, ends = hashing.runs(data, offsets, hashing.SPACES)
            _, first, where = np.unique(hashing.substring_hashes(data, starts, ends),
                                        return_index=True, return_inverse=True)
            whole = data.tobytes()
            tokens = table.count([WORD_START + whole[a:b].decode() for a, b in
                                  zip(starts[first].tolist(), ends[first].tolist())])[where]
            edges = np.searchsorted(starts, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)),
                 pa.array(np.diff(np.concatenate(([0], np.cumsum(tokens)))[edges]))],
                ["doc_id", "n_words", "n_tokens"])
    return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row; null and empty texts have none of either."""
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _counts(vocabulary), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, for budgeting a training mix."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        tokenizer_path("piece_bpe_32k.model"))
