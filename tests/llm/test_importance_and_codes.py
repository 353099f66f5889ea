"""Importance resampling and vector codes against plain versions (texts and vectors made up)."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import importance, vector_codes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank long"


def features(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resampling(rows, target, percent):
    def buckets(text):
        return [zlib.crc32(f.encode()) % 10_000 for f in features(text)[1]]
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    n, m = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text in rows:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n + 10_000) / ((s[b] + 1) * (m + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score, len(features(text)[0]) >= 20))
    able = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in out}


def test_resampling_matches_a_plain_version(spark):
    r = random.Random(3)
    common, wanted = ["red", "Ünïcode", "x1", "the", "of", "漢字かな"], ["sum", "proof", "lemma"]
    rows = [(i, " ".join(r.choices(common + wanted * (i % 3), k=r.randint(1, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "?! ..."), (903, "é" * 4000 + " tail"), (904, "Z" * 47 + "a," + "q" * 49)]
    target = [" ".join(r.choices(wanted, k=30)) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in rows], SCHEMA).repartition(5)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100, 0):
        found = importance.resample(docs, texts, percent).collect()
        assert len(found) == len(rows)
        assert {x.doc_id: tuple(x)[1:] for x in found} == plain_resampling(rows, target, percent)


def test_resampling_ties_copies_and_empty_tables(spark):
    text = "one two three four five " * 5
    rows = [(5, text)] * 8 + [(None, text)] * 3 + [(1, text), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    empty = docs.limit(0)
    found = importance.resample(docs, empty, 50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]
    assert all(r.rank is None and r.score is None for r in found if r.doc_id is None)
    assert importance.resample(empty, docs).count() == 0


def plain_codes(vectors):
    points = {i: np.floor(np.array(v, np.float64) * 4096).astype(int) for i, v in vectors.items()}
    size = len(next(iter(points.values()))) // 8
    start = [points[i] for i in sorted(points)[:16]]
    books, codes = [], {i: "" for i in points}
    errors = dict.fromkeys(points, 0)
    for part in range(8):
        cut = {i: p[part * size:(part + 1) * size] for i, p in points.items()}
        book = [p[part * size:(part + 1) * size] for p in start]

        def assign():
            return {i: min(range(len(book)), key=lambda k: (((p - book[k]) ** 2).sum(), k)) for i, p in cut.items()}
        for _ in range(6):
            to = assign()
            for k in range(len(book)):
                own = [cut[i] for i in cut if to[i] == k]
                if own:
                    book[k] = sum(own) // len(own)
        for i, k in assign().items():
            codes[i] += f"{k:02x}"
            errors[i] += int(((cut[i] - book[k]) ** 2).sum())
        books += [str(x) for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(books).encode()).hexdigest()


@pytest.mark.parametrize("n,dims", [(700, 16), (5, 8), (300, 64)])
def test_codes_match_a_plain_version(spark, n, dims):
    r = np.random.default_rng(n)
    centres = r.normal(size=(6, dims))
    vectors = {i: (centres[i % 6] + r.normal(size=dims) * (0.02 if i % 2 else 0.3)).tolist() for i in range(n)}
    vectors[3] = vectors[2]
    rows = [(i, i % 3, v, 0) for i, v in vectors.items()]
    rows += [(-1, 0, None, 0), (-2, 0, [None] * dims, 0), (-3, 0, [float("nan")] * dims, 0),
             (-4, 0, [float("inf")] * dims, 0), (-5, 0, [1e30] * dims, 0), (-6, 0, [0.5], 0), (-7, 0, [], 0)]
    found, books = vector_codes.compress(spark.createDataFrame(
        rows, "vec_id long, label int, vector array<double>, error int").repartition(3))
    codes, errors, digest = plain_codes(vectors)
    found = found.collect()
    assert {x.vec_id: x.code for x in found} == codes and {x.vec_id: x.error for x in found} == errors
    assert vector_codes.digest(books) == digest


def test_no_vectors(spark):
    rows, books = vector_codes.compress(spark.createDataFrame(
        [(1, 1, None)], "vec_id long, label int, vector array<float>"))
    assert rows.count() == 0 and books == []


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    # Four cells a side fill the curve's grid when it has two bits.
    bits, vector_codes.HILBERT_BITS = vector_codes.HILBERT_BITS, 2
    try:
        walk = grid[vector_codes.hilbert_order(grid)]
    finally:
        vector_codes.HILBERT_BITS = bits
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
