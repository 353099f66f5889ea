"""Set join by part signatures against all pairs (texts made up for the tests)."""

import random

import numpy as np
import pytest

from cartlake.llm import set_join

SPACES = " \t\n\r\x0b\x0c"


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in SPACES else c for c in lowered).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def components(rows, percent):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def texts(seed):
    """Families of texts with a few words changed, cut off or added, of many lengths."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for length in [3, 9, 10, 11, 12, 20, 21, 30, 45, 80, 150, 400] * 2:
        base = r.choices(vocabulary, k=length)
        for _ in range(r.randint(2, 9)):
            words = list(base)
            for _ in range(r.randint(0, max(1, length // 30))):
                words[r.randrange(len(words))] = r.choice(vocabulary)
            words = words[:len(words) - r.randint(0, max(1, length // 25))] + r.choices(vocabulary, k=r.randint(0, 1))
            rows.append(" ".join(words))
    rows += [None, "", " \n\t", "one", "One", "a b", "A  b", "a b c d", "x" * 30_000, "repeat me now " * 2000]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [90, 80])
def test_components_match_all_pairs(spark, percent):
    rows = texts(percent)
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "doc_id long, text string, n long, class_id string")
    found = set_join.similar_sets(docs.repartition(4), percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, percent)


def test_similar_sets_share_a_signature():
    r = np.random.default_rng(1)
    for percent in (80, 90):
        bands = set_join.Bands(percent)
        for size in [*range(4, 40), 100, 333, 1000] * 4:
            common = r.integers(0, 1 << 63, size, dtype=np.uint64)
            extra = size * 100 // percent - size  # the most differences allowed, dealt to both sides
            own = r.integers(0, 1 << 63, extra, dtype=np.uint64)
            cut = int(r.integers(0, extra + 1))
            sides = [np.concatenate((common, own[:cut])), np.concatenate((common, own[cut:]))]
            found = [set(set_join.signatures(s, np.array([0, len(s)]), bands)[0].tolist()) for s in sides]
            assert not extra or found[0] & found[1]


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = " ".join(f"v{i}" for i in range(40))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (7, text + " more"), (8, None)],
                                 "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in set_join.similar_sets(docs, 90).collect()), key=str) == [
        (4, 4), (4, 4), (7, 4), (8, 8), (None, None)]
    assert set_join.similar_sets(docs.limit(0)).count() == 0
