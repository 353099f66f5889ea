"""Basket mining and consumer-offset jobs against direct computations."""

import itertools
import math
import os
from collections import Counter

import pandas as pd
import pytest

from cartlake.plans import jobs
from tests import brute_force as BF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request, data_root):
    """Run every check on the regular tables and on the copy with odd rows."""
    return os.path.join(data_root, request.param)


def _baskets(d):
    pdf = pd.read_parquet(os.path.join(d, "scan_messages.parquet"), columns=["message_id", "msg_value"])
    m = BF.model(zip(pdf.message_id, pdf.msg_value))
    b = {}
    for mid, pos, _store, _amt, ean, _q in m["lines"]:
        if ean is not None:
            b.setdefault((mid, pos), set()).add(ean)
    return list(b.values())


def test_frequent_pairs_exact(spark, sf01):
    baskets = _baskets(sf01)
    n = len(baskets)
    t = max(2, math.ceil(0.005 * n))
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    want = {p: c for p, c in pairs.items() if c >= t}
    got = {(r.ean_a, r.ean_b): r.support for r in jobs.frequent_product_pairs(spark, sf01).collect()}
    assert got == want


def test_frequent_itemsets_supports_and_closure(spark, sf01):
    baskets = _baskets(sf01)
    n = len(baskets)
    t = max(2, math.ceil(0.01 * n))
    rows = jobs.frequent_itemsets(spark, sf01).collect()
    listed = {tuple(r["items"]): r.support for r in rows}
    for items, support in listed.items():
        assert list(items) == sorted(items)
        assert support == sum(1 for b in baskets if set(items) <= b) >= t
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert listed[sub] >= support
    singles = Counter(e for b in baskets for e in b)
    assert {k[0] for k in listed if len(k) == 1} == {e for e, c in singles.items() if c >= t}
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    assert {k for k in listed if len(k) == 2} == {p for p, c in pairs.items() if c >= t}


def test_association_rules(spark, sf01):
    sets = {tuple(r["items"]): r.support for r in jobs.frequent_itemsets(spark, sf01).collect()}
    n = len(_baskets(sf01))
    for r in jobs.association_rules(spark, sf01).collect():
        full = tuple(sorted(list(r.antecedent) + [r.consequent]))
        conf = sets[full] / sets[tuple(r.antecedent)]
        assert r.support == sets[full] and abs(r.confidence - conf) < 1e-12 and conf >= 0.2
        assert abs(r.lift - conf / (sets[(r.consequent,)] / n)) < 1e-9


def test_components(spark, sf01):
    edges = [(r.ean_a, r.ean_b) for r in jobs.frequent_product_pairs(spark, sf01).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in parent}
    size = Counter(comp.values())
    got = {r.ean: (r.component_id, r.component_size) for r in jobs.co_purchase_components(spark, sf01).collect()}
    assert got == {v: (c, size[c]) for v, c in comp.items()}


def test_restart_resume_and_lag(spark, sf01):
    rec = pd.read_parquet(os.path.join(sf01, "scan_messages.parquet"))
    com = pd.read_parquet(os.path.join(sf01, "offset_commits.parquet"))
    com = com[com.group_id == "retail_scan"].sort_values(["committed_at", "committed_offset"])
    pos = com.groupby(["topic", "kafka_partition"]).committed_offset.last().to_dict()
    want = set()
    for mid, t, p, o in zip(rec.message_id, rec.topic, rec.kafka_partition, rec.kafka_offset):
        start = pos.get((t, p), rec[(rec.topic == t) & (rec.kafka_partition == p)].kafka_offset.min())
        if o >= start:
            want.add(mid)
    got = {r.message_id for r in jobs.consumer_restart_resume(spark, sf01).collect()}
    assert got == want
    lag = {(r.topic, r.kafka_partition): r.lag_records for r in jobs.consumer_lag(spark, sf01).collect()}
    per = Counter((r.topic, r.kafka_partition) for r in jobs.consumer_restart_resume(spark, sf01).collect())
    assert {k: v for k, v in lag.items() if v} == dict(per)


def test_commit_regressions(spark, sf01):
    com = pd.read_parquet(os.path.join(sf01, "offset_commits.parquet")).drop_duplicates()
    want = set()
    for _, g in com.groupby(["group_id", "topic", "kafka_partition"]):
        g = g.sort_values(["committed_at", "committed_offset"])
        best = None
        for r in g.itertuples():
            if best is not None and r.committed_offset < best:
                want.add((r.group_id, r.topic, r.kafka_partition, r.committed_offset, best))
            best = r.committed_offset if best is None else max(best, r.committed_offset)
    got = {(r.group_id, r.topic, r.kafka_partition, r.committed_offset, r.previous_max)
           for r in jobs.commit_regressions(spark, sf01).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path longer than any fixed round limit, plus a separate pair.
    edges = [(i, i + 1) for i in range(1, 130)] + [(500, 501)]
    from cartlake.operators import baskets as BK
    df = spark.createDataFrame(edges, "ean_a bigint, ean_b bigint")
    got = {r.ean: (r.component_id, r.component_size) for r in BK.connected_components(df).collect()}
    assert got == {**{i: (1, 130) for i in range(1, 131)}, 500: (500, 2), 501: (500, 2)}
