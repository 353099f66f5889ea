"""Sales, price, route and shopper jobs against a plain-Python model of the same payloads."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pytest

from cartlake.operators import repair as RP
from cartlake.operators import shoppers as SH
from cartlake.plans import jobs
from tests import brute_force as BF


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    m = table(folder, "scan_messages")
    found = BF.model(zip(m.message_id, m.msg_value))
    found["published"] = {i: t.to_pydatetime().replace(tzinfo=None) for i, t in zip(m.message_id, m.published_at)}
    return found


def receipts(model):
    return {(h[0], h[1]): h for h in model["headers"]}


def test_retention_cohorts(spark, folder, model):
    months = defaultdict(set)
    for h in model["headers"]:
        if h[3] is not None and h[4] is not None:
            months[h[3]].add((h[4].year, h[4].month))
    want, size = Counter(), Counter()
    for seen in months.values():
        year, month = first = min(seen)
        size[first] += 1
        want.update((first, 12 * (y - year) + m - month) for y, m in seen)
    got = jobs.shopper_retention_cohorts(spark, folder).collect()
    assert {((r.cohort_month.year, r.cohort_month.month), r.months_since): r.n_shoppers for r in got} == want
    for r in got:
        assert r.cohort_size == size[r.cohort_month.year, r.cohort_month.month]
        assert r.cohort_month.day == 1 and r.retention == r.n_shoppers / r.cohort_size


def test_route_transitions(spark, folder, model):
    routes = defaultdict(list)
    for s in model["scans"]:
        if s[3] is True and s[4] is not None:
            routes[s[0], s[1], s[2]].append(s[4])
    want, leaving = Counter(), Counter()
    for (_, _, store), eans in routes.items():
        for a, b in zip(eans, eans[1:]):
            if a != b:
                want[store, a, b] += 1
                leaving[store, a] += 1
    got = jobs.scan_route_transitions(spark, folder).collect()
    assert {(r.store_id, r.from_ean, r.to_ean): r.n_moves for r in got} == want
    assert all(r.move_share == r.n_moves / leaving[r.store_id, r.from_ean] for r in got)


def test_price_change_effects(spark, folder, model):
    heads, days, prices = receipts(model), defaultdict(lambda: [0, Decimal(0)]), defaultdict(Counter)
    for mid, pos, store, amount, ean, quantity in model["lines"]:
        head = heads.get((mid, pos))
        if None in (store, amount, ean, quantity) or head is None or head[4] is None or quantity < 1:
            continue
        day = head[4].date()
        total = days[ean, day]
        total[0] += quantity
        total[1] += amount
        unit = (amount / quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
        prices[ean, day - dt.timedelta(days=day.weekday())][unit] += 1
    weekly = defaultdict(dict)
    for (ean, week), counts in prices.items():
        weekly[ean][week] = min(counts, key=lambda p: (-counts[p], p))
    by_ean = defaultdict(list)
    for (ean, day), total in days.items():
        by_ean[ean].append((day, *total))
    want = set()
    for ean, weeks in weekly.items():
        order = sorted(weeks)
        for before, week in zip(order, order[1:]):
            if weeks[before] != weeks[week]:
                spans = [[t for t in by_ean[ean] if low <= (t[0] - week).days < low + 28] for low in (-28, 0)]
                want.add((ean, week, weeks[before], weeks[week], *(sum(t[1] for t in s) for s in spans),
                          *(sum((t[2] for t in s), Decimal(0)) for s in spans)))
    assert {tuple(r) for r in jobs.price_change_effects(spark, folder).collect()} == want and want


def test_recommendations(spark, folder, model):
    heads, baskets, bought = receipts(model), defaultdict(set), defaultdict(set)
    for mid, pos, _, _, ean, _ in model["lines"]:
        if ean is not None:
            baskets[mid, pos].add(ean)
            if (mid, pos) in heads and heads[mid, pos][3] is not None:
                bought[heads[mid, pos][3]].add(ean)
    holding = Counter(e for b in baskets.values() for e in b)
    support = Counter((x, y) for b in baskets.values() for x in b for y in b if x != y)
    least = max(2, -(-len(baskets) // 200))
    ways = defaultdict(list)
    for (x, y), n in support.items():
        if n >= least:
            ways[x].append((y, Fraction(n, holding[x])))
    want = {}
    for user, own in bought.items():
        score = {}
        for x in own:
            for y, share in ways[x]:
                if y not in own:
                    score[y] = max(score.get(y, 0), share)
        best = sorted(score, key=lambda e: (-score[e], e))[:10]
        want.update({(user, i + 1): (e, float(score[e])) for i, e in enumerate(best)})
    got = jobs.product_recommendations(spark, folder).collect()
    assert {(r.user_id, r.place): (r.ean, r.score) for r in got} == want and want


def test_only_purchases_are_shuffled_for_recommendations(spark):
    bought = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 1), ("c", 9)], "user_id string, ean long")
    pairs = spark.createDataFrame([(1, 3, 2), (2, 3, 2), (1, 4, 1), (2, 4, 3), (1, 2, 4)], "ean_a long, ean_b long, support long")
    holding = spark.createDataFrame([(1, 4), (2, 6), (3, 4), (4, 4)], "ean long, baskets long")
    got = SH.recommend_products(bought, pairs, holding)
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, 3, 0.5), ("a", 2, 4, 0.5), ("b", 1, 1, 0.5), ("b", 2, 2, 0.5)]
    assert got._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange ") == 1


def test_close_fractions_of_large_counts_are_ordered_exactly(spark):
    n = 8_000_000_000
    rows = [(n // 2 - 1, n - 1), (n // 2, n), (n // 2 - 1, n - 2), (1, 3), (n, n), (0, 5), (n // 2 - 2, n - 3)]
    df = spark.createDataFrame(rows, "part long, whole long")
    got = [Fraction(r.part, r.whole) for r in df.orderBy(SH.ratio_order("part", "whole")).collect()]
    assert got == sorted(Fraction(*r) for r in rows)


def test_sales_facts(spark, folder, model):
    names = {r.ean: r.product_name for r in jobs.product_name_catalog(spark, folder).collect()}
    uploads = table(folder, "landing_payloads")
    events = defaultdict(list)
    for source, found, sent in (
            ("topic", model, model["published"]),
            ("upload", BF.model(zip(uploads.file_path, uploads.body)),
             {i: t.to_pydatetime().replace(tzinfo=None) for i, t in zip(uploads.file_path, uploads.received_at)})):
        lines = defaultdict(list)
        for ln in found["lines"]:
            lines[ln[0], ln[1]].append(ln)
        for mid, pos, p in found["event_rows"]:
            if lines[mid, pos]:
                user, at = BF.leaf(p.get("userId")), BF.time_rule(BF.leaf(p.get("timestamp")))
                key = (user, at) if user is not None and at is not None else (source, mid, pos, None)
                events[key].append((sent[mid], mid, pos, source, user, at, lines[mid, pos]))
    want = Counter()
    for copies in events.values():
        _, mid, pos, source, user, at, lines = min(copies, key=lambda c: c[:3])
        want.update((source, mid, pos, ln[2], user, at, ln[4], names.get(ln[4]), ln[5], ln[3]) for ln in lines)
    scans, stored = (jobs.read_table(spark, folder, n) for n in ("scan_history", "receipt_history"))
    times = {}
    for r in scans.where("scanned_at is not null").collect():
        times[r.message_id, r.event_pos] = max(r.scanned_at, times.get((r.message_id, r.event_pos), r.scanned_at))
    for r in RP.repair(scans, stored)[1].collect():
        want[("stored", r.message_id, r.event_pos, r.store_id, None, times.get((r.message_id, r.event_pos)),
              r.ean, names.get(r.ean), r.quantity, r.amount)] += 1
    assert Counter(tuple(r) for r in jobs.sales_fact_table(spark, folder).collect()) == want


def test_forecast_covers_two_weeks_and_beats_repetition(spark, folder, model):
    sales = defaultdict(Decimal)
    heads, latest = receipts(model), None
    for mid, pos, store, amount, _, _ in model["lines"]:
        at = heads.get((mid, pos), [None] * 5)[4]
        if store is None or at is None or at > model["published"][mid] + dt.timedelta(hours=1):
            continue
        hour = at.replace(minute=0, second=0)
        latest = max(hour, latest or hour)
        sales[store, hour] += amount or 0
    start, hour, week = latest + dt.timedelta(hours=1), dt.timedelta(hours=1), dt.timedelta(days=7)
    stored = jobs.read_table(spark, folder, "receipt_history").join(
        jobs.read_table(spark, folder, "scan_history").groupBy("message_id", "event_pos").agg(
            {"scanned_at": "max"}).withColumnRenamed("max(scanned_at)", "at"), ["message_id", "event_pos"])
    for r in stored.where("at is not null and store_id is not null").collect():
        if r.at < start:
            sales[r.store_id, r.at.replace(minute=0, second=0)] += r.amount or 0
    got = {(r.store_id, r.hour_start): r for r in jobs.store_demand_forecast(spark, folder).collect()}
    assert set(got) == {(s, start - week + i * hour) for s in {s for s, _ in sales} for i in range(336)}
    error = repeated = 0
    for (store, at), r in got.items():
        assert r.forecast_amount is not None
        if at >= start:
            assert r.actual_amount is None
            continue
        actual = float(sales.get((store, at), 0))
        assert r.actual_amount == sales.get((store, at), 0)
        error += (actual - r.forecast_amount) ** 2
        repeated += (actual - float(sales.get((store, at - week), 0))) ** 2
    assert error <= 1.1 * repeated
    for store in {s for (s, _), n in sales.items() if n > 0}:
        assert any(r.forecast_amount > 0 for (s, at), r in got.items() if s == store and at >= start)
