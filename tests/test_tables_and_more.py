"""Table sinks, repair, approximate jobs and the remaining message-level jobs."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.operators import repair
from cartlake.plans import jobs
from cartlake.sinks import tables as TB
from cartlake.sources.registry import SchemaRegistryError
from tests import brute_force as BF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request, data_root):
    """Run every check on the regular tables and on the copy with odd rows."""
    return os.path.join(data_root, request.param)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def m(sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "scan_messages.parquet"))
    return BF.model(zip(pdf.message_id, pdf.msg_value)), pdf


def test_append_keeps_stored_rows(spark, sf01):
    stored = bag(jobs.read_table(spark, sf01, "scan_history").select(*S.SCAN_COLUMNS))
    new = bag(jobs.validated_scans(spark, sf01))
    after = jobs.append_scan_table(spark, sf01)
    assert after.columns == S.SCAN_COLUMNS
    assert bag(after) == stored + new


def test_merge_replaces_messages_and_is_idempotent(spark, sf01):
    hist = jobs.read_table(spark, sf01, "receipt_history").select(*S.TRANSACTION_COLUMNS)
    new = jobs.validated_transactions(spark, sf01)
    new_ids = {r.message_id for r in new.select("message_id").distinct().collect()}
    want = Counter(r for r in bag(hist).elements() if r[0] not in new_ids) + bag(new)
    location = tempfile.mkdtemp(prefix="merge-")
    TB.create_table_from(hist, "merge_check", os.path.join(location, "t"))
    TB.merge_by_message(spark, "merge_check", new)
    assert bag(spark.table("merge_check")) == want
    TB.merge_by_message(spark, "merge_check", new)
    assert bag(spark.table("merge_check")) == want


def test_scan_table_by_date(spark, sf01):
    path = tempfile.mkdtemp(prefix="by-date-")
    scans = jobs.validated_scans(spark, sf01)
    TB.write_by_scan_date(scans, path)
    days = [d for d in os.listdir(path) if d.startswith("scan_date=")]
    assert "scan_date=__HIVE_DEFAULT_PARTITION__" in days
    one = spark.read.parquet(path).where(F.col("scan_date") == dt.date(2026, 3, 1))
    assert one.count() == scans.where(F.to_date("scanned_at") == dt.date(2026, 3, 1)).count()
    # Rewriting one day replaces that day only.
    TB.write_by_scan_date(scans.where(F.to_date("scanned_at") == dt.date(2026, 3, 1)), path)
    assert spark.read.parquet(path).count() == scans.count()


def test_repair_halves_only_replayed_messages(spark):
    cols = "message_id string, event_pos int, store_id int, added boolean, ean bigint, product_name string, scanned_at timestamp"
    t = dt.datetime(2026, 1, 1)
    a = ("a", 0, 1, True, 1, "x", t)
    b = ("b", 0, 1, True, 2, "y", t)
    # "a" was replayed (every row twice); "b" holds a legitimate repeat plus a single row.
    scans = spark.createDataFrame([a, a, ("a", 0, 1, True, 3, "z", t), ("a", 0, 1, True, 3, "z", t),
                                   b, b, ("b", 0, 1, True, 4, "w", t)], cols)
    lcols = "message_id string, event_pos int, store_id int, amount decimal(18,2), ean bigint, quantity int"
    lines = spark.createDataFrame([("a", 0, 1, None, 1, 1), ("a", 0, 1, None, 1, 1),
                                   ("b", 0, 1, None, 2, 1), ("b", 0, 1, None, 2, 1)], lcols)
    fixed_s, fixed_l = repair.repair(scans, lines)
    assert Counter(r.message_id for r in fixed_s.collect()) == {"a": 2, "b": 3}
    assert Counter(r.message_id for r in fixed_l.collect()) == {"a": 1, "b": 2}


def test_repair_pairs_copies_that_differ_by_a_null(spark):
    cols = ("message_id string, event_pos int, store_id int, added boolean, ean bigint, "
            "product_name string, scanned_at timestamp")
    t = dt.datetime(2026, 1, 1)
    full, thin = ("a", 0, 1, True, 5, "v", t), ("a", 0, 1, True, None, "v", t)
    twice = [("a", 0, 1, True, n, "x", t) for n in (1, 2)] * 2
    # In "b" one scan lacks its barcode, but nothing else is stored twice.
    other = [("b", 0, 1, True, 5, "v", t), ("b", 0, 1, True, None, "v", t)]
    scans = spark.createDataFrame([full, thin, *twice, *other], cols)
    lines = spark.createDataFrame([("a", 0, 1, 5, None, 1)] * 3,
                                  "message_id string, event_pos int, store_id int, ean bigint, "
                                  "amount decimal(18,2), quantity int")
    fixed_scans, fixed_lines = repair.repair(scans, lines)
    assert Counter(tuple(r) for r in fixed_scans.select(*scans.columns).collect()) == Counter(
        [full, *twice[:2], *other])
    assert fixed_lines.count() == 3


def test_repair_job_reports_halved_messages(spark, sf01):
    report = jobs.repair_replayed_appends(spark, sf01).collect()
    assert all(r.rows_before == 2 * r.rows_after for r in report)
    assert report or sf01.endswith("odd")


def test_parse_with_schema(spark, sf01, m):
    model, _pdf = m
    got = jobs.parse_with_schema(spark, sf01, 3).collect()
    assert len(got) == len(model["event_rows"])
    want = Counter((mid, pos, BF.leaf(p.get("paymentType")), BF.leaf(p.get("deviceId")))
                   for mid, pos, p in model["event_rows"])
    assert Counter((r.message_id, r.event_pos, r.payment_type, r.device_id) for r in got) == want
    for bad in (4, 99):
        with pytest.raises(SchemaRegistryError):
            jobs.parse_with_schema(spark, sf01, bad)


def test_schema_drift_fields(spark, sf01, m):
    model, pdf = m
    known = set(jobs.load_event_schema(jobs.read_table(spark, sf01, "event_schemas"), 1)
                ["properties"].dataType.fieldNames())
    pub = dict(zip(pdf.message_id, pdf.published_at))
    per = defaultdict(lambda: [0, set()])
    for mid, _pos, p in model["event_rows"]:
        for k in p:
            if k not in known:
                per[k][0] += 1
                per[k][1].add(mid)
    got = {r.field_name: (r.n_events, r.n_messages, r.first_seen, r.last_seen)
           for r in jobs.schema_drift_fields(spark, sf01).collect()}
    utc = {k: v.tz_convert("UTC").tz_localize(None).to_pydatetime() for k, v in pub.items()}
    assert got == {k: (n, len(ms), min(utc[x] for x in ms), max(utc[x] for x in ms))
                   for k, (n, ms) in per.items()}


def test_late_and_duplicate_messages(spark, sf01, m):
    model, pdf = m
    latest = {}
    for mid, _pos, p in model["event_rows"]:
        t = BF.time_rule(BF.leaf(p.get("timestamp")))
        if t is not None:
            latest[mid] = max(latest.get(mid, t), t)
    pub = {k: v.tz_convert("UTC").tz_localize(None).to_pydatetime()
           for k, v in zip(pdf.message_id, pdf.published_at)}
    want = {}
    for mid, t in latest.items():
        delay = int((pub[mid] - t).total_seconds())
        if delay > 3600:
            want[mid] = delay
    got = {r.message_id: r.delay_seconds for r in jobs.late_messages(spark, sf01).collect()}
    assert got == want
    groups = defaultdict(list)
    for mid, v in zip(pdf.message_id, pdf.msg_value):
        if BF.events_of(v) is not None:
            groups[v].append((pub[mid], mid))
    want_dup = {min(g)[1]: len(g) for g in groups.values() if len(g) > 1}
    got_dup = {r.first_message_id: r.n_copies for r in jobs.duplicate_payloads(spark, sf01).collect()}
    assert got_dup == want_dup


def test_ranked_and_rolling_sales(spark, sf01):
    daily = jobs.daily_store_totals(spark, sf01).toPandas()
    d = daily.dropna(subset=["store_id", "sale_date"])
    want = {}
    for _, r in d.iterrows():
        win = d[(d.store_id == r.store_id) & (d.sale_date <= r.sale_date)
                & (d.sale_date >= r.sale_date - dt.timedelta(days=6))].total_amount.dropna()
        want[(r.store_id, r.sale_date)] = sum(win) if len(win) else None
    got = {(r.store_id, r.sale_date): r.total_7d for r in jobs.rolling_7day_store_sales(spark, sf01).collect()}
    assert got == want
    for r in jobs.store_daily_rank(spark, sf01).collect():
        same = d[(d.sale_date == r.sale_date)].total_amount.dropna()
        assert r.day_rank == 1 + sum(1 for v in same if v > r.total_amount)


def test_top_products(spark, sf01, m):
    model, _ = m
    per = defaultdict(lambda: defaultdict(lambda: 0))
    for _mid, _pos, st, amt, ean, _q in model["lines"]:
        if st is not None and ean is not None and amt is not None:
            per[st][ean] += amt
    want = set()
    for st, prods in per.items():
        ranked = sorted(prods.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(st, i + 1, e, v) for i, (e, v) in enumerate(ranked)}
    got = {tuple(r) for r in jobs.top_products_per_store(spark, sf01).collect()}
    assert got == want


def test_approximate_jobs_within_bounds(spark, sf01, m):
    model, _ = m
    shoppers = defaultdict(set)
    receipts = Counter()
    for h in model["headers"]:
        if h[3] is not None and h[2] is not None and h[4] is not None:
            shoppers[(h[2], h[4].date())].add(h[3])
            receipts[(h[2], h[4].date())] += 1
    for r in jobs.approx_distinct_shoppers_by_store(spark, sf01).collect():
        exact = len(shoppers[(r.store_id, r.visit_date)])
        assert r.n_receipts == receipts[(r.store_id, r.visit_date)]
        assert abs(r.approx_shoppers - exact) <= (1 if exact < 20 else 0.05 * exact)
    values = defaultdict(list)
    for h in model["headers"]:
        if h[9] is not None:
            values[h[2]].append(h[9])
    for r in jobs.approx_basket_value_quantiles(spark, sf01).collect():
        v = sorted(values[r.store_id])
        n = len(v)
        assert r.n_receipts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n + 1 for k in ranks)
    added = Counter(s[4] for s in model["scans"] if s[4] is not None and s[3] is True)
    n = sum(added.values())
    got = {r.ean: r.est_scans for r in jobs.approx_heavy_hitter_products(spark, sf01).collect()}
    assert {e for e, c in added.items() if c >= 0.01 * n} <= set(got)
    for e, est in got.items():
        assert added[e] >= 0.009 * n and abs(est - added[e]) <= 0.001 * n


def test_block_merge_rewrites_only_touched_blocks(spark, sf01):
    hist = jobs.read_table(spark, sf01, "scan_history").select(*S.SCAN_COLUMNS)
    new = jobs.validated_scans(spark, sf01)
    new_ids = {r.message_id for r in new.select("message_id").distinct().collect()}
    want = Counter(r for r in bag(hist).elements() if r[0] not in new_ids) + bag(new)
    path = os.path.join(tempfile.mkdtemp(prefix="blocks-"), "t")
    TB.write_by_message_block(hist, path)

    def files():
        return {os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}
    before = files()
    TB.merge_into_blocks(spark, path, new)
    assert bag(spark.read.parquet(path).select(*S.SCAN_COLUMNS)) == want
    touched = {r[TB.BLOCK] for r in new.select(TB.message_block(F.col("message_id")).alias(TB.BLOCK))
               .distinct().collect()}
    untouched = {f for f in before if not any(f"{TB.BLOCK}={b}" + os.sep in f for b in touched)}
    assert untouched and untouched <= files()
    TB.merge_into_blocks(spark, path, new)
    assert bag(spark.read.parquet(path).select(*S.SCAN_COLUMNS)) == want


def test_append_fails_on_a_wrong_schema(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="append-"), "t")
    good = spark.createDataFrame([("m", 0, 1, True, 5, "x", dt.datetime(2026, 1, 1))],
                                 "message_id string, event_pos int, store_id int, added boolean, "
                                 "ean bigint, product_name string, scanned_at timestamp")
    TB.append_table(good, "append_check", location)
    TB.append_table(good, "append_check")
    assert spark.table("append_check").count() == 2
    with pytest.raises(Exception):
        TB.append_table(good.select("message_id"), "append_check")
    assert spark.table("append_check").count() == 2
