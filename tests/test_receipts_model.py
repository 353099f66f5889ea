"""Receipt, cart and activity jobs against direct computations over the model's rows."""

import datetime as dt
import os
import statistics
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from cartlake.plans import jobs
from tests import brute_force as BF


@pytest.fixture(scope="module")
def m(sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "scan_messages.parquet"),
                          columns=["message_id", "msg_value"])
    return BF.model(zip(pdf.message_id, pdf.msg_value))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request, data_root):
    """Run every check on the regular tables and on the copy with odd rows."""
    return os.path.join(data_root, request.param)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_receipt_headers(spark, sf01, m):
    assert bag(jobs.receipt_headers(spark, sf01)) == Counter(m["headers"])


def test_cart_and_line_raw_rows(spark, sf01, m):
    assert bag(jobs.cart_events(spark, sf01)) == Counter(m["cart_raw"])


def test_reconciliation(spark, sf01, m):
    scans, lines = defaultdict(int), defaultdict(int)
    store = {}
    for mid, pos, st, added, ean, _n, _t in m["scans"]:
        if ean is None:
            continue
        k = (mid, pos, ean)
        scans[k] += 1 if added is True else (-1 if added is False else 0)
        if st is not None:
            store[k] = st
    for mid, pos, st, _a, ean, q in m["lines"]:
        if ean is None:
            continue
        k = (mid, pos, ean)
        lines[k] += q or 0
        if st is not None:
            store[k] = st
    want = {}
    for k in set(scans) | set(lines):
        n, b = scans.get(k, 0), lines.get(k, 0)
        want[k] = (store.get(k), n, b, "match" if n == b else ("unbilled" if n > b else "unscanned"))
    got = {(r.message_id, r.event_pos, r.ean): (r.store_id, r.net_units, r.billed_units, r.status)
           for r in jobs.scan_receipt_reconciliation(spark, sf01).collect()}
    assert got == want


def test_net_cart_quantities(spark, sf01, m):
    want = defaultdict(lambda: [0, 0, 0])
    for mid, pos, _st, added, ean, _n, _t in m["scans"]:
        want[(mid, pos, ean)][0 if added is True else (1 if added is False else 2)] += 1
    got = {(r.message_id, r.event_pos, r.ean): [r.n_added, r.n_removed, r.n_unknown]
           for r in jobs.net_cart_quantities(spark, sf01).collect()}
    assert got == dict(want)
    assert all(r.net_units == r.n_added - r.n_removed
               for r in jobs.net_cart_quantities(spark, sf01).collect())


def test_daily_totals_and_visits(spark, sf01, m):
    want = defaultdict(lambda: [0, None])
    for h in m["headers"]:
        k = (h[2], None if h[4] is None else h[4].date())
        want[k][0] += 1
        if h[9] is not None:
            want[k][1] = (want[k][1] or Decimal(0)) + h[9]
    got = {(r.store_id, r.sale_date): [r.n_receipts, r.total_amount]
           for r in jobs.daily_store_totals(spark, sf01).collect()}
    assert got == dict(want)
    visits = {r.user_id: (r.n_receipts, r.n_stores) for r in jobs.shopper_visits(spark, sf01).collect()}
    per_user = defaultdict(list)
    for h in m["headers"]:
        if h[3] is not None:
            per_user[h[3]].append(h)
    assert visits == {u: (len(hs), len({h[2] for h in hs if h[2] is not None}))
                      for u, hs in per_user.items()}


def test_receipt_total_check(spark, sf01, m):
    amounts = defaultdict(list)
    for mid, pos, _st, a, _e, _q in m["lines"]:
        amounts[(mid, pos)].append(a)
    want = {}
    for h in m["headers"]:
        am = amounts.get((h[0], h[1]), [])
        if h[7] is None or h[8] is None or any(a is None for a in am):
            continue
        exp = sum(am, Decimal(0)) - h[8]
        want[(h[0], h[1])] = (exp, h[7] - exp, h[7] - exp == 0)
    got = {(r.message_id, r.event_pos): (r.expected_total, r.difference, r.matches)
           for r in jobs.receipt_total_check(spark, sf01).collect()}
    assert got == want


def test_trip_durations(spark, sf01, m):
    per = defaultdict(list)
    for h in m["headers"]:
        if h[5] is not None and h[6] is not None and h[6] >= h[5]:
            per[h[2]].append((h[6] - h[5]).total_seconds() / 60)
    got = {r.store_id: (r.n_trips, r.mean_minutes, r.median_minutes)
           for r in jobs.trip_durations_by_store(spark, sf01).collect()}
    assert set(got) == set(per)
    for k, v in per.items():
        n, mean, med = got[k]
        assert n == len(v) and abs(mean - statistics.mean(v)) < 1e-9
        assert abs(med - statistics.median(v)) < 1e-9


def test_checkout_latency(spark, sf01, m):
    times = defaultdict(list)
    for mid, pos, _st, _a, _e, _n, t in m["scans"]:
        if t is not None:
            times[(mid, pos)].append(t)
    per = defaultdict(list)
    for h in m["headers"]:
        if h[6] is None:
            continue
        ok = [t for t in times.get((h[0], h[1]), []) if t <= h[6]]
        if ok:
            per[h[2]].append(int((h[6] - max(ok)).total_seconds()))
    got = {r.store_id: (r.n_receipts, r.median_seconds, r.p90_seconds)
           for r in jobs.checkout_latency(spark, sf01).collect()}
    want = {}
    for k, v in per.items():
        v = sorted(v)
        import math
        want[k] = (len(v), float(statistics.median(v)), v[math.ceil(0.9 * len(v)) - 1])
    assert got == want


def test_scan_intervals(spark, sf01, m):
    per_event = defaultdict(list)
    for mid, pos, st, _a, _e, _n, t in m["scans"]:
        if t is not None:
            per_event[(mid, pos, st)].append(t)
    gaps = defaultdict(list)
    for (_mid, _pos, st), ts in per_event.items():
        ts = sorted(ts)
        gaps[st].extend(int((b - a).total_seconds()) for a, b in zip(ts, ts[1:]))
    want = {k: (len(v), float(statistics.median(v)), max(v)) for k, v in gaps.items() if v}
    got = {r.store_id: (r.n_gaps, r.median_gap_seconds, r.max_gap_seconds)
           for r in jobs.scan_intervals_by_store(spark, sf01).collect()}
    assert got == want


def test_validation_report_and_quarantine(spark, sf01, m):
    report = Counter()
    n_scans = Counter()
    bad = 0
    for raw, s in zip(m["cart_raw"], m["scans"]):
        st = s[2]
        n_scans[st] += 1
        srcs = {"store_id": raw[2], "ean": raw[4] if raw[4] is not None else raw[7],
                "added": raw[6] if raw[6] is not None else raw[8], "scanned_at": raw[3]}
        vals = {"store_id": s[2], "ean": s[4], "added": s[3], "scanned_at": s[6]}
        nulled = False
        for c in srcs:
            if srcs[c] is not None and vals[c] is None:
                report[(st, c, "nulled")] += 1
                nulled = True
            if srcs[c] is None:
                report[(st, c, "missing")] += 1
        bad += nulled
    for r in jobs.scan_validation_report(spark, sf01).collect():
        assert r.n_scans == n_scans[r.store_id]
        assert r.n_nulled == report[(r.store_id, r.column_name, "nulled")]
        assert r.n_missing == report[(r.store_id, r.column_name, "missing")]
    assert jobs.quarantine_invalid_scans(spark, sf01).count() == bad


def test_past_and_formatted_times(spark, sf01, m):
    as_of = int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    want = []
    for raw in m["cart_raw"]:
        ms = BF.long_rule(raw[3])
        want.append((raw[0], raw[1], raw[3], ms if ms is not None and ms < as_of else None))
    got = Counter((r.message_id, r.event_pos, r.ts_raw, r.scan_ms)
                  for r in jobs.past_timestamps(spark, sf01).collect())
    assert got == Counter(want)
    for r in jobs.format_timestamps(spark, sf01).collect():
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.scan_ms // 1000)
        assert r.scan_text == t.strftime("%d/%m/%Y %H:%M:%S")


def test_removal_rates_and_names(spark, sf01, m):
    per = defaultdict(lambda: [0, 0, Counter()])
    for _mid, _pos, _st, added, ean, name, _t in m["scans"]:
        if ean is None or added is None:
            continue
        per[ean][0 if added else 1] += 1
        if name is not None:
            per[ean][2][name] += 1
    got = {r.ean: (r.n_added, r.n_removed, r.product_name)
           for r in jobs.removal_rates_by_product(spark, sf01).collect()}
    want = {}
    for e, (a, rm, names) in per.items():
        top = min(names.items(), key=lambda kv: (-kv[1], kv[0]))[0] if names else None
        want[e] = (a, rm, top)
    assert got == want


def test_product_name_catalog(spark, sf01, m):
    hist = pd.read_parquet(os.path.join(sf01, "scan_history.parquet"))
    rows = [(e, n) for e, n in zip(hist.ean, hist.product_name) if pd.notna(e) and n is not None]
    rows += [(s[4], s[5]) for s in m["scans"] if s[4] is not None and s[5] is not None]
    forms = defaultdict(Counter)
    for e, n in rows:
        f = unicodedata.normalize("NFC", n).strip()
        if f:
            forms[int(e)][f] += 1
    want = {e: (min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0], len(c), sum(c.values()))
            for e, c in forms.items()}
    got = {r.ean: (r.product_name, r.n_names, r.n_scans)
           for r in jobs.product_name_catalog(spark, sf01).collect()}
    assert got == want


def test_event_activity(spark, sf01, m):
    usage = defaultdict(lambda: [0, set(), 0])
    for mid, pos, p in m["event_rows"]:
        t = BF.time_rule(BF.leaf(p.get("timestamp")))
        k = (BF.leaf(p.get("appVersion")), None if t is None else t.date())
        usage[k][0] += 1
        if BF.leaf(p.get("userId")) is not None:
            usage[k][1].add(BF.leaf(p.get("userId")))
        usage[k][2] += BF.leaf(p.get("trackingType")) == "FinalReceipt"
    got = {(r.app_version, r.usage_date): (r.n_events, r.n_users, r.n_receipts)
           for r in jobs.app_version_usage(spark, sf01).collect()}
    assert got == {k: (a, len(b), c) for k, (a, b, c) in usage.items()}


def test_shopper_sessions(spark, sf01, m):
    per = defaultdict(list)
    for _mid, _pos, p in m["event_rows"]:
        u, t = BF.leaf(p.get("userId")), BF.time_rule(BF.leaf(p.get("timestamp")))
        if u is not None and t is not None:
            per[u].append((t, BF.leaf(p.get("trackingType")) == "FinalReceipt"))
    want = Counter()
    for u, evs in per.items():
        evs.sort()
        start = prev = None
        n = r = 0
        for t, rec in evs:
            if prev is not None and (t - prev).total_seconds() > 1800:
                want[(u, start, prev, n, r)] += 1
                start, n, r = None, 0, 0
            start = start or t
            n += 1
            r += rec
            prev = t
        want[(u, start, prev, n, r)] += 1
    assert bag(jobs.shopper_sessions(spark, sf01)) == want


def test_unit_price_changes(spark, sf01, m):
    at = {(h[0], h[1]): h[4] for h in m["headers"]}
    series = defaultdict(list)
    for mid, pos, st, amt, ean, q in m["lines"]:
        t = at.get((mid, pos))
        if st is None or ean is None or amt is None or t is None or q is None or q < 1:
            continue
        price = (amt / q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        series[(st, ean)].append((t, price))
    want = Counter()
    for (st, ean), v in series.items():
        v.sort()
        for (t0, p0), (t1, p1) in zip(v, v[1:]):
            if p0 != p1:
                want[(st, ean, t1, p0, p1)] += 1
    assert bag(jobs.unit_price_changes(spark, sf01)) == want


def test_screen_views_and_rekey(spark, sf01, m):
    views = Counter()
    first_store = {}
    for mid, pos, p in m["event_rows"]:
        st = BF.int_rule(BF.leaf(p.get("storeId")))
        if st is not None and mid not in first_store:
            first_store[mid] = st
        if BF.leaf(p.get("trackingType")) == "ScreenView":
            views[(mid, pos, st, BF.leaf(p.get("userId")), BF.time_rule(BF.leaf(p.get("timestamp"))),
                   BF.leaf(p.get("screenName")), BF.leaf(p.get("navigationType")),
                   BF.int_rule(BF.leaf(p.get("items"))), BF.leaf(p.get("appVersion")))] += 1
    assert bag(jobs.screen_views(spark, sf01)) == views
    keys = {r.source_message_id: r.key for r in jobs.rekey_messages_by_store(spark, sf01).collect()}
    readable = {mid for mid, _pos, _p in m["event_rows"]}
    assert set(keys) >= readable
    for mid, k in keys.items():
        s = first_store.get(mid)
        assert k == (None if s is None else f"{s:06d}")


def test_basket_size_by_store(spark, sf01, m):
    per = defaultdict(list)
    for mid, pos, p in m["event_rows"]:
        if BF.leaf(p.get("trackingType")) != "FinalReceipt":
            continue
        fr = p.get("finalReceipt") if isinstance(p.get("finalReceipt"), dict) else {}
        ents = BF.array(fr.get("entities")) or []
        qty = [BF.int_rule(BF.leaf(BF.element(ents, i).get("quantity"))) for i in range(len(ents))]
        per[BF.int_rule(BF.leaf(p.get("storeId")))].append((len(ents), sum(q for q in qty if q is not None)))
    import math
    want = {}
    for st, v in per.items():
        lines = sorted(x for x, _ in v)
        want[st] = (len(v), float(statistics.median(lines)), lines[math.ceil(0.9 * len(lines)) - 1])
    got = {r.store_id: (r.n_receipts, r.median_lines, r.p90_lines)
           for r in jobs.basket_size_by_store(spark, sf01).collect()}
    assert got == want
    means = {r.store_id: r.mean_units for r in jobs.basket_size_by_store(spark, sf01).collect()}
    for st, v in per.items():
        assert abs(means[st] - statistics.mean(u for _, u in v)) < 1e-9


def test_totals_per_message(spark, sf01, m):
    want = {}
    for summary, idx in (("store", 2), ("product", 1), ("hour", 5)):
        def key(r, idx=idx, summary=summary):
            v = r[idx]
            if summary == "hour" and v is not None:
                v = v.hour
            return (r[0], summary, None if v is None else str(v))
        want.update(BF.group_sum(m["joined"], key, lambda r: r[6]))
    got = {(r.message_id, r.summary, r.group_value): r.total_amount
           for r in jobs.totals_per_message(spark, sf01).collect()}
    assert got == want


def test_store_hour_totals(spark, sf01, m):
    want = defaultdict(lambda: [0, None])
    for r in m["lines_hour"]:
        k = (r[2], r[6])
        want[k][0] += 1
        if r[3] is not None:
            want[k][1] = (want[k][1] or Decimal(0)) + r[3]
    got = {(r.store_id, r.hour): [r.n_lines, r.total_amount]
           for r in jobs.store_hour_totals(spark, sf01).collect()}
    assert got == dict(want)


def test_discount_share_and_visits(spark, sf01, m):
    per = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for h in m["headers"]:
        if h[8] is not None and h[9] is not None:
            per[h[2]][0] += 1
            per[h[2]][1] += h[9]
            per[h[2]][2] += h[8]
    got = {r.store_id: (r.n_receipts, r.gross, r.discount, r.discount_share)
           for r in jobs.discount_share_by_store(spark, sf01).collect()}
    assert got == {k: (n, g, dsc, float(dsc) / float(g) if g != 0 else None)
                   for k, (n, g, dsc) in per.items()}
    users = defaultdict(list)
    for h in m["headers"]:
        if h[3] is not None:
            users[h[3]].append(h)
    got_v = {r.user_id: (r.first_visit, r.last_visit, r.total_value)
             for r in jobs.shopper_visits(spark, sf01).collect()}
    for u, hs in users.items():
        times = [h[4] for h in hs if h[4] is not None]
        vals = [h[9] for h in hs if h[9] is not None]
        assert got_v[u] == (min(times) if times else None, max(times) if times else None,
                            sum(vals, Decimal(0)) if vals else None)


def test_quarantine_invalid_lines(spark, sf01, m):
    pdf = pd.read_parquet(os.path.join(sf01, "scan_messages.parquet"), columns=["message_id", "msg_value"])
    want = 0
    for mid, v in zip(pdf.message_id, pdf.msg_value):
        evs = BF.events_of(v)
        for ev in evs or []:
            p = BF.props(ev)
            fr = p.get("finalReceipt") if isinstance(p.get("finalReceipt"), dict) else {}
            ents = BF.array(fr.get("entities")) or []
            store = BF.leaf(p.get("storeId"))
            for i in range(len(ents)):
                e = BF.element(ents, i)
                raw = [store, BF.leaf(e.get("ean")), BF.leaf(e.get("amount")), BF.leaf(e.get("quantity"))]
                val = [BF.int_rule(raw[0]), BF.long_rule(raw[1]), BF.amount_rule(raw[2]), BF.int_rule(raw[3])]
                want += any(r is not None and x is None for r, x in zip(raw, val))
    assert jobs.quarantine_invalid_lines(spark, sf01).count() == want
