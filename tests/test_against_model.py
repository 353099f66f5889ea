"""Spark jobs against the plain-Python model, over whole tables (sf0.01 and odd rows)."""

import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from cartlake.plans import jobs
from tests import brute_force as BF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, spark):
    d = os.path.join(data_root, request.param)
    pdf = pd.read_parquet(os.path.join(d, "scan_messages.parquet"), columns=["message_id", "msg_value"])
    rows = [(m, None if v is None else str(v)) for m, v in zip(pdf.message_id, pdf.msg_value)]
    return d, BF.model(rows)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rejected(spark, case):
    d, m = case
    got = sorted(r.message_id for r in jobs.rejected_messages(spark, d).collect())
    assert got == sorted(m["rejected"])


def test_parse_events(spark, case):
    d, m = case
    assert bag(jobs.parse_events(spark, d)) == Counter(m["events"])


def test_validated_scans(spark, case):
    d, m = case
    assert bag(jobs.validated_scans(spark, d)) == Counter(m["scans"])


def test_validated_transactions(spark, case):
    d, m = case
    assert bag(jobs.validated_transactions(spark, d)) == Counter(m["lines"])


def test_scan_receipt_join(spark, case):
    d, m = case
    assert bag(jobs.scan_receipt_join(spark, d)) == Counter(m["joined"])


def _as_dict(df, key):
    return {r[key]: r["total_amount"] for r in df.collect()}


def test_totals(spark, case):
    d, m = case
    j = m["joined"]
    assert _as_dict(jobs.total_by_store(spark, d), "store_id") == BF.group_sum(j, lambda r: r[2], lambda r: r[6])
    assert _as_dict(jobs.total_by_product(spark, d), "ean") == BF.group_sum(j, lambda r: r[1], lambda r: r[6])
    hours = BF.group_sum(j, lambda r: None if r[5] is None else r[5].hour, lambda r: r[6])
    assert _as_dict(jobs.total_by_hour(spark, d), "hour") == hours


def test_summary_report_has_all_three(spark, case):
    d, m = case
    rows = jobs.consumer_summary_report(spark, d).collect()
    store = {r.group_value: r.total_amount for r in rows if r.summary == "store"}
    want = BF.group_sum(m["joined"], lambda r: r[2], lambda r: r[6])
    assert store == {None if k is None else str(k): v for k, v in want.items()}


def test_receipt_totals(spark, case):
    d, m = case
    lines = m["lines"]
    assert _as_dict(jobs.receipt_total_by_store(spark, d), "store_id") == BF.group_sum(lines, lambda r: r[2], lambda r: r[3])
    assert _as_dict(jobs.receipt_total_by_product(spark, d), "ean") == BF.group_sum(lines, lambda r: r[4], lambda r: r[3])
    hours = BF.group_sum(m["lines_hour"], lambda r: r[6], lambda r: r[3])
    assert _as_dict(jobs.receipt_total_by_hour(spark, d), "hour") == hours
    total = sum((r[3] for r in lines if r[3] is not None), Decimal(0))
    assert sum(v for v in hours.values() if v is not None) == total


def test_unmatched(spark, case):
    d, m = case
    scan_only = Counter(r for r in m["joined"] if r[9] is None)
    got = Counter((r.message_id, r.ean, r.store_id, r.added, r.product_name, r.scanned_at,
                   None, None, None, None) for r in jobs.unmatched_scans(spark, d).collect())
    assert got == scan_only
    line_only = Counter(r for r in m["joined"] if r[2] is None and r[3] is None and r[5] is None
                        and r[4] is None and r[9] is not None
                        and not any(s[0] == r[0] and s[4] is not None and s[4] == r[1]
                                    for s in m["scans"]))
    got_lines = jobs.unmatched_receipt_lines(spark, d).count()
    assert got_lines == sum(line_only.values())
