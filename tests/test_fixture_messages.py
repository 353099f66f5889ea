"""Hand-built messages covering payload shapes and invalid values.

The payloads below are made up for these tests.
"""

import json
from decimal import Decimal

import pytest

from cartlake.operators import events as E
from cartlake.operators import matching as M
from cartlake.operators import validate as V

B = 1704096000000  # 2024-01-01 08:00:00 UTC


def event(store, scans=None, lines=None, kind="FinalReceipt"):
    p = {"storeId": store, "timestamp": B, "trackingType": kind}
    if scans is not None:
        p["shoppingCartEvents"] = [{"ean": e, "added": a, "timestamp": t, "productName": "x"}
                                   for e, a, t in scans]
    if lines is not None:
        p["finalReceipt"] = {"entities": [{"ean": e, "amount": a, "quantity": q} for e, a, q in lines]}
    return {"properties": p}


def view():
    return {"properties": {"storeId": "000042", "trackingType": "ScreenView"}}


MESSAGES = [
    ("m0", json.dumps([view(), event("000042",
                                     [("111", True, B - 1), ("111", True, B), ("222", True, B + 1000),
                                      ("222", False, B + 2000), ("333", True, B + 3000)],
                                     [("111", "10.00", "2"), ("444", "7.00", "1")])])),
    ("m1", json.dumps(event("000043", [("111", True, B + 3600000)], [("111", "5.00", "1")]))),
    ("m2", json.dumps(event("x", [("bad", "TRUE", 4102444800000)], [("bad", "12,50", "1.5")]))),
    ("m3", json.dumps([view()])),
    ("m4", json.dumps(event("000042", [], []))),
    ("m5", "{bad"),
    ("m6", "\ufeff" + json.dumps(event("000044", [], [("555", "1", "1")])).replace(",", ",\r\n")),
    ("m7", json.dumps([event("000042")]) + ","),
    ("m8", "[]"),
    ("m9", "null"),
    ("m10", None),
    ("m11", '"ping"'),
    ("m12", "[1, 2]"),
]


@pytest.fixture(scope="module")
def msgs(spark):
    return spark.createDataFrame(MESSAGES, "message_id string, value string")


def test_rejected(msgs):
    got = sorted(r.message_id for r in E.rejected_messages(msgs).collect())
    assert got == ["m10", "m11", "m12", "m5", "m7", "m9"]


def test_counts(msgs):
    assert E.parse_events(msgs).count() == 7
    assert E.cart_events(msgs).count() == 7
    assert E.receipt_lines(msgs).count() == 5
    frame = M.message_frame(msgs)
    assert M.scan_receipt_join(frame).count() == 10


def test_invalid_values_become_null(msgs):
    s = V.validated_scans(E.cart_events(msgs)).where("message_id = 'm2'").collect()[0]
    assert (s.store_id, s.ean, s.added) == (None, None, None)
    assert s.scanned_at.year == 2100
    ln = V.validated_transactions(E.receipt_lines(msgs)).where("message_id = 'm2'").collect()[0]
    assert (ln.store_id, ln.ean, ln.amount, ln.quantity) == (None, None, None, 1)


def test_scan_totals(msgs):
    joined = M.scan_receipt_join(M.message_frame(msgs))
    by_store = {r.store_id: r.total_amount for r in M.total_by_store(joined).collect()}
    assert by_store == {42: Decimal("20.00"), 43: Decimal("5.00"), None: Decimal("8.00")}
    by_hour = {r.hour: r.total_amount for r in M.total_by_hour(joined).collect()}
    assert by_hour == {7: Decimal("10.00"), 8: Decimal("10.00"), 9: Decimal("5.00"),
                       0: None, None: Decimal("8.00")}


def test_receipt_hour(msgs):
    lines = M.lines_with_first_scan_hour(M.message_frame(msgs))
    by_hour = {r.hour: r.total_amount for r in M.receipt_total_by(lines, "hour").collect()}
    assert by_hour == {7: Decimal("10.00"), 9: Decimal("5.00"), None: Decimal("8.00")}


def test_summary_report_matches_totals(msgs):
    joined = M.scan_receipt_join(M.message_frame(msgs))
    rows = M.summary_report(joined).collect()
    assert {(r.summary, r.group_value) for r in rows if r.summary == "store"} == {
        ("store", "42"), ("store", "43"), ("store", None)}
    per_message = M.totals_per_message(joined).collect()
    store_sum = sum(r.total_amount for r in per_message
                    if r.summary == "store" and r.total_amount is not None)
    assert store_sum == Decimal("33.00")


def test_value_totals_both_attributions(msgs):
    frame = M.message_frame(msgs)
    scan = {r.store_id: r.total_amount for r in M.value_totals(frame, "store").collect()}
    assert scan == {42: Decimal("20.00"), 43: Decimal("5.00"), None: Decimal("8.00")}
    once = {r.store_id: r.total_amount for r in M.value_totals(frame, "store", "receipt").collect()}
    assert once == {42: Decimal("17.00"), 43: Decimal("5.00"), 44: Decimal("1.00"), None: None}
    hours = {r.hour: r.total_amount for r in M.value_totals(frame, "hour", "receipt").collect()}
    assert hours == {7: Decimal("10.00"), 9: Decimal("5.00"), None: Decimal("8.00")}
    per = M.value_totals(frame, "product", per_message=True).collect()
    assert {(r.message_id, r.ean) for r in per} >= {("m0", 111), ("m1", 111)}
    with pytest.raises(ValueError):
        M.value_totals(frame, "day")


def test_null_repeated_and_missing_barcodes(spark):
    # Made-up carts: null barcodes on both sides, a barcode scanned and billed twice, sides without rows.
    made_up = spark.createDataFrame([
        ("both", json.dumps(event("1", [(None, True, B), ("111", True, B), ("111", True, B), ("222", True, B)],
                                  [(None, "1", "1"), ("111", "2", "1"), ("111", "2", "1"), ("333", "4", "1")]))),
        ("scans", json.dumps(event("1", [("111", True, B), (None, True, B)]))),
        ("lines", json.dumps(event("1", None, [("111", "8", "1"), (None, "8", "1")]))),
    ], "message_id string, value string")
    frame = M.message_frame(made_up)

    def eans(df):
        return sorted((r.message_id, r.ean or 0) for r in df.collect())
    scans = [("both", 0), ("both", 222), ("scans", 0), ("scans", 111)]
    lines = [("both", 0), ("both", 333), ("lines", 0), ("lines", 111)]
    assert eans(M.unmatched_scans(frame)) == scans
    assert eans(M.unmatched_receipt_lines(frame)) == lines
    assert eans(M.scan_receipt_join(frame)) == sorted(scans + lines + [("both", 111)] * 4)
    assert {r.store_id: r.total_amount for r in M.total_by_store(M.scan_receipt_join(frame)).collect()} == {
        1: Decimal("8.00"), None: Decimal("21.00")}
