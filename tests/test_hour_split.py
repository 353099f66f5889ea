"""Sessions and price changes are split by clock hour and stitched; check the seams.

The rows below are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

from cartlake.operators import activity as A
from cartlake.operators import receipts as RC

T0 = dt.datetime(2026, 3, 2, 10, 50)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_sessions_across_hour_boundaries(spark):
    # 10:50, 11:10 (20 min later, next hour), 11:45 (35 min later: new session),
    # 12:10, 13:40 ... a chain of 25-minute steps across several hours.
    times = [0, 20, 55, 80] + [200 + 25 * i for i in range(8)]
    rows = [("u1", at(m), "FinalReceipt" if i % 2 else "ScreenView") for i, m in enumerate(times)]
    rows.append(("u2", at(0), "ScreenView"))
    events = spark.createDataFrame(rows, "user_id string, event_at timestamp, tracking_type string")
    got = sorted((r.user_id, r.session_start, r.session_end, r.n_events)
                 for r in A.shopper_sessions(events).collect())
    assert got == [
        ("u1", at(0), at(20), 2),
        ("u1", at(55), at(80), 2),
        ("u1", at(200), at(375), 8),
        ("u2", at(0), at(0), 1),
    ]


def test_price_changes_across_hour_boundaries(spark):
    def line(minutes, amount, qty=1):
        return (1, 5, at(minutes), Decimal(amount), qty)
    rows = [line(0, "2.00"), line(5, "2.00"), line(15, "2.50"),  # 11:05: first line of the next hour
            line(30, "2.50"), line(70, "3.00"), line(71, "6.00", 2), line(130, "2.50")]
    sold = spark.createDataFrame(rows, "store_id int, ean bigint, receipt_at timestamp, "
                                       "amount decimal(18,2), quantity int")
    got = sorted((r.changed_at, r.old_price, r.new_price) for r in RC.unit_price_changes(sold).collect())
    assert got == [(at(15), Decimal("2.00"), Decimal("2.50")),
                   (at(70), Decimal("2.50"), Decimal("3.00")),
                   (at(130), Decimal("3.00"), Decimal("2.50"))]
