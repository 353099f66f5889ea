"""Watermarked hourly totals drop a record that arrives after its window closed.

The records below are made up for this test: four single-receipt messages,
each in its own file, read one file per micro-batch in arrival order.
"""

import datetime as dt
import json
import os
import tempfile
import time


from cartlake.sources import broker as B
from cartlake.streaming import totals as ST


def _receipt(hour, minute, amount, year=2026):
    t = dt.datetime(year, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    ms = int(t.timestamp() * 1000)
    return json.dumps({"properties": {"storeId": "000042", "trackingType": "FinalReceipt",
                                      "timestamp": ms,
                                      "finalReceipt": {"entities": [{"ean": "1", "amount": amount,
                                                                     "quantity": "1"}]}}})


def test_late_record_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    schema = ("message_id string, topic string, kafka_partition int, kafka_offset bigint, "
              "published_at timestamp, msg_key string, msg_value string")
    # The 10:00 window closes once a batch has moved the watermark past 11:00
    # (the 14:30 arrival); the 10:30 receipt arrives after that.
    arrivals = [(10, 0, "1.00"), (14, 0, "2.00"), (14, 30, "8.00"), (10, 30, "4.00")]
    for i, (h, mi, amount) in enumerate(arrivals):
        row = [(f"scan_entry-0-{i}", "scan_entry", 0, i, dt.datetime(2026, 3, 2, 15), None,
                _receipt(h, mi, amount))]
        spark.createDataFrame(row, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(folder))
    windows = ST.hourly_windows(ST.receipt_sales(B.decode_stored(stream)), "2 hours")
    out = tempfile.mkdtemp(prefix="wm-out-")
    q = (windows.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", os.path.join(out, "ckpt"))
         .trigger(availableNow=True).start(os.path.join(out, "data")))
    q.awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "data")).collect()
    ten = [r for r in rows if r.window_start == dt.datetime(2026, 3, 2, 10)]
    assert len(ten) == 1 and ten[0].total_amount == 1 and ten[0].n_receipts == 1

    # Without a watermark the late receipt still counts.
    unbounded = ST.hourly_windows(ST.receipt_sales(B.decode_stored(
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder))))
    totals = {r.window_start: r.total_amount for r in unbounded.collect()}
    assert totals[dt.datetime(2026, 3, 2, 10)] == 5


def test_receipt_from_the_future_closes_no_window(spark):
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="wm-out-")
    schema = ("message_id string, topic string, kafka_partition int, kafka_offset bigint, "
              "published_at timestamp, msg_key string, msg_value string")
    # Made-up receipts; the first comes from a device whose clock is wrong.
    receipts = [_receipt(9, 0, "9.00", 2100), _receipt(10, 0, "1.00"), _receipt(14, 30, "2.00")]
    for i, receipt in enumerate(receipts):
        row = [(f"scan_entry-0-{i}", "scan_entry", 0, i, dt.datetime(2026, 3, 2, 15), None, receipt)]
        spark.createDataFrame(row, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(folder))
    windows = ST.hourly_windows(ST.receipt_sales(B.decode_stored(stream)), "2 hours")
    (windows.writeStream.outputMode("append").format("parquet")
     .option("checkpointLocation", os.path.join(out, "ckpt")).trigger(availableNow=True)
     .start(os.path.join(out, "data")).awaitTermination())
    rows = spark.read.parquet(os.path.join(out, "data")).collect()
    assert [(r.window_start, r.total_amount) for r in rows] == [(dt.datetime(2026, 3, 2, 10), 1)]
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    ahead = ST.receipts_dated_ahead(ST.receipt_sales(B.decode_stored(stored))).collect()
    assert [r.message_id for r in ahead] == ["scan_entry-0-0"]
