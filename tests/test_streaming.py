"""Streaming jobs must end with the same rows as the batch definitions."""

import json
import os
import tempfile
from collections import Counter

import pandas as pd

from cartlake.operators import events as E
from cartlake.plans import jobs
from cartlake.sources import landing as L
from cartlake.streaming import consumer as CS
from tests import brute_force as BF


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_consumer_tables_equal_batch(spark, sf01):
    assert bag(jobs.scan_entry_consumer(spark, sf01)) == bag(jobs.validated_scans(spark, sf01))
    assert bag(jobs.consumer_transaction_table(spark, sf01)) == bag(
        jobs.validated_transactions(spark, sf01))


def test_restart_between_writes_leaves_no_duplicates(spark, sf01):
    assert bag(jobs.stream_restart_no_duplicates(spark, sf01)) == bag(
        jobs.validated_scans(spark, sf01))
    cons = jobs.restart_between_writes(spark, sf01)
    assert bag(CS.read_transaction_table(spark, cons.transaction_path)) == bag(
        jobs.validated_transactions(spark, sf01))


def test_stop_between_writes_leaves_scans_without_lines(spark, sf01):
    cons, ckpt = jobs._consumer(spark, "stop-check")

    def stop(_batch_id):
        raise RuntimeError("stop between the two table writes")
    cons.after_scans_written = stop
    q = cons.start(jobs.B.decode_stored(jobs.record_stream(spark, sf01)), ckpt,
                   trigger={"availableNow": True})
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert CS.read_scan_table(spark, cons.scan_path).count() > 0
    assert not os.path.exists(cons.transaction_path)


def test_running_totals_equal_count_once_totals(spark, sf01):
    got = {r.store_id: (r.total_amount, r.n_lines) for r in jobs.running_totals_by_store(spark, sf01).collect()}
    want_tot = {r.store_id: r.total_amount for r in jobs.receipt_total_by_store(spark, sf01).collect()}
    lines = jobs.validated_transactions(spark, sf01).groupBy("store_id").count().collect()
    assert got == {r.store_id: (want_tot[r.store_id], r["count"]) for r in lines}


def test_hourly_windows_match_batch(spark, sf01):
    from pyspark.sql import functions as F
    got = {(r.store_id, r.window_start): (r.total_amount, r.n_receipts)
           for r in jobs.event_time_hourly_totals(spark, sf01).collect()}
    h = jobs.receipt_headers(spark, sf01).select("message_id", "event_pos", "receipt_at")
    ln = jobs.validated_transactions(spark, sf01).join(h, ["message_id", "event_pos"]) \
        .where("store_id is not null and receipt_at is not null")
    want = ln.groupBy("store_id", F.date_trunc("hour", "receipt_at").alias("w")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("t"),
        F.countDistinct("message_id", "event_pos").alias("n")).collect()
    assert got == {(r.store_id, r.w): (r.t, r.n) for r in want}


def test_payload_dedup_matches_model(spark, sf01):
    got = sorted(r.message_id for r in jobs.streaming_payload_dedup(spark, sf01).collect())
    pdf = pd.read_parquet(os.path.join(sf01, "scan_messages.parquet"))
    pdf = pdf[[BF.events_of(v) is not None for v in pdf.msg_value]]
    pdf = pdf.sort_values(["published_at", "message_id"])
    last, keep = {}, []
    for mid, ts, v in zip(pdf.message_id, pdf.published_at, pdf.msg_value):
        prev = last.get(v)
        if prev is None or ts - prev > pd.Timedelta(hours=1):
            keep.append(mid)
        last[v] = ts if prev is None else max(prev, ts)
    assert got == sorted(keep)


def test_landing_folder_stream(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    ckpt = tempfile.mkdtemp(prefix="landing-ckpt-")
    out = tempfile.mkdtemp(prefix="landing-out-")
    # made-up payloads: one with a byte-order mark and CRLF line ends, one unreadable
    ev = {"properties": {"storeId": "000042", "trackingType": "FinalReceipt",
                         "shoppingCartEvents": [{"ean": "111", "added": True, "timestamp": 0}],
                         "finalReceipt": {"entities": [{"ean": "111", "amount": "1.00", "quantity": "1"}]}}}
    os.makedirs(os.path.join(folder, "date=2026-01-01", "dev1"))
    with open(os.path.join(folder, "date=2026-01-01", "dev1", "a.json"), "w", newline="") as f:
        f.write("\ufeff" + json.dumps([ev], indent="\t").replace("\n", "\r\n"))
    with open(os.path.join(folder, "date=2026-01-01", "dev1", "b.json"), "w") as f:
        f.write("<html>502</html>")
    batch = L.read_payload_files(spark, folder)
    assert batch.count() == 2
    assert E.rejected_messages(batch).count() == 1
    stream = L.read_payload_files(spark, folder, stream=True).withColumnRenamed("received_at", "published_at")
    cons = CS.ScanEntryConsumer(os.path.join(out, "s"), os.path.join(out, "t"), os.path.join(out, "q"),
                                CS.stream_id_of(ckpt), show_summaries=False)
    cons.start(stream, ckpt, trigger={"availableNow": True}).awaitTermination()
    scans = CS.read_scan_table(spark, cons.scan_path).collect()
    assert len(scans) == 1 and scans[0].ean == 111 and scans[0].store_id == 42
    assert spark.read.parquet(cons.quarantine_path).count() == 1
    # A restart on the same checkpoint processes no file twice.
    cons.start(L.read_payload_files(spark, folder, stream=True)
               .withColumnRenamed("received_at", "published_at"),
               ckpt, trigger={"availableNow": True}).awaitTermination()
    assert CS.read_scan_table(spark, cons.scan_path).count() == 1


def test_stored_batch_summaries_sum_to_report(spark, sf01):
    root = tempfile.mkdtemp(prefix="summaries-")
    ckpt = os.path.join(root, "ckpt")
    cons = CS.ScanEntryConsumer(os.path.join(root, "s"), os.path.join(root, "t"),
                                os.path.join(root, "q"), CS.stream_id_of(ckpt),
                                summary_path=os.path.join(root, "v"), show_summaries=False)
    stream = jobs.B.decode_stored(jobs.record_stream(spark, sf01, maxFilesPerTrigger="1"))
    cons.start(stream, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = bag(CS.summary_totals(spark, cons.summary_path))
    from cartlake.operators import matching as M
    assert got == bag(M.summary_report(jobs.scan_receipt_join(spark, sf01)))
    assert bag(jobs.consumer_summary_report(spark, sf01)) == got


def test_payload_upload_ingest_matches_model(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "landing_payloads.parquet"))
    model = BF.model(zip(pdf.file_path, pdf.body))
    assert bag(jobs.payload_upload_ingest(spark, sf01)) == Counter(model["scans"])


def test_update_mode_totals_over_several_batches(spark, sf01):
    from cartlake.streaming import totals as ST
    folder = tempfile.mkdtemp(prefix="split-topic-")
    records = jobs.read_table(spark, sf01, "scan_messages")
    records.repartition(4, "kafka_partition").write.parquet(os.path.join(folder, "t"))
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", "1")
              .parquet(os.path.join(folder, "t")))
    sales = ST.receipt_sales(jobs.B.decode_stored(stream))
    out = tempfile.mkdtemp(prefix="changes-")
    q = (ST.running_totals(sales).writeStream.outputMode("update")
         .foreachBatch(ST.append_changes(os.path.join(out, "d")))
         .option("checkpointLocation", os.path.join(out, "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    changes = spark.read.parquet(os.path.join(out, "d"))
    assert changes.select("batch_id").distinct().count() > 1
    got = {r.store_id: r.total_amount for r in ST.latest_rows(changes, ["store_id"]).collect()}
    want = {r.store_id: r.total_amount for r in jobs.receipt_total_by_store(spark, sf01).collect()}
    assert got == want

