"""Streaming jobs over tables stored as folders of part files, and jobs on sparse input."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlake.functions import rules as R
from cartlake.operators import events as E
from cartlake.plans import jobs
from cartlake.streaming import consumer as CS

STREAMED = ["scan_entry_consumer", "consumer_transaction_table", "consumer_summary_report",
            "stream_restart_no_duplicates", "payload_upload_ingest", "timed_micro_batches",
            "running_totals_by_store", "event_time_hourly_totals", "streaming_payload_dedup"]


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def folders(spark, sf001):
    root = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("scan_messages", "landing_payloads"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3) \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", STREAMED)
def test_folder_gives_the_same_result_as_one_file(spark, sf001, folders, name):
    job = getattr(jobs, name)
    result = bag(job(spark, folders))
    assert result and result == bag(job(spark, sf001))


def test_topic_with_only_screen_views(spark):
    # Made-up payload without scans or receipts.
    view = '{"properties":{"storeId":"000042","trackingType":"ScreenView","items":[]}}'
    root = tempfile.mkdtemp(prefix="screen-views-")
    rows = [("scan_entry-0-1", "scan_entry", 0, 1, dt.datetime(2026, 3, 1), "000042", view)]
    spark.createDataFrame(rows, "message_id string, topic string, kafka_partition int, kafka_offset long, "
                                "published_at timestamp, msg_key string, msg_value string") \
        .write.parquet(os.path.join(root, "scan_messages.parquet"))
    for name in ("scan_entry_consumer", "consumer_transaction_table", "consumer_summary_report",
                 "scan_table_by_date"):
        assert getattr(jobs, name)(spark, root).count() == 0


def test_restart_fails_if_the_stop_never_happens(spark, sf001, monkeypatch):
    def broken(self, messages, batch_id):
        raise ValueError("not the intended stop")
    monkeypatch.setattr(CS.ScanEntryConsumer, "process_batch", broken)
    with pytest.raises(Exception, match="not the intended stop"):
        jobs.restart_between_writes(spark, sf001)


def test_only_one_valid_document_is_readable(spark):
    # Made-up payloads, most of them deliberately invalid.
    bad = ['{"a":1}}', '{"a":1},{"a":2}', '[{"a":1}]]', "[{}],[{}]", '{"a":1} ]}', "{'a':1}",
           '[{"a":NaN}]', '[{"a":Infinity}]', '{"a":1', "[1]"]
    good = ['{"a":1}', '[{"a":"}x"}]', ' [ {"properties":{"storeId":"1"}} ] ', "\ufeff{}", "[]"]
    df = spark.createDataFrame([(x,) for x in bad + good], "v string")
    read = {r.v for r in df.where(E.is_readable(F.col("v"))).collect()}
    assert read == set(good)


def test_store_codes_are_never_cut(spark):
    ids = [2740, 12345678, 12345679, -5, -1234567, None]
    df = spark.createDataFrame([(i,) for i in ids], "i int")
    assert [r[0] for r in df.select(R.store_code(F.col("i"))).collect()] == [
        "002740", "12345678", "12345679", "-00005", "-1234567", None]
