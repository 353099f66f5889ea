"""Broker adapters as transforms over Kafka-shaped rows (no broker is needed)."""

import datetime as dt
import json

from cartlake.operators import offsets as O
from cartlake.plans import jobs
from cartlake.sources import broker as B


def test_decode_and_encode(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(b"000042", b'{"properties":{}}', "scan_entry", 4, 4000123, t),
            (None, None, "scan_entry_retry", 0, 7, t)]
    records = spark.createDataFrame(rows, B.RECORD_SCHEMA)
    msgs = B.decode(records).collect()
    assert [m.message_id for m in msgs] == ["scan_entry-4-4000123", "scan_entry_retry-0-7"]
    assert msgs[0].key == "000042" and msgs[0].value == '{"properties":{}}'
    assert msgs[1].key is None and msgs[1].value is None
    out = B.encode(B.decode(records), "key", "value", "scan_entry").collect()
    assert out[0].topic == "scan_entry" and out[0].value == '{"properties":{}}'


def test_consumer_commits_and_resume_offsets(spark, sf01):
    cons, ckpt = jobs._consumer(spark, "commits")
    q = cons.start(B.decode_stored(jobs.record_stream(spark, sf01)), ckpt,
                   trigger={"availableNow": True})
    q.awaitTermination()
    commits = spark.read.parquet(cons.commit_path)
    records = jobs.read_table(spark, sf01, "scan_messages")
    # After consuming everything the group trails nowhere.
    lag = O.consumer_lag(records, commits, "retail_scan").collect()
    assert lag and all(r.lag_records == 0 for r in lag)
    spec = json.loads(O.starting_offsets(O.group_positions(records, commits, "retail_scan")))
    ends = {(r.topic, r.kafka_partition): r.end_offset for r in lag}
    assert {(t, int(p)): o for t, parts in spec.items() for p, o in parts.items()} == ends
