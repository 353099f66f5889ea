"""Jobs over flat tables against their reference SQL, run in DuckDB on the same files."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from cartlake.operators import offsets
from cartlake.plans import jobs
from cartlake.sources import broker, landing

TABLES = ["scan_messages", "landing_payloads", "offset_commits", "scan_history", "receipt_history"]
CASES = [
    (jobs.decode_messages, broker.DECODE_STORED_SQL),
    (jobs.ingest_payloads, landing.PAYLOADS_FROM_TABLE_SQL),
    (jobs.scan_entry_publisher, broker.PUBLISH_UPLOADS_SQL),
    (jobs.consumer_restart_resume, offsets.RESUME_RECORDS_SQL),
    (jobs.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (jobs.commit_regressions, offsets.COMMIT_REGRESSIONS_SQL),
    (jobs.messages_per_key, offsets.MESSAGES_PER_KEY_SQL),
    (jobs.rejoin_stored_tables, jobs.REJOIN_STORED_TABLES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 12) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = job(spark, d)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
