"""Re-sent payloads: any arrival order gives the same result, and old state goes (made-up messages)."""

import datetime as dt
import random

from cartlake.streaming import dedup as DD

START = dt.datetime(2026, 3, 1)
SCHEMA = "message_id string, published_at timestamp, value string"


def message(name, minutes, value):
    return name, START + dt.timedelta(minutes=minutes), value


def plain_model(rows):
    last, kept = {}, set()
    for name, at, value in sorted(rows, key=lambda r: (r[1], r[0])):
        if value not in last or at - last[value] > DD.HORIZON:
            kept.add(name)
        last[value] = at
    return kept


def run(spark, folder, batches, **options):
    dedup = DD.PayloadDeduplicator(str(folder), **options)
    for i, rows in enumerate(batches):
        dedup.process_batch(spark.createDataFrame(rows, SCHEMA), i)
    return dedup


def test_any_arrival_order_gives_the_same_result(spark, tmp_path):
    minutes = {"a": [0, 50, 100, 170, 231], "b": [59, 61], "c": [10, 10], "d": [1430, 1445, 1506]}
    rows = [message(f"{k}{i}", m, k) for k, times in minutes.items() for i, m in enumerate(times)]
    shuffled = random.Random(5).sample(rows, len(rows))
    want = {"a0", "a3", "a4", "b0", "c0", "d0", "d2"}
    assert plain_model(rows) == want
    for n, order in enumerate((rows, rows[::-1], shuffled)):
        dedup = run(spark, tmp_path / str(n), [order[i:i + 4] for i in range(0, len(order), 4)],
                    lateness=dt.timedelta(days=2))
        assert {r.message_id for r in dedup.first_publications(spark).collect()} == want


def test_state_covers_only_what_a_batch_can_still_affect(spark, tmp_path):
    day = 24 * 60
    batches = [[message(f"m{d}-{i}", d * day + 60 * i, f"text {i}") for i in range(24)] for d in range(6)]
    dedup = run(spark, tmp_path, batches)
    assert dedup.first_publications(spark).count() == 6 * 24
    left = [r.published_at for r in dedup.state(spark, 5).collect()]
    # Newest: day 5, 23:00. A day of lateness reaches into day 4, whose first hour needs 23:00 of day 3.
    assert min(left) == START + dt.timedelta(days=3, hours=23) and len(left) == 49

    # Too late to be judged: set aside, and the result stays. A replayed batch changes nothing.
    late = [message("late", day, "text 0"), message("again", 5 * day + 30, "text 0")]
    for _ in range(2):
        dedup.process_batch(spark.createDataFrame(late, SCHEMA), 6)
        assert dedup.first_publications(spark).count() == 6 * 24
        assert [r.message_id for r in spark.read.parquet(f"{tmp_path}/late").collect()] == ["late"]


def test_a_late_first_copy_turns_a_kept_message_into_a_resend(spark, tmp_path):
    first, second = message("x", 23 * 60 + 50, "t"), message("y", 24 * 60 + 10, "t")
    dedup = run(spark, tmp_path, [[second], [first], []])
    assert [r.message_id for r in dedup.first_publications(spark).collect()] == ["x"]
