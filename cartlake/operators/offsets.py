"""Consumer-group positions, lag and commit health from broker records and commits.

Positions are per topic partition, so every table keyed by partition is small
(bounded by the topics' partition count, not by the data) and is broadcast
into the joins with the record table.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "kafka_partition"]


def latest_commits(commits: DataFrame, group: str) -> DataFrame:
    """The group's latest commit per partition by commit time (ties: greater offset).

    One row per topic partition: bounded by the topics' partition count.
    """
    return (commits.where(F.col("group_id") == group)
            .groupBy(*PARTITION)
            .agg(F.max_by("committed_offset",
                          F.struct("committed_at", "committed_offset")).alias("committed")))


def _with_commit(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    # The commit table is small (one row per partition) and is broadcast.
    return records.join(F.broadcast(latest_commits(commits, group)), PARTITION, "left")


def _unread(committed: str = "committed") -> Column:
    # Without a commit the group starts at the partition's first record, so
    # every record is unread.
    return F.col(committed).isNull() | (F.col("kafka_offset") >= F.col(committed))


def group_positions(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Position of ``group`` in every partition present in ``records``.

    The position is the offset of the group's latest commit by commit time
    (ties: the greater offset), even when it moved backwards; without a commit
    it is the partition's least offset.
    """
    return (_with_commit(records, commits, group).groupBy(*PARTITION)
            .agg(F.min("kafka_offset").alias("first_offset"),
                 (F.max("kafka_offset") + 1).alias("end_offset"),
                 F.first("committed", ignorenulls=True).alias("committed"))
            .select(*PARTITION, "first_offset", "end_offset",
                    F.coalesce("committed", "first_offset").alias("position")))


def starting_offsets(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON that resumes a stream at the group's positions.

    ``positions`` is :func:`group_positions` (one row per topic partition, so
    collecting it is bounded by the topics' partition count, not the data).
    """
    rows = positions.select("topic", "kafka_partition", "position").collect()
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["kafka_partition"])] = int(r["position"])
    return json.dumps(spec, sort_keys=True)


def resume_records(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records the group reads on restart: everything from its position on.

    One pass over the records with the broadcast commit table; no aggregation
    of the records is needed.
    """
    return (_with_commit(records, commits, group).where(_unread())
            .select("message_id", "topic", "kafka_partition", "kafka_offset", "published_at"))


def consumer_lag(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Per partition: end offset, group position, unread records and the oldest unread time.

    One aggregation over the records joined to the broadcast commit table.
    """
    unread = _unread()
    return (_with_commit(records, commits, group).groupBy(*PARTITION)
            .agg((F.max("kafka_offset") + 1).alias("end_offset"),
                 F.coalesce(F.first("committed", ignorenulls=True),
                            F.min("kafka_offset")).alias("position"),
                 F.count_if(unread).cast("bigint").alias("lag_records"),
                 F.min(F.when(unread, F.col("published_at"))).alias("oldest_unread_at")))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the greatest offset committed before them.

    Exact duplicate rows (a commit logged twice) count once.
    """
    c = commits.distinct().select("group_id", *PARTITION, "committed_at", "committed_offset")
    w = (Window.partitionBy("group_id", *PARTITION)
         .orderBy("committed_at", "committed_offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (c.withColumn("previous_max", F.max("committed_offset").over(w))
            .where(F.col("committed_offset") < F.col("previous_max")))


def messages_per_key(records: DataFrame) -> DataFrame:
    """Records per (topic, partition, key) and their share of the topic's records."""
    per = records.groupBy(*PARTITION, F.col("msg_key")).agg(F.count(F.lit(1)).alias("n_records"))
    per_topic = records.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))
    # One row per topic: bounded by the number of topics, so it is broadcast.
    return (per.join(F.broadcast(per_topic), "topic")
            .select(*PARTITION, "msg_key", "n_records",
                    (F.col("n_records") / F.col("topic_records")).cast("double").alias("share")))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; used to test them.

GROUP_POSITIONS_SQL = """
WITH ranked AS (
    SELECT topic, kafka_partition, committed_offset,
           ROW_NUMBER() OVER (PARTITION BY topic, kafka_partition
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'retail_scan'),
parts AS (
    SELECT topic, kafka_partition, MIN(kafka_offset) AS first_offset,
           MAX(kafka_offset) + 1 AS end_offset
    FROM scan_messages GROUP BY topic, kafka_partition)
SELECT p.topic, p.kafka_partition, p.end_offset,
       COALESCE(r.committed_offset, p.first_offset) AS position
FROM parts p LEFT JOIN ranked r
  ON r.topic = p.topic AND r.kafka_partition = p.kafka_partition AND r.rn = 1
"""

RESUME_RECORDS_SQL = f"""
WITH pos AS ({GROUP_POSITIONS_SQL})
SELECT m.message_id, m.topic, m.kafka_partition, m.kafka_offset, m.published_at
FROM scan_messages m JOIN pos ON m.topic = pos.topic AND m.kafka_partition = pos.kafka_partition
WHERE m.kafka_offset >= pos.position
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({GROUP_POSITIONS_SQL})
SELECT pos.topic, pos.kafka_partition, pos.end_offset, pos.position,
       COUNT(m.message_id) AS lag_records, MIN(m.published_at) AS oldest_unread_at
FROM pos LEFT JOIN scan_messages m
  ON m.topic = pos.topic AND m.kafka_partition = pos.kafka_partition
 AND m.kafka_offset >= pos.position
GROUP BY pos.topic, pos.kafka_partition, pos.end_offset, pos.position
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
w AS (
    SELECT group_id, topic, kafka_partition, committed_at, committed_offset,
           MAX(committed_offset) OVER (
               PARTITION BY group_id, topic, kafka_partition
               ORDER BY committed_at, committed_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
    FROM c)
SELECT * FROM w WHERE committed_offset < previous_max
"""

MESSAGES_PER_KEY_SQL = """
SELECT topic, kafka_partition, msg_key, COUNT(*) AS n_records,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY topic) AS share
FROM scan_messages GROUP BY topic, kafka_partition, msg_key
"""
