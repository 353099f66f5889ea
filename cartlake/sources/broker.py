"""Broker (Kafka) adapters: read records, decode them into messages, encode and publish.

Every source yields messages ``(message_id, key, value, ...)``. The id is the
record's coordinates ``topic-partition-offset``: unique, and stable when a
batch is replayed, unlike a generated id or a payload hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import schema as S

#: Data source that reads and writes broker topics.
CONNECTOR = "kafka"
DEFAULT_TOPIC = "scan_entry"
# Key the original producer put on every record.
LEGACY_KEY = "Scan_ScreenView"


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: str,
                stream: bool = True, starting_offsets: str = "earliest",
                **options: str) -> DataFrame:
    """Subscribe to a comma-separated topic list from the earliest offset.

    Needs Spark's Kafka connector on the classpath. ``options`` pass through
    (for example ``maxOffsetsPerTrigger`` or ``minPartitions`` to split hot
    partitions into several tasks).
    """
    reader = spark.readStream if stream else spark.read
    r = (reader.format(CONNECTOR)
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topics)
         .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def decode(records: DataFrame, topic: str = "topic", partition: str = "partition",
           offset: str = "offset", key: str = "key", value: str = "value",
           timestamp: str = "timestamp") -> DataFrame:
    """Records to messages: id from coordinates, key and value as text, nothing parsed.

    Column names default to Spark's Kafka source; a stored copy of the topic
    passes its own names.
    """
    return records.select(
        F.concat_ws("-", F.col(topic), F.col(partition).cast("string"),
                    F.col(offset).cast("string")).alias("message_id"),
        F.col(key).cast("string").alias("key"),
        F.col(value).cast("string").alias("value"),
        F.col(topic).alias("topic"),
        F.col(partition).cast("int").alias("kafka_partition"),
        F.col(offset).cast("bigint").alias("kafka_offset"),
        F.col(timestamp).cast("timestamp").alias("published_at"),
    )


def decode_stored(records: DataFrame) -> DataFrame:
    """Decode a stored copy of the topic (``msg_key``/``msg_value`` columns)."""
    return decode(records, partition="kafka_partition", offset="kafka_offset",
                  key="msg_key", value="msg_value", timestamp="published_at")


def encode(df: DataFrame, key: str | None, value: str, topic: str | None = None,
           keep: dict[str, str] | None = None) -> DataFrame:
    """Records for ``publish``: ``key`` and ``value`` as text, optional ``topic`` column.

    ``keep`` names further columns to carry along, with their new names; the Kafka sink
    ignores them.
    """
    cols = [F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"),
            F.col(value).cast("string").alias("value")]
    if topic:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*(F.col(c).alias(name) for c, name in (keep or {}).items()), *cols)


def publish(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write records to the broker, each acknowledged by all in-sync replicas.

    A failed send fails the write (and the job) instead of being dropped.
    Needs Spark's Kafka connector.
    """
    w = (records.write.format(CONNECTOR).mode("append")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all"))
    if topic:
        w = w.option("topic", topic)
    w.save()


RECORD_SCHEMA = S.KAFKA_RECORD


# Reference SQL (DuckDB) for decoding the stored copy of the topic.
DECODE_STORED_SQL = """
SELECT topic || '-' || CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR)
           AS message_id,
       msg_key AS key, msg_value AS value, topic, kafka_partition, kafka_offset, published_at
FROM scan_messages
"""

# Reference SQL (DuckDB): one record per uploaded file for the scan topic.
PUBLISH_UPLOADS_SQL = """
SELECT file_path AS source_path, 'scan_entry' AS topic, 'Scan_ScreenView' AS key, body AS value
FROM landing_payloads
"""
