"""The scan-entry consumer: a Structured Streaming job over the scan topics.

Every micro-batch (by default every 30 minutes of processing time) goes
through :meth:`ScanEntryConsumer.process_batch`:

1. parse the batch's payloads once into validated scan and line arrays per
   message, cached for all outputs;
2. write validated scans, then validated receipt lines, then unreadable
   messages to the quarantine;
3. compute the three value summaries, store them per batch and show them;
4. with ``commit_path``, record the next offset per partition, last, so a
   commit is logged only after all writes of the batch succeeded.

Read positions live in the query's checkpoint and advance only after the
batch function returns, so a failed write fails the batch and it is replayed.
Each batch writes into its own ``(stream_id, batch_id)`` partition with
dynamic partition overwrite: a replayed batch replaces what a crashed attempt
wrote instead of appending it twice. ``stream_id`` is derived from the
checkpoint location because batch ids restart at 0 with a new checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cartlake import schema as S
from cartlake.operators import events as E
from cartlake.operators import matching as M
from cartlake.session import spread

CONSUMER_TRIGGER = "30 minutes"
PARTITIONS = ["stream_id", "batch_id"]
SUMMARY_TABLE = T.StructType().add("summary", "string").add("group_value", "string").add(
    "total_amount", S.MONEY_SUM)


def stream_id_of(checkpoint: str) -> str:
    """Stable id of a stream, tied to its checkpoint location."""
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]


def _replace_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


@dataclass
class ScanEntryConsumer:
    """Batch handler writing the scan, transaction and quarantine tables.

    Paths are folders of Parquet partitioned by ``(stream_id, batch_id)``;
    :func:`read_table` reads one back with only the table's columns.
    ``after_scans_written`` is called between the two table writes of a batch
    (used to verify that a stop there is recovered without duplicates).
    """

    scan_path: str
    transaction_path: str
    quarantine_path: str
    stream_id: str
    summary_path: str | None = None
    commit_path: str | None = None
    group_id: str = "retail_scan"
    show_summaries: bool = True
    summary_rows: int = 20
    after_scans_written: Callable[[int], None] | None = None

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        tag = [F.lit(self.stream_id).alias("stream_id"), F.lit(batch_id).alias("batch_id")]
        coords = [c for c in ("topic", "kafka_partition", "kafka_offset") if c in messages.columns]
        parsed = E.with_events(
            spread(messages.select("message_id", "value", "published_at", *coords)),
            event_schema=S.MATCH_VIEW)
        readable = F.col(E.EVENTS).isNotNull()
        # Each payload is parsed once per batch: the frame keeps the validated
        # scan and line arrays, and the raw text only of unreadable payloads.
        frame = parsed.select(
            "message_id", "published_at", *coords, readable.alias("readable"),
            F.when(~readable, F.col("value")).alias("rejected_value"),
            *M.frame_columns(),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = frame.where("readable")
            _replace_batch(M.scan_rows(good).select("*", *tag), self.scan_path)
            if self.after_scans_written is not None:
                self.after_scans_written(batch_id)
            _replace_batch(M.line_rows(good).select("*", *tag), self.transaction_path)
            rejected = frame.where(~F.col("readable")).select(
                "message_id", F.col("rejected_value").alias("value"), "published_at")
            _replace_batch(rejected.select("*", *tag), self.quarantine_path)
            if self.summary_path or self.show_summaries:
                self.summarise(good, batch_id, tag)
            if self.commit_path and len(coords) == 3:
                self.commit(frame)
        finally:
            frame.unpersist()

    def commit(self, frame: DataFrame) -> None:
        """Record the next offset to read per partition, after all writes succeeded.

        Rows follow the consumer-group commit layout (``group_id, topic,
        kafka_partition, committed_offset, committed_at, commit_metadata``)
        so lag and restart positions can be computed from them.
        """
        commits = frame.groupBy("topic", "kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("committed_offset"))
        commits.select(F.lit(self.group_id).alias("group_id"), "topic", "kafka_partition",
                       "committed_offset", F.current_timestamp().alias("committed_at"),
                       F.lit(None).cast("string").alias("commit_metadata")) \
            .write.mode("append").parquet(self.commit_path)

    def summarise(self, frame: DataFrame, batch_id: int, tag: list) -> None:
        """The batch's three value summaries in one grouping-sets pass.

        With ``summary_path`` they are stored per batch (each message lies in
        one batch, so summing the stored rows per group gives whole-input
        totals).
        """
        summary = M.summary_report(M.scan_receipt_join(frame)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.summary_path:
                _replace_batch(summary.select("*", *tag), self.summary_path)
            if self.show_summaries:
                self.show(summary)
        finally:
            summary.unpersist()

    def show(self, summary: DataFrame) -> None:
        """Print each value summary, at most ``summary_rows`` rows, cells untruncated."""
        for kind in ("store", "product", "hour"):
            (summary.where(F.col("summary") == kind).select("group_value", "total_amount")
             .show(self.summary_rows, truncate=False))

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the streaming query; ``trigger`` defaults to every 30 minutes."""
        trigger = trigger or {"processingTime": CONSUMER_TRIGGER}
        return (messages.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger).start())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A consumer table without its batch partition columns; empty if no batch had rows for it."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_scan_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.SCAN_TABLE)


def read_transaction_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.TRANSACTION_TABLE)


def summary_totals(spark: SparkSession, path: str) -> DataFrame:
    """Whole-input value summaries: the stored per-batch summaries summed per group.

    A message lies in exactly one batch and every summary is a sum, so the sum
    over batches equals the summary of all messages.
    """
    return (read_table(spark, path, SUMMARY_TABLE).groupBy("summary", "group_value")
            .agg(F.sum("total_amount").cast(S.MONEY_SUM).alias("total_amount")))
