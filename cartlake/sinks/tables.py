"""Table sinks: appends, per-message merges, date-partitioned writes, quarantine.

Write errors are never swallowed: every function lets the exception stop the
job, so a streaming batch fails instead of committing its offsets.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, table: str, location: str | None = None,
                 fmt: str = "parquet") -> None:
    """Append rows to a catalog table, creating it on first write.

    Existing rows are never changed. ``location`` makes the table external
    (data under that folder) when the table is created.
    """
    writer = df.write.mode("append").format(fmt)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def create_table_from(df: DataFrame, table: str, location: str, fmt: str = "parquet") -> None:
    """Create (or replace) a catalog table holding ``df`` at ``location``."""
    df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(table)


def _table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    return rows.first()["data_type"]


def merge_by_message(spark: SparkSession, table: str, new_rows: DataFrame,
                     key: str = "message_id") -> None:
    """Upsert: every message with new rows has all its stored rows replaced by them.

    Stored rows of other messages stay as they are, repeated rows included.
    The merged table is written to a new folder next to the old one and the
    table is then pointed at it, so readers see either the old or the new
    version, a failed write leaves the table untouched, and the table is never
    read and overwritten by the same job. Repeating a merge changes nothing.
    """
    stored = spark.table(table)
    columns = stored.columns
    touched = new_rows.select(key).distinct()
    kept = stored.join(touched, key, "left_anti")
    replace_table(spark, table, kept.select(*columns).unionByName(new_rows.select(*columns)))


def replace_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace a table's rows with ``rows``, which may be derived from the table itself.

    The rows are written to a new folder next to the current one and the
    table is then pointed at it: readers see the old or the new version, and
    a failed write leaves the table as it was. The old folder is kept.
    """
    old = _table_location(spark, table).rstrip("/")
    target = f"{os.path.dirname(old)}/{table}-v{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)


# Offsets per message block: a block holds the rows of one partition's
# consecutive records, so re-written (recent) messages touch few blocks.
OFFSETS_PER_BLOCK = 1_000_000
# Buckets for message ids that are neither broker coordinates nor dated paths.
HASH_BUCKETS = 1024
_UPLOAD_DATE = r"(?:^|/)date=(\d{4}-\d{2}-\d{2})/"
BLOCK = "message_block"
_COORDINATES = r"^(.+)-(\d+)-(\d+)$"


def message_block(message_id: Column) -> Column:
    """Storage partition of a message: topic, partition and offset block of its id.

    Paths of uploaded files are stored by upload date, so a merge of new files
    touches only their days. Other ids fall into one of ``HASH_BUCKETS`` buckets.
    """
    offset = F.regexp_extract(message_id, _COORDINATES, 3)
    by_offset = F.concat_ws(
        "-", F.regexp_extract(message_id, _COORDINATES, 1),
        F.regexp_extract(message_id, _COORDINATES, 2),
        F.floor(offset.cast("decimal(20,0)") / OFFSETS_PER_BLOCK).cast("string"))
    by_hash = F.concat(F.lit("h"), F.pmod(F.xxhash64(message_id), F.lit(HASH_BUCKETS)).cast("string"))
    date = F.regexp_extract(message_id, _UPLOAD_DATE, 1)
    return F.when(offset != "", by_offset).when(date != "", date).otherwise(by_hash)


def write_by_message_block(rows: DataFrame, path: str) -> None:
    """Write a stored table partitioned by :func:`message_block` (initial load)."""
    (rows.withColumn(BLOCK, message_block(F.col("message_id"))).hint("rebalance", BLOCK)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BLOCK).parquet(path))


def merge_into_blocks(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Upsert by message into a table stored by message block, rewriting only touched blocks.

    Every message with new rows has all its stored rows replaced; other
    messages are kept, repeated rows included. Only the blocks holding a
    touched message are read (the semi-join on the partition column prunes
    the others at run time), merged, checkpointed so the write does not read
    the files it replaces, and written back with dynamic partition overwrite.
    Untouched blocks are neither read nor rewritten. A message lies in one
    block, so an interrupted write leaves each message wholly old or wholly
    new, and repeating the merge gives the same table.
    """
    from cartlake.session import checkpoint_root
    checkpoint_root(spark)
    stored = spark.read.parquet(path)
    columns = [c for c in stored.columns if c != BLOCK]
    # Used three times, so stored first: what the new rows are made from is read once.
    new = new_rows.select(*columns).withColumn(BLOCK, message_block(F.col("message_id"))).checkpoint()
    blocks = new.select(BLOCK).distinct()
    touched = new.select("message_id").distinct()
    kept = (stored.join(blocks, BLOCK, "left_semi")
            .join(touched, "message_id", "left_anti")
            .select(*columns, BLOCK))
    merged = kept.unionByName(new).checkpoint()
    (merged.hint("rebalance", BLOCK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BLOCK).parquet(path))


def write_by_scan_date(scans: DataFrame, path: str) -> DataFrame:
    """Write scans partitioned by UTC scan date; only the dates written are replaced.

    Dynamic partition overwrite: rewriting the same input replaces the
    affected ``scan_date`` folders and keeps all other dates. Rows without a
    scan time go to the null-date folder.
    """
    out = scans.withColumn("scan_date", F.to_date("scanned_at"))
    # Rebalance by date so each task writes few date folders; adaptive
    # execution splits a hot day over several tasks and merges small ones,
    # instead of every task writing a file into every date.
    (out.hint("rebalance", "scan_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scan_date").parquet(path))
    return out


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a folder of Parquet files (quarantine tables)."""
    df.write.mode("append").parquet(path)
