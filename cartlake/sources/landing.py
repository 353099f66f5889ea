"""Uploaded payload files: each file in the landing folder is one message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_payload_files(spark: SparkSession, folder: str, stream: bool = False,
                       **options: str) -> DataFrame:
    """Read every file whole as one message: ``message_id`` is its path, ``value`` its text.

    As a stream, new files are picked up as they land, and the checkpoint of
    the query records which files were processed, so each file is processed
    once across restarts. Bodies are not validated or changed.
    """
    reader = spark.readStream if stream else spark.read
    r = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    for k, v in options.items():
        r = r.option(k, v)
    df = r.load(folder)
    return df.select(
        F.col("_metadata.file_path").alias("message_id"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def payloads_from_table(landing: DataFrame) -> DataFrame:
    """Messages from a table of uploaded files (``file_path``, ``body``, ``received_at``)."""
    return landing.select(F.col("file_path").alias("message_id"), F.col("body").alias("value"),
                          "received_at")


# Reference SQL (DuckDB): uploaded files as messages.
PAYLOADS_FROM_TABLE_SQL = """
SELECT file_path AS message_id, body AS value, received_at FROM landing_payloads
"""
