"""Find and remove the second copy a crashed and replayed batch appended.

A replayed message has every one of its scan rows stored twice. Identical rows also
occur legitimately (units scanned within one second), so a message counts as replayed
only when *all* its rows pair up. A few copies differ: one holds null where the other
holds a value. Such rows pair up too, if at least as many rows have exact copies, and
the fuller copy stays. Receipt lines were re-appended only when the replay got that
far: they are halved only for replayed messages whose lines also all pair up. Rows of
other messages are never touched.

All steps are grouped aggregations and joins per message (no row order is needed),
and each message's rows are restored with ``sequence`` + ``explode`` from the halved
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake import schema as S
from cartlake.session import checkpoint_root


def _multiplicities(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _copies(counts: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Messages whose rows all pair up, and the rows whose other copy is fuller."""
    odd = F.col("n") % 2 == 1
    sums = counts.groupBy("message_id").agg(F.count_if(~odd).alias("exact"), F.count_if(odd).alias("single"))
    few = sums.where("single > 0 and exact >= single").select("message_id")
    singles = counts.where(odd).join(few, "message_id", "left_semi")
    thin, full = (singles.select("message_id", F.struct(*columns).alias(x)) for x in ("thin", "full"))
    pairs = thin.join(full, "message_id").where(F.col("thin") != F.col("full"))
    for c in columns:
        pairs = pairs.where(F.col(f"thin.{c}").isNull() | (F.col(f"thin.{c}") == F.col(f"full.{c}")))
    pairs = pairs.checkpoint()
    paired = pairs.groupBy("message_id").agg(F.count_distinct("thin").alias("thin"),
                                             F.count_distinct("full").alias("full"))
    doubled = sums.join(paired, "message_id", "left").where(
        "single = 0 or (thin = full and thin + full = single)")
    return doubled.select("message_id"), pairs.select("thin").distinct()


def _halve(counts: DataFrame, replayed: DataFrame, thin: DataFrame, columns: list[str]) -> DataFrame:
    c = (counts.join(replayed.withColumn("replayed", F.lit(True)), "message_id", "left")
         .join(thin, F.struct(*(counts[x] for x in columns)) == F.col("thin"), "left"))
    half = F.when(F.col("thin").isNull(), F.ceil(F.col("n") / 2)).otherwise(F.floor(F.col("n") / 2))
    return (c.withColumn("n", F.when(F.col("replayed"), half).otherwise(F.col("n")).cast("int"))
            .where("n > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), "n")).alias("_copy")).drop("_copy"))


def repair(scans: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired scan and transaction tables."""
    checkpoint_root(scans.sparkSession)
    sc, tc = S.SCAN_COLUMNS, S.TRANSACTION_COLUMNS
    # The row counts are read twice each; checkpoint them once.
    scan_counts = _multiplicities(scans.select(*sc), sc).checkpoint()
    replayed, thin_scans = _copies(scan_counts, sc)
    line_counts = _multiplicities(lines.select(*tc), tc).checkpoint()
    doubled_lines, thin_lines = _copies(line_counts, tc)
    lines_replayed = doubled_lines.join(replayed, "message_id", "left_semi")
    return (_halve(scan_counts, replayed, thin_scans, sc),
            _halve(line_counts, lines_replayed, thin_lines, tc))


def repair_report(scans: DataFrame, lines: DataFrame,
                  fixed_scans: DataFrame, fixed_lines: DataFrame) -> DataFrame:
    """Per repaired message and table: rows before and after the repair."""

    def per_message(before, after, table):
        b = before.groupBy("message_id").agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.groupBy("message_id").agg(F.count(F.lit(1)).alias("rows_after"))
        return (b.join(a, "message_id").where(F.col("rows_before") != F.col("rows_after"))
                .select(F.lit(table).alias("table_name"), "message_id", "rows_before", "rows_after"))
    return per_message(scans, fixed_scans, "scans").unionByName(
        per_message(lines, fixed_lines, "transactions"))
