"""Drop re-sent payloads from a stream, with state bounded by time.

A message is a re-send when an identical payload was published at most ``horizon`` before
it. Broker partitions are read at different speeds, so messages of one hour may arrive in any
order. Each batch therefore judges anew all messages of the days it touches, from a stored
digest per message, and the result is the same in whatever order and batches they arrive.

The digests are the state. Each batch writes them anew without those that are too old for
any message still accepted: after every batch the state covers ``lateness`` (a day), rounded
up to whole days, and one horizon more. Messages that arrive later than that cannot be judged
any more; they are set aside, never mixed into the result.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.text import sha256_hex

HORIZON = dt.timedelta(hours=1)
DIGESTS = "message_id string, published_at timestamp, digest string"


def payload_digests(messages: DataFrame) -> DataFrame:
    """Id, publish time and payload digest of each message (``value`` holds the payload)."""
    return messages.select("message_id", "published_at", sha256_hex(F.col("value")).alias("digest"))


def with_resends(digests: DataFrame, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Add ``resent``: whether an identical payload was published in the ``horizon`` before.

    Of copies published at the same time, the least message id counts as the earlier.
    Copies are ordered within slots as long as the horizon and compared with the last
    copy of the slot before, so a payload sent very often is spread over its slots.
    """
    published, length = F.unix_micros("published_at"), horizon // dt.timedelta(microseconds=1)
    seen = digests.withColumn("slot", F.floor(published / length))
    last = seen.groupBy("digest", (F.col("slot") + 1).alias("slot")).agg(
        F.max("published_at").alias("slot_before"))
    order = Window.partitionBy("digest", "slot").orderBy("published_at", "message_id")
    before = F.coalesce(F.lag("published_at").over(order), "slot_before")
    resent = F.coalesce(published - F.unix_micros(before) <= length, F.lit(False))
    return (seen.join(last, ["digest", "slot"], "left").withColumn("resent", resent)
            .select(*digests.columns, "resent"))


@dataclass
class PayloadDeduplicator:
    """``foreachBatch`` handler that keeps the judged messages and the state below ``folder``.

    ``judged`` holds every message with ``resent``, by publish date; ``digests`` the state after
    the last two batches, which take turns; ``late`` the messages that came too late. A batch
    reads only what the one before it left, so a replayed batch gives the same again.
    """

    folder: str
    lateness: dt.timedelta = dt.timedelta(days=1)
    horizon: dt.timedelta = HORIZON

    def _path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Digests kept after a batch; none before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], DIGESTS)
        return spark.read.schema(DIGESTS).parquet(self._path("digests", str(batch_id % 2)))

    def _first_day(self, newest: dt.datetime | None) -> Column:
        """First date whose messages can still be judged once ``newest`` has been seen."""
        return F.coalesce(F.to_date(F.lit(newest).cast("timestamp") - F.lit(self.lateness)),
                          F.lit("0001-01-01").cast("date"))

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        known = self.state(spark, batch_id - 1)
        first_day = self._first_day(known.agg(F.max("published_at")).first()[0])
        day = F.to_date("published_at")
        # The payloads are digested once; everything after reads the digests.
        arrived = self._path("arrived")
        payload_digests(messages).write.mode("overwrite").parquet(arrived)
        new = spark.read.schema(DIGESTS).parquet(arrived)
        new.where(day < first_day).write.mode("overwrite").parquet(self._path("late", f"batch={batch_id}"))

        in_time = new.where(day >= first_day)
        everything = known.unionByName(in_time)
        touched = (in_time.select(F.explode(F.array(day, F.to_date(F.col("published_at") + F.lit(self.horizon))))
                                  .alias("publish_date")).distinct())
        judged = (with_resends(everything, self.horizon).withColumn("publish_date", day)
                  .where(F.col("publish_date") >= first_day).join(touched, "publish_date", "left_semi"))
        (judged.hint("rebalance", "publish_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("publish_date").parquet(self._path("judged")))

        newest = everything.agg(F.max("published_at")).first()[0]
        oldest = self._first_day(newest).cast("timestamp") - F.lit(self.horizon)
        (everything.where(F.col("published_at") >= oldest)
         .write.mode("overwrite").parquet(self._path("digests", str(batch_id % 2))))

    def first_publications(self, spark: SparkSession) -> DataFrame:
        """Messages that are not re-sends: ``message_id`` and ``published_at``."""
        return (spark.read.schema(f"{DIGESTS}, resent boolean, publish_date date").parquet(self._path("judged"))
                .where(~F.col("resent")).select("message_id", "published_at"))
