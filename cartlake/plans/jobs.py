"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``scan_messages.parquet``,
``landing_payloads.parquet``, ``event_schemas.parquet``,
``offset_commits.parquet``, ``scan_history.parquet``,
``receipt_history.parquet``). Every job reads whole tables; filters and column
selections are left to Catalyst so they reach the Parquet scan.

Jobs that write (tables, quarantine, streaming state) write under a fresh
folder below the cluster's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake import schema as S
from cartlake.functions import rules as R
from cartlake.operators import activity as A
from cartlake.operators import approx as AP
from cartlake.operators import baskets as BK
from cartlake.operators import carts as C
from cartlake.operators import events as E
from cartlake.operators import matching as M
from cartlake.operators import models as ML
from cartlake.operators import offsets as O
from cartlake.operators import prices as P
from cartlake.operators import receipts as RC
from cartlake.operators import repair as RP
from cartlake.operators import routes as RT
from cartlake.operators import sales as SL
from cartlake.operators import shoppers as SH
from cartlake.operators import validate as V
from cartlake.session import apply_rules, checkpoint_root, new_work_dir, spread
from cartlake.sinks import tables as TB
from cartlake.sources import broker as B
from cartlake.sources import landing as L
from cartlake.sources.registry import load_event_schema
from cartlake.streaming import consumer as CS
from cartlake.streaming import dedup as DD
from cartlake.streaming import totals as ST

CONSUMER_GROUP = "retail_scan"
MAX_DELAY_SECONDS = 3600
#: Setting with the bootstrap servers to publish to; without it, publishing jobs only return their records.
BROKER_SETTING = "spark.cartlake.broker"
AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_rules(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the stored broker records (both scan topics)."""
    return B.decode_stored(spread(read_table(spark, tables_dir, "scan_messages")))


def _scans(spark, d):
    return V.validated_scans(E.cart_events(messages(spark, d)))


def _lines(spark, d):
    return V.validated_transactions(E.receipt_lines(messages(spark, d)))


def _frame(spark, d):
    return M.message_frame(messages(spark, d))


def _joined(spark, d):
    return M.scan_receipt_join(_frame(spark, d))


def _headers(spark, d):
    return RC.receipt_headers(messages(spark, d))


# ---- sources -------------------------------------------------------------

def decode_messages(spark, d):
    """Broker records of both scan topics as messages: id from coordinates, key and payload text."""
    return messages(spark, d)


def ingest_payloads(spark, d):
    """Uploaded payload files as messages, one per file, text unchanged."""
    return L.payloads_from_table(read_table(spark, d, "landing_payloads"))


def parse_events(spark, d):
    """One row per event of every readable payload, with its position and main raw fields."""
    return E.parse_events(messages(spark, d))


def rejected_messages(spark, d):
    """Unreadable messages, also written to a quarantine folder."""
    rej = E.rejected_messages(messages(spark, d)).select("message_id", "value", "published_at")
    path = new_work_dir(spark, "rejected")
    TB.append_rows(rej, path)
    return spark.read.parquet(path)


def parse_with_schema(spark, d, schema_id: int = 3):
    schema = load_event_schema(read_table(spark, d, "event_schemas"), schema_id)
    wanted = ["trackingType", "paymentType", "loyaltyId", "deviceId", "batteryLevel"]
    fields = set(schema["properties"].dataType.fieldNames())
    # Parse only the output fields the chosen schema declares, with its types.
    view = S.prune(schema, [f"properties.{n}" for n in wanted if n in fields])
    ev = E.explode_events(E.with_events(messages(spark, d), event_schema=view))

    def pick(name):
        return F.col(f"p.{name}").cast("string") if name in fields else F.lit(None).cast("string")
    return ev.select("message_id", "event_pos", pick("trackingType").alias("tracking_type"),
                     pick("paymentType").alias("payment_type"), pick("loyaltyId").alias("loyalty_id"),
                     pick("deviceId").alias("device_id"), pick("batteryLevel").alias("battery_level"))


def cart_events(spark, d):
    """One row per cart scan of every event, leaves kept as raw text."""
    return E.cart_events(messages(spark, d))


def receipt_lines(spark, d):
    """One row per receipt line of every event, leaves kept as raw text."""
    return E.receipt_lines(messages(spark, d))


def screen_views(spark, d):
    """Screen-view events with screen, navigation type and item count."""
    return RC.screen_views(messages(spark, d))


def receipt_headers(spark, d):
    """One row per final receipt with store, shopper, trip times, stated totals and counts."""
    return _headers(spark, d)


def schema_drift_fields(spark, d):
    """Property names the registered version-1 schema does not declare, with counts and times."""
    known = load_event_schema(read_table(spark, d, "event_schemas"), 1)
    return A.schema_drift_fields(messages(spark, d), known)


# ---- validation ----------------------------------------------------------

def validated_scans(spark, d):
    """Every cart scan typed and validated into the scan table's columns."""
    return _scans(spark, d)


def validated_transactions(spark, d):
    """Every receipt line typed and validated into the transaction table's columns."""
    return _lines(spark, d)


def past_timestamps(spark, d, as_of: dt.datetime = AS_OF):
    """Each scan time checked for being valid epoch milliseconds before ``as_of``."""
    c = E.cart_events(messages(spark, d))
    ms = R.past_epoch_ms(F.col("ts_raw"), F.lit(as_of))
    return c.select("message_id", "event_pos", "ts_raw", ms.alias("scan_ms")) \
        .withColumn("is_past", F.col("scan_ms").isNotNull())


def format_timestamps(spark, d, as_of: dt.datetime = AS_OF):
    """Scan times that pass the past-time check, as day-first UTC text."""
    p = past_timestamps(spark, d, as_of).where("is_past")
    return p.select("message_id", "event_pos", "scan_ms",
                    R.day_first_text(F.col("scan_ms")).alias("scan_text"))


def scan_validation_report(spark, d):
    """Per store and column: scans, values validation nulled, values missing."""
    return V.scan_validation_report(E.cart_events(messages(spark, d)))


def quarantine_invalid_scans(spark, d):
    """Scans with a present value that failed validation, written to their own table."""
    q = V.quarantine_invalid_scans(E.cart_events(messages(spark, d)))
    path = new_work_dir(spark, "quarantine-scans")
    TB.append_rows(q, path)
    return spark.read.parquet(path)


def quarantine_invalid_lines(spark, d):
    """Receipt lines with a present value that failed validation, written to their own table."""
    q = V.quarantine_invalid_lines(E.receipt_lines(messages(spark, d)))
    path = new_work_dir(spark, "quarantine-lines")
    TB.append_rows(q, path)
    return spark.read.parquet(path)


# ---- matching and totals -------------------------------------------------

def scan_receipt_join(spark, d):
    """Each message's scans matched to its receipt lines by barcode (full outer)."""
    return _joined(spark, d)


def total_by_store(spark, d):
    """Matched value per scan-side store; a line counts once per matching scan."""
    return M.total_by_store(_joined(spark, d))


def total_by_product(spark, d):
    """Matched value per barcode; a line counts once per matching scan."""
    return M.total_by_product(_joined(spark, d))


def total_by_hour(spark, d):
    """Matched value per UTC hour of the scan; a line counts once per matching scan."""
    return M.total_by_hour(_joined(spark, d))


def totals_per_message(spark, d):
    """The store, product and hour totals of each message on its own."""
    return M.totals_per_message(_joined(spark, d))


def consumer_summary_report(spark, d):
    """The consumer's value summaries: shown per batch, returned for the whole input.

    The consumer shows each batch's three summaries (at most 20 rows each,
    untruncated) and stores them per batch; a message lies in one batch, so
    the stored rows summed per group are the whole-input totals.
    """
    cons = _run_consumer(spark, d, "summaries", show_summaries=True)
    return CS.summary_totals(spark, cons.summary_path)


def unmatched_scans(spark, d):
    """Scans whose barcode has no receipt line in the same message."""
    return M.unmatched_scans(_frame(spark, d))


def unmatched_receipt_lines(spark, d):
    """Receipt lines whose barcode was never scanned in the same message."""
    return M.unmatched_receipt_lines(_frame(spark, d))


def receipt_total_by_store(spark, d):
    """Count-once sales value per store of the receipt."""
    return M.receipt_total_by(_lines(spark, d), "store_id")


def receipt_total_by_product(spark, d):
    """Count-once sales value per barcode."""
    return M.receipt_total_by(_lines(spark, d), "ean")


def receipt_total_by_hour(spark, d):
    """Count-once sales value per hour of the product's first added scan."""
    return M.receipt_total_by(M.lines_with_first_scan_hour(_frame(spark, d)), "hour")


def store_hour_totals(spark, d):
    """Count-once value and line count per store and first-scan hour."""
    return M.store_hour_totals(M.lines_with_first_scan_hour(_frame(spark, d)))


# Reference SQL (DuckDB): the stored scan and line tables matched by message and barcode.
REJOIN_STORED_TABLES_SQL = """
SELECT COALESCE(s.message_id, l.message_id) AS message_id, COALESCE(s.ean, l.ean) AS ean,
       s.store_id, s.added, s.product_name, s.scanned_at, l.amount, l.quantity,
       l.store_id AS receipt_store_id, l.event_pos AS receipt_event_pos
FROM scan_history s FULL OUTER JOIN receipt_history l
  ON s.message_id = l.message_id AND s.ean = l.ean
"""


def rejoin_stored_tables(spark, d):
    """Scan/line match over the stored tables, which carry message keys.

    The stored tables are separate, so here the match is a real join on
    ``(message_id, ean)``: a full outer equi-join where null barcodes never
    match.
    """
    s = read_table(spark, d, "scan_history")
    l = read_table(spark, d, "receipt_history").select(
        "message_id", "ean", "amount", "quantity",
        F.col("store_id").alias("receipt_store_id"), F.col("event_pos").alias("receipt_event_pos"))
    j = s.drop("event_pos").join(l, ["message_id", "ean"], "full")
    return j.select(*M.JOIN_COLUMNS)


# ---- receipts ------------------------------------------------------------

def daily_store_totals(spark, d):
    """Count-once value and receipt count per store and UTC day of the receipt."""
    return RC.daily_store_totals(_headers(spark, d))


def rolling_7day_store_sales(spark, d):
    """Each store-day's value and the value of the trailing seven days."""
    return RC.rolling_7day_store_sales(daily_store_totals(spark, d))


def store_daily_rank(spark, d):
    """Stores ranked by count-once value on each day."""
    return RC.store_daily_rank(daily_store_totals(spark, d))


def top_products_per_store(spark, d):
    """The ten products with the highest count-once value per store."""
    return RC.top_products_per_store(_lines(spark, d))


def receipt_total_check(spark, d):
    """Receipts whose stated total differs from line amounts minus discount."""
    return RC.receipt_total_check(messages(spark, d))


def trip_durations_by_store(spark, d):
    """Trips, mean and median trip minutes per store."""
    return RC.trip_durations_by_store(_headers(spark, d))


def checkout_latency(spark, d):
    """Seconds from a trip's last scan to its end, per store (median, 90th percentile)."""
    return RC.checkout_latency(messages(spark, d))


def shopper_visits(spark, d):
    """Per shopper: receipts, stores, first and last visit, total value."""
    return RC.shopper_visits(_headers(spark, d))


def discount_share_by_store(spark, d):
    """Share of gross line value given away as discounts, per store."""
    return RC.discount_share_by_store(_headers(spark, d))


def basket_size_by_store(spark, d):
    """Lines and units per receipt, per store."""
    return RC.basket_size_by_store(messages(spark, d))


def unit_price_changes(spark, d):
    """Every change of a product's unit price in a store over time."""
    return RC.unit_price_changes(RC.sold_lines(messages(spark, d)))


def price_change_effects(spark, d):
    """Each product's weekly price changes with the sales of the four weeks before and after."""
    return P.price_change_effects(RC.sold_lines(messages(spark, d)))


def shopper_retention_cohorts(spark, d):
    """Shoppers who started in a month and came back in each later month."""
    return SH.retention_cohorts(_headers(spark, d))


# ---- carts ---------------------------------------------------------------

def scan_route_transitions(spark, d):
    """Per store, which product is scanned next after each product."""
    return RT.scan_route_transitions(messages(spark, d))


def net_cart_quantities(spark, d):
    """Units added, removed and net per event and barcode."""
    return C.net_cart_quantities(_scans(spark, d))


def scan_receipt_reconciliation(spark, d):
    """Net scanned units against billed quantity per receipt event and barcode."""
    return C.reconcile_in_messages(_frame(spark, d))


def removal_rates_by_product(spark, d):
    """Per barcode: added and removed scans, removal rate, usual name."""
    return C.removal_rates_by_product(_scans(spark, d))


def scan_intervals_by_store(spark, d):
    """Median and greatest gap between consecutive scans of a trip, per store."""
    return C.scan_intervals_by_store(messages(spark, d))


def product_name_catalog(spark, d):
    """One display name per barcode from stored and new scans."""
    stored = read_table(spark, d, "scan_history").select(*S.SCAN_COLUMNS)
    return C.product_name_catalog(stored.unionByName(_scans(spark, d)))


# ---- broker and consumer health -----------------------------------------

def consumer_restart_resume(spark, d, group: str = CONSUMER_GROUP):
    """Records the consumer group reads on restart, from its committed positions on."""
    return O.resume_records(read_table(spark, d, "scan_messages"),
                            read_table(spark, d, "offset_commits"), group)


def consumer_lag(spark, d, group: str = CONSUMER_GROUP):
    """Per partition: end offset, group position, unread records, oldest unread time."""
    return O.consumer_lag(read_table(spark, d, "scan_messages"),
                          read_table(spark, d, "offset_commits"), group)


def commit_regressions(spark, d):
    """Commits that moved a group's position backwards."""
    return O.commit_regressions(read_table(spark, d, "offset_commits"))


def messages_per_key(spark, d):
    """Records per topic, partition and key, with their share of the topic."""
    return O.messages_per_key(read_table(spark, d, "scan_messages"))


def late_messages(spark, d, max_delay_seconds: int = MAX_DELAY_SECONDS):
    """Messages published more than ``max_delay_seconds`` after their latest event."""
    return A.late_messages(messages(spark, d), max_delay_seconds)


def duplicate_payloads(spark, d):
    """Readable payload texts published more than once."""
    return A.duplicate_payloads(read_table(spark, d, "scan_messages"))


def app_version_usage(spark, d):
    """Daily events, shoppers and receipts per app version."""
    return A.app_version_usage(A.event_rows(messages(spark, d)))


def shopper_sessions(spark, d):
    """Each shopper's events grouped into sessions split by 30 idle minutes."""
    return A.shopper_sessions(A.event_rows(messages(spark, d)))


def _published(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Send records to the broker that ``spark.cartlake.broker`` names; return them.

    A failed send fails the job. Without the setting nothing is sent.
    """
    servers = records.sparkSession.conf.get(BROKER_SETTING, None)
    if servers:
        B.publish(records, servers, topic)
    return records


def rekey_messages_by_store(spark, d, topic: str = "scan_entry_by_store"):
    """Republish readable messages to ``topic``, keyed by the first valid store code of their events."""
    m = E.with_events(messages(spark, d), event_schema=S.event_view("storeId")) \
        .where(F.col(E.EVENTS).isNotNull())
    stores = F.filter(F.transform(E.EVENTS, lambda e: R.int_rule(e["properties"]["storeId"])),
                      lambda s: s.isNotNull())
    keyed = m.withColumn("key", R.store_code(F.try_element_at(stores, F.lit(1))))
    return _published(B.encode(keyed, "key", "value", keep={"message_id": "source_message_id"}), topic)


def scan_entry_publisher(spark, d):
    """Publish uploaded files to the scan topic: one record each, constant key, body unchanged."""
    landing = read_table(spark, d, "landing_payloads")
    return _published(B.encode(landing.withColumn("key", F.lit(B.LEGACY_KEY)), "key", "body", B.DEFAULT_TOPIC,
                               keep={"file_path": "source_path"}).select("source_path", "topic", "key", "value"))


# ---- approximate ---------------------------------------------------------

def approx_distinct_shoppers_by_store(spark, d):
    """Receipts and estimated distinct shoppers per store and day."""
    return AP.approx_distinct_shoppers(_headers(spark, d))


def approx_basket_value_quantiles(spark, d):
    """Approximate median and 90th percentile of receipt value per store."""
    return AP.approx_basket_value_quantiles(_headers(spark, d))


def approx_heavy_hitter_products(spark, d):
    """Barcodes with at least 1% of added scans, estimated in one pass."""
    return AP.approx_heavy_hitters(_scans(spark, d))


# ---- baskets -------------------------------------------------------------

def _basket_items(spark, d):
    checkpoint_root(spark)
    items = BK.baskets(_lines(spark, d)).checkpoint()
    n = items.select("basket_id").distinct().count()
    return items, n


def frequent_product_pairs(spark, d):
    """Barcode pairs bought together on at least 0.5% of receipts."""
    items, n = _basket_items(spark, d)
    return BK.frequent_pairs(items, BK.min_support(n, 0.005), n)


def frequent_itemsets(spark, d):
    """All barcode sets bought together on at least 1% of receipts."""
    items, n = _basket_items(spark, d)
    return BK.frequent_itemsets(items, BK.min_support(n, 0.01))


def association_rules(spark, d):
    """Rules 'these products imply that one' with confidence of at least 0.2."""
    items, n = _basket_items(spark, d)
    sets = BK.frequent_itemsets(items, BK.min_support(n, 0.01))
    return BK.association_rules(sets, n, 0.2)


def co_purchase_components(spark, d):
    """Products clustered by frequent co-purchase (connected components)."""
    return BK.connected_components(frequent_product_pairs(spark, d))


def product_recommendations(spark, d):
    """Up to ten products per shopper that often go with what they bought."""
    items, n = _basket_items(spark, d)
    pairs = BK.frequent_pairs(items, BK.min_support(n, 0.005), n)
    bought = RC.shopper_products(messages(spark, d))
    return SH.recommend_products(bought, pairs,
                                 items.groupBy("ean").agg(F.count(F.lit(1)).alias("baskets")))


# ---- models --------------------------------------------------------------

def shopper_segments(spark, d):
    """Shoppers clustered by visit frequency, recency and basket value."""
    # The model reads its input several times: cut the lineage once.
    checkpoint_root(spark)
    return ML.shopper_segments(RC.shopper_visits(_headers(spark, d)).checkpoint())


def store_demand_forecast(spark, d):
    """Hourly sales forecast per store for the coming week, and for the last week as a test.

    A line is placed at its receipt's time, a stored line at the latest scan of its event.
    Receipts dated ahead of their publish time are left out. The coming week begins with the
    hour after the latest new sale.
    """
    new = ST.receipt_sales(messages(spark, d))
    new = new.where(~ST.dated_ahead()).withColumnRenamed("receipt_at", "sold_at")
    scan_time = read_table(spark, d, "scan_history").groupBy("message_id", "event_pos") \
        .agg(F.max("scanned_at").alias("sold_at"))
    old = read_table(spark, d, "receipt_history").join(scan_time, ["message_id", "event_pos"])
    cols = ["store_id", "sold_at", "amount"]
    # The hourly series is small (stores x hours) and read several times.
    checkpoint_root(spark)
    hourly = (ML.hourly_store_sales(new.select(*cols)).withColumn("new", F.lit(True))
              .unionByName(ML.hourly_store_sales(old.select(*cols)).withColumn("new", F.lit(False)))
              .groupBy("store_id", "hour_start").agg(
                  F.sum("amount").cast(S.MONEY_SUM).alias("amount"),
                  F.sum("gross").cast(S.MONEY_SUM).alias("gross"), F.bool_or("new").alias("new"))
              .checkpoint())
    latest = hourly.where("new").agg(F.max("hour_start")).first()[0]
    start = AS_OF if latest is None else latest.astimezone(dt.timezone.utc) + dt.timedelta(hours=1)
    return ML.store_demand_forecast(hourly, start)


def scan_anomaly_scores(spark, d):
    """Trips scored for unusual removals and unbilled or unscanned units."""
    checkpoint_root(spark)
    return ML.scan_anomaly_scores(C.trip_units(_frame(spark, d)).checkpoint())


# ---- stored tables -------------------------------------------------------

def sales_fact_table(spark, d):
    """The analysts' sales table as a catalog table: every receipt line, each purchase once.

    Stored lines are repaired first. Messages and uploaded files are parsed once into a
    working table; those that cannot be read are set aside next to it, text unchanged.
    """
    topic = messages(spark, d).select("message_id", "value", F.lit("topic").alias("source"),
                                      F.col("published_at").alias("delivered_at"))
    uploads = L.payloads_from_table(read_table(spark, d, "landing_payloads")).select(
        "message_id", "value", F.lit("upload").alias("source"), F.col("received_at").alias("delivered_at"))
    root = new_work_dir(spark, "sales-facts")
    SL.receipt_events(topic.unionByName(uploads)).write.parquet(f"{root}/events")
    parsed = spark.read.parquet(f"{root}/events")
    (parsed.where(~F.col("readable"))
     .select("source", "message_id", F.col("rejected_value").alias("value"), "delivered_at")
     .write.parquet(f"{root}/rejected"))
    scans = read_table(spark, d, "scan_history")
    _, lines = RP.repair(scans, read_table(spark, d, "receipt_history"))
    facts = SL.sales_facts(parsed.where("readable").drop("readable", "rejected_value"), lines, scans,
                           product_name_catalog(spark, d))
    table = f"sales_facts_{os.path.basename(root).split('-')[-1][:12]}"
    TB.create_table_from(facts, table, f"{root}/table")
    return spark.table(table)


def _history_table(spark, d, source: str, columns: list[str], name: str):
    location = new_work_dir(spark, name)
    table = f"{name}_{os.path.basename(location).split('-')[-1][:12]}"
    TB.create_table_from(read_table(spark, d, source).select(*columns), table, location)
    return table


def append_scan_table(spark, d):
    """The stored scan table after appending the new validated scans."""
    table = _history_table(spark, d, "scan_history", S.SCAN_COLUMNS, "product_scans")
    TB.append_table(_scans(spark, d), table)
    return spark.table(table)


def append_transaction_table(spark, d):
    """The stored transaction table after appending the new validated lines."""
    table = _history_table(spark, d, "receipt_history", S.TRANSACTION_COLUMNS,
                           "product_transactions")
    TB.append_table(_lines(spark, d), table)
    return spark.table(table)


def _merge_into_history(spark, d, source: str, columns: list[str], new_rows: DataFrame):
    path = new_work_dir(spark, f"{source}-by-block")
    TB.write_by_message_block(read_table(spark, d, source).select(*columns), path)
    TB.merge_into_blocks(spark, path, new_rows)
    return spark.read.parquet(path).select(*columns)


def merge_scans_into_history(spark, d):
    """Stored scans (partitioned by message block) after upserting the new scans."""
    return _merge_into_history(spark, d, "scan_history", S.SCAN_COLUMNS, _scans(spark, d))


def merge_transactions_into_history(spark, d):
    """Stored receipt lines (partitioned by message block) after upserting the new lines."""
    return _merge_into_history(spark, d, "receipt_history", S.TRANSACTION_COLUMNS, _lines(spark, d))


def scan_table_by_date(spark, d):
    """Validated scans written partitioned by UTC scan date, read back."""
    path = new_work_dir(spark, "scans-by-date")
    TB.write_by_scan_date(_scans(spark, d), path)
    stored = T.StructType([*S.SCAN_TABLE.fields, T.StructField("scan_date", T.DateType())])
    return spark.read.schema(stored).parquet(path)


def repair_replayed_appends(spark, d):
    """Repair copies of the stored tables in place; return the per-message report.

    The report is computed before the tables are replaced, from the same
    stored rows, and written next to them.
    """
    scan_table = _history_table(spark, d, "scan_history", S.SCAN_COLUMNS, "product_scans")
    line_table = _history_table(spark, d, "receipt_history", S.TRANSACTION_COLUMNS,
                                "product_transactions")
    scans, lines = spark.table(scan_table), spark.table(line_table)
    report_path = new_work_dir(spark, "repair-report")
    fixed_scans, fixed_lines = RP.repair(scans, lines)
    RP.repair_report(scans, lines, fixed_scans, fixed_lines).write.parquet(report_path)
    TB.replace_table(spark, scan_table, fixed_scans)
    TB.replace_table(spark, line_table, fixed_lines)
    return spark.read.parquet(report_path)


# ---- streaming -----------------------------------------------------------

def record_stream(spark: SparkSession, tables_dir: str, table: str = "scan_messages",
                  **options: str) -> DataFrame:
    """A stored copy of the topic read as a stream of new files."""
    apply_rules(spark)
    schema = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).schema
    r = spark.readStream.schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    # A pattern, since a stream takes the path of one file only that way; it also matches a folder.
    return r.parquet(os.path.join(tables_dir, f"{table}.parque[t]"))


def _consumer(spark, name):
    root = new_work_dir(spark, name)
    ckpt = os.path.join(root, "checkpoint")
    cons = CS.ScanEntryConsumer(
        scan_path=os.path.join(root, "product_scans"),
        transaction_path=os.path.join(root, "product_transactions"),
        quarantine_path=os.path.join(root, "rejected_messages"),
        summary_path=os.path.join(root, "value_summaries"),
        commit_path=os.path.join(root, "offset_commits"),
        stream_id=CS.stream_id_of(ckpt), show_summaries=False)
    return cons, ckpt


def _run_consumer(spark, d, name, **consumer_options):
    cons, ckpt = _consumer(spark, name)
    for k, v in consumer_options.items():
        setattr(cons, k, v)
    stream = B.decode_stored(record_stream(spark, d))
    q = cons.start(stream, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    return cons


def scan_entry_consumer(spark, d):
    """The consumer over the stored topic; shows its value summaries every batch."""
    cons = _run_consumer(spark, d, "consumer", show_summaries=True)
    return CS.read_scan_table(spark, cons.scan_path)


def consumer_transaction_table(spark, d):
    """The transaction table the streaming consumer writes."""
    cons = _run_consumer(spark, d, "consumer")
    return CS.read_transaction_table(spark, cons.transaction_path)


class _StopBetweenWrites(RuntimeError):
    """Raised to stop the consumer after a batch's scan write."""


def restart_between_writes(spark, d) -> CS.ScanEntryConsumer:
    """Stop a consumer after a batch's scan write, restart it on the same checkpoint.

    Returns the consumer, whose tables then hold every scan and line once.
    """
    cons, ckpt = _consumer(spark, "restart")
    stream = B.decode_stored(record_stream(spark, d))

    stops = []

    def stop_once(batch_id):
        stops.append(batch_id)
        raise _StopBetweenWrites(f"stopped after the scan write of batch {batch_id}")
    cons.after_scans_written = stop_once
    q = cons.start(stream, ckpt, trigger={"availableNow": True})
    try:
        q.awaitTermination()
    except StreamingQueryException as stopped:
        if not stops or _StopBetweenWrites.__name__ not in str(stopped):
            raise
    cons.after_scans_written = None
    q = cons.start(B.decode_stored(record_stream(spark, d)), ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    return cons


def stream_restart_no_duplicates(spark, d):
    """The scan table after a stop between the two table writes and a restart."""
    return CS.read_scan_table(spark, restart_between_writes(spark, d).scan_path)


def payload_upload_ingest(spark, d):
    """Uploaded files (as the landing table, read as a stream) into the scan table."""
    cons, ckpt = _consumer(spark, "landing")
    stream = L.payloads_from_table(record_stream(spark, d, "landing_payloads")) \
        .withColumnRenamed("received_at", "published_at")
    q = cons.start(stream, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    return CS.read_scan_table(spark, cons.scan_path)


def _stop_after_first_batch(query) -> None:
    """Stop a query once its first micro-batch has completed, however long it takes."""
    while not query.recentProgress and query.isActive:
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def timed_micro_batches(spark, d):
    """Run the consumer on its 30-minute processing-time trigger; report its batches."""
    cons, ckpt = _consumer(spark, "timed")
    stream = B.decode_stored(record_stream(spark, d))
    q = cons.start(stream, ckpt)  # every 30 minutes; the first batch starts at once
    _stop_after_first_batch(q)
    batch = "batch_id long"
    scans = spark.read.schema(batch).parquet(cons.scan_path).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_scans"))
    lines = spark.read.schema(batch).parquet(cons.transaction_path).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    return (scans.join(lines, "batch_id", "full")
            .select("batch_id", F.lit(CS.CONSUMER_TRIGGER).alias("trigger_interval"),
                    F.coalesce("n_scans", F.lit(0)).alias("n_scans"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines")))


def _stream_to_table(spark, df, name, mode, keys=None):
    """Run a streaming query to the end of its input and return its result.

    ``append`` outputs are appended as they are finalised; ``update`` outputs
    are appended as changes per batch and read back as the latest row per key.
    """
    root = new_work_dir(spark, name)
    out = os.path.join(root, "out")
    writer = df.writeStream.outputMode(mode).option("checkpointLocation",
                                                    os.path.join(root, "checkpoint"))
    if mode == "update":
        writer = writer.foreachBatch(ST.append_changes(out))
    else:
        writer = writer.format("parquet").option("path", out)
    writer.trigger(availableNow=True).start().awaitTermination()
    if mode == "update":
        return ST.latest_rows(spark.read.parquet(out), keys)
    return spark.read.schema(df.schema).parquet(out)


def running_totals_by_store(spark, d):
    """Running count-once total per store, kept as streaming state."""
    sales = ST.receipt_sales(B.decode_stored(record_stream(spark, d)))
    return _stream_to_table(spark, ST.running_totals(sales), "running-totals", "update",
                            ["store_id"])


def event_time_hourly_totals(spark, d):
    """Count-once value per store and event-time hour, late data included."""
    sales = ST.receipt_sales(B.decode_stored(record_stream(spark, d)))
    return _stream_to_table(spark, ST.hourly_windows(sales), "hourly", "update",
                            ["store_id", "window_start"])


def watermarked_hourly_totals(spark, d):
    """Hourly store totals with a two-hour watermark; later records dropped.

    Receipts dated ahead of their publish time are stored apart, and a warning tells where.
    """
    sales = ST.receipt_sales(B.decode_stored(record_stream(spark, d)))
    ahead = _stream_to_table(spark, ST.receipts_dated_ahead(sales), "receipts-dated-ahead", "append")
    if n := ahead.count():
        logging.getLogger(__name__).warning("%d receipts dated ahead of their publish time are in %s",
                                            n, os.path.dirname(ahead.inputFiles()[0]))
    return _stream_to_table(spark, ST.hourly_windows(sales, "2 hours"), "hourly-wm", "append")


def streaming_payload_dedup(spark, d):
    """Messages that are not re-sends of a payload published in the hour before."""
    root = new_work_dir(spark, "dedup")
    dedup = DD.PayloadDeduplicator(os.path.join(root, "messages"))
    readable = E.readable_messages(B.decode_stored(record_stream(spark, d)))
    (readable.writeStream.foreachBatch(dedup.process_batch)
     .option("checkpointLocation", os.path.join(root, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return dedup.first_publications(spark)
