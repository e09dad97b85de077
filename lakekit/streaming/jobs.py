"""Streaming jobs ready to start: each returns a running, checkpointed ``StreamingQuery``.

Log jobs watch ``log_path`` for new log files; the order lookups they join are built from the shop
tables under ``root`` and frozen in a new folder under ``<checkpoint>-lookup`` at every start, so a
restart on the same checkpoint knows new orders.
Change-topic jobs take a stream of broker records (``cdc.kafka_change_stream`` or
``cdc.file_change_stream``). Triggers: ``available_now=True`` processes what is there and stops
(for scheduled runs); otherwise ``interval`` sets the micro-batch cadence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakekit import session
from lakekit.plans import logs as log_plans
from lakekit.plans import shop
from lakekit.sources.tables import table
from lakekit.streaming import cdc as cdc_stream
from lakekit.streaming import logs, results, sinks


def _order_categories(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    lookup = shop.order_categories(table(spark, root, "purchases"), table(spark, root, "products"))
    return logs.freeze_lookup(spark, lookup, f"{checkpoint}-lookup")


def _order_lookup(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    lookup = shop.order_lookup(table(spark, root, "purchases"), table(spark, root, "products"), table(spark, root, "shoppers"))
    return logs.freeze_lookup(spark, lookup, f"{checkpoint}-lookup")


def _parsed(spark: SparkSession, log_path: str, max_files_per_trigger: int | None) -> DataFrame:
    return logs.parsed_log_stream(logs.log_line_stream(spark, log_path, max_files_per_trigger))


def log_lines(spark: SparkSession, log_path: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every new line of the log folder appended, unchanged, to Parquet under ``out``."""
    session.use_utc(spark)
    lines = logs.log_line_stream(spark, log_path, max_files_per_trigger)
    return sinks.start_append(lines, out, checkpoint, available_now=available_now, interval=interval)


def parsed_log(spark: SparkSession, log_path: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every new line parsed (ts, level, order_id, event, message), appended to ``out``."""
    session.use_utc(spark)
    return sinks.start_append(_parsed(spark, log_path, max_files_per_trigger), out, checkpoint, available_now=available_now, interval=interval)


def enriched_log(spark: SparkSession, log_path: str, root: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every new line with its order's category and customer name, appended to ``out``."""
    session.use_utc(spark)
    enriched = logs.enrich_with_lookup(_parsed(spark, log_path, max_files_per_trigger), _order_lookup(spark, root, checkpoint))
    out_df = enriched.select("order_id", "level", "event", "category", "name")
    return sinks.start_append(out_df, out, checkpoint, available_now=available_now, interval=interval)


def category_counts(spark: SparkSession, log_path: str, root: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running event and error counts per product category, the complete table written to ``out`` after
    every micro-batch (read the current one with ``results.read_version``)."""
    session.use_utc(spark)
    enriched = logs.enrich_with_lookup(_parsed(spark, log_path, max_files_per_trigger), _order_categories(spark, root, checkpoint))
    return results.start_versions(logs.category_counts(enriched), out, checkpoint, available_now=available_now, interval=interval)


def window_counts(
    spark: SparkSession,
    log_path: str,
    root: str,
    out: str,
    checkpoint: str,
    time_col: str = "ts",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Lines per one-minute window of ``time_col`` and category, kept under ``out`` (read the current table
    with ``read_window_counts``). No window is held in memory, and late lines correct the counts that are there.

    ``time_col="processed_at"`` stamps each line with the clock time of its micro-batch instead of
    using the line's own time.
    """
    session.use_utc(spark)
    enriched = logs.enrich_with_lookup(_parsed(spark, log_path, max_files_per_trigger), _order_categories(spark, root, checkpoint))
    if time_col == "processed_at":
        enriched = logs.stamp_arrival(enriched, "processed_at")
    lines = logs.windowed_lines(enriched, time_col=time_col)
    return results.start_merged(lines, logs.merge_window_counts, out, checkpoint, available_now=available_now, interval=interval)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current windowed counts written by ``window_counts``."""
    return results.read_merged(spark, out, logs.merge_window_counts)


def order_status(spark: SparkSession, log_path: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every order's latest event by the lines' own times, kept under ``out`` (read with ``read_order_status``)."""
    session.use_utc(spark)
    seen = log_plans.status_marks(_parsed(spark, log_path, max_files_per_trigger))
    return results.start_merged(seen, log_plans.merge_status_marks, out, checkpoint, available_now=available_now, interval=interval)


def read_order_status(spark: SparkSession, out: str) -> DataFrame:
    """The current status of every order, as written by ``order_status``."""
    return log_plans.order_status(results.read_merged(spark, out, log_plans.merge_status_marks))


def shipping_watch(spark: SparkSession, log_path: str, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Payments and shipments of all orders, kept under ``out``; ``unshipped_order_alerts`` tells at any time which are overdue."""
    session.use_utc(spark)
    marks = log_plans.shipping_marks(_parsed(spark, log_path, max_files_per_trigger))
    return results.start_merged(marks, log_plans.merge_shipping_marks, out, checkpoint, available_now=available_now, interval=interval)


def unshipped_order_alerts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Paid orders not shipped in time, as of the last micro-batch; a shipping line that arrives late withdraws its alert."""
    marks = results.read_merged(spark, out, log_plans.merge_shipping_marks)
    return log_plans.unshipped_orders(marks, shop.distinct_orders(table(spark, root, "purchases")))


def change_records(records: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Change records of the subscribed topics (tombstones and redeliveries included) appended to ``out``."""
    return sinks.start_append(records.select("topic", "partition", "offset", "value"), out, checkpoint, available_now=available_now, interval=interval)


def land_raw(records: DataFrame, raw_path: str, checkpoint: str, available_now: bool = False, interval: str = cdc_stream.LANDING_INTERVAL) -> StreamingQuery:
    """Land every non-tombstone record's JSON unchanged in the raw layer, per topic and partition."""
    return cdc_stream.start_landing(records, raw_path, checkpoint, interval=interval, available_now=available_now)
