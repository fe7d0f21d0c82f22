"""Streaming pipelines. Each replays a full feed through a job that is stopped and restarted midway."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import original_name
from quayside.plans.workspace import read_archived_folders, profile_column_completeness
from quayside.sources.feeds import EVENT_FIELDS, read_feed
from quayside.streaming import events, landing, products
from quayside.streaming.replay import replay_files, replay_rows

# Restart points, about halfway through the archived files and the exported feeds respectively.
_FILES_RESTART_CUTOFF = datetime(2026, 1, 5, tzinfo=UTC)
_FEEDS_RESTART_CUTOFF = date(2026, 1, 8)


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files as they land and return the raw event table."""
    lakehouse = replay_files(
        read_archived_folders(spark, data_dir, ("dataset_a",)),
        F.col("modified_at") < _FILES_RESTART_CUTOFF,
        partial(landing.stream_json_files, dataset="dataset_a", fields=EVENT_FIELDS),
    )
    return lakehouse.raw("dataset_a").read()


def stream_ingest_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a CSV stream with schema evolution and return column completeness per partition."""
    lakehouse = replay_files(
        read_archived_folders(spark, data_dir, ("dataset_c",)),
        F.col("modified_at") < _FILES_RESTART_CUTOFF,
        partial(landing.stream_csv_files, dataset="dataset_c"),
    )
    table = lakehouse.raw("dataset_c")
    original_names = {
        stored_name: original_name(stored_name) for stored_name in table.schema().names
    }
    return profile_column_completeness(table).replace(
        original_names, subset="column_name"
    )


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of landed files, bytes and late files per table from a stream of file notifications."""
    notifications_df = read_feed(spark, data_dir, "bucket_listing")
    lakehouse = replay_rows(
        notifications_df,
        F.col("modified_at") < _FEEDS_RESTART_CUTOFF,
        landing.count_landed_files,
    )
    counts_df = lakehouse.analytics(landing.LANDING_ACTIVITY_TABLE).read()
    return counts_df.select(
        "table_name", "hour_start", "file_count", "total_bytes", "late_files"
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, including duplicates that arrive after the restart."""
    events_df = read_feed(spark, data_dir, "user_events")
    lakehouse = replay_rows(
        events_df,
        F.col("data_interval") < _FEEDS_RESTART_CUTOFF,
        events.deduplicate_events,
    )
    return (
        lakehouse.transactions(events.UNIQUE_EVENTS_TABLE)
        .read()
        .select(*EVENT_FIELDS, "event_time")
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event-time hour and action, including late arrivals."""
    events_df = read_feed(spark, data_dir, "user_events")
    lakehouse = replay_rows(
        events_df,
        F.col("data_interval") < _FEEDS_RESTART_CUTOFF,
        events.count_hourly_activity,
    )
    return lakehouse.analytics(events.HOURLY_ACTIVITY_TABLE).read().drop("month")


def stream_route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time rows and late rows per event-time hour. Late rows are routed for reprocessing."""
    events_df = read_feed(spark, data_dir, "user_events")
    return events.get_hourly_status(
        replay_rows(
            events_df,
            F.col("data_interval") < _FEEDS_RESTART_CUTOFF,
            events.route_late_events,
        )
    )


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalog snapshots and return each product's latest row, even though the older snapshots arrive last."""
    snapshots_df = read_feed(spark, data_dir, "product_snapshots")
    lakehouse = replay_rows(
        snapshots_df,
        F.col("data_interval") >= _FEEDS_RESTART_CUTOFF,
        products.upsert_products,
    )
    return lakehouse.transactions(products.LATEST_PRODUCTS_TABLE).read()
