"""Streaming jobs over the event feed."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import null_if_empty, normalize_category_or_unknown
from quayside.functions.times import (
    truncate_to_utc_hour,
    to_utc_midnight,
    with_parsed_timestamp,
)
from quayside.jobs.events import filter_valid_time_events
from quayside.session import run_concurrently
from quayside.sources.feeds import EVENT_FIELDS, to_raw_layout
from quayside.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_rows,
    for_each_batch,
    maintain_hourly_sums,
)
from quayside.tables import Lakehouse
from quayside.tables.appends import append_batch

UNIQUE_EVENTS_TABLE = "unique_events"
HOURLY_ACTIVITY_TABLE = "hourly_activity"
ON_TIME_EVENTS_TABLE = "on_time_events"
LATE_EVENTS_TABLE = "diverted_events"


def deduplicate_events(
    lakehouse: Lakehouse, events: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate events and append the first occurrence of each one that has a valid event time.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store holds every event key,
    distributed evenly across the shuffle partitions. Read ``events`` in a session from ``create_streaming_session``
    to keep that state in RocksDB.
    """
    deduplicated_df = filter_valid_time_events(
        to_raw_layout(events).dropDuplicates(list(EVENT_FIELDS))
    )
    return append_rows(
        lakehouse, "transactions", UNIQUE_EVENTS_TABLE, deduplicated_df, trigger
    )


def count_hourly_activity(
    lakehouse: Lakehouse, events: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain row counts per event-time hour and action, including arbitrarily late events."""
    metrics_df = filter_valid_time_events(events).select(
        truncate_to_utc_hour("event_time").alias("hour_start"),
        normalize_category_or_unknown("action").alias("action"),
        F.lit(1).alias("row_count"),
        null_if_empty("session_id").isNull().cast("int").alias("rows_without_session"),
    )
    return maintain_hourly_sums(
        lakehouse, HOURLY_ACTIVITY_TABLE, metrics_df, "action", trigger
    )


def route_late_events(
    lakehouse: Lakehouse,
    events: DataFrame,
    allowed_delay: timedelta = timedelta(hours=2),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Route late events and events with an invalid event time to a dead-letter table.

    Each hourly window closes ``allowed_delay`` after it ends. Consumers of the on-time table can treat a closed
    window as final, and no rows are dropped. The watermark is based on the start of the latest delivery day rather
    than the maximum event time: otherwise one device with its clock set in the future would close every open window.
    """
    on_time_table = lakehouse.transactions(ON_TIME_EVENTS_TABLE, "data_interval")
    late_table = lakehouse.transactions(LATE_EVENTS_TABLE, "reason")
    on_time_table.recover()
    row_watermark = F.unix_seconds(to_utc_midnight("data_interval")) - int(
        allowed_delay.total_seconds()
    )

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        bookmarks = on_time_table.bookmarks()
        if bookmarks.get("last_batch") == batch_name:
            return
        watermark = F.lit(bookmarks.get("closed_until")).cast("long")
        hour_end = F.unix_seconds(truncate_to_utc_hour("event_time")) + 3600
        reason = F.when(hour_end.isNull(), "bad_time").when(
            hour_end <= F.greatest(watermark, row_watermark), "late"
        )
        tagged_df = with_parsed_timestamp(batch_df, "event_time").withColumn(
            "reason", reason
        )
        *_, (new_watermark,) = run_concurrently(
            lakehouse.spark,
            partial(
                append_batch,
                on_time_table,
                tagged_df.filter(F.col("reason").isNull()).drop("reason"),
                batch_name,
            ),
            partial(
                append_batch,
                late_table,
                tagged_df.filter(F.col("reason").isNotNull()),
                batch_name,
                rebalance=True,
            ),
            batch_df.agg(F.greatest(watermark, F.max(row_watermark))).first,
        )
        # Advance the watermark last, so a batch that fails before this point is routed identically on retry.
        if new_watermark is not None:
            on_time_table.set_bookmarks(
                last_batch=batch_name, closed_until=new_watermark
            )

    return for_each_batch(lakehouse, ON_TIME_EVENTS_TABLE, events, route_batch, trigger)


def get_hourly_status(lakehouse: Lakehouse) -> DataFrame:
    """Return each hour's on-time row count, count of late rows awaiting reprocessing, and whether it is closed."""
    on_time_table = lakehouse.transactions(ON_TIME_EVENTS_TABLE)
    late_df = (
        lakehouse.transactions(LATE_EVENTS_TABLE)
        .read()
        .filter(F.col("reason") == "late")
    )
    watermark = F.lit(on_time_table.bookmarks().get("closed_until")).cast("long")
    return (
        on_time_table.read()
        .unionByName(late_df, allowMissingColumns=True)
        .groupBy(truncate_to_utc_hour("event_time").alias("hour_start"))
        .agg(
            F.count_if(F.col("reason").isNull()).alias("on_time_rows"),
            F.count("reason").alias("late_rows"),
        )
        .withColumn("is_closed", F.unix_seconds("hour_start") + 3600 <= watermark)
    )
