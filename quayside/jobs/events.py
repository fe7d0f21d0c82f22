"""Transform raw events into typed events, daily activity metrics and sessions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (
    null_if_empty,
    normalize_category,
    normalize_category_or_unknown,
)
from quayside.functions.times import (
    parse_iso_timestamp,
    to_utc_date,
    with_parsed_timestamp,
)
from quayside.operators.repeats import (
    estimate_from_sample,
    aggregate_by_key,
    is_sampled,
)
from quayside.operators.sessions import sessionize
from quayside.session import persisted, run_concurrently
from quayside.sources.feeds import ACTIONS, EVENT_FIELDS
from quayside.tables import Lakehouse, Table

SESSION_GAP_SECONDS = 1800


def event_rejection_reason() -> Column:
    """Return the reason to exclude a landed event from the raw table, or null if it is valid."""
    return (
        F.when(null_if_empty("user_id").isNull(), "no_user")
        .when(parse_iso_timestamp("timestamp").isNull(), "bad_time")
        .when(~normalize_category_or_unknown("action").isin(*ACTIONS), "bad_action")
    )


def filter_valid_time_events(events: DataFrame) -> DataFrame:
    """Parse the timestamp into ``event_time`` and drop rows where it is invalid."""
    return with_parsed_timestamp(events, "event_time").filter(
        F.col("event_time").isNotNull()
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop those without a valid timestamp."""
    return filter_valid_time_events(aggregate_by_key(events, EVENT_FIELDS))


def typed_events(events: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Return valid events, typed, normalized and deduplicated, with their copy count and first and last interval.

    Pass a ``sample`` of ``events`` to skip sampling in :func:`aggregate_by_key`. Invalid sample rows are ignored.
    """
    dedup_keys = ["user_id", "action", "event_time", "session_id", "device"]
    return aggregate_by_key(
        _get_valid_events(events),
        dedup_keys,
        F.min("data_interval").alias("first_interval"),
        F.max("data_interval").alias("last_interval"),
        F.count("*").alias("copies"),
        estimate=(
            None
            if sample is None
            else estimate_from_sample(_get_valid_events(sample), dedup_keys)
        ),
    ).withColumn("event_date", to_utc_date("event_time"))


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the rows that :func:`typed_events` rejects, with the rejection reason."""
    return (
        _with_rejection_reason(events)
        .filter(F.col("reason").isNotNull())
        .drop("event_time")
    )


def build_clean_events(lakehouse: Lakehouse, events: DataFrame) -> Table:
    """Write typed, deduplicated events partitioned by event date. Invalid rows go to ``events_rejected``."""
    table, rejects_table = _get_clean_event_tables(lakehouse)
    with persisted(_get_rejects_and_sample(events)) as rejects_and_sample_df:
        # Reading the sample materializes the cache, so the two concurrent jobs don't both compute it.
        typed_df = typed_events(events, sample=rejects_and_sample_df)
        run_concurrently(
            lakehouse.spark,
            lambda: table.overwrite(typed_df, rebalance=True),
            lambda: rejects_table.overwrite(
                get_rejected_events(rejects_and_sample_df), rebalance=True
            ),
        )
    return table


def refresh_clean_events(
    lakehouse: Lakehouse, events: DataFrame, intervals: Sequence[date]
) -> list[str]:
    """Incrementally refresh both tables of :func:`build_clean_events` for new or redelivered intervals.

    Returns the rewritten event dates. The tables then match a full rebuild from ``events``.
    """
    table, rejects_table = _get_clean_event_tables(lakehouse)
    is_new = F.col("data_interval").isin(*intervals)
    first_interval = F.col("first_interval")
    last_interval = F.col("last_interval")
    may_have_intermediate_copy = (
        (F.col("copies") > 2)
        & (first_interval < max(intervals, default=None))
        & (last_interval > min(intervals, default=None))
    )
    is_affected = (
        first_interval.isin(*intervals)
        | last_interval.isin(*intervals)
        | may_have_intermediate_copy
    )
    with persisted(
        _get_rejects_and_sample(events.filter(is_new))
    ) as rejects_and_sample_df:
        rejected_df = get_rejected_events(rejects_and_sample_df)
        rejects_table.publish(
            rejects_table.stage(rejected_df, rebalance=True),
            clearing={"data_interval": intervals},
        )

        def compute_typed_events(candidates_df: DataFrame) -> DataFrame:
            return typed_events(
                candidates_df,
                sample=rejects_and_sample_df.unionByName(
                    candidates_df.filter(~is_new).filter(is_sampled())
                ),
            )

        return _refresh_affected_dates(
            table, events, intervals, compute_typed_events, is_affected
        )


def daily_actions(clean_df: DataFrame) -> DataFrame:
    """Count clean events and distinct users per date and action, and list the events' first-seen intervals."""
    return _aggregate_daily_metrics(clean_df, "event_date", "action")


def build_daily_actions(lakehouse: Lakehouse) -> Table:
    """Write the result of :func:`daily_actions` for the clean events table."""
    table = lakehouse.analytics("daily_actions", "event_date")
    table.overwrite(
        daily_actions(_get_clean_event_tables(lakehouse)[0].read()), rebalance=True
    )
    return table


def refresh_daily_actions(lakehouse: Lakehouse, intervals: Sequence[date]) -> list[str]:
    """Recompute the dates that have or had events from ``intervals``. Run after :func:`refresh_clean_events`."""
    table = lakehouse.analytics("daily_actions", "event_date")
    clean_df = _get_clean_event_tables(lakehouse)[0].read()
    incoming_dates_df = clean_df.filter(
        F.col("first_interval").isin(*intervals)
    ).select("event_date")
    date_string = F.col("event_date").cast("string")
    affected_dates = sorted(
        row[0]
        for row in _find_affected_dates(
            table, incoming_dates_df, _first_seen_in_intervals(intervals)
        )
        .select(date_string)
        .collect()
    )
    _overwrite_date_partitions(table, daily_actions(clean_df), affected_dates)
    return affected_dates


def daily_activity(events: DataFrame) -> DataFrame:
    """Count distinct events and users per event date, action and device, and list the events' first-seen intervals."""
    normalized_df = filter_valid_time_events(
        aggregate_by_key(
            events, EVENT_FIELDS, F.min("data_interval").alias("first_interval")
        )
    ).select(
        to_utc_date("event_time").alias("event_date"),
        normalize_category_or_unknown("action").alias("action"),
        normalize_category_or_unknown("device").alias("device"),
        "user_id",
        "first_interval",
    )
    return _aggregate_daily_metrics(normalized_df, "event_date", "action", "device")


def get_daily_activity_table(lakehouse: Lakehouse) -> Table:
    return lakehouse.analytics("daily_activity", "event_date")


def build_daily_activity(lakehouse: Lakehouse, events: DataFrame) -> Table:
    """Write the daily activity of all ``events``, partitioned by event date."""
    table = get_daily_activity_table(lakehouse)
    table.overwrite(daily_activity(events), rebalance=True)
    return table


def refresh_daily_activity(
    table: Table, events: DataFrame, intervals: Sequence[date]
) -> list[str]:
    """Recompute only the dates that have or had events from new or redelivered intervals, and return those dates."""
    return _refresh_affected_dates(
        table, events, intervals, daily_activity, _first_seen_in_intervals(intervals)
    )


def infer_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize events that have no session ID, using gaps in each user's activity."""
    unassigned_df = events.filter(
        null_if_empty("session_id").isNull() & F.col("user_id").isNotNull()
    )
    return sessionize(
        distinct_events(unassigned_df), "user_id", "event_time", gap_seconds
    )


def build_session_summary(lakehouse: Lakehouse, events: DataFrame) -> Table:
    """Write the time range, first device and event, purchase and user counts for each source session ID.

    Uses aggregations only, with no window functions.
    """
    device = normalize_category("device")
    earliest_device = F.min(
        F.when(device.isNotNull(), F.struct("event_time", device.alias("device")))
    )
    sessions_df = (
        distinct_events(events.filter(F.col("session_id") != ""))
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(normalize_category("action") == "purchase").alias(
                "purchase_count"
            ),
            F.count_distinct("user_id").alias("user_count"),
            earliest_device["device"].alias("first_device"),
        )
    )
    table = lakehouse.analytics("session_summary")
    table.overwrite(sessions_df)
    return table


def _with_rejection_reason(events: DataFrame) -> DataFrame:
    reason = (
        F.when(null_if_empty("user_id").isNull(), "no_user")
        .when(null_if_empty(F.trim("action")).isNull(), "no_action")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return with_parsed_timestamp(events, "event_time").withColumn("reason", reason)


def _get_valid_events(events: DataFrame) -> DataFrame:
    return (
        _with_rejection_reason(events)
        .filter(F.col("reason").isNull())
        .select(
            "user_id",
            normalize_category("action").alias("action"),
            "event_time",
            null_if_empty("session_id").alias("session_id"),
            normalize_category("device").alias("device"),
            "data_interval",
        )
    )


def _get_rejects_and_sample(events: DataFrame) -> DataFrame:
    """Return all invalid events and a sample of the valid ones, unmodified, in a single scan."""
    return (
        _with_rejection_reason(events)
        .filter(F.col("reason").isNotNull() | is_sampled())
        .drop("event_time", "reason")
    )


def _get_clean_event_tables(lakehouse: Lakehouse) -> tuple[Table, Table]:
    return lakehouse.transactions("events", "event_date"), lakehouse.transactions(
        "events_rejected", "data_interval"
    )


def _aggregate_daily_metrics(events: DataFrame, *keys: str) -> DataFrame:
    """Count events and distinct users per key, and collect the events' first-seen intervals.

    Each event is grouped once by user and once by interval, and the interval set is collected in the last aggregation.
    Combining ``collect_set`` with a distinct count would make Spark keep a set per user and sort all of a task's rows
    to merge them.
    """
    by_user = F.col("by_user")
    return (
        events.withColumn("by_user", F.explode(F.lit([True, False])))
        .groupBy(
            *keys,
            F.when(by_user, F.col("user_id")).alias("user_id"),
            F.when(~by_user, F.col("first_interval")).alias("first_interval"),
        )
        .agg(F.count_if(~by_user).alias("events"))
        .groupBy(*keys, "first_interval")
        .agg(F.sum("events").alias("events"), F.count("user_id").alias("users"))
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("users").alias("user_count"),
            F.sort_array(F.collect_set("first_interval")).alias("first_intervals"),
        )
    )


def _first_seen_in_intervals(intervals: Sequence[date]) -> Column:
    """Return a predicate for daily counts that include events first seen in ``intervals``.

    Only these counts can decrease on redelivery, since removing a later duplicate of an event changes no count.
    """
    return F.exists("first_intervals", lambda interval: interval.isin(*intervals))


def _find_affected_dates(
    table: Table, incoming_dates_df: DataFrame, is_affected: Column
) -> DataFrame:
    """Return the distinct ``event_date`` values of ``incoming_dates_df`` and of stored rows matching ``is_affected``."""
    table.recover()
    return (
        incoming_dates_df.union(table.read().filter(is_affected).select("event_date"))
        if table.exists()
        else incoming_dates_df
    ).distinct()


def _overwrite_date_partitions(
    table: Table, df: DataFrame, dates: Sequence[str]
) -> None:
    """Overwrite the partitions for ``dates`` with the matching rows of ``df``, clearing those that have none."""
    staged = table.stage(
        df.filter(F.col("event_date").cast("string").isin(dates)), rebalance=True
    )
    table.publish(staged, clearing={"event_date": dates})


def _refresh_affected_dates(
    table: Table,
    events: DataFrame,
    intervals: Sequence[date],
    transform: Callable[[DataFrame], DataFrame],
    is_affected: Column,
) -> list[str]:
    """Overwrite the ``event_date`` partitions that have events in ``intervals`` or rows matching ``is_affected``.

    A new row may duplicate an existing one, so each affected date is recomputed from all its ``events``. A UTC offset
    shifts a timestamp by less than a day, so their raw timestamps must start with that date or an adjacent one.
    This filter runs before any parsing or shuffle, and its range predicate lets the scan skip old files.
    """
    new_events_df = filter_valid_time_events(
        events.filter(F.col("data_interval").isin(*intervals))
    )
    date_rows = (
        _find_affected_dates(
            table,
            new_events_df.select(to_utc_date("event_time").alias("event_date")),
            is_affected,
        )
        .select(
            [F.date_add("event_date", offset).cast("string") for offset in (0, -1, 1)]
        )
        .collect()
    )
    affected_dates = sorted(row[0] for row in date_rows)
    date_prefixes = sorted({prefix for row in date_rows for prefix in row}) or [""]
    timestamp = F.col("timestamp")
    is_candidate = timestamp.between(
        date_prefixes[0], f"{date_prefixes[-1]}T24"
    ) & F.substring(timestamp, 1, 10).isin(date_prefixes)
    _overwrite_date_partitions(
        table, transform(events.filter(is_candidate)), affected_dates
    )
    return affected_dates
