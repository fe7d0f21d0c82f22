"""User analytics: purchase funnel, cohort retention, linked and dormant accounts, distinct users and sampling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.draws import KeyedRandom
from quayside.functions.text import normalize_category
from quayside.functions.times import to_utc_date, truncate_to_utc_hour
from quayside.jobs.events import filter_valid_time_events
from quayside.operators.components import find_connected_components
from quayside.operators.joins import join_lookup, union_all
from quayside.operators.sketches import distinct_sketch
from quayside.session import run_concurrently
from quayside.tables import Lakehouse, Table


def compute_daily_funnel(events_df: DataFrame) -> DataFrame:
    """Count the sessions that viewed, then clicked, then purchased, by the date of their first view.

    Sessions are pre-aggregated to one row per hour. An hour has at most 3,600 distinct click timestamps, and only two
    can be the session's first click after entry: the hour's first click, and the first after the hour's first view.
    This way no task has to hold all events of a session.
    """

    def event_time_for(action: str) -> Column:
        return F.when(F.col("step") == action, F.col("event_time"))

    def earliest_since(timestamps: Column, start_col: str) -> Column:
        return F.array_min(F.filter(timestamps, lambda ts: ts >= F.col(start_col)))

    funnel_events_df = events_df.withColumn(
        "step", normalize_category("action")
    ).filter(
        (F.col("session_id") != "") & F.col("step").isin("view", "click", "purchase")
    )
    click_times = F.collect_set(event_time_for("click"))
    hourly_df = (
        filter_valid_time_events(funnel_events_df)
        .groupBy("session_id", truncate_to_utc_hour("event_time"))
        .agg(
            F.min(event_time_for("view")).alias("first_view"),
            F.max(event_time_for("purchase")).alias("last_purchase"),
            click_times.alias("clicks"),
        )
        .withColumn(
            "clicks",
            F.array(
                F.array_min("clicks"), earliest_since(F.col("clicks"), "first_view")
            ),
        )
    )
    sessions_df = (
        hourly_df.withColumn(
            "entry", F.min("first_view").over(Window.partitionBy("session_id"))
        )
        .filter(F.col("entry").isNotNull())
        .groupBy("session_id", "entry")
        .agg(
            F.min(earliest_since(F.col("clicks"), "entry")).alias("click"),
            F.max("last_purchase").alias("purchase"),
        )
    )
    return (
        sessions_df.groupBy(to_utc_date("entry").alias("entry_date"))
        .agg(
            F.count("*").alias("viewed"),
            F.count("click").alias("clicked"),
            F.count_if(F.col("purchase") >= F.col("click")).alias("purchased"),
        )
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def compute_cohort_retention(events_df: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active date.

    Each window partition has at most one row per day, so highly active users do not cause skew.
    """
    return (
        filter_valid_time_events(events_df.filter(F.col("user_id").isNotNull()))
        .select("user_id", to_utc_date("event_time").alias("day"))
        .distinct()
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def group_linked_users(events_df: DataFrame) -> DataFrame:
    """Group users into connected components by shared sessions, using the smallest user id as the group id.

    Users are linked to their session's smallest user id rather than pairwise, so a session adds one edge per user.
    """
    user_events_df = events_df.filter(F.col("user_id").isNotNull())
    session_users_df = (
        user_events_df.filter(F.col("session_id") != "")
        .select("session_id", "user_id")
        .distinct()
    )
    session_stats_df = session_users_df.groupBy("session_id").agg(
        F.min("user_id").alias("smallest"), F.count("*").alias("users")
    )
    edges_df = join_lookup(
        session_users_df, session_stats_df.filter(F.col("users") > 1), ["session_id"]
    ).select("user_id", "smallest")

    members_df = find_connected_components(edges_df).toDF("user_id", "group_id")
    group_sizes_df = members_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    user_groups_df = join_lookup(members_df, group_sizes_df, ["group_id"]).unionByName(
        group_sizes_df.withColumn("user_id", F.col("group_id"))
    )
    return (
        user_events_df.select("user_id")
        .distinct()
        .join(user_groups_df, "user_id", "left")
        .withColumns(
            {
                "group_id": F.coalesce("group_id", "user_id"),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
    )


def find_dormant_users(feeds: Iterable[DataFrame], min_inactive_days: int) -> DataFrame:
    """Return the users last seen in any feed at least ``min_inactive_days`` days before the latest interval."""
    activity_df = union_all(
        feed_df.select("user_id", "data_interval") for feed_df in feeds
    )
    last_seen_df = activity_df.groupBy("user_id").agg(
        F.max("data_interval").alias("last_seen")
    )
    inactive_days = F.datediff(
        activity_df.agg(F.max("data_interval")).scalar(), "last_seen"
    )
    return last_seen_df.filter(
        F.col("user_id").isNotNull() & (inactive_days >= min_inactive_days)
    ).select("user_id")


def write_user_sketches(lakehouse: Lakehouse, events_df: DataFrame) -> Table:
    """Write a row count and an HLL user sketch (at most 64 KiB) per interval, overwriting those partitions."""
    table = lakehouse.analytics("user_sketches", "data_interval")
    sketches_df = events_df.groupBy("data_interval").agg(
        F.count("*").alias("row_count"),
        distinct_sketch(F.col("user_id")).alias("users"),
    )
    table.overwrite_partitions(sketches_df)
    return table


def estimate_rolling_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct users from the stored sketches alone.

    The unpartitioned windows are safe because the sketch table has one row per day, regardless of event volume.
    """
    date_window = Window.orderBy(F.unix_date("data_interval"))

    def estimate_users_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("users").over(
                date_window.rangeBetween(start_offset, Window.currentRow)
            )
        )

    return sketches_df.select(
        "data_interval",
        "row_count",
        F.hll_sketch_estimate("users").alias("users_day"),
        estimate_users_since(-6).alias("users_week"),
        estimate_users_since(Window.unboundedPreceding).alias("users_total"),
    )


def write_user_sample(
    lakehouse: Lakehouse,
    feeds: Mapping[str, DataFrame],
    *,
    fraction: float = 0.1,
    seed: int = 42,
) -> dict[str, Table]:
    """Write ``<feed>_sample`` tables containing all rows for the same random fraction of users.

    Sampling depends only on the user id and the seed, so the tables are consistent without a join and each
    user's membership is stable as the feeds grow.
    """
    user_id = F.col("user_id")
    is_sampled = user_id.isNotNull() & KeyedRandom(user_id, seed).chance(
        "user sample", fraction
    )
    tables = {
        name: lakehouse.transactions(f"{name}_sample", "data_interval")
        for name in feeds
    }
    write_tasks = [
        partial(tables[name].overwrite, feed_df.filter(is_sampled))
        for name, feed_df in feeds.items()
    ]
    run_concurrently(lakehouse.spark, *write_tasks)
    return tables
