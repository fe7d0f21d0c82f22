"""Pipelines that build the analytics layer and the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import audience, events, models, reviews
from quayside.operators.joins import union_all
from quayside.sources.feeds import list_delivery_dates, read_feed
from quayside.tables import Lakehouse

# Models are trained on the intervals before this date and score the remaining intervals.
TRAINING_CUTOFF = date(2026, 1, 12)


def daily_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily activity from the earlier intervals, then refresh it incrementally with the latest interval."""
    events_df = _read_events(spark, data_dir)
    latest_intervals = list_delivery_dates(events_df)[-1:]
    table = events.build_daily_activity(
        Lakehouse.scratch(spark),
        events_df.filter(~F.col("data_interval").isin(latest_intervals)),
    )
    events.refresh_daily_activity(table, events_df, latest_intervals)
    return table.read().select(
        "event_date", "action", "device", "event_count", "user_count"
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session in the feed: time range, first device, and event, user and purchase counts."""
    return events.build_session_summary(
        Lakehouse.scratch(spark), _read_events(spark, data_dir)
    ).read()


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that convert from view to click to purchase."""
    return audience.compute_daily_funnel(_read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily cohort of new users that is active on each later day."""
    return audience.compute_cohort_retention(_read_events(spark, data_dir))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean rating and its rank within its category."""
    feeds = (
        read_feed(spark, data_dir, name)
        for name in ("product_reviews", "product_snapshots")
    )
    return reviews.build_rating_summary(Lakehouse.scratch(spark), *feeds).read()


def link_users_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into connected components, linked directly or transitively by shared sessions."""
    return audience.group_linked_users(_read_events(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-interval, weekly and cumulative distinct users from stored per-interval sketches."""
    sketch_table = audience.write_user_sketches(
        Lakehouse.scratch(spark), _read_events(spark, data_dir)
    )
    return audience.estimate_rolling_users(sketch_table.read())


def sample_users_consistent(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Write a deterministic 10% sample of users with all their rows in three feeds, and count those rows per user."""
    count_cols = {
        "user_events": "event_rows",
        "product_reviews": "review_rows",
        "purchase_orders": "order_rows",
    }
    feeds = {name: read_feed(spark, data_dir, name) for name in count_cols}
    tables = audience.write_user_sample(Lakehouse.scratch(spark), feeds, seed=seed)
    return (
        union_all(
            table.read().select("user_id", F.lit(name).alias("feed"))
            for name, table in tables.items()
        )
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.col("feed") == name).alias(column)
                for name, column in count_cols.items()
            )
        )
    )


def impute_missing_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's most likely device, for imputing rows that were ingested without one."""
    return models.likely_devices(_read_events(spark, data_dir), TRAINING_CUTOFF)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for the reviews in the holdout period."""
    return models.score_ratings(
        read_feed(spark, data_dir, "product_reviews"), TRAINING_CUTOFF
    )


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase probability and actual outcome for each session in the holdout period."""
    return models.score_sessions(_read_events(spark, data_dir), TRAINING_CUTOFF)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "user_events")
