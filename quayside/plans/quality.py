"""Column profiles, data quality reports and approximate statistics for the raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import quality
from quayside.operators.joins import union_all
from quayside.operators.profiling import profile_columns
from quayside.operators.sketches import (
    estimate_column_cardinalities,
    find_heavy_hitters,
)
from quayside.sources.feeds import (
    ACTIONS,
    CATEGORIES,
    DEVICES,
    to_raw_layout,
    read_feed,
)
from quayside.tables import INGESTED_DATE

_FLAT_FEEDS = ("user_events", "product_snapshots", "product_reviews")
_TIMESTAMPED_FEEDS = ("user_events", "product_reviews")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, empty and distinct counts and maximum length, per feed and interval."""
    return _union_feed_reports(
        spark, data_dir, _FLAT_FEEDS, lambda df: profile_columns(df, "data_interval")
    )


def value_domain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each action, device and category was first and last seen, and whether it is an expected value."""
    event_drift_df = quality.detect_category_drift(
        read_feed(spark, data_dir, "user_events"),
        {"action": ACTIONS, "device": DEVICES},
    )
    product_drift_df = quality.detect_category_drift(
        read_feed(spark, data_dir, "product_snapshots"), {"category": CATEGORIES}
    )
    return event_drift_df.union(product_drift_df)


def domain_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each feed's validation rules, per interval."""
    return quality.report_rule_violations(
        *(read_feed(spark, data_dir, name) for name in _FLAT_FEEDS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of events and reviews in days, to size the lookback window of downstream jobs."""
    return _union_feed_reports(
        spark, data_dir, _TIMESTAMPED_FEEDS, quality.arrival_lags
    )


def resent_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate event deliveries, which partition overwrites cannot remove."""
    return quality.resent_events(read_feed(spark, data_dir, "user_events"))


def review_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and user IDs in reviews that are missing from their parent feed or only appear there later."""
    reviews_df = read_feed(spark, data_dir, "product_reviews")
    return union_all(
        quality.find_early_arriving_keys(
            reviews_df, read_feed(spark, data_dir, parent_feed), f"{entity}_id"
        ).select(F.lit(entity).alias("ref_kind"), "*")
        for entity, parent_feed in {
            "product": "product_snapshots",
            "user": "user_events",
        }.items()
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every event and review column, per partition and overall."""
    return _union_feed_reports(
        spark,
        data_dir,
        _TIMESTAMPED_FEEDS,
        lambda df: estimate_column_cardinalities(
            to_raw_layout(df), INGESTED_DATE, "all"
        ),
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.5% of all events, such as the guest account and crawlers."""
    return find_heavy_hitters(
        read_feed(spark, data_dir, "user_events"),
        "user_id",
        share=0.005,
        tolerance=0.001,
    )


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    feeds: tuple[str, ...],
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        report(read_feed(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in feeds
    )
