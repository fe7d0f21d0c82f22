"""Pipelines that build the transactions layer of typed, deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import events, orders, products, reviews
from quayside.sources.feeds import list_delivery_dates, read_feed
from quayside.tables import Lakehouse


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of typed, deduplicated events, partitioned by event date."""
    table = events.build_clean_events(
        Lakehouse.scratch(spark), read_feed(spark, data_dir, "user_events")
    )
    return table.read().select(
        "user_id",
        "action",
        "event_time",
        "session_id",
        "device",
        "event_date",
        "first_interval",
        "copies",
    )


def sessionize_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sessions for events that predate the session field or come from legacy clients."""
    return events.infer_sessions(read_feed(spark, data_dir, "user_events"))


def upsert_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots one at a time, oldest first, and return the current row for each product."""
    lakehouse = Lakehouse.scratch(spark)
    for snapshot_df in _split_by_interval(
        read_feed(spark, data_dir, "product_snapshots")
    ):
        table = products.merge_snapshots(lakehouse, snapshot_df)
    return table.read().select(
        "product_id",
        *products.ATTRIBUTE_COLUMNS,
        "first_seen",
        "last_seen",
        "is_listed",
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's version history with validity date ranges (SCD Type 2)."""
    snapshots_df = read_feed(spark, data_dir, "product_snapshots")
    return products.build_product_history(Lakehouse.scratch(spark), snapshots_df).read()


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the catalog snapshots into a change feed of inserts, updates and deletes."""
    return products.compute_product_changes(
        read_feed(spark, data_dir, "product_snapshots")
    )


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the intervals one at a time, oldest first, and return the current typed row for each review."""
    lakehouse = Lakehouse.scratch(spark)
    for interval_df in _split_by_interval(
        read_feed(spark, data_dir, "product_reviews")
    ):
        table = reviews.merge_reviews(lakehouse, interval_df)
    return table.read()


def reviews_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with its product's price and category as of the review date."""
    return reviews.with_catalog_as_of(
        read_feed(spark, data_dir, "product_reviews"),
        read_feed(spark, data_dir, "product_snapshots"),
    )


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items from the latest delivered version of each order."""
    _, lines_table = orders.build_order_tables(
        Lakehouse.scratch(spark), read_feed(spark, data_dir, "purchase_orders")
    )
    return lines_table.read().drop("delivery_id")


def _split_by_interval(feed: DataFrame) -> list[DataFrame]:
    """Split a feed by interval, oldest first. An empty feed yields one empty batch, so its table is still created."""
    return [
        feed.filter(F.col("data_interval") == day) for day in list_delivery_dates(feed)
    ] or [feed]
