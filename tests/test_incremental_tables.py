"""Incrementally maintained tables must match a full rebuild."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.jobs import audience, events, orders, products, reviews
from quayside.plans import analytics_sql, curated_sql
from quayside.sources.feeds import SCHEMAS, list_delivery_dates, read_feed
from quayside.tables import Table
from tests.compare import assert_matches_sql, row_multiset, collect_row_counts


def day(day_of_month):
    return date(2026, 1, day_of_month)


def shuffled_deliveries(feed_df):
    """Return one DataFrame per interval in random order, followed by two replayed intervals."""
    dates = list_delivery_dates(feed_df)
    random.Random(3).shuffle(dates)
    return [
        feed_df.filter(F.col("data_interval") == interval)
        for interval in [*dates, dates[0], max(dates)]
    ]


def get_rewritten_partitions(table, operation):
    """Run the operation and return the values of the partitions whose locations changed."""
    before = table.folders()
    operation()
    return {
        name.partition("=")[2]
        for name, _ in set(before.items()) ^ set(table.folders().items())
    }


def test_snapshot_merge_is_order_independent_and_idempotent(spark, lakehouse, odd_dir):
    for snapshot_df in shuffled_deliveries(
        read_feed(spark, odd_dir, "product_snapshots")
    ):
        table = products.merge_snapshots(lakehouse, snapshot_df)
    current_df = table.read().select(
        "product_id",
        *products.ATTRIBUTE_COLUMNS,
        "first_seen",
        "last_seen",
        "is_listed",
    )
    assert_matches_sql(current_df, odd_dir, curated_sql.CURRENT_PRODUCTS)


@pytest.mark.parametrize("statements", [0, 1, 2])
def test_merge_retry_recovers_from_failure_between_partitions(
    spark, lakehouse, monkeypatch, statements
):
    def merge(*listings):
        rows = [
            (product_id, "n", 5.0, None, None, day(day_num))
            for product_id, day_num in listings
        ]
        return products.merge_snapshots(
            lakehouse, spark.createDataFrame(rows, SCHEMAS["product_snapshots"])
        )

    merge(("a", 1), ("b", 1), ("c", 2), ("d", 3))
    original_alter = Table._alter
    allowed_calls = iter(range(statements))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Table,
            "_alter",
            lambda table, clause: (next(allowed_calls), original_alter(table, clause)),
        )
        merge(("a", 3), ("c", 3))
    assert collect_row_counts(
        merge(("a", 3), ("c", 3)).read(), "product_id", "first_seen", "last_seen"
    ) == row_multiset(
        ("a", day(1), day(3)),
        ("b", day(1), day(1)),
        ("c", day(2), day(3)),
        ("d", day(3), day(3)),
    )


def test_snapshot_without_product_ids_unlists_all_products(spark, lakehouse):
    for product_id, day_num in [("p", 1), (None, 2)]:
        snapshot_df = spark.createDataFrame(
            [(product_id, "n", 5.0, None, None, day(day_num))],
            SCHEMAS["product_snapshots"],
        )
        table = products.merge_snapshots(lakehouse, snapshot_df)
    assert collect_row_counts(table.read(), "product_id", "is_listed") == row_multiset(
        ("p", False)
    )


def test_review_merge_is_order_independent_and_idempotent(spark, lakehouse, odd_dir):
    for interval_df in shuffled_deliveries(
        read_feed(spark, odd_dir, "product_reviews")
    ):
        table = reviews.merge_reviews(lakehouse, interval_df)
    assert_matches_sql(table.read(), odd_dir, curated_sql.CURRENT_REVIEWS)


def test_review_merge_rewrites_only_affected_partitions_and_stores_rejects(
    spark, lakehouse
):
    def merge(*updates):
        rows = [
            (review_id, "p", "u", rating, f"{day(day_num)}T10:00:00Z", day(day_num))
            for review_id, rating, day_num in updates
        ]
        return reviews.merge_reviews(
            lakehouse, spark.createDataFrame(rows, SCHEMAS["product_reviews"])
        )

    table = merge(("kept", "1", 1), ("edited", "2", 2))
    edits = [("edited", "3", 3), ("kept", "five", 3)]
    assert get_rewritten_partitions(table, lambda: merge(*edits)) == {
        "2026-01-02",
        "2026-01-03",
    }
    assert collect_row_counts(
        merge(*edits).read(), "review_id", "rating"
    ) == row_multiset(("kept", 1), ("edited", 3))
    assert collect_row_counts(
        lakehouse.transactions("reviews_rejected").read(), "rating", "reason"
    ) == row_multiset(("five", "bad_rating"))


def test_incremental_refreshes_match_full_rebuild(spark, lakehouse, odd_dir):
    feed_df = read_feed(spark, odd_dir, "user_events")
    *_, initial_cutoff, second_last, last = list_delivery_dates(feed_df)
    table = events.build_daily_activity(
        lakehouse, feed_df.filter(F.col("data_interval") <= initial_cutoff)
    )
    for interval in (second_last, last, last):
        events.refresh_daily_activity(
            table, feed_df.filter(F.col("data_interval") <= interval), [interval]
        )
    activity_df = table.read().select(
        "event_date", "action", "device", "event_count", "user_count"
    )
    assert_matches_sql(activity_df, odd_dir, analytics_sql.DAILY_ACTIVITY)


def test_refresh_rewrites_only_affected_partitions(spark, lakehouse):
    arrivals = [
        ("2026-01-01T10:00:00Z", 1),
        ("2026-01-03T01:00:00+05:00", 2),
        ("2026-01-03T10:00:00Z", 3),
    ]
    rows = [
        ("u", "view", ts, None, None, day(day_num))
        for ts, day_num in [*arrivals, ("2026-01-02T10:00:00Z", 9)]
    ]
    feed_df = spark.createDataFrame(rows, SCHEMAS["user_events"])
    table = events.build_daily_activity(
        lakehouse, feed_df.filter(F.col("data_interval") < day(9))
    )

    assert get_rewritten_partitions(
        table, lambda: events.refresh_daily_activity(table, feed_df, [day(9)])
    ) == {"2026-01-02"}
    assert collect_row_counts(
        table.read(), "event_date", "event_count"
    ) == row_multiset((day(1), 1), (day(2), 2), (day(3), 1))


def test_every_raw_event_is_either_clean_or_rejected(spark, lakehouse, odd_dir):
    feed_df = read_feed(spark, odd_dir, "user_events")
    clean_table = events.build_clean_events(lakehouse, feed_df)
    rejected_df = lakehouse.transactions("events_rejected").read()

    assert clean_table.name.endswith(
        "transactions.events"
    ) and clean_table.partition_by == ["event_date"]
    assert (
        clean_table.read().agg(F.sum("copies")).first()[0] + rejected_df.count()
        == feed_df.count()
    )
    assert collect_row_counts(rejected_df.select("reason").distinct()) == row_multiset(
        ["no_user"], ["no_action"], ["bad_time"]
    )


def test_every_order_line_has_exactly_one_order(spark, lakehouse, odd_dir):
    headers_df, lines_df = (
        table.read()
        for table in orders.build_order_tables(
            lakehouse, read_feed(spark, odd_dir, "purchase_orders")
        )
    )
    assert collect_row_counts(
        headers_df, "delivery_id", "order_id"
    ) == collect_row_counts(lines_df.select("delivery_id", "order_id").distinct())


def test_user_sketches_are_stored_per_interval(spark, lakehouse):
    for user_ids, day_num in [
        (["a", "", None], 1),
        (["lost"], 7),
        (["a", "b"], 7),
        (["c"], 8),
        ([None], 20),
    ]:
        rows = [(user_id, None, None, None, None, day(day_num)) for user_id in user_ids]
        table = audience.write_user_sketches(
            lakehouse, spark.createDataFrame(rows, SCHEMAS["user_events"])
        )
    assert collect_row_counts(
        audience.estimate_rolling_users(table.read())
    ) == row_multiset(
        (day(1), 3, 2, 2, 2),
        (day(7), 2, 2, 3, 3),
        (day(8), 1, 1, 3, 4),
        (day(20), 1, 0, 0, 4),
    )
