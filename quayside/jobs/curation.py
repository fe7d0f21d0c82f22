"""Post-load curation job: propagate new intervals from the raw tables to the transactions and analytics layers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.jobs import audience, events, orders, products, reviews
from quayside.session import JobPool
from quayside.sources.feeds import read_raw_feed
from quayside.tables import Lakehouse, Table, partition_values

log = logging.getLogger(__name__)

MAX_PARALLEL_STEPS = 3


@dataclass(frozen=True)
class RawFeeds:
    """The raw feed DataFrames and the new or redelivered intervals to process."""

    events: DataFrame
    snapshots: DataFrame
    reviews: DataFrame
    orders: DataFrame
    intervals: Sequence[date]

    def new(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(F.col("data_interval").isin(*self.intervals))


def _refresh_events(lakehouse: Lakehouse, raw: RawFeeds) -> None:
    events.refresh_clean_events(lakehouse, raw.events, raw.intervals)
    events.refresh_daily_actions(lakehouse, raw.intervals)


def _merge_or_rebuild(
    lakehouse: Lakehouse,
    raw: RawFeeds,
    table_name: str,
    merge_fn: Callable[..., Table],
    feed_df: DataFrame,
) -> None:
    """Merge new intervals incrementally, or rebuild the table if any is not later than those already merged.

    A merge discards superseded rows, so it cannot restore them when a redelivery removes the row that replaced them.
    """
    merged_dates = [
        day
        for partition in lakehouse.transactions(table_name).partitions()
        for day in partition_values(partition).values()
    ]
    needs_rebuild = any(
        str(interval) <= max(merged_dates, default="") for interval in raw.intervals
    )
    merge_fn(
        lakehouse, feed_df if needs_rebuild else raw.new(feed_df), anew=needs_rebuild
    )


STEPS: dict[str, Callable[[Lakehouse, RawFeeds], object]] = {
    # Incremental: rewrite only the partitions affected by the new intervals.
    "events": _refresh_events,
    "daily_activity": lambda lakehouse, raw: events.refresh_daily_activity(
        events.get_daily_activity_table(lakehouse), raw.events, raw.intervals
    ),
    "user_sketches": lambda lakehouse, raw: audience.write_user_sketches(
        lakehouse, raw.new(raw.events)
    ),
    # Incremental only if the intervals are later than all those already merged; otherwise rebuilt.
    "products": lambda lakehouse, raw: _merge_or_rebuild(
        lakehouse, raw, "products", products.merge_snapshots, raw.snapshots
    ),
    "reviews": lambda lakehouse, raw: _merge_or_rebuild(
        lakehouse, raw, "reviews", reviews.merge_reviews, raw.reviews
    ),
    # Full rebuild from all intervals.
    "orders": lambda lakehouse, raw: orders.build_order_tables(lakehouse, raw.orders),
    "product_history": lambda lakehouse, raw: products.build_product_history(
        lakehouse, raw.snapshots
    ),
    "product_ratings": lambda lakehouse, raw: reviews.build_rating_summary(
        lakehouse, raw.reviews, raw.snapshots
    ),
    "session_summary": lambda lakehouse, raw: events.build_session_summary(
        lakehouse, raw.events
    ),
}


def curate(
    lakehouse: Lakehouse, intervals: Sequence[date], steps: Iterable[str] = STEPS
) -> None:
    """Run ``steps`` (all by default) for newly loaded or reloaded intervals.

    Each step is idempotent and named after the table it maintains. The first failure is raised once all steps have
    finished. On success, each table matches a full rebuild, even if a redelivery removed rows.
    """
    lakehouse.restore()
    datasets = ("dataset_a", "dataset_b", "dataset_c", "dataset_d")
    raw = RawFeeds(
        *(read_raw_feed(lakehouse, dataset) for dataset in datasets), intervals
    )
    with JobPool(lakehouse.spark, MAX_PARALLEL_STEPS) as pool:
        futures = {
            name: pool.submit(STEPS[name], lakehouse, raw)
            for name in dict.fromkeys(steps)
        }
    for name, future in futures.items():
        future.result()
        log.info("%s is up to date", name)
