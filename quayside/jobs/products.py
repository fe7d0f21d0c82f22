"""Build current products, their version history and a change feed from daily catalog snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import snapshots as snapshot_series
from quayside.operators.merge import merge_into
from quayside.sources.feeds import PRICE_RANGE, list_delivery_dates
from quayside.tables import Lakehouse, Table

# A snapshot can have conflicting rows for a product. Deduplication keeps the greatest, ordered by these columns.
TIEBREAK_COLUMNS = ("price", "name", "category", "in_stock")

ATTRIBUTE_COLUMNS = ("name", "price", "category", "in_stock")


def is_valid_product() -> Column:
    """Check that a catalog row has an id and a price within the allowed range."""
    return (F.col("product_id") != "") & F.col("price").between(*PRICE_RANGE)


def get_product_states(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per product and snapshot, with the attributes in the ``state`` struct."""
    return (
        snapshots.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "data_interval")
        .agg(F.max(F.struct(*TIEBREAK_COLUMNS)).alias("state"))
    )


def merge_snapshots(
    lakehouse: Lakehouse, snapshots: DataFrame, *, anew: bool = False
) -> Table:
    """Upsert one or more snapshots into the current products table. Idempotent, and independent of order and batching.

    The table is partitioned by ``last_seen``, so products that were delisted long ago are not rewritten. ``anew``
    performs a full refresh, discarding previously merged data.
    """
    table = lakehouse.transactions("products", "last_seen")
    table.recover()
    previous_date = None if anew else table.bookmarks().get("latest_snapshot")
    (max_incoming_date,) = snapshots.agg(F.max("data_interval").cast("string")).first()
    latest_date = max(filter(None, [previous_date, max_incoming_date]), default=None)

    def deduplicate_products(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("product_id")
            .agg(
                F.max(F.struct("last_seen", *TIEBREAK_COLUMNS)).alias("last"),
                F.min("first_seen").alias("first_seen"),
            )
            .select(
                "product_id",
                *(f"last.{name}" for name in ATTRIBUTE_COLUMNS),
                "first_seen",
                "last.last_seen",
            )
            .withColumn(
                "is_listed", F.col("last_seen") == F.lit(latest_date).cast("date")
            )
        )

    snapshot_date = F.col("data_interval")
    updates = snapshots.filter(F.col("product_id").isNotNull()).select(
        "product_id",
        *ATTRIBUTE_COLUMNS,
        snapshot_date.alias("first_seen"),
        snapshot_date.alias("last_seen"),
    )
    # Always rewrite the previous latest snapshot's partition, because its products may now be delisted.
    merge_into(
        table,
        updates,
        deduplicate_products,
        moving_key="product_id",
        also=[previous_date],
        anew=anew,
    )
    if latest_date != previous_date:
        table.set_bookmarks(latest_snapshot=latest_date)
    return table


def build_product_history(lakehouse: Lakehouse, snapshots: DataFrame) -> Table:
    """Write the SCD Type 2 product history. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    snapshot_dates = list_delivery_dates(snapshots)
    versions = snapshot_series.build_version_history(
        get_product_states(snapshots), "product_id", "data_interval", snapshot_dates
    )
    table = lakehouse.transactions("product_history")
    table.overwrite(
        versions.select(
            "product_id",
            "version_no",
            *(f"state.{name}" for name in ATTRIBUTE_COLUMNS),
            "valid_from",
            "valid_to",
        )
    )
    return table


def compute_product_changes(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    old, new = F.col("old"), F.col("new")
    is_update = F.col("change_kind") == "update"
    changed_columns = [
        F.when(is_update & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(ATTRIBUTE_COLUMNS)
    ]
    snapshot_dates = list_delivery_dates(snapshots)
    changes = snapshot_series.build_change_feed(
        get_product_states(snapshots), "product_id", "data_interval", snapshot_dates
    )
    return changes.select(
        "data_interval",
        "product_id",
        "change_kind",
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        old["price"].alias("old_price"),
        new["price"].alias("new_price"),
    )
