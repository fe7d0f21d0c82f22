"""Upserts by key that rewrite only the affected partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.tables import Table


def max_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the ``order_cols`` of each key's greatest row. Nulls sort lowest, NaN highest, and false before true.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order_cols)).alias("_greatest"))
        .select(key, "_greatest.*")
    )


def merge_into(
    table: Table,
    source_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    *,
    moving_key: str | None = None,
    also: Collection[str | None] = (),
    anew: bool = False,
) -> None:
    """Upsert ``source_df`` into a table partitioned by day or month, creating the table if it does not exist.

    ``combine`` reduces rows with the columns of ``source_df`` to one table row per key. It must select a maximum row
    or value, so that deliveries can be merged in any grouping and a repeated or interrupted merge is idempotent.

    Pass the key column as ``moving_key`` if a merge can move a row to another partition. The partitions that hold
    such rows are then found by scanning only the key column. Partitions listed in ``also`` are always recombined.
    Set ``anew`` to ignore the existing rows and overwrite the table.
    """
    table.recover()
    if anew or not table.exists():
        table.overwrite(combine(source_df), rebalance=True)
        return

    (partition_col,) = table.partition_by
    target_df = table.read()
    affected_df = source_df.select(partition_col)
    if moving_key:
        matched_df = target_df.join(
            source_df.select(moving_key).distinct(), moving_key, "left_semi"
        )
        affected_df = affected_df.union(matched_df.select(partition_col))
    partition_values = [
        *also,
        *(
            row[0]
            for row in affected_df.distinct()
            .select(F.col(partition_col).cast("string"))
            .collect()
        ),
    ]

    existing_df = target_df.filter(
        F.col(partition_col).cast("string").isin(partition_values)
    ).select(source_df.columns)
    table.publish(
        table.stage(combine(existing_df.union(source_df)), rebalance=True),
        clearing={partition_col: partition_values},
    )
