"""Version history (SCD Type 2) and change data capture from a series of full snapshots.

Both operators expect one row per key and snapshot date, with the key's attributes in a struct column ``state``. Each
window partition therefore holds at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_version_history(
    states_df: DataFrame, key: str, date_col: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return one row per key and run of consecutive snapshots with the same state.

    Columns: ``version_no`` (starting at 1), ``state``, ``valid_from`` and ``valid_to`` (the first snapshot date after
    the run, or null if the version is current). ``snapshot_dates`` lists all snapshot dates in ascending order.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    is_start = ~F.col("state").eqNullSafe(F.col("previous"))
    is_end = ~F.col("state").eqNullSafe(F.col("following"))
    boundaries_df = _with_adjacent_states(
        states_df, key, date_col, snapshot_dates
    ).filter(is_start | is_end)
    return (
        boundaries_df.withColumn(
            "valid_to",
            F.when(is_end, F.col("next_day")).otherwise(
                F.lead("next_day").over(window)
            ),
        )
        .withColumn("version_no", F.count_if(is_start).over(window).cast("int"))
        .filter(is_start)
        .select(
            key, "version_no", "state", F.col(date_col).alias("valid_from"), "valid_to"
        )
    )


def build_change_feed(
    states_df: DataFrame, key: str, date_col: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return one row per key and snapshot in which the key's state differs from the previous snapshot.

    Columns: the ``old`` and ``new`` states (null where the key is absent from the snapshot) and ``change_kind``.
    """
    state = F.col("state")
    previous = F.col("previous")
    null_state = F.lit(None).cast(states_df.schema["state"].dataType)
    upsert = F.when(
        ~state.eqNullSafe(previous),
        F.struct(F.col(date_col), previous.alias("old"), state.alias("new")),
    )
    deletion = F.when(
        F.col("following").isNull() & F.col("next_day").isNotNull(),
        F.struct(
            F.col("next_day").alias(date_col),
            state.alias("old"),
            null_state.alias("new"),
        ),
    )
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        _with_adjacent_states(states_df, key, date_col, snapshot_dates)
        .select(key, F.explode(F.array(upsert, deletion)).alias("change"))
        .filter(F.col("change").isNotNull())
        .select(key, "change.*")
        .withColumn("change_kind", change_kind)
    )


def _with_adjacent_states(
    states_df: DataFrame, key: str, date_col: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Add the key's ``previous`` and ``following`` states, which are null if it is absent from that snapshot."""
    window = Window.partitionBy(key).orderBy(date_col)
    return states_df.withColumn(
        "next_day", _next_snapshot_date(F.col(date_col), snapshot_dates)
    ).withColumns(
        {
            "previous": F.when(
                F.lag("next_day").over(window) == F.col(date_col),
                F.lag("state").over(window),
            ),
            "following": F.when(
                F.lead(date_col).over(window) == F.col("next_day"),
                F.lead("state").over(window),
            ),
        }
    )


def _next_snapshot_date(day: Column, snapshot_dates: Sequence[date]) -> Column:
    """Return the next snapshot date, or null for the last. It is usually the next day, so only gaps are looked up."""
    gap_bounds = [
        F.lit(bound)
        for pair in pairwise(snapshot_dates)
        if pair[1] - pair[0] > timedelta(days=1)
        for bound in pair
    ]
    date_after_gap = F.try_element_at(
        F.create_map(*gap_bounds).cast("map<date,date>"), day
    )
    return F.when(
        day < F.lit(max(snapshot_dates, default=None)),
        F.coalesce(date_after_gap, F.date_add(day, 1)),
    )
