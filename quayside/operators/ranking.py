"""Exact ranking within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import join_lookup


def rank_descending(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    bucket: Column,
    rank_col: str,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group that are greater by the non-null ``order_cols``.

    A window partitioned by group would sort the whole group in one task. Instead, tied rows are aggregated and
    ranked within buckets, and each bucket is offset by the row count of the higher buckets. ``bucket`` must have
    bounded cardinality and be monotonically non-decreasing in ``order_cols``.
    """
    tie_counts_df = (
        df.groupBy(group_col, *order_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )
    bucket_counts_df = tie_counts_df.groupBy(group_col, "_band").agg(
        F.sum("_rows").alias("_rows")
    )
    offsets_df = bucket_counts_df.select(
        group_col,
        "_band",
        _count_preceding_rows([group_col], ["_band"]).alias("_offset"),
    )
    ranks_df = tie_counts_df.join(offsets_df, [group_col, "_band"]).select(
        group_col,
        *order_cols,
        (
            1
            + F.col("_offset")
            + _count_preceding_rows([group_col, "_band"], order_cols)
        ).alias(rank_col),
    )
    return join_lookup(df, ranks_df, [group_col, *order_cols])


def _count_preceding_rows(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(F.desc, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_rows").over(window), F.lit(0))
