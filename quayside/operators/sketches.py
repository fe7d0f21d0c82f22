"""Approximate aggregates based on fixed-size sketches. Only the sketches are shuffled, never the raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.operators.profiling import unpivot_columns

# HyperLogLog with 2**16 registers: at most 64 KiB, and a standard error of 0.4%.
_REGISTER_BITS = 16


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def estimate_column_cardinalities(
    df: DataFrame, group_col: str, overall_label: str
) -> DataFrame:
    """Compute each column's ``filled_count`` and ``approx_distinct``, per group and overall.

    ``group_col`` must be a string column. The table is scanned once: the overall statistics are computed by merging
    the per-group sketches and are reported under ``overall_label``.
    """
    column_names = [name for name in df.columns if name != group_col]
    sketches_df = df.groupBy(group_col).agg(
        *(
            F.struct(
                F.count(column(name)).alias("filled"),
                distinct_sketch(column(name)).alias("sketch"),
            ).alias(name)
            for name in column_names
        )
    )
    return (
        unpivot_columns(
            sketches_df, [group_col], {name: column(name) for name in column_names}
        )
        .withColumn(group_col, F.explode(F.array(group_col, F.lit(overall_label))))
        .groupBy("column_name", group_col)
        .agg(
            F.sum("value.filled").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("value.sketch")).alias(
                "approx_distinct"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, key: str, share: float, tolerance: float
) -> DataFrame:
    """Return all non-null keys with at least ``share`` of the rows, and none with less than ``share - tolerance``.

    The error in ``approx_rows`` is at most half the tolerance times the row count. This bound is deterministic, not
    probabilistic: a frequent-items sketch that tracks n items has an error below 3.5 / n of the row count.
    """
    threshold = share - tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(7 / tolerance)
    top_k_df = (
        df.select(column(key).alias("key"))
        .filter(F.col("key").isNotNull())
        .agg(
            F.expr(f"approx_top_k(key, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("total"),
        )
    )
    return (
        top_k_df.select("total", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(F.col("item").alias(key), F.col("count").alias("approx_rows"))
    )
