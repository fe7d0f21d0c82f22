"""Deduplication and aggregation over mostly unique keys, with task sizes that stay bounded as the table grows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.names import make_unique_name
from quayside.session import estimate_task_count

_SAMPLE_ONE_IN = 1000

# Per-row overhead in an aggregation hash table, on top of the row's size as a string.
_ROW_OVERHEAD_BYTES = 128

# A task that aggregates after the shuffle holds a partial and a final hash table.
_HASH_TABLES_PER_TASK = 2

# Row count at which a key would noticeably slow down the task that processes it.
_HOT_KEY_ROWS = 50_000

# Maximum number of hot keys (N) reported per observed job. Any other key has less than 1/N of the job's rows.
_MAX_TRACKED_HOT_KEYS = 1000


@dataclass(frozen=True)
class AggregationEstimate:
    """Estimated hash table size in bytes for a set of rows, and the hashes of their hot keys."""

    bytes: int = 0
    hot_hashes: frozenset[int] = frozenset()

    def __add__(self, other: AggregationEstimate) -> AggregationEstimate:
        return AggregationEstimate(
            self.bytes + other.bytes, self.hot_hashes | other.hot_hashes
        )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    *measures: Column,
    estimate: AggregationEstimate | None = None,
) -> DataFrame:
    """Return the equivalent of ``df.groupBy(*keys).agg(*measures)``, or the distinct keys if there are no measures.

    Map-side aggregation does not help when few keys repeat, and makes each task hold its entire input in a hash
    table. The rows are therefore repartitioned first, with a partition count based on their size, and only hot keys
    are aggregated map-side. The size and hot keys are estimated from a sample, which is evaluated eagerly and
    affects only partitioning. Sampling costs an extra pass over ``df``, so callers that already scan it should
    pass ``estimate``.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*keys).agg(*measures)
            if measures
            else subset_df.select(*keys).distinct()
        )

    if estimate is None:
        estimate = estimate_from_sample(
            df.sample(fraction=1 / _SAMPLE_ONE_IN, seed=0), keys
        )
    num_partitions = estimate_task_count(
        df.sparkSession, estimate.bytes * _HASH_TABLES_PER_TASK
    )
    if not estimate.hot_hashes:
        return aggregate(df.repartition(num_partitions, *keys))
    is_hot = F.xxhash64(*keys).isin(sorted(estimate.hot_hashes))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        aggregate(df.filter(is_hot))
    )


def is_sampled() -> Column:
    """Return a predicate that samples the rows used to compute an :class:`AggregationEstimate`."""
    return F.rand(seed=0) < 1 / _SAMPLE_ONE_IN


def estimate_from_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> AggregationEstimate:
    """Extrapolate an estimate for the full dataset from a sample selected by :func:`is_sampled`."""
    is_hot = F.col("rows") * _SAMPLE_ONE_IN >= _HOT_KEY_ROWS
    sampled_bytes, hot_hashes = (
        sample_df.select(*_hash_and_bytes(keys))
        .groupBy("hash")
        .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .agg(F.sum("bytes"), F.collect_list(F.when(is_hot, F.col("hash"))))
        .first()
    )
    return AggregationEstimate(
        (sampled_bytes or 0) * _SAMPLE_ONE_IN, frozenset(hot_hashes)
    )


def observe_estimate(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], AggregationEstimate]]:
    """Return ``df`` with an observation attached, and a function that returns its estimate.

    The function blocks until the DataFrame has been written. The estimate comes from that write's observed metrics,
    whose size does not grow with the row count.
    """
    observation = Observation()
    sample_col = make_unique_name("drawn", df.columns)
    observed_df = df.withColumn(
        sample_col, F.when(is_sampled(), F.struct(*_hash_and_bytes(keys)))
    ).observe(
        observation,
        (
            F.count("*")
            * F.coalesce(F.avg(f"{sample_col}.bytes"), F.lit(_ROW_OVERHEAD_BYTES))
        )
        .cast("long")
        .alias("bytes"),
        F.expr(f"approx_top_k({sample_col}.hash, {_MAX_TRACKED_HOT_KEYS})").alias(
            "frequent"
        ),
    )

    def get_estimate() -> AggregationEstimate:
        metrics = observation.get
        hot_hashes = {
            key_hash
            for key_hash, count in metrics["frequent"]
            if count * _SAMPLE_ONE_IN >= _HOT_KEY_ROWS
        }
        # Unsampled rows are counted under null.
        return AggregationEstimate(metrics["bytes"], frozenset(hot_hashes - {None}))

    return observed_df.drop(sample_col), get_estimate


def _hash_and_bytes(keys: Sequence[str]) -> tuple[Column, Column]:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return F.xxhash64(*keys).alias("hash"), row_bytes.alias("bytes")
