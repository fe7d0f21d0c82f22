"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.names import make_unique_name
from quayside.session import checkpoint

MAX_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast hash table, on top of the row's size as a string.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class LookupJoin:
    """Callable that joins a DataFrame to ``lookup`` using the given join type."""

    lookup: DataFrame
    keys: list[str]
    is_broadcast: bool

    def __call__(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_broadcast:
            return rows.join(F.broadcast(self.lookup), self.keys, how)
        return join_lookup(rows, self.lookup, self.keys, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key and is not reshuffled, which leaves the hot key in one task. Adding
    the key's hash to the join keys forces that shuffle. Spark still broadcasts the lookup if it is small at runtime.
    """
    hash_col = make_unique_name("_key_hash", rows.columns + lookup_df.columns)
    left_df, right_df = (
        df.withColumn(hash_col, F.xxhash64(*keys)) for df in (rows, lookup_df)
    )
    return left_df.join(right_df, [*keys, hash_col], how).drop(hash_col)


def prepare_lookup_join(
    lookup_df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES
) -> LookupJoin:
    """Checkpoint ``lookup_df`` and return a join that broadcasts it only if its size is within ``max_bytes``."""
    checkpointed_df = checkpoint(lookup_df)
    (size_bytes,) = checkpointed_df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
    ).first()
    return LookupJoin(checkpointed_df, list(keys), (size_bytes or 0) <= max_bytes)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    salts: int = 64,
) -> DataFrame:
    """Join ``rows`` to a low-cardinality lookup, salting on ``row_id`` to spread each key over ``salts`` tasks.

    AQE detects skew by compressed size, so it misses a hot key whose rows are similar and compress well.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(row_id), salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest version on or before each row's ``date_col``, or null if there is none.

    If several versions share a date, the greatest value is used. Both sides are first aggregated to one row per key
    and date, so the forward-fill window holds at most one row per date for each key, regardless of skew.
    """
    requested_df = rows.select(key, date_col, F.lit(True).alias("_asked"))
    timeline_df = (
        requested_df.unionByName(
            versions_df.select(key, date_col, value_col), allowMissingColumns=True
        )
        .filter(F.col(key).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(key, date_col)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_df = (
        timeline_df.withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(window)
        )
        .filter("_asked")
        .drop("_asked")
    )
    return join_lookup(rows, as_of_df, [key, date_col], "left")
