"""Mix sources to target weights using Poisson resampling. Runs entirely in the JVM.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's copy count is drawn
from a Poisson distribution with that mean. The draw is derived from a hash of the document, so it needs no per-source
count or ordering, and retried tasks produce the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import (
    count_less_than,
    bind_once,
    prefix_scan,
    make_temp_column_names,
)
from quayside.operators.joins import join_lookup
from quayside.session import checkpoint

_RESOLUTION = 1 << 53
# Maximum number of copies of a document generated from a single chunk row.
_COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return one row per ``source`` with its ``size`` in characters, ``target_weight`` and sampling ``rate``.

    By default, a source's weight is its size to the power of 1 / ``temperature``, which upsamples small sources. If
    ``weights`` is given, unlisted sources get weight 0. Weights are normalised to sum to 1 over the sources present.
    The mix is ``epochs`` times the size of the corpus. A null source is treated like any other, and null or empty
    text counts as size 1.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes_df = documents.groupBy("source").agg(
        F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    )
    weighted_df = checkpoint(sizes_df.withColumn("weight", weight))
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return weighted_df.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times at its source's rate, in global random order.

    ``rates`` has one row per ``source`` with its ``rate``; sources without a rate are dropped. Adds ``copy``, a
    1-based copy number, and ``shuffle_key``, the output sort key. Each draw depends on ``seed``, ``doc_id`` and
    ``text``, any of which may be null, so duplicate rows get the same number of copies. Existing columns with the
    same name as an added one are overwritten; all others are preserved. Empty input gives empty output.
    """
    source_col, cdf_col, hash_col, count_col, start_col = temp_cols = (
        make_temp_column_names(documents, "source", "table", "draw", "count", "first")
    )
    cdf_df = rates.filter(F.col("rate") > 0).select(
        F.struct("source").alias(source_col),
        build_poisson_cdf(F.col("rate")).alias(cdf_col),
        "rate",
    )
    row_bytes = (
        8 * F.size(F.col(cdf_col).cumulative)
        + F.octet_length(F.col(source_col).cast("string"))
        + 64
    )
    lookup_bytes, max_rate = cdf_df.agg(F.sum(row_bytes), F.max("rate")).first()
    hashed_df = documents.withColumns(
        {
            source_col: F.struct("source"),
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    if (lookup_bytes or 0) <= max_broadcast_bytes:
        joined_df = hashed_df.join(F.broadcast(cdf_df.drop("rate")), source_col)
    else:
        joined_df = join_lookup(hashed_df, cdf_df.drop("rate"), [source_col])

    uniform = (F.pmod(hash_col, F.lit(_RESOLUTION)) + 0.5) / _RESOLUTION
    chunks_df = joined_df.withColumn(
        count_col, poisson_quantile(F.col(cdf_col), uniform)
    ).withColumn(
        start_col,
        F.explode(
            F.when(
                F.col(count_col) > 0,
                F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK)),
            )
        ),
    )
    if (max_rate or 0) > _COPIES_PER_CHUNK:
        # A few documents make up a large share of the mix. Repartition their chunks before exploding to avoid skew.
        chunks_df = chunks_df.repartition(
            int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            hash_col,
            start_col,
        )
    copies_df = chunks_df.withColumn(
        "copy",
        F.explode(
            F.sequence(
                start_col, F.least(F.col(start_col) + _COPIES_PER_CHUNK - 1, count_col)
            )
        ),
    )
    keyed_df = copies_df.withColumn("shuffle_key", F.xxhash64(hash_col, "copy")).drop(
        *temp_cols
    )
    # Duplicate rows share a key. Breaking ties by input partition ID lets the range partitioner split them.
    return keyed_df.orderBy("shuffle_key", F.spark_partition_id())


def build_poisson_cdf(rate: Column) -> Column:
    """Build a struct of ``cumulative`` Poisson probabilities for counts starting at ``least``, given a positive mean.

    The table covers both tails until the probabilities are indistinguishable from 0 and 1 in double precision. It is
    computed from log ratios because exp(-rate) underflows for large rates.
    """
    half_width = 9 * F.sqrt(rate) + 20
    min_count = F.floor(F.greatest(rate - half_width, F.lit(0)))
    log_ratios = F.transform(
        F.sequence(min_count + 1, F.ceil(rate + half_width)),
        lambda count: F.log(rate / count),
    )
    prefix_sums = prefix_scan(
        F.transform(prefix_scan(F.array_prepend(log_ratios, 0.0)), lambda x: F.exp(x))
    )
    cumulative = bind_once(
        prefix_sums,
        lambda sums: F.transform(sums, lambda x: x / F.element_at(sums, -1)),
    )
    return F.struct(min_count.alias("least"), cumulative.alias("cumulative"))


def poisson_quantile(cdf: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative probability is at least ``probability``."""
    return cdf.least + count_less_than(cdf.cumulative, probability)
