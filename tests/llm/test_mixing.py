"""Tests for source mixing with Poisson resampling."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from quayside.llm import runs
from quayside.llm.mixing import (
    mix_sources,
    poisson_quantile,
    build_poisson_cdf,
    compute_sampling_rates,
)
from quayside.session import create_report_df
from tests.compare import plan_of, collect_row_counts
from tests.llm.samples import (
    make_documents_df,
    read_exported_rows,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus: a huge source, a small one with longer texts, a two-document one, and null sources."""
    doc_id = F.col("id")
    source = (
        F.when(doc_id < 2, "tiny")
        .when(doc_id < 1000, "small")
        .when(doc_id < 18_000, "huge")
    )
    text = F.when(source == "small", "longer text").otherwise("text")
    return spark.range(20_000).select(
        doc_id.alias("doc_id"), text.alias("text"), source.alias("source")
    )


def test_poisson_quantile_inverts_cdf_across_rates(spark):
    cases = [
        (rate, prob)
        for rate in (1e-9, 0.3, 1.0, 7.5, 120.0, 5000.0)
        for prob in (1e-9, 0.2, 0.5, 0.999999)
    ]
    df = create_report_df(spark, cases, "rate double, share double").withColumn(
        "table", build_poisson_cdf(F.col("rate"))
    )
    for rate, prob, count in df.select(
        "rate", "share", poisson_quantile(F.col("table"), F.col("share"))
    ).collect():
        cdf = [
            0,
            *accumulate(
                math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
                for k in range(count + 1)
            ),
        ]
        assert cdf[-2] < prob <= cdf[-1]


def test_mix_matches_source_weights_and_is_shuffled(lopsided):
    rates_df = compute_sampling_rates(
        lopsided, {"tiny": 1, "small": 2, None: 1, "absent": 5}, epochs=2
    )
    mixed_rows = mix_sources(lopsided, rates_df).collect()
    chars_by_source = Counter()
    for row in mixed_rows:
        chars_by_source[row.source] += len(row.text)
    total_chars = 2 * (998 * 11 + 19_002 * 4)
    assert chars_by_source == pytest.approx(
        {"tiny": total_chars / 4, "small": total_chars / 2, None: total_chars / 4},
        rel=0.04,
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row["copy"]) for row in mixed_rows} == {
        (doc_id, n + 1) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    assert all(a.shuffle_key <= b.shuffle_key for a, b in pairwise(mixed_rows))
    assert sum(a.source != b.source for a, b in pairwise(mixed_rows)) > 0.6 * len(
        mixed_rows
    )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(lopsided, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rates_df = compute_sampling_rates(lopsided)
    broadcast_df = mix_sources(lopsided, rates_df)
    shuffle_join_df = mix_sources(
        lopsided.repartition(3), rates_df, max_broadcast_bytes=0
    )
    assert (
        broadcast_df.collect()
        == shuffle_join_df.collect()
        != mix_sources(lopsided, rates_df, seed=1).collect()
    )
    assert "Broadcast" in plan_of(broadcast_df) and not re.search(
        "Broadcast|Python|Pandas|Arrow", plan_of(shuffle_join_df)
    )


def test_edge_case_rows_are_replicated_unchanged(spark):
    df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows()), "rate", "size", "draw", "copy"
    )
    mixed_df = mix_sources(df, compute_sampling_rates(df, temperature=1, epochs=30))
    assert set(collect_row_counts(mixed_df.drop("copy", "shuffle_key"))) == set(
        collect_row_counts(df.drop("copy"))
    )
    assert set(
        collect_row_counts(mixed_df.where("text = 'a repeated row'")).values()
    ) == {2}


def test_empty_weights_return_no_rows_and_negative_weights_raise(spark):
    df = make_documents_df(spark, ["a"])
    assert mix_sources(df, compute_sampling_rates(df, {})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(df, {"src0": -1})


def test_mixing_exported_documents_roughly_preserves_row_count(spark, shop_dir):
    original_rows = {
        tuple(row.values()) for row in read_exported_rows(shop_dir, "documents")
    }
    mixed_rows = runs.mix_documents(spark, shop_dir).collect()
    assert {row[:5] for row in mixed_rows} <= original_rows and len(
        mixed_rows
    ) == pytest.approx(len(original_rows), rel=0.1)


def test_heavily_duplicated_row_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    df = spark.range(0, 24_000, 1, 12).select(
        doc_id, F.lit("text").alias("text"), F.lit("web").alias("source")
    )
    rates_df = spark.range(1).select(
        F.lit("web").alias("source"), F.lit(1.0).alias("rate")
    )
    mixes = (
        mix_sources(df, rates_df, seed=seed)
        .select("doc_id", F.spark_partition_id())
        .collect()
        for seed in range(9)
    )
    mixed_rows = next(
        rows for rows in mixes if sum(row.doc_id is None for row in rows) == 8000
    )
    assert (
        max(Counter(partition_id for _, partition_id in mixed_rows).values())
        < len(mixed_rows) / 5
    )
