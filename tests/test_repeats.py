"""Event deduplication must match a plain aggregation while keeping task size bounded as the feed grows."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside import session
from quayside.jobs import events, quality
from quayside.operators.repeats import (
    estimate_from_sample,
    observe_estimate,
    aggregate_by_key,
    is_sampled,
)
from quayside.sources.feeds import SCHEMAS
from tests.compare import row_multiset, plan_of, collect_row_counts


def make_unique_events(spark, count):
    """Generate synthetic events with no duplicates."""
    return spark.range(0, count, 1, 2).selectExpr(
        "concat('u_', id % 1000) AS user_id",
        "if(id % 2 = 0, 'view', 'click') AS action",
        "concat('2026-01-0', 1 + id % 3, 'T10:00:00Z') AS timestamp",
        "md5(string(id)) AS session_id",
        "if(id % 5 = 0, 'tablet', 'mobile') AS device",
        "date_add(DATE '2026-01-03', int(id % 2)) AS data_interval",
    )


@pytest.mark.parametrize(
    "job",
    [
        events.daily_activity,
        events.typed_events,
        events.distinct_events,
        quality.resent_events,
    ],
)
def test_deduplication_scales_shuffle_partitions_and_skips_map_side_aggregation(
    spark, monkeypatch, job
):
    def count_shuffle_partitions(num_events):
        plan = plan_of(job(make_unique_events(spark, num_events)))
        num_partitions, child_node = re.search(
            r"Exchange hashpartitioning\(user_id#.*, (\d+)\),.*\n(.*)", plan
        ).groups()
        assert "Aggregate" not in child_node
        return int(num_partitions)

    monkeypatch.setattr(session, "MAX_TASK_BYTES", 1 << 20)
    assert count_shuffle_partitions(50_000) >= 3 * count_shuffle_partitions(5_000)


@pytest.mark.parametrize("measured", [True, False])
def test_only_hot_keys_are_aggregated_before_shuffle(spark, measured):
    id_col = F.col("id")
    keys = [
        F.when(id_col % 3 > 0, id_col % 500).alias("a"),
        F.when(id_col % 3 == 1, "").alias("b"),
    ]
    df = spark.range(0, 400_000, 1, 4).select(*keys, id_col)
    agg_exprs = (
        [F.count("*").alias("copies"), F.min(id_col).alias("first")] if measured else []
    )
    aggregated_df = aggregate_by_key(df, ["a", "b"], *agg_exprs)

    expected_df = (
        df.groupBy("a", "b").agg(*agg_exprs)
        if measured
        else df.select("a", "b").distinct()
    )
    assert aggregated_df.columns == expected_df.columns and collect_row_counts(
        aggregated_df
    ) == collect_row_counts(expected_df)
    (hot_hash,) = df.filter(id_col == 0).select(F.xxhash64("a", "b")).first()
    plan = plan_of(aggregated_df)
    assert re.search(
        rf"REPARTITION_BY_NUM.*\n.*Project.*\n.*Filter NOT .* = {hot_hash}\)", plan
    )
    assert re.search(
        rf"ENSURE_REQUIREMENTS.*\n.*HashAggregate.*\n.*Project.*\n.*Filter .* = {hot_hash}\)",
        plan,
    )


@pytest.mark.parametrize("count", [0, 400_000])
def test_observed_estimate_matches_sample_estimate_and_preserves_rows(
    spark, tmp_path, count
):
    id_col = F.col("id")
    df = spark.range(0, count, 1, 4).select(
        F.when(id_col % 4 > 0, id_col).alias("a"), F.lit("").alias("drawn")
    )
    observed_df, get_estimate = observe_estimate(df, df.columns)
    observed_df.write.parquet(str(tmp_path / "rows"))

    estimate = get_estimate()
    expected = estimate_from_sample(df.filter(is_sampled()), df.columns)
    assert estimate.hot_hashes == expected.hot_hashes and len(
        estimate.hot_hashes
    ) == min(count, 1)
    assert estimate.bytes == pytest.approx(expected.bytes, rel=0.15)
    written_df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        written_df.columns == df.columns
        and written_df.count() == count
        and written_df.exceptAll(df).isEmpty()
    )


def test_daily_activity_counts_users_without_per_user_sets(spark):
    day_1, day_2, day_3 = (date(2026, 1, day) for day in (1, 2, 3))
    raw_events = [
        ("a", "view", "1", day_1),
        ("a", "view", "1", day_3),
        ("a", " View", "1", day_2),
    ]
    raw_events += [
        ("b", "view", "2", day_2),
        (None, "view", "3", day_1),
        (None, None, "4", day_3),
    ]
    rows = [
        (user_id, action, "2026-01-01T10:00:00Z", session_id, None, interval)
        for user_id, action, session_id, interval in raw_events
    ]
    activity_df = events.daily_activity(
        spark.createDataFrame(rows, SCHEMAS["user_events"])
    )

    assert collect_row_counts(activity_df) == row_multiset(
        (day_1, "view", "unknown", 4, 2, [day_1, day_2]),
        (day_1, "unknown", "unknown", 1, 0, [day_3]),
    )
    assert not re.search(
        r"(ObjectHash|Sort)Aggregate\(keys?=\[[^]]*user_id", plan_of(activity_df)
    )
