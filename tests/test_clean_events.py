"""Tests that clean events are built and refreshed with few scans of the input. All events are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside import Lakehouse, session
from quayside.jobs import events
from quayside.sources.feeds import SCHEMAS
from quayside.tables import Table
from tests.compare import plan_of, collect_row_counts
from tests.test_repeats import make_unique_events

FIRST, SECOND = date(2026, 1, 3), date(2026, 1, 4)


def test_sampling_adds_no_extra_scan_of_new_events(spark, lakehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def make_partition(interval):
        """Build a partition that is pruned from queries for other intervals, as in a raw table."""
        df = make_unique_events(spark, 500)
        return df.mapInArrow(count_rows, df.schema).withColumn(
            "data_interval", F.lit(interval)
        )

    feed_df = make_partition(FIRST).union(make_partition(SECOND))
    events.build_clean_events(lakehouse, feed_df)
    assert rows_read.value == 2 * 1000

    # A refresh needs one more scan to find the dates affected by the new events.
    rows_read.value = 0
    events.refresh_clean_events(lakehouse, feed_df, [FIRST, SECOND])
    assert rows_read.value == 3 * 1000


def test_shared_sample_estimates_size_and_detects_hot_keys_in_old_and_new_intervals(
    spark, lakehouse, monkeypatch
):
    hot_events_df = (
        make_unique_events(spark, 2).crossJoin(spark.range(0, 100_000, 1, 2)).drop("id")
    )
    feed_df = make_unique_events(spark, 20_000).union(hot_events_df)
    original_stage, plans = Table.stage, []

    def capture_plan_and_stage(table, df, **options):
        if table.short_name == "events":
            plans.append(plan_of(df))
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", capture_plan_and_stage)
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 4 << 20)
    clean_table = events.build_clean_events(lakehouse, feed_df)
    events.refresh_clean_events(lakehouse, feed_df, [SECOND])

    key_hash = F.xxhash64("user_id", "action", "event_time", "session_id", "device")
    hot_hashes = clean_table.read().filter("copies = 100001").select(key_hash).collect()
    assert len(plans) == len(hot_hashes) == 2
    for plan in plans:
        assert all(str(hot_hash) in plan for (hot_hash,) in hot_hashes)
        assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 16


def test_shared_scan_matches_separate_scans_for_edge_cases_and_duplicates(
    spark, lakehouse
):
    timestamp = "2026-01-01T10:00:00Z"
    edge_cases = [
        (None, None, None),
        ("", "view", timestamp),
        ("u", " ", timestamp),
        ("u", "view", ""),
        ("u", "view", None),
    ]
    edge_cases += [
        ("u", "view", timestamp),
        ("u", " View", "2026-01-01T11:00:00+01:00"),
    ]
    rows = [
        (*event, session_id, None, interval)
        for event in edge_cases
        for session_id in (None, "")
        for interval in (FIRST, SECOND)
    ]
    # Duplicate the rows enough times that some of them are sampled.
    feed_df = spark.createDataFrame(rows * 500, SCHEMAS["user_events"]).coalesce(1)
    refreshed_lakehouse = Lakehouse.scratch(spark)
    events.build_clean_events(lakehouse, feed_df)
    events.refresh_clean_events(refreshed_lakehouse, feed_df, [FIRST, SECOND])

    expected_by_table = {
        "events": events.typed_events(feed_df),
        "events_rejected": events.get_rejected_events(feed_df),
    }
    for name, expected_df in expected_by_table.items():
        for target in (lakehouse, refreshed_lakehouse):
            assert collect_row_counts(
                target.transactions(name).read(), *expected_df.columns
            ) == collect_row_counts(expected_df)
