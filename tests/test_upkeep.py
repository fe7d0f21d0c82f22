"""Tests for late-arriving files, feed rules, erasure and incremental curation of raw intervals."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside import FeedRules, Lakehouse, TableConflict, curate, load_table
from quayside.errors import ColumnNameConflictError, TypeConflictError
from quayside.jobs import events
from quayside.jobs.maintenance import find_expired_folders, rollback_last_load
from quayside.jobs.schema_watch import get_original_column_names
from quayside.operators.evolution import widen_numeric_types
from quayside.plans import analytics_sql, curated_sql, upkeep
from quayside.plans.shared_sql import csv_cells
from quayside.sources.feeds import DATASET_TO_FEED, to_raw_layout, read_feed
from quayside.tables import Table
from quayside.tables.load_log import read_log
from tests.compare import assert_matches_sql, row_multiset, collect_row_counts, run_sql

DAY_1 = "2026-01-01"
DAY_2 = "2026-01-02"
DAY_3 = "2026-01-03"


@pytest.fixture
def table(lakehouse):
    return lakehouse.raw("feed")


@pytest.fixture
def load(table, land):
    def load_json(day, text, **rules):
        return load_table(
            table,
            land(f"{day}/feed", {"0.json": text}),
            day,
            "json",
            rules=FeedRules(**rules),
        )

    return load_json


@pytest.mark.parametrize(
    ("stored", "landed", "expected"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "smallint", "bigint"),
        ("bigint", "float", "double"),
        ("double", "decimal(10,2)", "double"),
        ("int", "decimal(4,3)", "decimal(13,3)"),
        ("decimal(38,0)", "decimal(4,3)", "double"),
        ("string", "double", "string"),
        (
            "struct<a:array<int>,b:int>",
            "struct<a:array<double>,c:int>",
            "struct<a:array<double>,b:int>",
        ),
        ("map<string,int>", "map<string,bigint>", "map<string,bigint>"),
    ],
)
def test_widen_numeric_types_returns_common_type(spark, stored, landed, expected):
    assert (
        widen_numeric_types(
            DataType.fromDDL(stored), DataType.fromDDL(landed)
        ).simpleString()
        == expected
    )


def test_truncated_fractions_are_reported_and_widening_preserves_them(table, load):
    load(DAY_1, '{"unit.price": 7, "box": {"sides": [1]}}')
    fractional_record = '{"unit.price": 7.5, "box": {"sides": [0.5]}}'
    assert load(DAY_2, fractional_record).narrowed == ["box", "unit.price"]
    assert collect_row_counts(table.read()) == row_multiset(
        ([[1]], 7, DAY_1), ([[0]], 7, DAY_2)
    )
    assert collect_row_counts(
        read_log(table), "ingested_date", "narrowed"
    ) == row_multiset((DAY_1, []), (DAY_2, ["box", "unit.price"]))

    assert load(DAY_2, fractional_record, widen_numbers=True).narrowed == []
    assert collect_row_counts(table.read()) == row_multiset(
        ([[1.0]], 7.0, DAY_1), ([[0.5]], 7.5, DAY_2)
    )


@pytest.mark.parametrize("batch", ['{"id": 0.5}', '{"n": 0.5, "id": "text"}'])
def test_rejected_batch_does_not_widen_schema(table, load, batch):
    load(DAY_1, '{"id": 9007199254740993, "n": 1}')
    with pytest.raises(TypeConflictError, match="id"):
        load(DAY_2, batch, widen_numbers=True)
    assert table.schema().simpleString() == "struct<id:bigint,n:bigint>"


def test_renamed_field_maps_to_original_column(table, load):
    renames = {"Units": "units", "author": "user"}
    load(DAY_1, '{"units": 1, "user": "a"}', renames=renames)
    assert load(DAY_2, '{"Units": 2, "author": "b"}', renames=renames).added == {}
    with pytest.raises(ColumnNameConflictError, match="twice"):
        load(DAY_3, '{"user": "c", "author": "d"}', renames=renames)
    with pytest.raises(ColumnNameConflictError, match="twice"):
        load(DAY_3, '{"units": 3}\n{"Units": 4}', renames=renames)
    assert collect_row_counts(table.read()) == row_multiset(
        (1, "a", DAY_1), (2, "b", DAY_2)
    )


def test_rename_chains_resolve_to_original_name_unless_ambiguous(spark):
    candidates = [
        ("t", "d4", "c", "a", True),
        ("t", "d3", "b", "c", True),
        ("t", "d2", "a", "b", True),
        ("t", "d2", "a", "unrelated", False),
        ("u", "d2", "x", "y", True),
        ("u", "d2", "x", "z", True),
    ]
    columns = ["table_name", "data_interval", "old_name", "new_name", "likely_rename"]
    assert get_original_column_names(spark.createDataFrame(candidates, columns)) == {
        "t": {"b": "a", "c": "a"}
    }


def test_detects_and_reverts_both_csv_feed_column_renames(spark, data_dir):
    expected_sql = f"""
        WITH cells AS (
            SELECT * REPLACE (replace(lower(column_name), 'reviewer_id', 'user_id') AS column_name)
            FROM ({csv_cells("table_name IN ('dataset_c', 'dataset_e')")})
        ), fills AS (
            SELECT table_name, data_interval AS ingested_date, column_name, count(*) AS records,
                   count(value) AS filled, min(value) AS min_value, max(value) AS max_value
            FROM cells GROUP BY ALL
        )
        SELECT table_name, ingested_date, column_name, row_count, coalesce(filled, 0) AS filled_count,
               min_value, max_value
        FROM (SELECT table_name, ingested_date, max(records) AS row_count FROM fills GROUP BY ALL)
        JOIN (SELECT DISTINCT table_name, column_name FROM fills) USING (table_name)
        LEFT JOIN fills USING (table_name, ingested_date, column_name)"""
    assert_matches_sql(
        upkeep.ingest_renamed_columns(spark, data_dir), data_dir, expected_sql
    )


def test_rollback_fails_after_replaced_files_are_deleted(table, load, monkeypatch):
    load(DAY_1, '{"id": 1}')
    load(DAY_1, '{"id": 2}')
    expired_folders = find_expired_folders(table)
    original_exists = table.files.exists
    monkeypatch.setattr(
        table.files,
        "exists",
        lambda path: path not in expired_folders and original_exists(path),
    )
    with pytest.raises(TableConflict, match="cleaned up"):
        rollback_last_load(table)
    assert collect_row_counts(table.read()) == row_multiset((2, DAY_1))


def test_incremental_curation_matches_full_build(spark, lakehouse, odd_dir):
    days = [date(2026, 1, day) for day in range(1, 14)]
    for batch_days in (days[:4], days[4:]):
        for dataset, feed in DATASET_TO_FEED.items():
            batch_df = read_feed(spark, odd_dir, feed).filter(
                F.col("data_interval").isin(batch_days)
            )
            lakehouse.raw(dataset).overwrite_partitions(to_raw_layout(batch_df))
        curate(lakehouse, batch_days)

    expected_sql_by_table = {
        lakehouse.transactions("events"): curated_sql.CLEAN_EVENTS,
        lakehouse.transactions("products"): curated_sql.CURRENT_PRODUCTS,
        lakehouse.transactions("product_history"): curated_sql.PRODUCT_VERSIONS,
        lakehouse.transactions("reviews"): curated_sql.CURRENT_REVIEWS,
        lakehouse.transactions("order_lines"): curated_sql.ORDER_LINES,
        lakehouse.analytics("daily_activity"): analytics_sql.DAILY_ACTIVITY,
        lakehouse.analytics("product_ratings"): analytics_sql.PRODUCT_RATINGS,
        lakehouse.analytics("session_summary"): analytics_sql.SESSION_SUMMARY,
    }
    for curated_table, sql in expected_sql_by_table.items():
        assert_matches_sql(
            curated_table.read().select(run_sql(odd_dir, sql).column_names),
            odd_dir,
            sql,
        )
    rejected_df = events.get_rejected_events(read_feed(spark, odd_dir, "user_events"))
    assert collect_row_counts(
        lakehouse.transactions("events_rejected").read(), *rejected_df.columns
    ) == collect_row_counts(rejected_df)


def test_curating_redelivery_removes_records_unique_to_replaced_partition(
    spark, lakehouse
):
    def write_raw_interval(target_lakehouse, interval, *event_days):
        """Overwrite the interval's raw partitions with one event, product and review per given day of January."""
        df = spark.createDataFrame(
            [(f"2026-01-{day:02}T10:00:00Z",) for day in event_days], "timestamp string"
        )
        id_columns = {name: F.col("timestamp") for name in ("product_id", "review_id")}
        constants = {
            "user_id": "u",
            "action": "view",
            "rating": "5",
            "ingested_date": f"2026-01-0{interval}",
        }
        for dataset in ("dataset_a", "dataset_b", "dataset_c"):
            target_lakehouse.raw(dataset).overwrite_partitions(
                df.withColumns(id_columns | {k: F.lit(v) for k, v in constants.items()})
            )

    def curate_and_collect(target_lakehouse, *intervals):
        curate(
            target_lakehouse,
            [date(2026, 1, day) for day in intervals],
            ["events", "daily_activity", "products", "reviews"],
        )
        tables = [
            *map(target_lakehouse.transactions, ["events", "products", "reviews"])
        ]
        return [
            collect_row_counts(curated_table.read())
            for curated_table in [
                *tables,
                *map(target_lakehouse.analytics, ["daily_activity", "daily_actions"]),
            ]
        ]

    for interval, event_days in {1: [10, 11], 2: [10, 12, 13], 3: [10, 13]}.items():
        write_raw_interval(lakehouse, interval, *event_days)
    curate_and_collect(lakehouse, 1, 2, 3)
    unaffected_folders = lakehouse.transactions("events").folders(
        ["event_date=2026-01-11"]
    )
    write_raw_interval(lakehouse, 2, 14)

    fresh_lakehouse = Lakehouse.scratch(spark)
    for dataset in ("dataset_a", "dataset_b", "dataset_c"):
        fresh_lakehouse.raw(dataset).overwrite(lakehouse.raw(dataset).read())
    assert (
        curate_and_collect(lakehouse, 2)
        == curate_and_collect(fresh_lakehouse, 1, 2, 3)
        == curate_and_collect(lakehouse, 2)
    )
    assert (
        lakehouse.transactions("events").folders(unaffected_folders)
        == unaffected_folders
    )
