"""Tests for streaming jobs under restarts, micro-batch replays and schema drift."""

import gzip
import os
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside.filesystem import FileSystem
from quayside.functions.names import original_name
from quayside.jobs.maintenance import compact, find_expired_folders
from quayside.session import create_report_df
from quayside.sources.feeds import SCHEMAS
from quayside.sources.landing import fetch_lines
from quayside.streaming import events, landing, products
from quayside.streaming.sinks import create_streaming_session
from quayside.tables import Table
from quayside.tables.appends import append_batch, list_pending_folders
from tests.compare import row_multiset, collect_row_counts

PROCESSING_TIME_TRIGGER = {"processingTime": "100 milliseconds"}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a feed's source directory and reads that directory as a stream."""

    def append_rows(feed, *rows):
        source_dir = str(tmp_path / feed)
        spark.createDataFrame(list(rows), SCHEMAS[feed]).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
        return (
            create_streaming_session(spark)
            .readStream.schema(SCHEMAS[feed])
            .parquet(source_dir)
        )

    return append_rows


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that runs a query and fails it after a table write, before Spark commits the micro-batch."""

    def run(start_query, method_name="publish"):
        original_method = getattr(Table, method_name)

        def failing_method(table, *args, **kwargs):
            original_method(table, *args, **kwargs)
            raise RuntimeError("died after the write")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died after the write"
        ):
            patch.setattr(Table, method_name, failing_method)
            start_query().awaitTermination()

    return run


def event(timestamp, delivery_day, user_id="u"):
    return user_id, "view", timestamp, None, None, date(2026, 1, delivery_day)


def test_replayed_batch_is_counted_once(lakehouse, arrive, crash_after_write):
    stream_df = arrive(
        "user_events",
        event("2026-01-01T10:00:00Z", 1),
        event("2031-01-01T00:00:00Z", 1),
    )
    crash_after_write(lambda: events.count_hourly_activity(lakehouse, stream_df))
    events.count_hourly_activity(
        lakehouse, arrive("user_events", event("2026-01-01T10:59:59Z", 9))
    ).awaitTermination()
    counts_df = lakehouse.analytics(events.HOURLY_ACTIVITY_TABLE).read()
    assert collect_row_counts(counts_df, "month", "row_count") == row_multiset(
        (date(2026, 1, 1), 2), (date(2031, 1, 1), 1)
    )


def test_product_upsert_is_idempotent_on_replay(lakehouse, arrive, crash_after_write):
    newer, older = (
        ("p", name, 5.0, None, None, date(2026, 1, day))
        for name, day in [("new", 2), ("old", 1)]
    )
    stream_df = arrive("product_snapshots", newer)
    crash_after_write(lambda: products.upsert_products(lakehouse, stream_df))
    products.upsert_products(
        lakehouse, arrive("product_snapshots", older)
    ).awaitTermination()
    assert collect_row_counts(
        lakehouse.transactions(products.LATEST_PRODUCTS_TABLE).read()
    ) == row_multiset(newer)


def test_deduplication_state_survives_restart(lakehouse, arrive):
    first_query = events.deduplicate_events(
        lakehouse, arrive("user_events", event("2031-01-01T00:00:00Z", 1, None))
    )
    first_query.awaitTermination()
    next_batch = [
        event("2031-01-01T00:00:00Z", 30, None),
        event("1999-01-01T00:00:00Z", 30),
    ]
    events.deduplicate_events(
        lakehouse, arrive("user_events", *next_batch)
    ).awaitTermination()

    unique_df = lakehouse.transactions(events.UNIQUE_EVENTS_TABLE).read()
    assert collect_row_counts(unique_df, "user_id", "ingested_date") == row_multiset(
        (None, "2026-01-01"), ("u", "2026-01-30")
    )
    assert re.search("rocksdb", str(first_query.lastProgress))


@pytest.mark.parametrize("last_step", ["publish", "set_bookmarks"])
def test_late_events_do_not_modify_closed_hourly_windows(
    lakehouse, arrive, crash_after_write, last_step
):
    stream_df = arrive(
        "user_events",
        event("2026-01-01T10:00:00Z", 1, "punctual"),
        event("2031-01-01T00:00:00Z", 1, "clock in the future"),
        event("2026-01-01T22:00:00Z", 2, "within the delay"),
        event("2026-01-01T21:59:59Z", 2, "just too late"),
        event("n/a", 2, "no time"),
    )
    crash_after_write(lambda: events.route_late_events(lakehouse, stream_df), last_step)
    next_batch = [
        event("2026-01-01T10:00:00Z", 1, "old delivery"),
        event("2026-01-02T10:00:00Z", 2, "open hour"),
    ]
    events.route_late_events(
        lakehouse, arrive("user_events", *next_batch)
    ).awaitTermination()

    on_time_df = lakehouse.transactions(events.ON_TIME_EVENTS_TABLE).read()
    assert collect_row_counts(on_time_df, "user_id") == row_multiset(
        ["punctual"], ["clock in the future"], ["within the delay"], ["open hour"]
    )
    assert collect_row_counts(
        lakehouse.transactions(events.LATE_EVENTS_TABLE).read(), "user_id", "reason"
    ) == row_multiset(
        ("just too late", "late"), ("old delivery", "late"), ("no time", "bad_time")
    )


def test_large_interval_is_written_by_multiple_tasks(
    spark, lakehouse, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    columns = [
        "md5(string(id)) AS user_id",
        "'2026-01-01T10:00:00Z' AS timestamp",
        "DATE '2026-01-01' AS data_interval",
    ]
    spark.range(0, 8000, 1, 8).selectExpr(*columns).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = (
        create_streaming_session(spark)
        .readStream.schema(SCHEMAS["user_events"])
        .parquet(str(tmp_path / "inbox"))
    )
    events.route_late_events(lakehouse, stream_df).awaitTermination()
    assert (
        len(lakehouse.transactions(events.ON_TIME_EVENTS_TABLE).read().inputFiles()) > 1
    )


def test_running_csv_stream_evolves_schema_on_header_change(
    lakehouse, land, landing_root, crash_after_write
):
    land("d1/feed", {"0.csv": "id,units\n1,5\n", "1.csv": "never_filled\n"})
    crash_after_write(lambda: landing.stream_csv_files(lakehouse, landing_root, "feed"))
    query = landing.stream_csv_files(
        lakehouse, landing_root, "feed", PROCESSING_TIME_TRIGGER
    )
    try:
        query.processAllAvailable()
        staging_dir = land(
            "_incoming/feed", {"0.csv": "note,id\nx,2\n", "1.csv": "id,Units\n3,7\n"}
        )
        Path(staging_dir).parent.rename(Path(landing_root, "d2"))
        query.processAllAvailable()
    finally:
        query.stop()

    table = lakehouse.raw("feed")
    assert list(map(original_name, table.schema().names)) == [
        "id",
        "units",
        "Units",
        "note",
    ]
    assert collect_row_counts(
        table.read(), *table.schema().names, "ingested_date"
    ) == row_multiset(
        ("1", "5", None, None, "d1"),
        ("2", None, None, "x", "d2"),
        ("3", None, "7", None, "d2"),
    )


def test_files_are_loaded_exactly_once_regardless_of_mtime(
    lakehouse, land, landing_root
):
    land("d2/feed", {"0.json": '{"id": 1}'})
    landing.stream_json_files(
        lakehouse, landing_root, "feed", ["id"]
    ).awaitTermination()
    os.utime(Path(land("d1/feed", {"0.json": '{"id": 1}'}), "0.json"), (1e9, 1e9))
    for _ in range(2):
        landing.stream_json_files(
            lakehouse, landing_root, "feed", ["id"]
        ).awaitTermination()
    assert collect_row_counts(
        lakehouse.raw("feed").read(), "id", "ingested_date"
    ) == row_multiset(("1", "d1"), ("1", "d2"))


def test_column_case_variants_are_independent_of_arrival_order(
    lakehouse, land, landing_root
):
    files = {"lower.csv": "rating\n1\n", "upper.csv": "Rating,ingested_date\n2,x\n"}
    for feed, arrival_order in {
        "one": sorted(files),
        "other": sorted(files, reverse=True),
    }.items():
        for name in arrival_order:
            land(f"d1/{feed}", {name: files[name]})
            landing.stream_csv_files(lakehouse, landing_root, feed).awaitTermination()
        raw_df = lakehouse.raw(feed).read()
        assert list(map(original_name, sorted(raw_df.columns))) == [
            "Rating",
            "ingested_date",
            "rating",
        ]
        assert collect_row_counts(raw_df, *sorted(raw_df.columns)) == row_multiset(
            (None, "d1", "1"), ("2", "d1", None)
        )


def test_append_retry_recovers_from_failure_between_file_moves(
    spark, lakehouse, monkeypatch
):
    table = lakehouse.raw("feed")
    df = spark.range(0, 4, 1, 4).selectExpr("id", "'d1' AS ingested_date")
    original_move = FileSystem.move
    allowed_calls = iter(range(2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FileSystem,
            "move",
            lambda *args: (
                original_move(*args) if next(allowed_calls, None) is not None else 1 / 0
            ),
        )
        append_batch(table, df, "first")
    assert (
        table.read().count() == 2
        and list_pending_folders(table)
        and not find_expired_folders(table)
    )
    for batch_name in ("first", "first", "second"):
        append_batch(table, df, batch_name)
    assert collect_row_counts(table.read()) == collect_row_counts(df.union(df))


def test_files_are_loaded_exactly_once_despite_duplicate_notifications_and_crash(
    lakehouse, land, arrive, tmp_path, monkeypatch
):
    def notify(*file_names):
        notifications_df = arrive(
            "bucket_listing",
            *({"object_key": f"landing/d1/feed/{name}"} for name in file_names),
        )
        landing.stream_files_from_notifications(
            lakehouse, str(tmp_path), "feed", ["id"], notifications_df
        ).awaitTermination()

    def fail_after_ledger_write(table, *args, **kwargs):
        append_batch(table, *args, **kwargs)
        assert table.short_name == "feed", "died after the ledger"

    land(
        "d1/feed",
        {
            "a.json": '{"id": "a"}\r\n \ncut off',
            "b.json": '{"id": "b"}',
            "unnoticed.json": '{"id": "c"}',
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died after the ledger"
    ):
        patch.setattr(landing, "append_batch", fail_after_ledger_write)
        notify("a.json", "a.json", "_hidden.json", "retry/a.json")
    notify("a.json", "b.json")
    assert collect_row_counts(lakehouse.raw("feed").read()) == row_multiset(
        ("a", None, "d1"), (None, "cut off", "d1"), ("b", None, "d1")
    )


def test_fetch_lines_preserves_lines_across_block_boundaries(spark, land):
    lines = ["é" * length for length in range(1, 9)]
    body = "\N{ZERO WIDTH NO-BREAK SPACE}" + "\n".join(lines)
    files = {"plain": body, "packed.gz": gzip.compress(body.encode()), "empty": ""}
    lines_df = fetch_lines(
        create_report_df(spark, zip(files), "object_key string"),
        land("d1/feed", files),
        block_bytes=5,
    )
    assert collect_row_counts(lines_df) == row_multiset(
        *((key, line) for key in ("plain", "packed.gz") for line in lines)
    )
