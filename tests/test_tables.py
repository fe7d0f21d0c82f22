"""Tests for partition swaps, reader isolation, crash recovery and table maintenance."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quayside import Lakehouse, TableConflict, load_table
from quayside.errors import NotFoundError
from quayside.jobs.maintenance import (
    compact,
    find_expired_folders,
    get_partition_sizes,
    rollback_last_load,
)
from quayside.session import JobPool
from quayside.tables import Table
from quayside.tables.journal import Journal, JournalEntry
from quayside.tables.load_log import get_column_history, read_log
from quayside.tables.serving import read_latest_snapshot, enable_serving, list_snapshots
from tests.compare import row_multiset, collect_row_counts

DAY_1, DAY_2 = "2026-01-01", "2026-01-02"
OLD_STATE = row_multiset((1, DAY_1), (2, DAY_2))
NEW_STATE = row_multiset((1, None, DAY_1), (3, "x", DAY_2), (4, None, DAY_2))


@pytest.fixture
def table(lakehouse, land):
    table = lakehouse.raw("hourly_tokens")
    for day, line in {DAY_1: '{"id": 1}', DAY_2: '{"id": 2}'}.items():
        load_table(table, land(f"{day}/feed", {"0.json": line}), day, "json")
    return table


@pytest.fixture
def redeliver(table, land):
    folder = land("again/feed", {"0.json": '{"id": 3, "note": "x"}\n{"id": 4}'})
    return lambda: load_table(table, folder, DAY_2, "json")


def test_serving_view_gives_concurrent_readers_snapshot_isolation(
    spark, table, redeliver
):
    enable_serving(table)
    old_snapshot_df = read_latest_snapshot(table)
    reader_session = spark.newSession()
    observed_states = []
    with JobPool(spark, 1) as pool:
        load_future = pool.submit(redeliver)
        while not load_future.done():
            observed_states.append(
                collect_row_counts(reader_session.sql(f"FROM {table.name}_served"))
            )
        load_future.result()

    assert observed_states and all(
        state in (OLD_STATE, NEW_STATE) for state in observed_states
    )
    assert collect_row_counts(old_snapshot_df) == OLD_STATE
    assert (
        collect_row_counts(reader_session.sql(f"FROM {table.name}_served"))
        == collect_row_counts(table.read())
        == NEW_STATE
    )


@pytest.mark.parametrize(
    "line",
    ['{"box": {"a": 2}, "note": "x"}', '{"box": {"b": 2}}'],
    ids=["column", "nested"],
)
def test_serving_view_keeps_old_snapshot_until_load_completes(lakehouse, land, line):
    table = lakehouse.raw("feed")
    reader_table = lakehouse.raw("feed")
    observed_states = []
    load_table(table, land("old/feed", {"0.json": '{"box": {"a": 1}}'}), DAY_1, "json")
    enable_serving(table)
    old_rows = collect_row_counts(table.read())
    table.on_statement = lambda _: observed_states.append(
        (
            collect_row_counts(read_latest_snapshot(reader_table)),
            reader_table.read().count(),
        )
    )
    load_table(table, land("new/feed", {"0.json": line}), DAY_1, "json")
    assert len(observed_states) > 2 and all(
        state == (old_rows, 1) for state in observed_states
    )
    assert (
        collect_row_counts(read_latest_snapshot(reader_table))
        == collect_row_counts(table.read())
        != old_rows
    )


def test_retains_only_latest_snapshots_and_protects_their_files_from_expiry(
    table, redeliver
):
    enable_serving(table, kept_copies=2)
    redeliver()
    assert find_expired_folders(table) == []
    enable_serving(table, kept_copies=2)
    assert [
        collect_row_counts(snapshot.read()) for snapshot in list_snapshots(table)
    ] == [NEW_STATE, NEW_STATE]
    assert len(find_expired_folders(table)) == 1


def test_rollback_restores_rows_and_schema_from_original_files(spark, table, redeliver):
    original_files = set(table.read().inputFiles())
    redeliver()
    assert collect_row_counts(get_column_history(table)) == row_multiset(
        ("id", "bigint", DAY_1, "created"), ("note", "string", DAY_2, "added")
    )
    rollback_last_load(table)

    assert collect_row_counts(spark.table(table.name)) == OLD_STATE
    assert set(table.read().inputFiles()) == original_files
    assert collect_row_counts(get_column_history(table)) == row_multiset(
        ("id", "bigint", DAY_1, "created")
    )
    rollback_last_load(table)
    assert collect_row_counts(spark.table(table.name)) == row_multiset((1, DAY_1))
    with pytest.raises(TableConflict, match="created"):
        rollback_last_load(table)
    assert collect_row_counts(read_log(table), "operation") == row_multiset(
        *[["load"]] * 3, *[["undo"]] * 2
    )


def test_rollback_fails_after_another_job_overwrites_partition(table, redeliver):
    redeliver()
    table.overwrite(table.read())
    with pytest.raises(TableConflict, match="another job"):
        rollback_last_load(table)
    assert collect_row_counts(table.read()) == NEW_STATE


def test_load_from_another_session_is_visible(spark, lakehouse, table, land):
    assert collect_row_counts(table.read()) == OLD_STATE
    other_session_table = Lakehouse(
        spark.newSession(), lakehouse.root, lakehouse.prefix
    ).raw("hourly_tokens")
    load_table(
        other_session_table,
        land("again/feed", {"0.json": '{"id": 3, "note": "x"}\n{"id": 4}'}),
        DAY_2,
        "json",
    )
    assert collect_row_counts(table.read()) == NEW_STATE


@pytest.mark.parametrize("last_step", ["publish", "_add_partitions"])
def test_retry_completes_load_that_failed_during_publish(
    table, redeliver, monkeypatch, last_step
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, last_step, lambda *_: 1 / 0)
        redeliver()
    assert collect_row_counts(table.read(), "id", "ingested_date") == OLD_STATE
    redeliver()
    assert collect_row_counts(table.read()) == NEW_STATE
    assert collect_row_counts(get_column_history(table), "column_name") == row_multiset(
        ["id"], ["note"]
    )


def test_table_stays_readable_after_crash_during_redefinition(
    lakehouse, table, redeliver, monkeypatch
):
    redeliver()
    table.set_bookmarks(position=7)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_adopt_draft", lambda _: 1 / 0)
        rollback_last_load(table)
    reopened_table = lakehouse.raw("hourly_tokens")
    assert (collect_row_counts(reopened_table.read()), reopened_table.bookmarks()) == (
        OLD_STATE,
        {"position": "7"},
    )
    assert not lakehouse.restore() and not reopened_table.spark.catalog.tableExists(
        reopened_table.identifier
    )
    reopened_table.recover()
    assert (
        collect_row_counts(reopened_table.spark.table(reopened_table.identifier))
        == OLD_STATE
    )


def test_rejects_write_with_schema_incompatible_with_other_partitions(table, redeliver):
    stale_write = table.stage(table.read().filter(F.col("ingested_date") == DAY_1))
    redeliver()
    with pytest.raises(TableConflict):
        table.publish(stale_write)
    with pytest.raises(TableConflict):
        table.overwrite_partitions(
            table.read().filter("id = 1").withColumn("id", F.lit("text"))
        )
    assert collect_row_counts(table.read()) == NEW_STATE


def test_overwrite_rejects_table_managed_by_another_tool(spark, lakehouse):
    lakehouse.create_namespaces()
    table = lakehouse.analytics("theirs")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(TableConflict):
        table.overwrite(spark.range(1))
    assert table.read().count() == 3


def test_loads_into_existing_external_table(spark, lakehouse, land):
    lakehouse.create_namespaces()
    table = lakehouse.raw("feed")
    df = spark.createDataFrame(list(OLD_STATE), "id bigint, ingested_date string")
    df.write.saveAsTable(table.name, partitionBy="ingested_date", path=table.location)
    load_table(
        table,
        land("again/feed", {"0.json": '{"id": 3, "note": "x"}\n{"id": 4}'}),
        DAY_2,
        "json",
    )
    assert collect_row_counts(table.read()) == NEW_STATE
    rollback_last_load(table)
    assert collect_row_counts(table.read()) == OLD_STATE


@pytest.mark.parametrize(
    ("file_format", "is_managed"),
    [("parquet", True), ("parquet", False), ("json", False)],
)
def test_load_into_foreign_table_preserves_type_provider_and_location(
    spark, lakehouse, land, tmp_path, file_format, is_managed
):
    def get_table_metadata():
        details = dict(
            row[:2]
            for row in spark.sql(f"DESCRIBE EXTENDED {table.identifier}").collect()
        )
        return [details[key] for key in ("Type", "Provider", "Location")]

    lakehouse.create_namespaces()
    table = lakehouse.raw("feed")
    write_options = {} if is_managed else {"path": str(tmp_path / "elsewhere")}
    df = spark.createDataFrame(list(OLD_STATE), "id int, ingested_date string")
    df.write.saveAsTable(
        table.name, file_format, partitionBy="ingested_date", **write_options
    )
    original_metadata = get_table_metadata()
    day_1_files = {file for file in table.read().inputFiles() if DAY_1 in file}

    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        load_table(
            table,
            land("huge/feed", {"0.json": '{"id": 1e30, "extra": 1}'}),
            DAY_2,
            "json",
        )
    assert collect_row_counts(table.read()) == OLD_STATE
    load_table(
        table,
        land("again/feed", {"0.json": '{"id": 3, "note": "x"}\ncut {'}),
        DAY_2,
        "json",
    )
    assert collect_row_counts(
        spark.table(table.name), "id", "note", "_corrupt_record", "ingested_date"
    ) == row_multiset(
        (1, None, None, DAY_1), (3, "x", None, DAY_2), (None, None, "cut {", DAY_2)
    )
    assert get_table_metadata() == original_metadata and day_1_files < set(
        table.read().inputFiles()
    )
    with pytest.raises(TableConflict, match="only takes loads"):
        rollback_last_load(table)


def test_load_rejects_table_not_partitioned_by_interval(spark, lakehouse, land):
    lakehouse.create_namespaces()
    table = lakehouse.raw("feed")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(TableConflict, match="not partitioned"):
        load_table(table, land("day/feed", {"0.json": '{"id": 3}'}), DAY_1, "json")
    assert table.read().count() == 3


def test_load_recovers_table_missing_from_catalog(spark, lakehouse, table, land):
    spark.sql(f"DROP TABLE {table.identifier}")
    reopened_table = lakehouse.raw("hourly_tokens")
    assert not reopened_table.exists()
    load_table(
        reopened_table, land("next/feed", {"0.json": '{"id": 3}'}), "2026-01-03", "json"
    )
    assert collect_row_counts(reopened_table.read()) == OLD_STATE + row_multiset(
        (3, "2026-01-03")
    )


def test_journal_replay_collects_only_final_state(spark, lakehouse, monkeypatch):
    table = lakehouse.raw("streamed")
    journal = Journal(spark, table.files, table.location)
    journal.append(JournalEntry(bookmarks={"early": "kept"}))
    assert journal.replay() is None
    journal.append(JournalEntry("a INT", [], {"": "forgotten"}))
    journal.append(
        JournalEntry(
            "b INT", ["day"], {"day=1": "kept", "day=2": "replaced", "day=3": "dropped"}
        )
    )
    journal.append(JournalEntry("b INT, c INT", folders={"day=3": None}))
    for batch_id in range(60):
        journal.append(
            JournalEntry(
                folders={"day=2": f"v{batch_id}"}, bookmarks={"batch": str(batch_id)}
            )
        )
    collected_rows = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    monkeypatch.setattr(dataframe_cls, "toLocalIterator", collect_spy)
    folders = {"day=1": "kept", "day=2": "v59"}
    bookmarks = {"early": "kept", "batch": "59"}
    assert journal.replay() == JournalEntry("b INT, c INT", ["day"], folders, bookmarks)
    assert len(collected_rows) == 1 + len(folders) + len(bookmarks)


def test_missing_table_raises_descriptive_errors(lakehouse):
    with pytest.raises(NotFoundError, match="absent"):
        lakehouse.raw("absent").read()
    with pytest.raises(TableConflict, match="no load"):
        rollback_last_load(lakehouse.raw("absent"))


def test_table_can_be_repeatedly_overwritten_from_itself(spark, lakehouse):
    table = lakehouse.analytics("counter")
    table.overwrite(spark.range(1))
    for _ in range(6):
        table.overwrite(table.read().select((F.col("id") + 1).alias("id")))
    table.overwrite(table.read().select(F.col("id").cast("string").alias("text")))
    assert collect_row_counts(
        lakehouse.analytics("counter").read(), "text"
    ) == row_multiset(["6"])


def test_partition_filter_prunes_other_partitions(table):
    (day_1_file,) = [path for path in table.read().inputFiles() if DAY_1 in path]
    Path(day_1_file.removeprefix("file://")).write_bytes(
        b"made up for the test: no longer Parquet"
    )
    assert collect_row_counts(
        table.read().filter(F.col("ingested_date") == DAY_2)
    ) == row_multiset((2, DAY_2))


def test_replaced_and_orphaned_folders_expire(table, redeliver):
    replaced_folder = table.folders()[f"ingested_date={DAY_2}"]
    orphaned_folders = table.stage(table.read()).folders.values()
    redeliver()
    assert set(find_expired_folders(table, undoable_loads=1)) == set(orphaned_folders)
    assert set(find_expired_folders(table)) == {*orphaned_folders, replaced_folder}


@pytest.mark.parametrize("target_bytes", [128 << 20, 100_000])
def test_compaction_preserves_rows_and_is_idempotent(spark, lakehouse, target_bytes):
    day = (
        F.when(F.col("id") == 0, "single")
        .when(F.col("id") % 10 == 0, DAY_1)
        .otherwise(DAY_2)
    )
    df = spark.range(0, 12_000, 1, 12).select(
        F.md5((F.col("id") % 11_000).cast("string")), day
    )
    table = lakehouse.raw("feed")
    table.overwrite(df.toDF("value", "ingested_date"))
    original_sizes = get_partition_sizes(table)
    old_snapshot_df = table.clone("before").read()

    assert compact(table, target_bytes) == [
        f"ingested_date={DAY_1}",
        f"ingested_date={DAY_2}",
    ]
    assert {name: size.files for name, size in get_partition_sizes(table).items()} == {
        name: -(-size.bytes // target_bytes) for name, size in original_sizes.items()
    }
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(old_snapshot_df)
        == collect_row_counts(df)
    )
    compacted_folders = table.folders()
    assert compact(table, target_bytes) == []
    assert table.folders() == compacted_folders


@pytest.mark.parametrize("layout", [(), ("day",), ("day", "load_no")])
def test_compaction_avoids_partitioned_write_sort(
    spark, lakehouse, monkeypatch, layout
):
    day = F.when(F.col("id") % 2 == 0, DAY_1).otherwise("a/b: 50% [x]+*")
    df = spark.range(0, 60, 1, 3).select(
        "id", day.alias("day"), (F.col("id") % 3).alias("load_no")
    )
    table = lakehouse.transactions("feed", *layout)
    table.overwrite(df)
    original_schema = table.read().schema

    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("Each task would sort all its rows"),
    )
    assert compact(table) == sorted(table.partitions())
    assert {size.files for size in get_partition_sizes(table).values()} == {1}
    assert table.read().schema == original_schema and collect_row_counts(
        table.read(), *df.columns
    ) == collect_row_counts(df)
    assert not [
        folder for folder in find_expired_folders(table) if "/compacted-" in folder
    ]
