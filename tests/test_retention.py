"""Retention cleanup must delete only the superseded or orphaned files written by the current run."""

from pathlib import Path
from posixpath import dirname

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import Lakehouse, TableConflict, load_table
from quayside.jobs.maintenance import find_expired_folders, rollback_last_load
from quayside.jobs.retention import RetentionPolicy
from quayside.session import generate_unique_token
from quayside.tables.serving import read_latest_snapshot, enable_serving
from tests.compare import row_multiset, collect_row_counts

DAY = "2026-01-01"
PARTITION = f"ingested_date={DAY}"


@pytest.fixture
def table(spark, tmp_path):
    """Return a raw table whose path needs percent-encoding in a URI."""
    return Lakehouse(
        spark, str(tmp_path / "lake house é%41"), f"test_{generate_unique_token()}_"
    ).raw("feed")


@pytest.fixture
def deliver(land):
    """Return a function that loads one row as a new version of the partition and returns its location."""

    def load(table, row_id):
        load_table(
            table,
            land(f"{row_id}/feed", {"0.json": f'{{"id": {row_id}}}'}),
            DAY,
            "json",
        )
        return table.folders()[PARTITION]

    return load


def test_cleanup_deletes_expired_versions_and_allows_rollback_to_retained_version(
    table, deliver
):
    retention = RetentionPolicy(table)
    with retention.writing() as writer:
        oldest_path, _, _ = (deliver(writer, row_id) for row_id in (1, 2, 3))
    oldest_size = table.files.size(dirname(oldest_path))

    assert (
        retention.clean_up() == {dirname(oldest_path): oldest_size}
        and oldest_size.bytes > 0
    )
    assert not Path(oldest_path.removeprefix("file:")).parent.exists()
    assert retention.clean_up() == {}
    assert collect_row_counts(table.read()) == row_multiset((3, DAY))
    rollback_last_load(table)
    with pytest.raises(TableConflict, match="cleaned up"):
        rollback_last_load(table)
    assert collect_row_counts(table.read()) == row_multiset((2, DAY))


def test_cleanup_deletes_failed_job_files_and_keeps_running_job_files(table, deliver):
    deliver(table, 1)
    retention = RetentionPolicy(table, kept_versions=1)
    with pytest.raises(PySparkException), retention.writing() as failing_writer:
        orphaned_path = failing_writer.stage(table.read()).folders[PARTITION]
        failing_writer.stage(
            table.read().filter(F.assert_true(F.col("id") < 0).isNull())
        )
    with retention.writing() as active_writer:
        staged = active_writer.stage(table.read().withColumn("id", F.col("id") + 1))
        assert dirname(orphaned_path) in retention.clean_up()
        active_writer.publish(staged)
    assert retention.clean_up() == {}
    assert collect_row_counts(table.read()) == row_multiset((2, DAY))


def test_expired_folders_from_other_runs_are_listed_but_not_deleted(table, deliver):
    other_run_path = deliver(table, 1)
    retention = RetentionPolicy(table, kept_versions=1)
    with retention.writing() as writer:
        deliver(writer, 2)
    assert retention.clean_up() == {}
    assert (
        find_expired_folders(table) == [other_run_path]
        and find_expired_folders(table, kept_versions=2) == []
    )


def test_cleanup_keeps_files_of_served_snapshots_and_table_dropped_from_catalog(
    spark, table, deliver
):
    retention = RetentionPolicy(table, kept_versions=1)
    with retention.writing() as writer:
        deliver(writer, 1)
        enable_serving(writer)
        snapshot_df = read_latest_snapshot(table)
        deliver(writer, 2)
    spark.sql(f"DROP TABLE {table.identifier}")
    assert retention.clean_up() == {}
    assert (collect_row_counts(snapshot_df), collect_row_counts(table.read())) == (
        row_multiset((1, DAY)),
        row_multiset((2, DAY)),
    )


def test_cleanup_keeps_current_data_of_unpartitioned_table(spark, lakehouse):
    table = lakehouse.analytics("counter")
    retention = RetentionPolicy(table)
    assert retention.clean_up() == {}
    with retention.writing() as writer:
        writer.overwrite(spark.range(1))
        writer.overwrite(spark.range(1, 2))
    assert len(retention.clean_up()) == 1 and collect_row_counts(
        table.read()
    ) == row_multiset([1])


def test_kept_versions_must_be_at_least_one(table):
    with pytest.raises(ValueError, match="at least 1"):
        RetentionPolicy(table, kept_versions=0)
