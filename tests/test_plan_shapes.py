"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from quayside.jobs.table_load import plan_load, stage_load
from quayside.plans import analytics, quality
from quayside.session import MAX_TASK_BYTES, MIN_TASK_BYTES, estimate_task_count
from quayside.sources.readers import read_batch
from tests.compare import plan_of


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("run", "columns"),
    [
        (quality.approx_heavy_users, "user_id:string"),
        (analytics.retention_cohorts, "user_id:string,timestamp:string"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, run, columns):
    assert set(
        re.findall("ReadSchema: struct<(.*?)>", plan_of(run(spark, small_dir)))
    ) == {columns}


@pytest.mark.parametrize(
    ("source_format", "text"),
    [
        ("json", f'{{"id": "{"x" * 1000}"}}\n' * 5000),
        ("csv", "id\n" + f"{'x' * 1000}\n" * 5000),
    ],
    ids=["json", "csv"],
)
def test_large_files_load_without_shuffle(
    spark, lakehouse, land, monkeypatch, source_format, text
):
    table = lakehouse.raw("feed")
    batch = read_batch(spark, land("day/feed", {"0": text, "1": text}), source_format)
    monkeypatch.setattr(table, "stage", plan_of)
    plan = stage_load(table, batch, "day", plan_load(table.schema(), batch)).content
    assert (
        f"FileScan {source_format}" in plan
        and "Exchange" not in plan
        and "_metadata" not in plan
    )


def test_task_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [0, cores * MIN_TASK_BYTES, cores * MAX_TASK_BYTES, 100 << 40]
    assert [estimate_task_count(spark, size) for size in sizes] == [
        1,
        cores,
        cores,
        (100 << 40) // MAX_TASK_BYTES,
    ]
