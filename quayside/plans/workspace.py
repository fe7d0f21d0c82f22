"""Shared helpers for file ingestion pipelines: a scratch lakehouse for the feed export, and table readers."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import FileSystem
from quayside.functions.keys import get_key_segment
from quayside.functions.names import column
from quayside.jobs.table_load import count_partition_rows
from quayside.operators.profiling import unpivot_columns
from quayside.session import create_report_df, run_concurrently, estimate_task_count
from quayside.sources.feeds import DATASET_TO_FEED, to_raw_layout, feed_path, read_feed
from quayside.sources.landing import (
    LANDING_AREA,
    filter_batch_files,
    in_interval,
    unpack_files,
)
from quayside.tables import INGESTED_DATE, Lakehouse, Table

# Approximate compression ratio of the file contents in the archive table.
_TEXT_COMPRESSION_RATIO = 6


class Workspace:
    """A scratch lakehouse with its own landing tree, both populated from a feed export."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.lakehouse = Lakehouse.scratch(spark)
        self.landing_root = f"{self.lakehouse.root}/{LANDING_AREA}"
        FileSystem(spark, self.landing_root).create_folder(self.landing_root)

    def land(self, *datasets: str, intervals: tuple[str, ...] = ()) -> None:
        """Unpack the selected archived folders (all by default) into files in the landing tree."""
        unpack_files(
            read_archived_folders(self.spark, self.data_dir, datasets, intervals),
            self.lakehouse.root,
        )

    def folder(self, interval: str, dataset: str) -> str:
        return f"{self.landing_root}/{interval}/{dataset}"

    def import_feed(self, dataset: str) -> Table:
        """Write a dataset's exported feed to its raw table."""
        table = self.lakehouse.raw(dataset)
        table.overwrite(
            to_raw_layout(
                read_feed(self.spark, self.data_dir, DATASET_TO_FEED[dataset])
            )
        )
        return table

    def prepare_redelivery(self, dataset: str, interval: str) -> Table:
        """Import a dataset's feed and land the redelivered batch for ``interval``."""
        land_batch = partial(self.land, dataset, intervals=(interval,))
        return run_concurrently(
            self.spark, partial(self.import_feed, dataset), land_batch
        )[0]


def read_archived_folders(
    spark: SparkSession,
    data_dir: str,
    datasets: tuple[str, ...] = (),
    intervals: tuple[str, ...] = (),
) -> DataFrame:
    """Read all archived objects in the selected landing folders, including hidden files and subfolders."""
    object_key = F.col("object_key")
    objects_df = read_feed(spark, data_dir, "landing_files").filter(
        object_key.startswith(f"{LANDING_AREA}/")
    )
    if intervals:
        objects_df = objects_df.filter(reduce(or_, map(in_interval, intervals)))
    return (
        objects_df.filter(get_key_segment(object_key, 3).isin(*datasets))
        if datasets
        else objects_df
    )


def read_archived_batches(
    spark: SparkSession, data_dir: str, *datasets: str, area: str = LANDING_AREA
) -> DataFrame:
    """Read the datasets' batch files and their contents directly from the archive table.

    Spark plans a scan by compressed size, so a small archive gets too few tasks for its uncompressed text. Such an
    archive is repartitioned to use the idle cores. A large archive already has enough tasks and is not shuffled.
    """
    files_df = filter_batch_files(
        read_feed(spark, data_dir, "landing_files"), *datasets, area=area
    )
    path = feed_path(data_dir, "landing_files")
    num_tasks = estimate_task_count(
        spark, FileSystem(spark, path).size(path).bytes * _TEXT_COMPRESSION_RATIO
    )
    return (
        files_df.repartition(num_tasks, "object_key")
        if 1 < num_tasks <= spark.sparkContext.defaultParallelism
        else files_df
    )


def read_with_schema(table: Table, schema: str) -> DataFrame:
    """Read a table and cast it to ``schema``. Missing columns are null; a missing table yields an empty DataFrame."""
    if not table.exists():
        return create_report_df(table.spark, [], schema)
    df = table.read()
    existing_columns = {name: column(name) for name in df.columns}
    target_schema = StructType.fromDDL(schema)
    return df.select(
        [
            existing_columns.get(field.name, F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def profile_column_completeness(table: Table) -> DataFrame:
    """Return the row count, non-null count, minimum and maximum per partition and column of an all-string raw table."""
    if table.exists():
        values_df = unpivot_columns(
            table.read(),
            [INGESTED_DATE],
            {name: column(name) for name in table.schema().names},
        )
    else:
        values_df = create_report_df(
            table.spark, [], "ingested_date string, column_name string, value string"
        )
    return values_df.groupBy(INGESTED_DATE, "column_name").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("filled_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def count_rows_by_partition(table: Table) -> dict[str, int]:
    """Return the row count of each partition of a raw table, or an empty dict if the table does not exist."""
    return dict(count_partition_rows(table.read()).collect()) if table.exists() else {}
