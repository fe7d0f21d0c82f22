"""Pipelines that compare a table's state at several points around a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.maintenance import rollback_last_load
from quayside.jobs.table_load import PendingBatch, load_pending_batches, load_intervals
from quayside.operators.joins import union_all
from quayside.plans.workspace import Workspace
from quayside.session import checkpoint
from quayside.sources.readers import Batch, read_batch
from quayside.tables import INGESTED_DATE
from quayside.tables.serving import read_latest_snapshot, enable_serving


def rollback_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product catalog table before a redelivery, after loading it, and after rolling it back."""
    interval = "2026-01-06"
    workspace = Workspace(spark, data_dir)
    table = workspace.prepare_redelivery("dataset_b", interval)

    def summarize_state(state: str) -> DataFrame:
        distinct_products = F.count_distinct("product_id").alias("distinct_products")
        return _describe(
            table.read(), F.lit(state).alias("table_state"), distinct_products
        )

    before_df = checkpoint(summarize_state("before"))
    (report,) = load_intervals(
        table, workspace.landing_root, "dataset_b", "json", [interval]
    )
    loaded_df = checkpoint(summarize_state("loaded"))
    if report.partition_rows:
        rollback_last_load(table)
    return union_all([before_df, loaded_df, summarize_state("restored")])


def read_during_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what readers see when they open the event table's view before, during and after a load.

    The load overwrites a partition and adds columns. One reader opens the view when the load starts, and another after
    each catalog statement except the last, which repoints the view. Identical results are deduplicated. All scans run
    only after the load, but each reader still sees a consistent snapshot of either the old or the new state.
    """
    interval = "2026-01-05"
    workspace = Workspace(spark, data_dir)
    table = workspace.prepare_redelivery("dataset_a", interval)
    enable_serving(table)
    summary_dfs = []

    def open_reader(phase: str) -> None:
        rows_with_user = F.count("user_id").alias("rows_with_user")
        summary_dfs.append(
            _describe(
                read_latest_snapshot(table),
                F.lit(phase).alias("opened"),
                rows_with_user,
            )
        )

    def open_batch() -> Batch | None:
        open_reader("during_load")
        return read_batch(spark, workspace.folder(interval, "dataset_a"), "json")

    open_reader("before_load")
    table.on_statement = lambda _: open_reader("during_load")
    load_pending_batches(table, [PendingBatch(interval, open_batch)])
    open_reader("after_load")
    return union_all(summary_dfs).distinct()


def _describe(rows: DataFrame, label: Column, metric: Column) -> DataFrame:
    return rows.groupBy(label, INGESTED_DATE).agg(
        F.count("*").alias("row_count"),
        metric,
        F.lit(sorted(rows.columns)).alias("column_names"),
    )
