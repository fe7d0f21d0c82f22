"""Maintenance pipelines for raw tables: late files, redeliveries, type widening, column renames and data erasure."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import BatchRejected, Outcome
from quayside.functions.times import parse_iso_date
from quayside.jobs.audience import find_dormant_users
from quayside.jobs.curation import curate
from quayside.jobs.events import build_clean_events, build_daily_actions
from quayside.jobs.interval_load import backfill, catch_up
from quayside.jobs.rewrites import erase_rows
from quayside.jobs.schema_watch import (
    get_original_column_names,
    profile_json_columns,
    renamed_columns,
)
from quayside.jobs.table_load import (
    FeedRules,
    LoadReport,
    load_intervals,
    load_table,
    report_failure,
)
from quayside.operators.joins import union_all
from quayside.plans.workspace import (
    Workspace,
    read_archived_batches,
    read_archived_folders,
    profile_column_completeness,
    read_with_schema,
    count_rows_by_partition,
)
from quayside.session import checkpoint, create_report_df, run_concurrently
from quayside.sources.feeds import DATASET_TO_FEED, read_feed, read_raw_feed
from quayside.sources.landing import list_landed_intervals, unpack_files

# Time of the first of two catch-up runs. Some files for earlier days have not landed by then.
_FIRST_CATCH_UP_TIME = datetime(2026, 1, 6, tzinfo=UTC)

_DORMANT_AFTER_DAYS = 7

_WIDENING_RULES = FeedRules(widen_numbers=True)


def reload_changed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw partition before and after a catch-up that loads only batches with new or late files."""
    workspace = Workspace(spark, data_dir)
    lakehouse = workspace.lakehouse
    files_df = read_archived_folders(spark, data_dir)
    is_early = F.col("modified_at") < _FIRST_CATCH_UP_TIME

    def land_and_catch_up(file_filter: Column) -> set[tuple[str, str]]:
        unpack_files(files_df.filter(file_filter), lakehouse.root)
        runs = catch_up(lakehouse, workspace.landing_root)
        return {
            (batch.name, batch.interval)
            for run in runs
            for batch, report in run.loads.items()
            if report.partition_rows
        }

    def get_row_counts(partitions: set[tuple[str, str]]) -> dict[tuple[str, str], int]:
        datasets = {dataset for dataset, _ in partitions}
        return {
            (dataset, day): count
            for dataset in datasets
            for day, count in count_rows_by_partition(lakehouse.raw(dataset)).items()
        }

    counts_before = get_row_counts(land_and_catch_up(is_early))
    loaded_partitions = land_and_catch_up(~is_early)
    return create_report_df(
        spark,
        [
            (*key, key in loaded_partitions, counts_before.get(key, 0), count)
            for key, count in get_row_counts(
                loaded_partitions.union(counts_before)
            ).items()
        ],
        "table_name string, ingested_date string, loaded boolean, rows_before bigint, row_count bigint",
    )


def ingest_widening_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalog batches with type widening and return each batch's outcome and stored prices.

    Batches with only integer prices are loaded first, then the rest, each group oldest first. The price column is
    widened so that no price is truncated. A skipped or rejected batch yields one row with a null product.
    """
    workspace = Workspace(spark, data_dir)
    workspace.land("dataset_b")
    table = workspace.lakehouse.raw("dataset_b")
    profile_df = profile_json_columns(
        read_archived_batches(spark, data_dir, "dataset_b")
    )
    integer_price_days = {
        row.data_interval
        for row in profile_df.filter(
            "column_name = 'price' AND data_type = 'bigint'"
        ).collect()
    }
    days = list_landed_intervals(spark, workspace.landing_root, "dataset_b")

    def load_day(day: str) -> LoadReport:
        try:
            return load_table(
                table,
                workspace.folder(day, "dataset_b"),
                day,
                "json",
                rules=_WIDENING_RULES,
            )
        except BatchRejected as error:
            return report_failure(table.name, day, error)

    outcomes = [
        (day, load_day(day).outcome)
        for day in sorted(days, key=lambda day: (day not in integer_price_days, day))
    ]
    prices_df = read_with_schema(
        table, "product_id string, price double, ingested_date string"
    )
    # Small enough to broadcast: there is at most one outcome per calendar day.
    outcomes_df = F.broadcast(
        create_report_df(spark, outcomes, "ingested_date string, outcome string")
    )
    not_loaded_df = outcomes_df.filter(
        ~F.col("outcome").isin(Outcome.CREATED.value, Outcome.OVERWRITTEN.value)
    )
    return outcomes_df.join(prices_df, "ingested_date").unionByName(
        not_loaded_df, allowMissingColumns=True
    )


def propagate_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily event and user counts before and after reloading all landed event batches through every layer."""
    workspace = Workspace(spark, data_dir)
    lakehouse = workspace.lakehouse
    landing_root = workspace.landing_root
    raw_table, _ = run_concurrently(
        spark,
        partial(workspace.import_feed, "dataset_a"),
        partial(workspace.land, "dataset_a"),
    )
    build_clean_events(lakehouse, read_raw_feed(lakehouse, "dataset_a"))
    daily_table = build_daily_actions(lakehouse)

    def read_daily_counts(suffix: str) -> DataFrame:
        renames = {"event_count": f"events_{suffix}", "user_count": f"users_{suffix}"}
        return (
            daily_table.read()
            .select("event_date", "action", *renames)
            .withColumnsRenamed(renames)
        )

    before_df = checkpoint(read_daily_counts("before"))
    reports = load_intervals(
        raw_table,
        landing_root,
        "dataset_a",
        "json",
        list_landed_intervals(spark, landing_root, "dataset_a"),
    )
    overwritten_df = create_report_df(
        spark,
        [(report.ingested_date,) for report in reports if report.partition_rows],
        "name string",
    )
    curate(
        lakehouse,
        [
            day
            for (day,) in overwritten_df.select(parse_iso_date("name")).collect()
            if day
        ],
        ["events"],
    )
    return before_df.join(
        read_daily_counts("after"), ["event_date", "action"], "full"
    ).fillna(0)


def ingest_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV tables, mapping renamed columns to their original names, and return column completeness."""
    datasets = ("dataset_c", "dataset_e")
    workspace = Workspace(spark, data_dir)
    workspace.land(*datasets)
    renames_by_dataset = get_original_column_names(
        renamed_columns(read_archived_batches(spark, data_dir, *datasets))
    )
    rules = {
        dataset: FeedRules(renames=renames)
        for dataset, renames in renames_by_dataset.items()
    }
    backfill(workspace.lakehouse, workspace.landing_root, rules=rules)
    profiles = {
        dataset: profile_column_completeness(workspace.lakehouse.raw(dataset))
        for dataset in datasets
    }
    return union_all(
        profile_df.select(F.lit(dataset).alias("table_name"), "*")
        for dataset, profile_df in profiles.items()
    )


def erase_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who have been inactive for a week and return erased and remaining row counts per raw partition."""
    datasets = ("dataset_a", "dataset_c", "dataset_d")
    workspace = Workspace(spark, data_dir)
    feed_dfs = [
        read_feed(spark, data_dir, DATASET_TO_FEED[dataset]) for dataset in datasets
    ]
    dormant_users_df = checkpoint(find_dormant_users(feed_dfs, _DORMANT_AFTER_DAYS))

    def erase_from_dataset(dataset: str) -> DataFrame:
        table = workspace.import_feed(dataset)
        erased_counts = erase_rows(table, dormant_users_df)
        remaining_counts = count_rows_by_partition(table)
        return create_report_df(
            spark,
            [
                (dataset, day, erased_counts.get(day, 0), remaining_counts.get(day, 0))
                for day in erased_counts | remaining_counts
            ],
            "table_name string, ingested_date string, erased_rows bigint, row_count bigint",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(erase_from_dataset, dataset) for dataset in datasets)
        )
    )
