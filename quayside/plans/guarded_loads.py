"""Plans for incremental, validated and nested-data loads."""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from quayside.functions.json_text import parse_value, scalar
from quayside.functions.names import column
from quayside.jobs.events import event_rejection_reason
from quayside.jobs.guarded_load import (
    audit_and_publish,
    diff_redelivery,
    load_with_declared_schema,
    load_with_quarantine,
)
from quayside.jobs.incremental_load import LOAD_NO, append_new_files, replay_runs
from quayside.jobs.nested_load import RESCUED_RECORD, load_nested
from quayside.jobs.nested_split import RECORD_KEY, normalize_nested_feed
from quayside.jobs.products import is_valid_product
from quayside.jobs.table_load import count_partition_rows
from quayside.operators.joins import union_all
from quayside.plans.workspace import (
    read_archived_batches,
    read_with_schema,
    count_rows_by_partition,
)
from quayside.session import create_report_df
from quayside.sources.feeds import EVENT_FIELDS, to_raw_layout, read_feed
from quayside.sources.landing import UPLOADS_AREA
from quayside.sources.records import split_text_lines
from quayside.tables import INGESTED_DATE, Lakehouse


def replay_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay successful scheduler runs and report each event partition's final state and unloaded late records."""
    table = Lakehouse.scratch(spark).raw("dataset_a")
    files_df = read_archived_batches(spark, data_dir, "dataset_a")
    reports = replay_runs(table, files_df, read_feed(spark, data_dir, "ingest_runs"))

    writes = [
        (report.ingested_date, run_id)
        for run_id, report in reports.items()
        if report.partition_rows
    ]
    write_counts = Counter(interval for interval, _ in writes)
    last_writes_df = create_report_df(
        spark,
        [
            (interval, run_id, write_counts[interval])
            for interval, run_id in dict(writes).items()
        ],
        "ingested_date string, run_id bigint, times_written bigint",
    )
    landed_counts_df = (
        split_text_lines(files_df)
        .groupBy(F.col("data_interval").alias(INGESTED_DATE))
        .count()
    )
    return (
        last_writes_df.join(
            count_partition_rows(read_with_schema(table, "ingested_date string")),
            INGESTED_DATE,
        )
        .join(landed_counts_df, INGESTED_DATE)
        .withColumn("unloaded_rows", F.col("count") - F.col("row_count"))
        .drop("count")
    )


def ingest_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads that each append only new files, and return the event table."""
    lakehouse = Lakehouse.scratch(spark)
    files_df = read_archived_batches(spark, data_dir, "dataset_a")
    for run_time in (
        datetime(2026, 1, 3, tzinfo=UTC),
        datetime(2026, 1, 6, tzinfo=UTC),
    ):
        append_new_files(
            lakehouse,
            "dataset_a",
            files_df.filter(F.col("modified_at") < run_time),
            EVENT_FIELDS,
        )
    table = append_new_files(lakehouse, "dataset_a", files_df, EVENT_FIELDS)
    return table.read().select(
        "source_key", "line_no", LOAD_NO, *EVENT_FIELDS, INGESTED_DATE
    )


def ingest_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog feed with its declared schema and return each row with the names of its rescued fields."""
    declared_schema = StructType.fromDDL(
        "product_id string, name string, price double, category string, in_stock boolean"
    )
    table = Lakehouse.scratch(spark).raw("dataset_b")
    load_with_declared_schema(
        table, read_archived_batches(spark, data_dir, "dataset_b"), declared_schema
    )
    return table.read().select(
        *declared_schema.names, "rescued_fields", "is_corrupt", INGESTED_DATE
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load events, returning the quarantined records with their source and rejection reason."""
    lakehouse = Lakehouse.scratch(spark)
    quarantine_table = lakehouse.raw("dataset_a_quarantine")
    files_df = read_archived_batches(spark, data_dir, "dataset_a")
    load_with_quarantine(
        lakehouse.raw("dataset_a"),
        quarantine_table,
        files_df,
        EVENT_FIELDS,
        event_rejection_reason(),
    )
    return quarantine_table.read()


def audit_then_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish catalog snapshots, returning each audit result with the cumulative published row count."""
    lakehouse = Lakehouse.scratch(spark)
    table = lakehouse.raw("dataset_b")
    snapshots_df = to_raw_layout(read_feed(spark, data_dir, "product_snapshots"))
    audits = audit_and_publish(
        table, lakehouse.raw("dataset_b_withheld"), snapshots_df, is_valid_product()
    )

    partition_counts = count_rows_by_partition(table)
    running_totals = accumulate(
        partition_counts.get(audit.ingested_date, 0) for audit in audits
    )
    return create_report_df(
        spark,
        [
            (*astuple(audit), total)
            for audit, total in zip(audits, running_totals, strict=True)
        ],
        "ingested_date string, row_count bigint, bad_rows bigint, published boolean, table_rows bigint",
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that the redelivered batches would add to or remove from the stored snapshots."""
    stored_df = to_raw_layout(read_feed(spark, data_dir, "product_snapshots"))
    return diff_redelivery(
        stored_df,
        read_archived_batches(spark, data_dir, "dataset_b"),
        ["product_id", "name", "price"],
    )


def ingest_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client logs with nested schema evolution and extract the main nested fields."""
    table = Lakehouse.scratch(spark).raw("client_logs")
    load_nested(
        table,
        read_archived_batches(spark, data_dir, "client_logs", area=UPLOADS_AREA),
        nested=("context", "errors"),
    )

    # The stored schema is inferred from the feed, so fields are looked up by path and may be missing.
    def get_field(value: Column | str, path: str) -> Column:
        return F.try_variant_get(value, f"$.{path}", "variant")

    def to_bigint_if_integral(value: Column) -> Column:
        return F.when(scalar(value, DoubleType()) % 1 == 0, value.try_cast("bigint"))

    empty_df = create_report_df(
        spark, [], f"{RESCUED_RECORD} string, {INGESTED_DATE} string"
    )
    logs_df = table.read() if table.exists() else empty_df
    # Prefer the rescued record, which preserves values that did not fit their field's stored type.
    record = F.coalesce(
        parse_value(F.col(RESCUED_RECORD)), F.to_variant_object(F.struct("*"))
    )
    errors = get_field("record", "errors").try_cast("array<variant>")
    return logs_df.withColumn("record", record).select(
        get_field("record", "user_id").cast("string").alias("user_id"),
        get_field("record", "severity").cast("string").alias("severity"),
        scalar(get_field("record", "context.os.name"), StringType()).alias("os_name"),
        scalar(get_field("record", "context.os.version"), StringType()).alias(
            "os_version"
        ),
        to_bigint_if_integral(get_field("record", "context.network.rtt_ms")).alias(
            "rtt_ms"
        ),
        F.transform(
            errors, lambda error: to_bigint_if_integral(get_field(error, "code"))
        ).alias("error_codes"),
        F.transform(
            errors, lambda error: scalar(get_field(error, "retried"), BooleanType())
        ).alias("error_retried"),
        INGESTED_DATE,
    )


def split_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the client logs into flat tables and report each one's parent, keys, columns, and row and record counts."""
    files_df = read_archived_batches(spark, data_dir, "client_logs", area=UPLOADS_AREA)
    schema = """table_name string, parent_table string, key_columns array<string>, column_names array<string>,
        row_count bigint, record_count bigint"""
    summary_dfs = [
        table.read().agg(
            F.lit(table_spec.name).alias("table_name"),
            F.lit(table_spec.parent).alias("parent_table"),
            F.lit(list(table_spec.key)).alias("key_columns"),
            F.lit(sorted(table.read().columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.count_distinct(*map(column, RECORD_KEY)).alias("record_count"),
        )
        for table_spec, table in normalize_nested_feed(
            Lakehouse.scratch(spark), "client_logs", files_df
        )
    ]
    return union_all([create_report_df(spark, [], schema), *summary_dfs])
