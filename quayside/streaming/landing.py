"""Streaming ingestion and monitoring of files as they arrive in the landing zone.

Spark's file source tracks processed files until they are ``max_lateness`` older than the newest file, and skips any
file that arrives with an older modification time. The default never skips a file and never evicts one from tracking.
If the store timestamps files on arrival, a few days is equally safe and keeps the tracked state bounded.
If the store sends a notification for each new file, :func:`stream_files_from_notifications` avoids both that state
and directory listing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.keys import input_file_interval, get_key_segment
from quayside.functions.names import encode_case_safe_name
from quayside.functions.times import parse_iso_date, to_utc_date, truncate_to_utc_hour
from quayside.operators.inference import (
    CORRUPT_RECORD,
    parse_lines,
    build_string_schema,
)
from quayside.session import persisted
from quayside.sources.landing import (
    filter_batch_files,
    filter_dataset_files,
    fetch_lines,
    to_archive_layout,
    scan_batches,
)
from quayside.sources.lines import filter_non_blank_lines
from quayside.sources.records import parse_csv_files, parse_csv_records, get_csv_value
from quayside.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_rows,
    for_each_batch,
    maintain_hourly_sums,
    create_streaming_session,
)
from quayside.tables import INGESTED_DATE, Lakehouse, Table
from quayside.tables.appends import append_batch

log = logging.getLogger(__name__)

LANDING_ACTIVITY_TABLE = "landing_activity"

UNBOUNDED_LATENESS = timedelta(days=36_500)

_FILES_PER_BATCH = 100_000


def stream_json_files(
    lakehouse: Lakehouse,
    landing_root: str,
    dataset: str,
    fields: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    max_lateness: timedelta = UNBOUNDED_LATENESS,
) -> StreamingQuery:
    """Append each of a dataset's JSON files to its raw table exactly once, parsing ``fields`` as strings."""
    lines = filter_non_blank_lines(
        _read_text_stream(
            lakehouse.spark, landing_root, dataset, max_lateness, lineSep="\n"
        )
    )
    df = parse_lines(
        lines,
        build_string_schema(*fields, CORRUPT_RECORD),
        input_file_interval().alias(INGESTED_DATE),
    )
    return append_rows(lakehouse, "raw", dataset, df, trigger, rebalance=True)


def stream_files_from_notifications(
    lakehouse: Lakehouse,
    store_root: str,
    dataset: str,
    fields: Sequence[str],
    notices: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Like :func:`stream_json_files`, but ingest the files identified by ``object_key`` in the ``notices`` stream.

    Keys are relative to ``store_root`` and start with ``landing/``. Notifications may be redelivered at any time, so
    processed keys are recorded in a ledger table. Each micro-batch reads only the ledger partitions for the intervals
    in its notifications.
    """
    table = lakehouse.raw(dataset)
    ledger = lakehouse.raw(f"{dataset}_noticed_files")
    ingested_date = get_key_segment(F.col("object_key"), 2).alias(INGESTED_DATE)

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        # A few keys expand into a lot of data, so set the task count explicitly instead of relying on shuffle size.
        num_tasks = lakehouse.spark.sparkContext.defaultParallelism
        with persisted(
            _filter_unprocessed_keys(batch_df, ledger, batch_name).repartition(
                num_tasks, "object_key"
            )
        ) as new_keys:
            lines = filter_non_blank_lines(fetch_lines(new_keys, store_root))
            parsed_df = parse_lines(
                lines, build_string_schema(*fields, CORRUPT_RECORD), ingested_date
            )
            append_batch(table, parsed_df, batch_name, rebalance=True)
            append_batch(
                ledger,
                new_keys.withColumn("batch_name", F.lit(batch_name)),
                batch_name,
                rebalance=True,
            )

    keys = filter_batch_files(notices, dataset).select("object_key", ingested_date)
    return for_each_batch(lakehouse, ledger.short_name, keys, ingest_batch, trigger)


def stream_csv_files(
    lakehouse: Lakehouse,
    landing_root: str,
    dataset: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    max_lateness: timedelta = UNBOUNDED_LATENESS,
) -> StreamingQuery:
    """Append each of a dataset's CSV files to its raw table exactly once, parsing each with its own header.

    The schema evolves without a restart: a new header name is added as a string column along with its first rows.
    The catalog is case-insensitive, so a name with uppercase letters, such as ``Units``, is always stored with a suffix
    in case ``units`` arrives later. A source ``ingested_date`` column is replaced by the interval in the object key.
    """
    table = lakehouse.raw(dataset)
    table.recover()

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Headers are collected before the rows are parsed, so persist the batch to read each file only once.
        with persisted(batch_df.repartition("object_key")) as cached_df:
            _append_csv(table, cached_df, batch_name)

    files = to_archive_layout(
        _read_text_stream(
            lakehouse.spark, landing_root, dataset, max_lateness, wholetext="true"
        )
    )
    return for_each_batch(lakehouse, dataset, files, ingest_batch, trigger)


def count_landed_files(
    lakehouse: Lakehouse, notices: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the file count, total bytes and late file count per table and hour.

    A file is late if it lands two or more days after its data interval.
    """
    is_late = (
        F.datediff(to_utc_date("modified_at"), parse_iso_date("data_interval")) >= 2
    )
    metrics_df = filter_dataset_files(notices).select(
        "table_name",
        truncate_to_utc_hour("modified_at").alias("hour_start"),
        F.lit(1).alias("file_count"),
        F.col("size_bytes").alias("total_bytes"),
        F.when(is_late, 1).otherwise(0).alias("late_files"),
    )
    return maintain_hourly_sums(
        lakehouse, LANDING_ACTIVITY_TABLE, metrics_df, "table_name", trigger
    )


def _filter_unprocessed_keys(
    keys: DataFrame, ledger: Table, batch_name: str
) -> DataFrame:
    """Return the distinct keys that no other batch has processed, so a retried batch gets the same keys."""
    ledger.recover()
    if not ledger.exists():
        return keys.distinct()
    intervals = [
        interval for (interval,) in keys.select(INGESTED_DATE).distinct().collect()
    ]
    processed_df = ledger.read().filter(
        F.col(INGESTED_DATE).isin(intervals) & (F.col("batch_name") != batch_name)
    )
    return keys.distinct().join(processed_df, "object_key", "left_anti")


def _append_csv(table: Table, files: DataFrame, batch_name: str) -> None:
    headers = (
        parse_csv_files(files)
        .select(F.explode_outer("header").alias("name"))
        .distinct()
        .collect()
    )
    if not headers:
        return
    column_exprs = dict.fromkeys(table.schema().names, F.lit(None).cast("string"))
    for name in sorted(row.name for row in headers if row.name != INGESTED_DATE):
        if (column_name := encode_case_safe_name(name)) not in column_exprs:
            log.info("%s: new column %s string", table.name, column_name)
        column_exprs[column_name] = get_csv_value(name)
    column_exprs[INGESTED_DATE] = get_key_segment(F.col("object_key"), 2)
    parsed_df = parse_csv_records(files).select(
        [expr.alias(name) for name, expr in column_exprs.items()]
    )
    append_batch(table, parsed_df, batch_name, rebalance=True)


def _read_text_stream(
    spark: SparkSession,
    landing_root: str,
    dataset: str,
    max_lateness: timedelta,
    **options: str,
) -> DataFrame:
    limits = {
        "maxFileAge": f"{max_lateness.total_seconds():.0f}s",
        "maxFilesPerTrigger": _FILES_PER_BATCH,
    }
    reader = (
        create_streaming_session(spark)
        .readStream.format("text")
        .options(**limits, **options)
    )
    return scan_batches(spark, reader, landing_root, dataset)
