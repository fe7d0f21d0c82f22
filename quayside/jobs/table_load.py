"""Table load job: load a landed batch into its raw table as one partition.

The first load creates the table, and later loads evolve its schema with any new columns. A load overwrites only its
own partition, so intervals can be rerun in any order. A batch that is empty, is rejected or fails during the write
leaves the table unchanged. Existing tables created by an earlier process or another tool are resolved by name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import (
    BatchRejected,
    ColumnNameConflictError,
    Outcome,
    TableConflict,
)
from quayside.jobs.rewrites import widen_numbers
from quayside.operators.evolution import SchemaChange, evolve_schema
from quayside.operators.joins import union_all
from quayside.session import JobPool, run_concurrently
from quayside.sources.readers import Batch, format_error, read_batch
from quayside.tables import INGESTED_DATE, Content, Table
from quayside.tables.load_log import LOAD, LogEntry, append_to_log

log = logging.getLogger(__name__)

MAX_PARALLEL_BATCHES = 8

# Spark error classes for data errors that only surface when a batch is written.
_ERROR_CLASS_OUTCOMES = {
    "FAILED_READ_FILE": Outcome.UNREADABLE,
    "CAST_OVERFLOW": Outcome.TYPE_CLASH,
    "NUMERIC_VALUE_OUT_OF_RANGE": Outcome.TYPE_CLASH,
}


@dataclass(frozen=True)
class FeedRules:
    """Optional per-feed load settings. The defaults suit most feeds."""

    # Explicit schema (e.g. DDL) to use instead of inference, and Spark reader options such as ``multiLine``.
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    # Maps each column renamed upstream to its name in the table.
    renames: Mapping[str, str] = field(default_factory=dict)
    # Whether to rewrite the table with a wider numeric type instead of truncating a batch's fractional values.
    widen_numbers: bool = False


NO_RULES = FeedRules()


@dataclass(frozen=True)
class LoadReport:
    """The result of one load. If the load failed, ``cause`` holds the reason."""

    ingested_date: str
    outcome: Outcome
    # Row count of the written files; 0 if nothing was written.
    partition_rows: int = 0
    # New columns with their SQL types, and table columns missing from the batch.
    added: Mapping[str, str] = field(default_factory=dict)
    backfilled: Sequence[str] = ()
    # All table columns after a load that wrote rows.
    table_columns: Sequence[str] = ()
    # Columns whose numeric type is narrower than the batch's, so fractional values were truncated.
    narrowed: Sequence[str] = ()
    cause: str | None = None


@dataclass(frozen=True)
class PendingBatch:
    """A batch that has not been opened yet, and the source to record in the load log."""

    ingested_date: str
    open: Callable[[], Batch | None]
    source: str | None = None


@dataclass(frozen=True)
class StagedLoad:
    """A batch that has been written but not yet published to its table."""

    ingested_date: str
    source: str | None
    change: SchemaChange
    content: Content

    @property
    def partition(self) -> str:
        (partition,) = self.content.folders
        return partition


def load_table(
    table: Table,
    landing_path: str,
    ingested_date: str,
    source_format: str,
    *,
    rules: FeedRules = NO_RULES,
    source: str | None = None,
) -> LoadReport:
    """Load ``landing_path`` into the ``ingested_date`` partition. The load log records ``source``, or else the path.

    Raises ``BatchRejected`` for an unknown format, a missing folder or columns incompatible with the table.
    """
    table.recover()
    batch = read_batch(
        table.spark,
        landing_path,
        source_format,
        schema=rules.schema,
        options=rules.options,
    )
    if batch is None:
        return _report_skipped(table, ingested_date)
    try:
        batch = batch.renamed(rules.renames)
        change = plan_load(table.schema(), batch)
        if change.narrowed and rules.widen_numbers:
            widen_numbers(table, batch.schema)
            change = plan_load(table.schema(), batch)
        staged = stage_load(table, batch, ingested_date, change, source or landing_path)
    finally:
        batch.release()
    return publish_loads(table, [staged])[0]


def load_intervals(
    table: Table,
    landing_root: str,
    dataset: str,
    source_format: str,
    intervals: Sequence[str],
) -> list[LoadReport]:
    """Load a dataset's landing folder for each of ``intervals`` into its table, in order."""

    def make_pending_batch(interval: str) -> PendingBatch:
        folder = f"{landing_root}/{interval}/{dataset}"
        return PendingBatch(
            interval, partial(read_batch, table.spark, folder, source_format), folder
        )

    return load_pending_batches(
        table, [make_pending_batch(interval) for interval in intervals]
    )


def load_pending_batches(
    table: Table,
    pending_batches: Sequence[PendingBatch],
    max_workers: int = MAX_PARALLEL_BATCHES,
) -> list[LoadReport]:
    """Load batches concurrently, with the same result as loading them sequentially.

    Only schema evolution and partition swaps depend on the order, so up to ``max_workers`` batches are inspected
    and written in parallel. An invalid batch is reported and does not block the others. Any other failure is raised
    after the preceding batches have been published.
    """
    table.recover()
    reports: list[LoadReport] = []
    while group := pending_batches[len(reports) : len(reports) + max_workers]:
        results, failure = _stage_batches(table, group)
        published = iter(
            publish_loads(
                table, [result for result in results if isinstance(result, StagedLoad)]
            )
        )
        reports += [
            next(published) if isinstance(result, StagedLoad) else result
            for result in results
        ]
        # Batches after a failed write were planned with its columns, so they are retried in the next group.
        if failure is not None:
            if _classify_error(failure) is Outcome.WRITE_FAILED:
                raise failure
            reports.append(
                report_failure(table.name, group[len(results)].ingested_date, failure)
            )
    return reports


def _stage_batches(
    table: Table, pending_batches: Sequence[PendingBatch]
) -> tuple[list[StagedLoad | LoadReport], BaseException | None]:
    """Stage batches and return the results up to the first failed write, along with its error, if any.

    A skipped or rejected batch yields a report instead of a staged load.
    """
    tasks: list[Future[StagedLoad] | LoadReport] = []
    with ExitStack() as cleanup, JobPool(table.spark, len(pending_batches)) as pool:
        open_futures = [pool.submit(pending.open) for pending in pending_batches]
        schema = table.schema()
        for pending, open_future in zip(pending_batches, open_futures, strict=True):
            try:
                if batch := open_future.result():
                    cleanup.callback(batch.release)
                    change = plan_load(schema, batch)
                    schema = change.schema
                    write = partial(
                        stage_load,
                        table,
                        batch,
                        pending.ingested_date,
                        change,
                        pending.source,
                    )
                    tasks.append(pool.submit(write))
                else:
                    tasks.append(_report_skipped(table, pending.ingested_date))
            except BatchRejected as rejection:
                tasks.append(
                    report_failure(table.name, pending.ingested_date, rejection)
                )

    results: list[StagedLoad | LoadReport] = []
    for task in tasks:
        if isinstance(task, Future) and task.exception():
            return results, task.exception()
        results.append(task.result() if isinstance(task, Future) else task)
    return results, None


def plan_load(table_schema: StructType, batch: Batch) -> SchemaChange:
    """Validate a batch's schema against the table's and return the resulting schema change.

    An ``ingested_date`` column in the batch is ignored, because the partition value replaces it.
    """
    data_fields = [column for column in batch.schema if column.name != INGESTED_DATE]
    for column in data_fields:
        if column.name.lower() == INGESTED_DATE:
            raise ColumnNameConflictError(
                f"Column '{column.name}' differs from '{INGESTED_DATE}' only in case"
            )
    return evolve_schema(table_schema, StructType(data_fields))


def stage_load(
    table: Table,
    batch: Batch,
    ingested_date: str,
    change: SchemaChange,
    source: str | None = None,
) -> StagedLoad:
    """Stage a batch, adding ``ingested_date`` and typed nulls for missing columns.

    Only a batch of small files is shuffled.
    """
    if not ingested_date:
        raise ValueError("ingested_date must not be empty")
    if table.partition_by != [INGESTED_DATE]:
        raise TableConflict(f"{table.name} is not partitioned by {INGESTED_DATE} alone")
    df = batch.rows(change.schema)
    if batch.scattered:
        df = df.hint("rebalance")
    content = table.stage(df.withColumn(INGESTED_DATE, F.lit(ingested_date)))
    return StagedLoad(ingested_date, source, change, content)


def publish_loads(table: Table, loads: Sequence[StagedLoad]) -> list[LoadReport]:
    """Log, count and publish staged loads. Each must have been planned against the previous load's schema."""
    if not loads:
        return []
    if table.schema() != loads[0].change.previous:
        raise TableConflict(
            f"The columns of {table.name} changed while {loads[0].ingested_date} was being loaded"
        )
    entries = _build_log_entries(table, loads)
    _, row_counts = run_concurrently(
        table.spark,
        partial(append_to_log, table, entries),
        partial(_count_staged_rows, table, loads),
    )
    # Publish to the catalog in order. Consecutive loads that only add a partition share one statement.
    for (schema_ddl, _), group in groupby(
        entries, key=lambda entry: (entry.columns_after, entry.replaced_folder)
    ):
        table.publish(
            Content(
                StructType.fromDDL(schema_ddl),
                {entry.partition: entry.folder for entry in group},
            )
        )
    return [
        _build_load_report(table, *published)
        for published in zip(loads, entries, row_counts, strict=True)
    ]


def report_failure(
    table_name: str, ingested_date: str, error: BaseException
) -> LoadReport:
    """Log a failed load and return its report. A stack trace is logged only for errors not caused by the batch."""
    outcome = _classify_error(error)
    cause = format_error(error)
    unexpected_error = error if outcome is Outcome.WRITE_FAILED else None
    log.error(
        "%s: the batch of %s was not loaded: %s",
        table_name,
        ingested_date,
        cause,
        exc_info=unexpected_error,
    )
    return LoadReport(ingested_date, outcome, cause=cause)


def count_partition_rows(
    raw_df: DataFrame, ingested_date: str | None = None
) -> DataFrame:
    """Count rows per partition, or in the given partition (0 if absent). Reads no data columns of a stored table."""
    row_count = F.count("*").alias("row_count")
    if ingested_date is None:
        return raw_df.groupBy(INGESTED_DATE).agg(row_count)
    return raw_df.filter(F.col(INGESTED_DATE) == ingested_date).agg(
        F.lit(ingested_date).alias(INGESTED_DATE), row_count
    )


def preview(raw_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows to spot-check a load. Spark stops scanning once it has enough."""
    return raw_df.limit(num_rows)


def _build_log_entries(table: Table, loads: Sequence[StagedLoad]) -> list[LogEntry]:
    folders = table.folders(
        {load.partition for load in loads}.intersection(table.partitions())
    )
    schema_ddl = table.read().schema.toDDL() if table.exists() else None
    entries = []
    for load in loads:
        entry = LogEntry(
            operation=LOAD,
            ingested_date=load.ingested_date,
            source=load.source,
            added=load.change.added,
            narrowed=load.change.narrowed,
            partition=load.partition,
            folder=load.content.folders[load.partition],
            replaced_folder=folders.get(load.partition),
            columns_before=schema_ddl,
            columns_after=load.content.schema.toDDL(),
        )
        entries.append(entry)
        folders[load.partition], schema_ddl = entry.folder, entry.columns_after
    return entries


def _count_staged_rows(table: Table, loads: Sequence[StagedLoad]) -> list[int]:
    """Count the rows in each load's staged files with a single query that reads no data columns."""
    load_index_df = union_all(
        table.read_staged(load.content).select(F.lit(n).alias("n"))
        for n, load in enumerate(loads)
    )
    return [
        row_count
        for _, row_count in sorted(load_index_df.groupBy("n").count().collect())
    ]


def _build_load_report(
    table: Table, load: StagedLoad, entry: LogEntry, row_count: int
) -> LoadReport:
    change = load.change
    created = entry.columns_before is None
    if created:
        log.info(
            "%s: created with columns %s", table.name, change.schema.simpleString()
        )
    else:
        for path, sql_type in change.added.items():
            log.info("%s: new column %s %s", table.name, path, sql_type)
    for name in change.narrowed:
        log.warning(
            "%s: %s brought %s in a wider type than the table's",
            table.name,
            load.ingested_date,
            name,
        )
    log.info(
        "%s: partition %s now holds %d rows", table.name, load.ingested_date, row_count
    )
    return LoadReport(
        load.ingested_date,
        Outcome.CREATED if created else Outcome.OVERWRITTEN,
        partition_rows=row_count,
        added=change.added,
        backfilled=change.missing,
        table_columns=load.content.schema.names,
        narrowed=change.narrowed,
    )


def _report_skipped(table: Table, ingested_date: str) -> LoadReport:
    log.info(
        "%s: the batch of %s has no records and is skipped", table.name, ingested_date
    )
    return LoadReport(ingested_date, Outcome.SKIPPED)


def _classify_error(error: BaseException) -> Outcome:
    if isinstance(error, BatchRejected):
        return error.outcome
    return next(
        (
            outcome
            for error_class, outcome in _ERROR_CLASS_OUTCOMES.items()
            if error_class in str(error)
        ),
        Outcome.WRITE_FAILED,
    )
