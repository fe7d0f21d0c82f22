"""Audit log for a raw table, with one row per load, rollback and erasure.

The log is a small Parquet dataset stored alongside the table's data. Each row is written just before its change is
committed to the catalog, so no load is ever missing from the log.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.filesystem import literal_path
from quayside.session import create_report_df
from quayside.tables.table import Table

LOAD = "load"
UNDO = "undo"
ERASE = "erase"

_SCHEMA = """
    operation string, ingested_date string, source string, added map<string,string>, narrowed array<string>,
    partition string, folder string, replaced_folder string, columns_before string, columns_after string,
    logged_at timestamp"""


@dataclass(frozen=True)
class LogEntry:
    """A record of a load or rollback, with everything needed to restore the previous state."""

    operation: str
    ingested_date: str
    source: str | None
    # New columns with their SQL types, and columns in which the batch's fractional values were truncated.
    added: dict[str, str]
    narrowed: list[str]
    partition: str
    # The load's output folder, which also identifies the load, and the partition's previous location.
    folder: str
    replaced_folder: str | None
    # Schemas as DDL strings. ``columns_before`` is None for the load that created the table.
    columns_before: str | None
    columns_after: str
    logged_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def append_to_log(table: Table, entries: Iterable[LogEntry]) -> None:
    create_report_df(table.spark, map(astuple, entries), _SCHEMA).coalesce(
        1
    ).write.parquet(_folder(table), mode="append")


def log_erasure(table: Table, key_column: str) -> None:
    """Record an erasure by ``key_column``. The erased key values are omitted because the log must not retain them."""
    append_to_log(
        table,
        [
            LogEntry(
                ERASE,
                "",
                key_column,
                {},
                [],
                "",
                "",
                None,
                None,
                table.read().schema.toDDL(),
            )
        ],
    )


def is_erased_since(table: Table, load: LogEntry) -> bool:
    """Return whether an erasure followed this load, in which case the data it replaced may contain erased rows."""
    operation = F.col("operation")
    entries_df = read_log(table).filter(
        (operation == ERASE) | ((operation == LOAD) & (F.col("folder") == load.folder))
    )
    return entries_df.agg(F.max_by(operation, "logged_at")).first()[0] == ERASE


def read_log(table: Table) -> DataFrame:
    paths = [literal_path(_folder(table))] if table.files.exists(_folder(table)) else []
    return table.spark.read.schema(_SCHEMA).parquet(*paths)


def get_active_loads(table: Table) -> DataFrame:
    """Return the logged loads that have not been rolled back."""
    log_df = read_log(table)
    rolled_back_df = log_df.filter(F.col("operation") == UNDO).select("folder")
    return log_df.filter(F.col("operation") == LOAD).join(
        rolled_back_df, "folder", "left_anti"
    )


def get_processed_sources(table: Table) -> set[str]:
    """Return the sources that need no reload: the latest for each partition, plus those deliberately rolled back.

    A load that failed after being logged is excluded, because its partition still points at the previous folder.
    """
    if not table.exists():
        return set()
    latest_df = (
        read_log(table)
        .filter(F.col("operation") != ERASE)
        .groupBy(
            "operation",
            "partition",
            F.when(F.col("operation") == UNDO, F.col("source")),
        )
        .agg(
            F.max_by(F.struct("source", "replaced_folder"), "logged_at").alias("entry")
        )
        .select("operation", "partition", "entry.*")
    )
    current_folders = table.folders()
    return {
        entry.source
        for entry in latest_df.collect()
        if entry.operation == UNDO
        or current_folders.get(entry.partition) != entry.replaced_folder
    }


def get_column_history(table: Table) -> DataFrame:
    """Return each loaded column's type, the interval that introduced it, and whether it was in the initial schema."""
    origin = F.when(F.col("columns_before").isNull(), "created").otherwise("added")
    added_columns_df = get_active_loads(table).select(
        "logged_at",
        F.explode("added").alias("column_name", "data_type"),
        F.col("ingested_date").alias("added_in"),
        origin.alias("origin"),
    )
    # Deduplicate by column: a load that failed after being logged lists the same columns as its retry.
    return added_columns_df.groupBy("column_name").agg(
        *(
            F.max_by(name, "logged_at").alias(name)
            for name in ("data_type", "added_in", "origin")
        )
    )


def _folder(table: Table) -> str:
    return f"{table.work_folder}/load_log"
