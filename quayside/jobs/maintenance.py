"""Table maintenance: load rollback, small-file compaction and detection of expired data folders."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import TableConflict
from quayside.filesystem import FolderSize, literal_path
from quayside.functions.keys import input_file_key
from quayside.session import JobPool
from quayside.tables import INGESTED_DATE, Content, Table
from quayside.tables.appends import list_pending_folders
from quayside.tables.load_log import (
    UNDO,
    LogEntry,
    append_to_log,
    is_erased_since,
    get_active_loads,
)
from quayside.tables.serving import list_snapshots

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_COMPACTED_MARKER = "compacted"

# Maximum number of partitions per file listing.
_PARTITIONS_PER_BATCH = 64


def rollback_last_load(table: Table) -> LogEntry:
    """Restore the partition and schema to their state before the latest load, and return that load's log entry.

    This is a metadata-only operation that points the partition at its previous folder. Each further call rolls back
    one more load. Rows that were replaced before an erasure are never restored.
    """
    table.check_ownership()
    loads = _get_latest_loads(table, 1)
    if not loads:
        raise TableConflict(f"{table.name} has no load to undo")
    (load,) = loads
    if load.columns_before is None:
        raise TableConflict(
            f"The last load created {table.name}, so there is no earlier state"
        )
    if load.replaced_folder and is_erased_since(table, load):
        raise TableConflict(
            f"Undoing the load of {load.ingested_date} could bring back rows that were erased since"
        )

    current_content = table.content()
    schema_before = StructType.fromDDL(load.columns_before)
    schema_after = StructType.fromDDL(load.columns_after)
    current_folder = current_content.folders.get(load.partition)
    is_data_unchanged = current_folder in (
        load.folder,
        load.replaced_folder,
    ) or f"/{_COMPACTED_MARKER}-" in (current_folder or "")
    if not is_data_unchanged or current_content.schema not in (
        schema_before,
        schema_after,
    ):
        raise TableConflict(
            f"{table.name} was changed by another job after the load of {load.ingested_date}"
        )
    if load.replaced_folder and not table.files.exists(load.replaced_folder):
        raise TableConflict(
            f"The files that the load of {load.ingested_date} replaced have been cleaned up"
        )

    restored_folders = (
        {load.partition: load.replaced_folder} if load.replaced_folder else {}
    )
    if current_content.schema == schema_before:
        table.publish(
            Content(schema_before, restored_folders),
            clearing={INGESTED_DATE: [load.ingested_date]},
        )
    else:
        other_folders = {
            partition: folder
            for partition, folder in current_content.folders.items()
            if partition != load.partition
        }
        table.redefine(Content(schema_before, other_folders | restored_folders))
    append_to_log(table, [replace(load, operation=UNDO, logged_at=datetime.now(UTC))])
    log.info("%s: undid the load of %s", table.name, load.ingested_date)
    return load


def get_partition_sizes(
    table: Table, partitions: Collection[str] | None = None
) -> dict[str, FolderSize]:
    """Return the file count and total bytes of each of ``partitions`` (all by default). Reads only file metadata."""
    depth, sizes = len(table.partition_by), {}
    for folders in batched(table.folders(partitions).values(), _PARTITIONS_PER_BATCH):
        sizes_df = (
            table.spark.read.load(
                [literal_path(folder) for folder in folders], "binaryFile"
            )
            .groupBy(F.substring_index(input_file_key(depth + 1), "/", depth))
            .agg(F.count("*"), F.sum("length"))
        )
        sizes |= {
            partition: FolderSize(file_count, total_bytes)
            for partition, file_count, total_bytes in sizes_df.collect()
        }
    return sizes


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    workers: int = 8,
    sizes: Mapping[str, FolderSize] | None = None,
    observe_fn: Callable[[str, DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Compact the partitions whose average file size is below half the target, and return those partitions.

    Each partition is rewritten in a separate job with no shuffle or sort, and one task per output file. Readers see
    the old files until all new ones are complete. Large files compress better, so a partition may shrink enough to
    need a second pass; after that, rerunning is a no-op.

    Pass the result of :func:`get_partition_sizes` as ``sizes`` to reuse a recent listing. ``observe_fn`` is called once
    per rewritten partition with its name and its rows, excluding the partition columns. It must return the same rows,
    and can attach observed metrics to collect them without an extra scan.
    """

    def rewrite_partition(partition: str, size: FolderSize, folder: str) -> str:
        df = table.spark.read.schema(schema).parquet(literal_path(folder))
        df = df.coalesce(math.ceil(size.bytes / target_bytes))
        if observe_fn and partition not in compacted:
            df = observe_fn(partition, df)
        return table.stage_partition(partition, df, label=_COMPACTED_MARKER)

    def is_fragmented(size: FolderSize) -> bool:
        return size.files > 1 and size.bytes / size.files < target_bytes / 2

    table.check_ownership()
    compacted: set[str] = set()
    schema, sizes = table.schema(), (
        get_partition_sizes(table) if sizes is None else sizes
    )
    while fragmented := {
        partition: size for partition, size in sizes.items() if is_fragmented(size)
    }:
        with JobPool(table.spark, workers) as pool:
            staged_folders = list(
                pool.map(
                    rewrite_partition,
                    fragmented,
                    fragmented.values(),
                    table.folders(fragmented).values(),
                )
            )
        folders = dict(zip(fragmented, staged_folders, strict=True))
        table.publish(Content(table.read().schema, folders))
        compacted.update(folders)
        sizes = get_partition_sizes(
            table,
            [
                partition
                for partition in folders
                if sizes[partition].bytes > target_bytes
            ],
        )
    log.info("%s: compacted %d partitions", table.name, len(compacted))
    return sorted(compacted)


def get_retained_folders(
    table: Table, undoable_loads: int = 0, kept_versions: int = 1
) -> set[str]:
    """Return the data folders that must be retained.

    These hold each partition's latest ``kept_versions`` (including the current one), the data needed to roll back
    the latest ``undoable_loads``, the snapshots served by the table's view, and pending streaming files.
    """
    if not table.exists():
        return set()
    current_folders = set(table.folders().values())
    snapshot_folders = {
        folder
        for snapshot in list_snapshots(table)
        for folder in snapshot.folders().values()
    }
    rollback_folders = {
        load.replaced_folder
        for load in _get_latest_loads(table, undoable_loads)
        if load.replaced_folder
    }
    return (
        current_folders
        | snapshot_folders
        | rollback_folders
        | list_pending_folders(table)
        | _get_recently_replaced_folders(table, current_folders, kept_versions - 1)
    )


def find_expired_folders(
    table: Table, undoable_loads: int = 0, kept_versions: int = 1
) -> list[str]:
    """Return the data folders not in :func:`get_retained_folders`: replaced partitions and unpublished writes.

    Nothing is deleted. Pass the list to the storage system's cleanup process while no load is running.
    """
    table.restore()
    retained_folders = get_retained_folders(table, undoable_loads, kept_versions)
    return [
        folder for folder in table.written_folders() if folder not in retained_folders
    ]


def _get_recently_replaced_folders(
    table: Table, current_folders: set[str], limit: int
) -> set[str]:
    """Return the ``limit`` most recently replaced folders per partition.

    Current folders are excluded because a load that failed after writing its log entry replaced nothing.
    """
    replaced_folder = F.col("replaced_folder")
    recency_window = Window.partitionBy("partition").orderBy(F.desc("replaced_at"))
    versions_df = (
        get_active_loads(table)
        .filter(
            replaced_folder.isNotNull() & ~replaced_folder.isin(sorted(current_folders))
        )
        .groupBy("partition", replaced_folder)
        .agg(F.max("logged_at").alias("replaced_at"))
        .withColumn("age", F.row_number().over(recency_window))
    )
    return {
        row.replaced_folder
        for row in versions_df.filter(F.col("age") <= limit).collect()
    }


def _get_latest_loads(table: Table, limit: int) -> list[LogEntry]:
    return [
        LogEntry(**row.asDict())
        for row in get_active_loads(table).orderBy(F.desc("logged_at")).take(limit)
    ]
