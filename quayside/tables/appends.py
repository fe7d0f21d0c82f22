"""Exactly-once appends of named batches to a partitioned table.

A batch is staged and recorded in the table's bookmarks, then its files are moved into their partition folders. A
recorded batch is never rewritten; a retry only moves the remaining files. Batches share partitions rather than adding
their own, so the table supports compaction and erasure like any other.
"""

from __future__ import annotations

from posixpath import basename, dirname

from pyspark.sql import DataFrame

from quayside.session import JobPool
from quayside.tables.table import Content, Table

_BATCH = "appended_batch"
_FOLDER = "appended_folder"
_PARALLEL_MOVES = 16


def append_batch(
    table: Table, rows: DataFrame, batch_name: str, *, rebalance: bool = False
) -> None:
    """Append ``rows`` to the table and add any new columns, unless ``batch_name`` is the last recorded batch."""
    table.recover()
    bookmarks = table.bookmarks()
    _commit_pending_files(table, bookmarks.get(_FOLDER, ""))
    if bookmarks.get(_BATCH) == batch_name:
        # A stateful stream only commits its state when the batch is executed, so run a no-op write.
        rows.write.format("noop").mode("overwrite").save()
        return
    staged = table.stage(rows, rebalance=rebalance)
    if not table.exists() or table.read().schema != staged.schema:
        table.publish(Content(staged.schema, {}))
    staging_folder = next(
        (
            folder.removesuffix(f"/{partition}")
            for partition, folder in staged.folders.items()
        ),
        "",
    )
    table.set_bookmarks(**{_BATCH: batch_name, _FOLDER: staging_folder})
    _commit_pending_files(table, staging_folder)


def list_pending_folders(table: Table) -> set[str]:
    """Return the staging folders that still hold uncommitted files from the latest batch."""
    staging_folder = table.bookmarks().get(_FOLDER, "")
    return {
        f"{staging_folder}/{dirname(file)}"
        for file in _list_pending_files(table, staging_folder)
    }


def _list_pending_files(table: Table, staging_folder: str) -> list[str]:
    return (
        table.files.find(staging_folder, "*=*/" * len(table.partition_by) + "part-*")
        if staging_folder
        else []
    )


def _commit_pending_files(table: Table, staging_folder: str) -> None:
    if not (pending_files := _list_pending_files(table, staging_folder)):
        return
    partitions = set(map(dirname, pending_files))
    target_folders = table.folders(partitions.intersection(table.partitions()))
    base_folder = table.new_folder("appended")
    new_folders = {
        partition: f"{base_folder}/{partition}"
        for partition in partitions.difference(target_folders)
    }
    for folder in new_folders.values():
        table.files.create_folder(folder)
    if new_folders:
        table.publish(Content(table.read().schema, new_folders))
    target_folders |= new_folders

    def move_file(file: str) -> None:
        table.files.move(
            f"{staging_folder}/{file}",
            f"{target_folders[dirname(file)]}/{basename(file)}",
        )

    with JobPool(table.spark, _PARALLEL_MOVES) as pool:
        list(pool.map(move_file, pending_files))
    table.refresh()
