"""Reclaim the storage used by superseded versions and failed writes during a long run of loads.

Only folders created by the current run are deleted, using the handles obtained when they were created. The catalog and
the load log can protect a folder, but never select one for deletion. Data from earlier runs is left to the storage
system's own cleanup; see :func:`~quayside.jobs.maintenance.find_expired_folders`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from posixpath import basename
from threading import Lock

from quayside.filesystem import FolderSize, ManagedFolder
from quayside.jobs.maintenance import get_retained_folders
from quayside.session import JobPool
from quayside.tables import Table

log = logging.getLogger(__name__)

RETAINED_VERSIONS = 2

_MAX_PARALLEL_DELETES = 8


class RetentionPolicy:
    """Retains the latest ``kept_versions`` versions of each table partition, including the current one."""

    def __init__(self, table: Table, kept_versions: int = RETAINED_VERSIONS) -> None:
        if kept_versions < 1:
            raise ValueError(
                "kept_versions must be at least 1, for the current version"
            )
        self._table = table
        self._kept_versions = kept_versions
        self._finished: set[ManagedFolder] = set()
        self._turn = Lock()

    @contextmanager
    def writing(self) -> Iterator[Table]:
        """Yield a table handle for one job. Its writes are protected from cleanup until the block exits or raises."""
        writer, created_folders = copy(self._table), []
        writer.on_new_folder = created_folders.append
        try:
            yield writer
        finally:
            with self._turn:
                self._finished.update(created_folders)

    def clean_up(self) -> dict[str, FolderSize]:
        """Delete the expired folders of finished jobs and return their sizes by path.

        A folder with several partitions is retained until all of them have expired. No rows are read and the catalog
        is not modified. A load can no longer be rolled back once the version it replaced is deleted.
        """
        # Restore the catalog entry first; without it, every folder would appear unreferenced.
        self._table.restore()
        self._table.check_ownership()
        with self._turn, JobPool(self._table.spark, _MAX_PARALLEL_DELETES) as pool:
            retained_paths = get_retained_folders(
                self._table, kept_versions=self._kept_versions
            )
            # Match folders by their unique name, because the catalog may format the full path differently.
            retained_names = {
                name for path in retained_paths for name in path.split("/")
            }
            expired = sorted(
                folder
                for folder in self._finished
                if basename(folder.path) not in retained_names
            )
            sizes = list(pool.map(self._remove, expired))
            self._finished.difference_update(expired)
        return {
            folder.path: size
            for folder, size in zip(expired, sizes, strict=True)
            if size
        }

    def _remove(self, folder: ManagedFolder) -> FolderSize | None:
        """Delete a folder and return its size, or None if the write failed before creating it."""
        if not self._table.files.exists(folder.path):
            return None
        size = self._table.files.size(folder.path)
        if not folder.remove():
            raise OSError(f"Could not delete {folder.path}")
        log.info(
            "%s: deleted %s, %d files of %d bytes",
            self._table.name,
            folder.path,
            size.files,
            size.bytes,
        )
        return size
