"""Directory operations through Spark's Hadoop file system client, using its URI schemes and credentials.

Intended only for listings, sizes and small metadata files. Data is read and written by Spark tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class FolderSize:
    """Recursive file, byte and subfolder counts for a folder."""

    files: int
    bytes: int
    subfolders: int = 0


class ManagedFolder(NamedTuple):
    """A folder whose name was generated by this process. Only these folders are ever deleted."""

    path: str
    # Deletes the folder recursively and returns whether it succeeded.
    remove: Callable[[], bool]


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._client = self._path(base_path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._client.isDirectory(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        statuses = self._client.globStatus(
            self._path(f"{literal_path(folder)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or []
        )

    def size(self, folder: str) -> FolderSize:
        summary = self._client.getContentSummary(self._path(folder))
        return FolderSize(
            summary.getFileCount(), summary.getLength(), summary.getDirectoryCount() - 1
        )

    def create_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._client.createNewFile(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._client.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def reserve(self, parent: str, prefix: str) -> ManagedFolder:
        """Generate a unique folder path, leaving it to the writer to create the folder."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        return ManagedFolder(path, lambda: self._client.delete(self._path(path), True))

    def scratch(self, parent: str) -> ManagedFolder:
        """Create a uniquely named scratch folder."""
        folder = self.reserve(parent, "scratch")
        self.create_folder(folder.path)
        return folder

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting; raises ``FileExistsError`` if ``target`` exists."""
        destination = self._path(target)
        self._client.mkdirs(destination.getParent())
        if self._client.exists(destination) or not self._client.rename(
            self._path(source), destination
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"Could not move {source} to {target}")
            )
