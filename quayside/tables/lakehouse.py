"""The three lakehouse layers and their table naming rules."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from quayside.filesystem import FileSystem
from quayside.functions.names import fingerprint
from quayside.session import get_shared_dir, generate_unique_token
from quayside.tables.catalog import Namespace
from quayside.tables.journal import JOURNAL
from quayside.tables.table import Table

# Partition column of every raw table: the interval in which a row landed, as a string.
INGESTED_DATE = "ingested_date"

LAYERS = {
    "raw": "Records as they landed, by delivery interval",
    "transactions": "Typed records without repeats",
    "analytics": "Summaries for reports",
}


def table_name(dataset: str) -> str:
    """Return a catalog-safe table name for a dataset.

    The catalog is case-insensitive and allows only letters, digits and underscores. Names that need sanitizing get a
    hash suffix, so ``Returns`` and ``returns`` map to different tables.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_]*", dataset):
        return dataset
    sanitized_name = re.sub(r"[^a-z0-9]+", "_", dataset.lower()).strip("_") or "dataset"
    return f"{sanitized_name}_{fingerprint(dataset)}"


class Lakehouse:
    """Tables stored under ``root``. ``prefix`` is prepended to namespace names so lakehouses can share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root).rstrip("/")
        self.prefix = prefix
        self.namespaces = {
            layer: Namespace(f"{prefix}{layer}", f"{self.root}/{layer}", comment)
            for layer, comment in LAYERS.items()
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's shared directory, isolated from existing tables."""
        token = generate_unique_token()
        return cls(
            spark, f"{get_shared_dir(spark)}/lakehouse-{token}", prefix=f"run_{token}_"
        )

    def create_namespaces(self) -> None:
        """Create all layer namespaces eagerly. Otherwise each is created with its first table."""
        for namespace in self.namespaces.values():
            namespace.create(self.spark)

    def restore(self) -> list[Table]:
        """Register and return stored tables that are missing from the catalog, e.g. after a process restart.

        Only the table journals are read. Tables already in the catalog are left unchanged.
        """
        fs = FileSystem(self.spark, self.root)
        stored_tables = [
            Table(self.spark, namespace, journal_path.partition("/")[0])
            for namespace in self.namespaces.values()
            for journal_path in fs.find(namespace.location, f"*/{JOURNAL}")
        ]
        return [table for table in stored_tables if table.restore()]

    def table(self, layer: str, name: str, *partition_by: str) -> Table:
        return Table(self.spark, self.namespaces[layer], table_name(name), partition_by)

    def raw(self, dataset: str, *subpartition_by: str) -> Table:
        """Return a handle to a dataset's raw table, partitioned by ``ingested_date``. The table need not exist yet."""
        return self.table("raw", dataset, INGESTED_DATE, *subpartition_by)

    def transactions(self, name: str, *partition_by: str) -> Table:
        return self.table("transactions", name, *partition_by)

    def analytics(self, name: str, *partition_by: str) -> Table:
        return self.table("analytics", name, *partition_by)
