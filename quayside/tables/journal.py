"""A journal of changes to a table's catalog metadata, stored alongside its data and used to rebuild that metadata.

Queries never read the journal: the catalog is the source of truth. The journal is for recovery when the catalog is
lost, as Spark's in-memory catalog is whenever the process exits. Once a table exists, the journal acts as a
write-ahead log: each entry is written before its change is applied.
"""

from __future__ import annotations

import json
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import FileSystem, literal_path

JOURNAL = "journal"

_SCHEMA = """
    noted_at bigint, columns string, partition_by array<string>, folders map<string,string>,
    bookmarks map<string,string>"""


@dataclass
class JournalEntry:
    """A metadata change. An entry with ``partition_by`` redefines the table, so it lists all partitions."""

    columns: str | None = None
    partition_by: list[str] | None = None
    # A folder of None marks a dropped partition.
    folders: dict[str, str | None] = field(default_factory=dict)
    bookmarks: dict[str, str] = field(default_factory=dict)


class Journal:
    """The metadata journal for the table at ``location``."""

    def __init__(self, spark: SparkSession, files: FileSystem, location: str) -> None:
        self._spark = spark
        self._files = files
        self._folder = f"{location}/{JOURNAL}"

    def exists(self) -> bool:
        return self._files.exists(self._folder)

    def append(self, entry: JournalEntry) -> None:
        now = time.time_ns()
        self._files.write(
            f"{self._folder}/{now}.json",
            json.dumps({"noted_at": now} | asdict(entry)).encode(),
        )

    def replay(self) -> JournalEntry | None:
        """Merge all entries into one, or return None if no entry defines the table.

        Truncated entries are skipped because their changes were never applied.
        """
        entries_df = self._spark.read.json(
            literal_path(self._folder), _SCHEMA, mode="DROPMALFORMED"
        )
        definition_ts = F.when(F.isnotnull("partition_by"), F.col("noted_at"))
        schema_ts = F.when(F.col("columns") != "", F.col("noted_at"))
        defined_at, partition_by, columns = entries_df.agg(
            F.max(definition_ts),
            F.max_by("partition_by", definition_ts),
            F.max_by("columns", schema_ts),
        ).first()
        if defined_at is None:
            return None
        folders = _merge_latest_values(
            entries_df.filter(F.col("noted_at") >= defined_at), "folders"
        )
        return JournalEntry(
            columns,
            partition_by,
            folders,
            _merge_latest_values(entries_df, "bookmarks"),
        )


def _merge_latest_values(entries_df: DataFrame, map_column: str) -> dict[str, str]:
    """Return the latest value for each key in ``map_column``, omitting keys whose latest value is null."""
    by_key = entries_df.select("noted_at", F.explode(map_column)).groupBy("key")
    return dict(
        sorted(
            by_key.agg(F.max_by("value", "noted_at").alias("value"))
            .filter(F.isnotnull("value"))
            .collect()
        )
    )
