"""An external Parquet table updated in two steps: stage data in a new directory, then repoint partitions to it.

``INSERT OVERWRITE`` deletes a partition and renames new files into place. Running queries lose their files, the
old rows are unrecoverable, and on an object store the rename is a copy. ``ALTER TABLE ... SET LOCATION`` only changes
metadata. As a result, a failed write leaves the table unchanged, rows can be validated before they are published, a job
can read the table it overwrites, and a replaced partition can be rolled back.

The catalog is the source of truth; a journal stored with the data lets :meth:`Table.restore` rebuild the catalog entry.
Concurrent writers are not supported. A table of the same name created by another tool is *adopted*: it accepts data
loads, but no other changes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside.errors import NotFoundError, TableConflict
from quayside.filesystem import FileSystem, ManagedFolder, literal_path
from quayside.functions.names import quoted
from quayside.operators.evolution import is_additive_change
from quayside.session import JobPool
from quayside.tables.adopted import insert_partitions, create_dynamic_overwrite_session
from quayside.tables.catalog import (
    Namespace,
    partition_clause,
    partition_values,
    to_sql_literal,
)
from quayside.tables.journal import Journal, JournalEntry
from quayside.tables.serving import SERVING_SNAPSHOTS, is_served, refresh_serving_view

log = logging.getLogger(__name__)

_BOOKMARK_PREFIX = "quayside.bookmark."
_PARALLEL_CATALOG_CALLS = 8

# Maps each partition column to the values to match. An omitted column matches any value.
PartitionFilter = Mapping[str, Collection[Any]]


@dataclass(frozen=True)
class Content:
    """A table's schema, with partition columns last, and the location of each partition."""

    schema: StructType
    folders: Mapping[str, str]


class Table:
    """A handle to a named table, which may not exist yet. Obtain one from a ``Lakehouse``."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """``partition_by`` only applies on table creation; an existing table keeps its partitioning."""
        self.spark = spark
        self.namespace = namespace
        self.short_name = name
        self.name = f"{namespace.name}.{name}"
        self.identifier = namespace.identifier(name)
        self.location = f"{namespace.location}/{name}"
        self.files = FileSystem(spark, self.location)
        # Callback invoked with each DDL statement immediately after it runs.
        self.on_statement: Callable[[str], None] = log.debug
        # Callback invoked with each new data directory before anything is written to it.
        self.on_new_folder: Callable[[ManagedFolder], None] = log.debug
        self._journal = Journal(spark, self.files, self.location)
        self._draft = namespace.identifier(f"{name}__draft")
        self._planned_layout = list(partition_by)
        self._definition: dict[str, Any] | None = None

    def exists(self) -> bool:
        if self._definition is None and (identifier := self._entry()):
            self._definition = self._describe(identifier)
        return self._definition is not None

    @property
    def partition_by(self) -> list[str]:
        return (
            self._definition.get("partition_columns", [])
            if self.exists()
            else self._planned_layout
        )

    @property
    def is_adopted(self) -> bool:
        if not self.exists():
            return False
        table_type, provider, location = (
            self._definition.get(key, "") for key in ("type", "provider", "location")
        )
        return (table_type, provider) != (
            "EXTERNAL",
            "parquet",
        ) or not f"{location}/".startswith(f"{self.location}/")

    @property
    def work_folder(self) -> str:
        """The directory for staged writes and logs. Separate for adopted tables, whose location another tool owns."""
        return f"{self.location}.adopted" if self.is_adopted else self.location

    def read(self) -> DataFrame:
        """Read the table through the catalog, so files are only listed for the partitions a query needs."""
        if not (identifier := self._entry()):
            raise NotFoundError(f"Table {self.name} does not exist")
        self.spark.catalog.refreshTable(identifier)
        return self.spark.table(identifier)

    def schema(self) -> StructType:
        """Return the schema without partition columns, or an empty schema if the table does not exist."""
        return self._data_columns(self.read().schema) if self.exists() else StructType()

    def partitions(self) -> list[str]:
        if not self.exists():
            return []
        if not self.partition_by:
            return [""]
        return [
            name
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self._entry()}").collect()
        ]

    def folders(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Return the location of each given partition. Defaults to all partitions."""
        partitions = self.partitions() if partitions is None else partitions
        with JobPool(self.spark, _PARALLEL_CATALOG_CALLS) as pool:
            descriptions = pool.map(partial(self._describe, self._entry()), partitions)
        return {
            name: metadata["location"]
            for name, metadata in zip(partitions, descriptions, strict=True)
        }

    def content(self) -> Content:
        return Content(self.read().schema, self.folders())

    def bookmarks(self) -> dict[str, str]:
        """Return the job progress bookmarks stored in the table properties."""
        properties = (
            self._describe(self._entry()).get("table_properties", {})
            if self.exists()
            else {}
        )
        return {
            key.removeprefix(_BOOKMARK_PREFIX): value
            for key, value in properties.items()
            if key.startswith(_BOOKMARK_PREFIX)
        }

    def set_bookmarks(self, **bookmarks: object) -> None:
        """Set all the given bookmarks in a single update."""
        self.recover()
        self._note(
            JournalEntry(
                bookmarks={name: str(value) for name, value in bookmarks.items()}
            )
        )
        self._set_bookmarks(self.identifier, bookmarks)

    def stage(
        self, rows: DataFrame, *, rebalance: bool = False, label: str = "write"
    ) -> Content:
        """Write ``rows`` as Snappy Parquet to a new directory that is not yet visible to readers.

        Each task writes one file per partition it has rows for. Set ``rebalance`` when that would produce small files,
        e.g. after a shuffle by key or a selective filter: it coalesces small partitions and splits large ones across tasks.
        """
        self._refuse_file_stream()
        partition_cols = self.partition_by
        if rebalance and partition_cols:
            rows = rows.hint("rebalance", *partition_cols)
        folder = self.new_folder(label)
        rows.write.partitionBy(*partition_cols).parquet(folder, compression="snappy")
        return self.content_of(folder, rows.schema)

    def stage_partition(
        self, partition: str, rows: DataFrame, *, label: str = "write"
    ) -> str:
        """Write one partition's ``rows``, which must omit the partition columns, to a new directory and return its path.

        Rows are streamed directly to files, whereas in :meth:`stage` each task first sorts its rows by partition.
        """
        self._refuse_file_stream()
        folder = f"{self.new_folder(label)}/{partition}".rstrip("/")
        rows.write.parquet(folder, compression="snappy")
        return folder

    def new_folder(self, label: str = "write") -> str:
        """Reserve a unique data directory and return its path."""
        folder = self.files.reserve(self.work_folder, label)
        self.on_new_folder(folder)
        return folder.path

    def content_of(self, folder: str, source_schema: StructType) -> Content:
        """Discover the partitions written to a new directory in the table's layout; none if nothing was written."""
        partition_cols = self.partition_by
        types = {field.name: field.dataType for field in source_schema.toNullable()}
        names = [name for name in types if name not in partition_cols] + partition_cols
        schema = StructType([StructField(name, types[name]) for name in names])
        if not partition_cols:
            return Content(schema, {"": folder})
        partitions = self.files.find(folder, "/".join("*=*" for _ in partition_cols))
        return Content(
            schema, {partition: f"{folder}/{partition}" for partition in partitions}
        )

    def read_staged(
        self, staged: Content, session: SparkSession | None = None
    ) -> DataFrame:
        """Read the rows written by :meth:`stage` so they can be validated before publishing."""
        base_paths = {
            folder.removesuffix(partition)
            for partition, folder in staged.folders.items()
        }
        return (
            (session or self.spark)
            .read.schema(staged.schema)
            .parquet(*map(literal_path, base_paths))
        )

    def publish(
        self, staged: Content, *, clearing: PartitionFilter | None = None
    ) -> None:
        """Apply the staged schema and swap in the staged partitions, creating the table if needed.

        Other partitions are retained unless they match ``clearing``. Partitions are swapped one at a time, new and
        later ones first, so a row that moves to a later partition is never missing. The serving view, if any, is
        refreshed last. To complete an interrupted publish, rerun the job.
        """
        self.recover()
        if not self.exists():
            # Write the first journal entry last, or another process could restore the table while it is being created.
            self._create(self.identifier, staged)
            self._journal.append(
                JournalEntry(
                    staged.schema.toDDL(), self._planned_layout, dict(staged.folders)
                )
            )
        elif self.is_adopted and self.partition_by and clearing is None:
            staged_df = self.read_staged(
                staged, create_dynamic_overwrite_session(self.spark)
            )
            insert_partitions(
                self.identifier, self._definition.get("provider", ""), staged_df
            )
            self.refresh()
        else:
            self.check_ownership()
            self._switch(staged, clearing)

    def overwrite(self, rows: DataFrame, *, rebalance: bool = False) -> None:
        """Overwrite the entire table with ``rows``."""
        self.publish(self.stage(rows, rebalance=rebalance), clearing={})

    def overwrite_partitions(self, rows: DataFrame, *, rebalance: bool = False) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.publish(self.stage(rows, rebalance=rebalance))

    def redefine(self, content: Content) -> None:
        """Recreate the catalog entry for schema changes ALTER TABLE cannot make: altering nested fields or dropping columns.

        The new entry is fully built under a draft name first. Dropping an external table does not delete its files.
        """
        self.recover()
        self.check_ownership()
        self._note(
            JournalEntry(
                content.schema.toDDL(), self.partition_by, dict(content.folders)
            )
        )
        self._prepare(self._draft, content, self.bookmarks())
        self._run(f"DROP TABLE {self.identifier}")
        self._adopt_draft()
        self.refresh()

    def recover(self) -> None:
        """Complete an interrupted :meth:`redefine` or :meth:`restore` a missing catalog entry. Writers call this first."""
        identifier = self._entry()
        if identifier == self._draft:
            self._adopt_draft()
        elif not identifier:
            self.restore()

    def restore(self) -> bool:
        """Re-register a table missing from the catalog by replaying its journal; return True if restored. Metadata only."""
        if (
            not self._journal.exists()
            or self._entry()
            or not (state := self._journal.replay())
        ):
            return False
        self._definition, self._planned_layout = None, state.partition_by
        temp_identifier = self.namespace.identifier(f"{self.short_name}__restored")
        self._prepare(
            temp_identifier,
            Content(StructType.fromDDL(state.columns), state.folders),
            state.bookmarks,
        )
        self._run(f"ALTER TABLE {temp_identifier} RENAME TO {self.identifier}")
        if SERVING_SNAPSHOTS in state.bookmarks:
            refresh_serving_view(self)
        log.info(
            "%s: registered again with %d partitions", self.name, len(state.folders)
        )
        return True

    def refresh(self) -> None:
        """Refresh the session's cached table metadata and the serving view, if any."""
        self.spark.catalog.refreshTable(self.identifier)
        if is_served(self):
            refresh_serving_view(self)

    def check_ownership(self) -> None:
        if self.is_adopted:
            raise TableConflict(
                f"{self.name} is not an external Parquet table at {self.location}; it only takes loads"
            )

    def sibling(self, name: str) -> Table:
        return Table(self.spark, self.namespace, name)

    def clone(self, name: str) -> Table:
        """Create a shallow clone that shares the current data files and is unaffected by later changes to this table."""
        cloned_table = self.sibling(name)
        self._create(cloned_table.identifier, self.content())
        return cloned_table

    def written_folders(self) -> list[str]:
        """List all data directories created by writes, including those no partition references."""
        pattern = "/".join(["[a-z]*-*", *("*=*" for _ in self.partition_by)])
        return [
            f"{self.work_folder}/{folder}"
            for folder in self.files.find(self.work_folder, pattern)
        ]

    def _entry(self) -> str | None:
        """Return the identifier the table is currently registered under in the catalog.

        If only the draft exists, it is complete. The writer may rename it at any time, so the main identifier is rechecked.
        """
        return next(
            filter(
                self.spark.catalog.tableExists,
                (self.identifier, self._draft, self.identifier),
            ),
            None,
        )

    def _refuse_file_stream(self) -> None:
        if self.files.exists(
            f"{self._definition['location'] if self.exists() else self.location}/_spark_metadata"
        ):
            raise TableConflict(
                f"{self.name} is written by a file stream, which keeps its own log of the files"
            )

    def _switch(self, staged: Content, clearing: PartitionFilter | None) -> None:
        existing = set(self.partitions())
        to_drop = {
            p
            for p in existing.difference(staged.folders)
            if clearing is not None and _matches_filter(p, clearing)
        }
        retained = existing.difference(staged.folders, to_drop)
        current_schema = self.schema()
        new_schema = self._data_columns(staged.schema)
        if retained and not is_additive_change(current_schema, new_schema):
            raise TableConflict(
                f"{self.name} has {current_schema.simpleString()}, which {new_schema.simpleString()} cannot read"
            )
        if new_schema.fields[: len(current_schema)] != current_schema.fields:
            self.redefine(
                Content(staged.schema, self.folders(retained) | staged.folders)
            )
            return

        self._note(
            JournalEntry(
                staged.schema.toDDL(),
                folders={**staged.folders, **dict.fromkeys(to_drop)},
            )
        )
        if added_fields := new_schema.fields[len(current_schema) :]:
            self._alter(f"ADD COLUMNS ({StructType(added_fields).toDDL()})")
        self._add_partitions(
            self.identifier,
            {p: staged.folders[p] for p in staged.folders.keys() - existing},
        )
        for partition in sorted(existing.intersection(staged.folders), reverse=True):
            self._alter(
                f"{partition_clause(partition)} SET LOCATION {to_sql_literal(staged.folders[partition])}"
            )
        if to_drop:
            self._alter(f"DROP {', '.join(map(partition_clause, to_drop))}")
        self.refresh()

    def _note(self, entry: JournalEntry) -> None:
        if self.is_adopted:
            return
        if not self._journal.exists():
            content = self.content()
            self._journal.append(
                JournalEntry(
                    content.schema.toDDL(),
                    self.partition_by,
                    content.folders,
                    self.bookmarks(),
                )
            )
        self._journal.append(entry)

    def _prepare(
        self, identifier: str, content: Content, bookmarks: Mapping[str, str]
    ) -> None:
        self._run(f"DROP TABLE IF EXISTS {identifier}")
        self._create(identifier, content)
        self._set_bookmarks(identifier, bookmarks)

    def _adopt_draft(self) -> None:
        self._run(f"ALTER TABLE {self._draft} RENAME TO {self.identifier}")

    def _describe(self, identifier: str, partition: str = "") -> dict[str, Any]:
        statement = f"DESCRIBE TABLE EXTENDED {identifier} {partition_clause(partition)} AS JSON"
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _data_columns(self, schema: StructType) -> StructType:
        partition_cols = self.partition_by
        return StructType(
            [
                StructField(field.name, field.dataType)
                for field in schema
                if field.name not in partition_cols
            ]
        )

    def _create(self, identifier: str, content: Content) -> None:
        self.namespace.create(self.spark)
        columns_ddl = content.schema.toDDL()
        create_sql = f"CREATE TABLE {identifier} ({columns_ddl}) USING parquet OPTIONS (compression 'snappy')"
        if partition_cols_sql := ", ".join(map(quoted, self.partition_by)):
            self._run(
                f"{create_sql} PARTITIONED BY ({partition_cols_sql}) LOCATION {to_sql_literal(self.location)}"
            )
            self._add_partitions(identifier, content.folders)
        else:
            self._run(f"{create_sql} LOCATION {to_sql_literal(content.folders[''])}")

    def _add_partitions(self, identifier: str, folders: Mapping[str, str]) -> None:
        if clauses := [
            f"{partition_clause(name)} LOCATION {to_sql_literal(folder)}"
            for name, folder in folders.items()
        ]:
            self._run(f"ALTER TABLE {identifier} ADD {' '.join(clauses)}")

    def _set_bookmarks(self, identifier: str, bookmarks: Mapping[str, object]) -> None:
        if properties := [
            f"{to_sql_literal(_BOOKMARK_PREFIX + name)} = {to_sql_literal(str(value))}"
            for name, value in bookmarks.items()
        ]:
            self._run(
                f"ALTER TABLE {identifier} SET TBLPROPERTIES ({', '.join(properties)})"
            )

    def _alter(self, clause: str) -> None:
        self._run(f"ALTER TABLE {self.identifier} {clause}")

    def _run(self, statement: str) -> None:
        self.spark.sql(statement)
        self.on_statement(statement)


def _matches_filter(partition: str, partition_filter: PartitionFilter) -> bool:
    values = partition_values(partition)
    return all(
        values[name] in map(str, allowed_values)
        for name, allowed_values in partition_filter.items()
    )
