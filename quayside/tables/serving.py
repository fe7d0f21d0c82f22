"""A serving view that gives readers snapshot isolation from loads.

A load that adds columns or replaces several partitions takes multiple catalog statements, and a query may start
between them. Readers that need a consistent state should query ``<table>_served``, a view over a snapshot (a shallow
clone) of the table. The last statement of every table change points the view at a new snapshot. No data is copied.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from quayside.functions.names import quoted

if TYPE_CHECKING:
    from quayside.tables.table import Table

# A query lists its files shortly after resolving the view, so the latest few snapshots are retained in the catalog.
DEFAULT_RETAINED_SNAPSHOTS = 3

# Bookmark key that marks a table as served and stores the number of snapshots to retain.
SERVING_SNAPSHOTS = "served_copies"


def enable_serving(
    table: Table, *, kept_copies: int = DEFAULT_RETAINED_SNAPSHOTS
) -> None:
    """Create the table's serving view, which is then refreshed on every table change."""
    table.check_ownership()
    table.set_bookmarks(**{SERVING_SNAPSHOTS: kept_copies})
    refresh_serving_view(table)


def is_served(table: Table) -> bool:
    return table.spark.catalog.tableExists(_view_identifier(table))


def refresh_serving_view(table: Table) -> None:
    """Point the serving view at a new snapshot of the table, creating the view if needed."""
    snapshot = table.clone(
        _snapshot_name(table, max(_list_snapshot_versions(table), default=0) + 1)
    )
    command = "ALTER" if is_served(table) else "CREATE"
    table.spark.sql(
        f"{command} VIEW {_view_identifier(table)} AS SELECT * FROM {snapshot.identifier}"
    )
    expire_snapshots(
        table, int(table.bookmarks().get(SERVING_SNAPSHOTS, DEFAULT_RETAINED_SNAPSHOTS))
    )


def expire_snapshots(table: Table, kept_copies: int = 1) -> None:
    """Drop all but the latest ``kept_copies`` snapshots from the catalog, so their files can no longer be queried."""
    for version in sorted(_list_snapshot_versions(table), reverse=True)[kept_copies:]:
        table.spark.sql(
            f"DROP TABLE {table.namespace.identifier(_snapshot_name(table, version))}"
        )


def read_latest_snapshot(table: Table) -> DataFrame:
    """Read the latest served snapshot. Its rows and schema are unaffected by later or concurrent loads."""
    return table.spark.table(_view_identifier(table))


def list_snapshots(table: Table) -> list[Table]:
    """Return the retained snapshots, which readers may still be using."""
    return [
        table.sibling(_snapshot_name(table, version))
        for version in _list_snapshot_versions(table)
    ]


def _view_identifier(table: Table) -> str:
    return table.namespace.identifier(f"{table.short_name}_served")


def _snapshot_name(table: Table, version: int | str) -> str:
    return f"{table.short_name}__served_{version}"


def _list_snapshot_versions(table: Table) -> list[int]:
    snapshots_df = table.spark.sql(
        f"SHOW TABLES IN {quoted(table.namespace.name)} LIKE '{_snapshot_name(table, '*')}'"
    )
    return [int(row.tableName.rpartition("_")[2]) for row in snapshots_df.collect()]
