"""Catalog namespaces and helpers for formatting literals and partition specs in DDL."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from quayside.functions.names import quoted


@dataclass(frozen=True)
class Namespace:
    """A catalog database and the root location of its tables."""

    name: str
    location: str
    comment: str

    def create(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} "
            f"COMMENT {to_sql_literal(self.comment)} LOCATION {to_sql_literal(self.location)}"
        )

    def identifier(self, table_name: str) -> str:
        return f"{quoted(self.name)}.{quoted(table_name)}"


def partition_values(partition: str) -> dict[str, str]:
    """Parse a partition name, such as ``day=2026-01-01/load_no=2``, into a column-to-value mapping.

    An unpartitioned table has a single partition named ``""``.
    """
    pairs = (segment.split("=", 1) for segment in partition.split("/") if segment)
    return {unquote(name): unquote(value) for name, value in pairs}


def partition_clause(partition: str) -> str:
    spec = ", ".join(
        f"{quoted(name)} = {to_sql_literal(value)}"
        for name, value in partition_values(partition).items()
    )
    return f"PARTITION ({spec})" if spec else ""


def to_sql_literal(value: str) -> str:
    """Format a value as a SQL string literal, escaping ``$`` to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
