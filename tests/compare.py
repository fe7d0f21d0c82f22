"""Helpers for comparing a DataFrame with a DuckDB reference query over the same exported tables."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.feeds import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column order and rows (including duplicates) match, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_nan, table.to_pylist())) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def collect_row_counts(result: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        map(_normalize_nan, (result.select(*columns) if columns else result).collect())
    )


def plan_of(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def row_multiset(*rows: Any) -> Counter:
    return Counter(map(_normalize_nan, rows))


def _normalize_nan(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_nan, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_nan, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
