"""Normalize any nested JSON feed into flat parent and child tables, for tools that cannot read structs and arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quayside.functions.names import column, make_unique_name, deduplicate_field_names
from quayside.operators.inference import infer_schemas, parse_lines
from quayside.session import JobPool
from quayside.sources.records import split_text_lines
from quayside.tables import INGESTED_DATE, Lakehouse, Table

# Records are keyed by source file and line number, which are stable across runs.
RECORD_KEY = ("source_key", "line_no")

_MAX_PARALLEL_TABLES = 4


@dataclass(frozen=True)
class FlattenedTable:
    """A flat table of root records or of one array's elements. It joins to its parent on the parent's ``key``."""

    name: str
    parent: str | None
    key: Sequence[str]
    rows: DataFrame


def normalize_nested_feed(
    lakehouse: Lakehouse, dataset: str, files: DataFrame
) -> list[tuple[FlattenedTable, Table]]:
    """Write one table for the root records and one for each array at any depth, using an inferred schema.

    Objects are flattened into prefixed columns, and mixed-type fields are stored as JSON strings. The input is parsed
    once, into a nested raw table from which each flat table reads only the columns it needs.
    """
    lines = split_text_lines(files)
    schema = infer_schemas(lines).get(())
    if schema is None:
        return []
    lineage = F.struct(
        F.col("object_key").alias("source_key"),
        "line_no",
        F.col("data_interval").alias(INGESTED_DATE),
    )
    records = parse_lines(
        lines,
        schema,
        lineage.alias(
            make_unique_name("origin", deduplicate_field_names(schema).names)
        ),
    )
    *fields, lineage_col = records.columns
    nested_table = lakehouse.raw(f"{dataset}_nested")
    nested_table.overwrite(
        records.select(
            f"{lineage_col}.*", F.struct(*map(column, fields)).alias("record")
        )
    )

    def write_table(flat_table: FlattenedTable) -> tuple[FlattenedTable, Table]:
        table = lakehouse.transactions(flat_table.name, INGESTED_DATE)
        table.overwrite(flat_table.rows)
        return flat_table, table

    with JobPool(lakehouse.spark, _MAX_PARALLEL_TABLES) as pool:
        return list(
            pool.map(
                write_table, flatten(nested_table.read(), "record", dataset, RECORD_KEY)
            )
        )


def flatten(
    df: DataFrame, nested_col: str, name: str, key: Sequence[str]
) -> list[FlattenedTable]:
    """Split ``nested_col`` into flat tables. Each level of array nesting adds a position column to the key."""
    flat_tables: list[FlattenedTable] = []

    def flatten_level(
        df: DataFrame,
        nested_col: str,
        name: str,
        parent: str | None,
        key: Sequence[str],
    ) -> None:
        name = make_unique_name(name, [flat_table.name for flat_table in flat_tables])
        leaves = list(
            _iter_leaf_columns(column(nested_col), df.schema[nested_col].dataType, ())
        )
        columns = {col_name: column(col_name) for col_name in (*key, INGESTED_DATE)}
        for leaf_name, leaf, data_type in leaves:
            if not isinstance(data_type, ArrayType):
                columns[make_unique_name(leaf_name, columns)] = leaf
        flat_tables.append(
            FlattenedTable(
                name,
                parent,
                key,
                df.select(
                    [leaf.alias(leaf_name) for leaf_name, leaf in columns.items()]
                ),
            )
        )

        for leaf_name, leaf, data_type in leaves:
            if isinstance(data_type, ArrayType):
                position_col = make_unique_name(f"{leaf_name}_no", key)
                exploded_df = df.select(
                    *map(column, key),
                    INGESTED_DATE,
                    F.posexplode(leaf).alias(position_col, "element"),
                )
                child_df = exploded_df.withColumn(
                    position_col, column(position_col) + 1
                )
                flatten_level(
                    child_df,
                    "element",
                    f"{name}_{leaf_name}",
                    name,
                    (*key, position_col),
                )

    flatten_level(df, nested_col, name, None, key)
    return flat_tables


def _iter_leaf_columns(
    value: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, Column, DataType]]:
    """Yield the flattened name, column and type of each scalar and array, recursing into structs only."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_columns(
                value[field.name], field.dataType, (*path, field.name)
            )
    else:
        yield "_".join(path) or "value", value, data_type
