"""Profiling of JSON field paths at any nesting depth, in a single pass within the JVM."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_text import JSON_OBJECT_TYPE, parse_object

# Maps variant types to JSON types. Unlisted variant types are numbers.
_VARIANT_TO_JSON_TYPE = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def path_census(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute ``value_count`` and ``record_count`` per group, ``field_path`` and ``kind``, skipping corrupt lines.

    Paths have the form ``errors[].code``. ``kind`` is the JSON type: object, array, string, number, boolean or null.
    """
    return _count_paths(
        lines, group_col, _extract_paths(F.col("line"), exact=False, roots=None)
    )


def profile_schema_paths(
    lines: DataFrame, group_col: str, nested_fields: Collection[str]
) -> DataFrame:
    """Like :func:`path_census`, but with unambiguous paths, and traversing only the top-level ``nested_fields``.

    Parse each ``field_path`` with :func:`split_field_path`. 64-bit integers have the kind integer, and the empty path
    counts every line as an object.
    """
    paths = F.coalesce(
        _extract_paths(F.col("line"), exact=True, roots=nested_fields), F.array()
    )
    return _count_paths(lines, group_col, F.array_append(paths, "object "))


def split_field_path(field_path: str) -> tuple[str | None, ...]:
    """Split a path from :func:`profile_schema_paths` into field names, with None for array elements."""
    return tuple(segment for (segment,) in json.loads(f"[{field_path}]"))


def _count_paths(lines: DataFrame, group_col: str, paths: Column) -> DataFrame:
    all_and_distinct = F.transform(
        F.array(paths), lambda x: F.array(x, F.array_distinct(x))
    )[0]
    kind_and_path = F.split("value", " ", 2)
    return (
        lines.select(
            group_col, F.posexplode_outer(all_and_distinct).alias("once", "values")
        )
        .select(group_col, "once", F.explode("values").alias("value"))
        .groupBy(group_col, "value")
        .agg(
            F.sum(1 - F.col("once")).alias("value_count"),
            F.sum("once").alias("record_count"),
        )
        .withColumns({"field_path": kind_and_path[1], "kind": kind_and_path[0]})
        .select(group_col, "field_path", "kind", "value_count", "record_count")
    )


def _extract_paths(line: Column, exact: bool, roots: Collection[str] | None) -> Column:
    """Return ``<kind> <path>`` for each value in a record. The record is parsed once and traversed breadth-first."""
    json_types = _VARIANT_TO_JSON_TYPE | ({"BIGINT": "integer"} if exact else {})
    json_type_map = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )

    def build_node(parent_path: Column, name: Column, value: Column) -> Column:
        if exact:
            path = F.concat_ws(",", parent_path, F.to_json(F.array(name)))
        else:
            path = F.when(name.isNull(), F.concat(parent_path, F.lit("[]")))
            path = path.otherwise(F.concat_ws(".", parent_path, name))
        variant_type = F.coalesce(
            F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
        )
        json_type = F.coalesce(
            F.try_element_at(json_type_map, variant_type), F.lit("number")
        )
        return F.struct(
            json_type.alias("kind"), path.alias("path"), value.alias("value")
        )

    def get_children(parent: Column) -> Column:
        fields = F.map_entries(parent.value.try_cast(JSON_OBJECT_TYPE))
        elements = parent.value.try_cast("array<variant>")
        return (
            F.when(
                parent.kind == "object",
                F.transform(fields, lambda x: build_node(parent.path, x.key, x.value)),
            )
            .when(
                parent.kind == "array",
                F.transform(
                    elements, lambda x: build_node(parent.path, null_string, x)
                ),
            )
            .otherwise(F.array())
        )

    def build_root_node(field: Column) -> Column:
        should_traverse = F.lit(True) if roots is None else field.key.isin(*roots)
        return build_node(null_string, field.key, F.when(should_traverse, field.value))

    def build_state(level: Column, paths: Column) -> Column:
        return F.struct(level.alias("level"), paths.alias("found"))

    def visit_level(acc: Column, _: Column) -> Column:
        paths = F.concat(
            acc.found,
            F.transform(acc.level, lambda node: F.concat_ws(" ", node.kind, node.path)),
        )
        next_state = build_state(F.flatten(F.transform(acc.level, get_children)), paths)
        return F.when(F.size(acc.level) > 0, next_state).otherwise(acc)

    null_string = F.lit(None).cast("string")
    initial_state = build_state(
        F.transform(F.map_entries(parse_object(line)), build_root_node),
        F.array().cast("array<string>"),
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    return F.aggregate(
        F.regexp_extract_all(line, F.lit(r"[\[{]"), 0), initial_state, visit_level
    ).found
