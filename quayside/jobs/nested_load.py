"""Load a nested JSON feed into a single table, with schema evolution inside structs and arrays."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from quayside.functions.json_text import (
    JSON_OBJECT_TYPE,
    variant_matches_type,
    is_non_null_variant,
    parse_value,
    scalar,
)
from quayside.jobs.table_load import PendingBatch, LoadReport, load_pending_batches
from quayside.operators.inference import CORRUPT_RECORD
from quayside.operators.json_paths import split_field_path, profile_schema_paths
from quayside.sources.landing import UPLOADS_AREA, in_interval
from quayside.sources.readers import Batch
from quayside.sources.records import split_text_lines
from quayside.tables import Table

# Column that holds the raw line of any record with a value that does not match its field's type.
RESCUED_RECORD = "_rescued_record"

_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
}

# Parquet cannot store an empty struct, so this is a placeholder for objects and array elements with no fields yet.
_EMPTY_OBJECT_TYPE = StructType([StructField("_empty", BooleanType())])


@dataclass
class JsonShape:
    """Counts of the non-null JSON types at one path in a batch, plus child shapes. Array elements use the key None."""

    kinds: Counter[str] = field(default_factory=Counter)
    below: dict[str | None, JsonShape] = field(
        default_factory=lambda: defaultdict(JsonShape)
    )
    # If set, these counts are used instead of the batch's own to infer a new field's type.
    votes: Counter[str] | None = None

    def at(self, path: tuple[str | None, ...]) -> JsonShape:
        return reduce(lambda node, segment: node.below[segment], path, self)


def load_nested(
    table: Table,
    files: DataFrame,
    nested: Collection[str],
    *,
    hints: Mapping[tuple[str | None, ...], str] | None = None,
    area: str = UPLOADS_AREA,
) -> list[LoadReport]:
    """Load each interval of ``files`` as a partition, keeping the fields named in ``nested`` as structs and arrays.

    A new field, at any depth, takes its most common JSON type in the first batch where it has a value, and keeps that
    type. ``hints`` overrides the inferred type per path, e.g. ``{("errors", None, "code"): "integer"}``. A mismatched
    value is read as null without affecting other fields, and the raw line is kept in ``_rescued_record``. All other
    top-level fields are stored as strings without inference, so free-form objects don't grow the schema.
    """
    table.recover()
    schema, pending_batches = table.schema(), []
    for interval, shape in sorted(
        _infer_shapes_by_interval(files, nested, hints or {}).items()
    ):
        for name in {*shape.below, CORRUPT_RECORD, RESCUED_RECORD}.difference(nested):
            shape.below[name] = JsonShape(Counter(string=1))
        schema = _evolve_type(shape, schema)
        read_rows = partial(
            _parse_lines,
            split_text_lines(files.filter(in_interval(interval, area))),
            shape,
            nested,
        )
        pending_batches.append(
            PendingBatch(interval, partial(Batch, schema, read_rows))
        )
    return load_pending_batches(table, pending_batches)


def _infer_shapes_by_interval(
    files: DataFrame, nested: Collection[str], hints: Mapping[tuple, str]
) -> dict[str, JsonShape]:
    """Infer each batch's shape. Only schema metadata is collected: one row per batch, field and JSON type."""
    shapes: dict[str, JsonShape] = defaultdict(JsonShape)
    first_seen_kinds: dict[tuple, Counter[str]] = {}
    array_shapes = []
    for row in sorted(
        profile_schema_paths(split_text_lines(files), "data_interval", nested).collect()
    ):
        path = split_field_path(row.field_path)
        shape = shapes[row.data_interval].at(path)
        if row.kind != "null":
            shape.kinds[row.kind] += row.value_count
            shape.votes = first_seen_kinds.setdefault(
                path, Counter([hints[path]]) if path in hints else shape.kinds
            )
        if row.kind == "array":
            array_shapes.append((shape, path))
    # An array needs an element type even while it is empty. Taking it from a later batch does not change any values.
    for shape, path in array_shapes:
        shape.below[None].votes = first_seen_kinds.get((*path, None))
    return shapes


def _evolve_type(shape: JsonShape, existing_type: DataType | None) -> DataType | None:
    """Return the existing type extended with the shape's new fields, or None if only nulls have been seen."""
    data_type = (
        _most_common_type(shape.votes or shape.kinds)
        if existing_type is None
        else existing_type
    )
    if isinstance(data_type, StructType):
        existing_fields = {f.name: f.dataType for f in data_type}
        names = [
            *existing_fields,
            *sorted(
                name
                for name in shape.below
                if name is not None and name not in existing_fields
            ),
        ]
        types = {
            name: _evolve_type(shape.below[name], existing_fields.get(name))
            for name in names
        }
        return (
            StructType(
                [
                    StructField(name, dtype)
                    for name, dtype in types.items()
                    if dtype is not None
                ]
            )
            or _EMPTY_OBJECT_TYPE
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _evolve_type(shape.below[None], existing_type and existing_type.elementType)
            or _EMPTY_OBJECT_TYPE
        )
    return data_type


def _most_common_type(kinds: Counter[str]) -> DataType | None:
    counts = kinds.copy()
    if "number" in counts:
        counts["number"] += counts.pop("integer", 0)
    most_common_kind = max(sorted(counts), key=counts.get, default=None)
    return {
        **_SCALAR_TYPES,
        "object": StructType(),
        "array": ArrayType(VariantType()),
    }.get(most_common_kind)


def _parse_lines(
    lines: DataFrame, shape: JsonShape, nested: Collection[str], target: StructType
) -> DataFrame:
    line = F.col("line")
    record = F.col("record")
    variant_struct = F.col("outline")
    columns = {
        f.name: (
            _cast_variant_leaves(variant_struct[f.name], f.dataType)
            if f.name in nested
            else variant_struct[f.name].cast("string")
        )
        for f in target
    }
    columns[CORRUPT_RECORD] = F.when(variant_struct.isNull(), line)
    columns[RESCUED_RECORD] = F.when(
        variant_struct.isNotNull() & _has_type_mismatch(record, target, shape), line
    )
    return (
        lines.withColumn("record", parse_value(line))
        .withColumn("outline", record.try_cast(_with_variant_leaves(target)))
        .select([columns[name].alias(name) for name in target.names])
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant_leaves(element, data_type.elementType)
        )
    return scalar(value, data_type)


def _has_type_mismatch(value: Column, data_type: DataType, shape: JsonShape) -> Column:
    """Check a variant for values that don't match ``data_type``, testing only paths where the batch has mismatches."""
    if _all_values_match_type(shape, data_type):
        return F.lit(False)
    conditions = [is_non_null_variant(value) & ~variant_matches_type(value, data_type)]
    if isinstance(data_type, StructType):
        fields = value.try_cast(JSON_OBJECT_TYPE)
        conditions += [
            _has_type_mismatch(fields[f.name], f.dataType, shape.below[f.name])
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        conditions.append(
            F.exists(
                elements,
                lambda x: _has_type_mismatch(
                    x, data_type.elementType, shape.below[None]
                ),
            )
        )
    return reduce(or_, conditions)


def _all_values_match_type(shape: JsonShape, data_type: DataType) -> bool:
    kinds = set(shape.kinds)
    if isinstance(data_type, StructType):
        return kinds <= {"object"} and all(
            _all_values_match_type(shape.below[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return kinds <= {"array"} and _all_values_match_type(
            shape.below[None], data_type.elementType
        )
    return all(
        _SCALAR_TYPES.get(kind) == data_type
        or (kind, data_type) == ("integer", DoubleType())
        for kind in kinds
    )
