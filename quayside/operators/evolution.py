"""Additive schema evolution.

New fields in each batch are added to the table schema, including those nested in structs, arrays and maps. Fields are
never dropped, renamed or retyped, so files from earlier loads stay readable and return null for new fields.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import ColumnNameConflictError, TypeConflictError
from quayside.functions.names import column

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# The decimal precision required by each integral type, and the maximum precision of a decimal.
_INTEGRAL_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class SchemaChange:
    """The changes to a table's schema that result from loading a batch."""

    previous: StructType
    schema: StructType
    # SQL types of the new fields, keyed by field path such as ``device`` or ``errors[].retried``.
    added: dict[str, str]
    # Table columns that are missing from the batch.
    missing: list[str]
    # Columns whose numeric type is narrower than the batch's, so fractional values are truncated.
    narrowed: list[str]


def evolve_schema(table_schema: StructType, batch_schema: StructType) -> SchemaChange:
    """Merge the batch schema into the table schema, appending new columns sorted by name.

    Raises ``ColumnNameConflictError`` or ``TypeConflictError`` if they are incompatible; names are checked first.
    """
    schema = _merge_types(table_schema, batch_schema.toNullable(), "")
    missing = sorted(set(table_schema.names) - set(batch_schema.names))
    narrowed = [
        field.name
        for field in widen_numeric_types(table_schema, batch_schema)
        if field.dataType != schema[field.name].dataType
    ]
    return SchemaChange(
        table_schema,
        schema,
        dict(find_added_fields(table_schema, schema)),
        missing,
        narrowed,
    )


def widen_numeric_types(existing: DataType, incoming: DataType) -> DataType:
    """Return ``existing`` with numeric fields recursively widened to fit their ``incoming`` counterparts."""
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        incoming_types = {field.name: field.dataType for field in incoming}
        return StructType(
            [
                StructField(
                    field.name,
                    widen_numeric_types(
                        field.dataType, incoming_types.get(field.name, field.dataType)
                    ),
                )
                for field in existing
            ]
        )
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            widen_numeric_types(existing.elementType, incoming.elementType)
        )
    if isinstance(existing, MapType) and isinstance(incoming, MapType):
        return MapType(
            existing.keyType,
            widen_numeric_types(existing.valueType, incoming.valueType),
        )
    if (
        isinstance(existing, NumericType)
        and isinstance(incoming, NumericType)
        and existing != incoming
    ):
        return _common_number_type(existing, incoming)
    return existing


def is_additive_change(old: DataType, new: DataType) -> bool:
    """Return whether ``new`` only adds fields to ``old``, so that it can read files written with ``old``."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        return all(
            field.name in new.names
            and is_additive_change(field.dataType, new[field.name].dataType)
            for field in old
        )
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return is_additive_change(old.elementType, new.elementType)
    if isinstance(old, MapType) and isinstance(new, MapType):
        return old.keyType == new.keyType and is_additive_change(
            old.valueType, new.valueType
        )
    return old == new


def find_added_fields(
    old: DataType, new: DataType, path: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the path and SQL type of each outermost field that is in ``new`` but not in ``old``."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        for field in new:
            if field.name in old.names:
                yield from find_added_fields(
                    old[field.name].dataType,
                    field.dataType,
                    _child_path(path, field.name),
                )
            else:
                yield _child_path(path, field.name), field.dataType.simpleString()
    elif isinstance(old, ArrayType) and isinstance(new, ArrayType):
        yield from find_added_fields(old.elementType, new.elementType, f"{path}[]")
    elif isinstance(old, MapType) and isinstance(new, MapType):
        yield from find_added_fields(old.valueType, new.valueType, f"{path}[]")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, matching fields by name recursively and filling missing ones with null."""
    source_types = {field.name: field.dataType for field in df.schema.toNullable()}
    return df.select(
        [
            _conform_to_type(
                column(field.name), source_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in schema
        ]
    )


def _merge_types(existing: DataType, incoming: DataType, path: str) -> DataType:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return _merge_structs(existing, incoming, path)
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            _merge_types(existing.elementType, incoming.elementType, f"{path}[]")
        )
    if (
        isinstance(existing, MapType)
        and isinstance(incoming, MapType)
        and existing.keyType == incoming.keyType
    ):
        return MapType(
            existing.keyType,
            _merge_types(existing.valueType, incoming.valueType, f"{path}[]"),
        )
    if not _is_assignable(existing, incoming):
        raise TypeConflictError(
            f"Column '{path}' is {existing.simpleString()}, but the batch brings {incoming.simpleString()}"
        )
    return existing


def _merge_structs(existing: StructType, incoming: StructType, path: str) -> StructType:
    _check_name_conflicts(existing.names, incoming.names, path)
    existing_types = {field.name: field.dataType for field in existing}
    incoming_types = {field.name: field.dataType for field in incoming}
    new_names = [name for name in incoming.names if name not in existing_types]
    fields = []
    for name in existing.names + (sorted(new_names) if existing.names else new_names):
        # A field present on only one side is merged with itself to validate its nested field names.
        base_type = existing_types.get(name, incoming_types.get(name))
        fields.append(
            StructField(
                name,
                _merge_types(
                    base_type,
                    incoming_types.get(name, base_type),
                    _child_path(path, name),
                ),
            )
        )
    return StructType(fields)


def _check_name_conflicts(
    existing_names: list[str], incoming_names: list[str], path: str
) -> None:
    canonical_names = {name.lower(): name for name in existing_names}
    seen: set[str] = set()
    for name in incoming_names:
        canonical_name = canonical_names.setdefault(name.lower(), name)
        if canonical_name != name:
            raise ColumnNameConflictError(
                f"Column '{_child_path(path, name)}' differs from '{_child_path(path, canonical_name)}' only in case"
            )
        if name in seen:
            raise ColumnNameConflictError(
                f"Column '{_child_path(path, name)}' comes twice in the batch"
            )
        if "${" in name:
            raise ColumnNameConflictError(
                f"Column '{_child_path(path, name)}' would be expanded as a variable in the table's definition"
            )
        seen.add(name)


def _is_assignable(existing: DataType, incoming: DataType) -> bool:
    """Check SQL store assignment rules: numeric to numeric, datetime to datetime, and any atomic type to string."""
    return (
        incoming in (existing, NullType())
        or (isinstance(existing, StringType) and isinstance(incoming, AtomicType))
        or (isinstance(existing, NumericType) and isinstance(incoming, NumericType))
        or (
            isinstance(existing, _DATETIME_TYPES)
            and isinstance(incoming, _DATETIME_TYPES)
        )
    )


def _common_number_type(*types: NumericType) -> NumericType:
    if all(dtype in _INTEGRAL_PRECISION for dtype in types):
        return max(types, key=_INTEGRAL_PRECISION.get)
    decimals = [
        (
            DecimalType(_INTEGRAL_PRECISION[dtype])
            if dtype in _INTEGRAL_PRECISION
            else dtype
        )
        for dtype in types
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    return DoubleType()


def _conform_to_type(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        field_types = {field.name: field.dataType for field in source_type}
        fields = [
            _conform_to_type(
                value[field.name], field_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in target_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: _conform_to_type(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, MapType) and isinstance(target_type, MapType):
        return F.transform_values(
            value,
            lambda _, element: _conform_to_type(
                element, source_type.valueType, target_type.valueType
            ),
        )
    return value.cast(target_type)


def _child_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name
