"""Schema inference over all JSON lines, and parsing of JSON lines with a given schema."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_flat_object,
    parse_object,
    parse_record,
)
from quayside.functions.names import deduplicate_field_names
from quayside.session import read_json_column

# Column that holds the raw line when a record is not a single JSON object.
CORRUPT_RECORD = "_corrupt_record"

# Maps variant types to storage types. Always-null, mixed-type and always-empty values are stored as JSON strings.
_VARIANT_TO_STORAGE_TYPE = {
    "OBJECT<>": "STRING",
    "OBJECT<": "STRUCT<",
    "VOID": "STRING",
    "VARIANT": "STRING",
    "DECIMAL": "DOUBLE",
}
_NAME_OR_TYPE_PATTERN = re.compile(
    r"(?:`(?:[^`]|``)*`|\w+): |(OBJECT<>?|VOID|VARIANT|DECIMAL)(?:\(\d+,\d+\))?"
)

# Matches from the end of the previous match through the opening brace of an empty object, skipping string literals.
_EMPTY_OBJECT_PREFIX_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"{]++|\{(?!\s*\}))*+\{'
_FILLER = "_quayside_filler"
_EMPTY = "_quayside_empty"
_REFUSED = "_quayside_refused"


def profile_json_fields(lines: DataFrame, *keys: str) -> DataFrame:
    """Profile the JSON in ``line`` in a single pass, returning one row per group and top-level field name.

    Columns: ``column_name``, ``variant_type`` (the merged type of its values), ``present_count``, ``null_count``
    and ``leading_count`` (the number of records in which it is the first field). Records with no fields are counted
    under a null name, so ``leading_count`` sums to the group's record count.
    """
    line = F.col("line")
    fields = F.coalesce(
        parse_object(line), F.create_map(F.lit(CORRUPT_RECORD), line.cast("variant"))
    )
    return (
        lines.select(
            *keys, F.posexplode_outer(fields).alias("position", "column_name", "value")
        )
        .groupBy(*keys, "column_name")
        .agg(
            F.schema_of_variant_agg("value").alias("variant_type"),
            F.count("*").alias("present_count"),
            F.count_if(F.is_variant_null("value")).alias("null_count"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("leading_count"),
        )
    )


def type_label(variant_type: Column | str) -> Column:
    """Map a variant type to a simple type name: boolean, bigint, double, struct, array or string."""
    base_type = F.regexp_extract(variant_type, r"\A\w+", 0)
    return (
        F.when(base_type.isin("BOOLEAN", "BIGINT", "ARRAY"), F.lower(base_type))
        .when(base_type.isin("DECIMAL", "DOUBLE"), "double")
        .when(base_type == "OBJECT", "struct")
        .otherwise("string")
    )


def infer_schemas(lines: DataFrame, *keys: str) -> dict[tuple, StructType]:
    """Infer a schema for each group of lines, keyed by the values of ``keys``. Empty groups have no entry.

    Every field found in any record becomes a column, sorted alphabetically, and corrupt records add the corrupt
    record column. Only the schemas are collected to the driver, as one row per column.
    """
    types_by_group: dict[tuple, dict[str, DataType]] = defaultdict(dict)
    for *key, name, variant_type in (
        profile_json_fields(lines, *keys)
        .select(*keys, "column_name", "variant_type")
        .collect()
    ):
        types_by_group[tuple(key)].update(
            {} if name is None else {name: _to_storage_type(variant_type)}
        )
    return {
        key: _build_schema(types, CORRUPT_RECORD in types)
        for key, types in types_by_group.items()
    }


def infer_schema_with_reader(
    lines: DataFrame, options: Mapping[str, str]
) -> StructType:
    """Infer the same schema as :func:`infer_schemas` for one group, several times faster, using Spark's JSON reader.

    The reader ignores empty field names, strings and objects, so these are filled with placeholders first. The lines
    must come from a case-sensitive session, or names that differ only in case would be treated as one field. Empty
    input yields an empty schema.
    """
    spark, line = lines.sparkSession, F.col("line")
    objects_filled = F.when(
        line.rlike(r"\{\s*\}"),
        F.regexp_replace(line, _EMPTY_OBJECT_PREFIX_PATTERN, f'$0"{_FILLER}":0'),
    )
    filled_line = F.regexp_replace(
        objects_filled.otherwise(line), r'(?<!\\)""', f'"{_EMPTY}"'
    )
    prepared_df = lines.select(
        F.when(is_flat_object(line) & ~line.contains('""'), line).otherwise(filled_line)
    )
    reader = spark.read.options(
        **STRICT_JSON_OPTIONS | dict(options) | {"columnNameOfCorruptRecord": _REFUSED}
    )
    inferred = _drop_placeholder_field(
        read_json_column(reader, prepared_df).schema, keep_decimals=bool(options)
    )
    types = (
        {field.name: field.dataType for field in inferred}
        if isinstance(inferred, StructType)
        else {}
    )
    has_corrupt = types.pop(_REFUSED, None) is not None or CORRUPT_RECORD in types
    return _build_schema(types, has_corrupt) if types or has_corrupt else StructType()


def parse_lines(lines: DataFrame, schema: StructType, *keep: Column | str) -> DataFrame:
    """Parse the JSON in ``line`` into the columns of ``schema``, followed by the ``keep`` columns.

    A corrupt record gets null fields, with its raw line in ``_corrupt_record`` if the schema has that column. Names
    that differ only in case are numbered, since they would be ambiguous to Spark.
    """
    record = F.col("_record")
    output_schema = deduplicate_field_names(schema)
    columns = {name: record[name] for name in output_schema.names}
    if CORRUPT_RECORD in columns:
        columns[CORRUPT_RECORD] = F.when(record.isNull(), F.col("line")).otherwise(
            columns[CORRUPT_RECORD]
        )
    parsed_df = lines.withColumn(
        "_record", parse_record(F.col("line"), schema).cast(output_schema)
    )
    return parsed_df.select(
        *(value.alias(name) for name, value in columns.items()), *keep
    )


def build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _build_schema(types: Mapping[str, DataType], has_corrupt: bool) -> StructType:
    # Parquet requires at least one column.
    if has_corrupt or not types:
        types = {**types, CORRUPT_RECORD: StringType()}
    return StructType([StructField(name, types[name]) for name in sorted(types)])


def _drop_placeholder_field(data_type: DataType, keep_decimals: bool) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_placeholder_field(data_type.elementType, keep_decimals))
    if not isinstance(data_type, StructType):
        return (
            DoubleType()
            if isinstance(data_type, DecimalType) and not keep_decimals
            else data_type
        )
    types: dict[str, DataType] = {}
    for field in data_type:
        # A JSON object may contain duplicate field names.
        name = field.name.replace(_EMPTY, "")
        field_type = _drop_placeholder_field(field.dataType, keep_decimals)
        types[name] = (
            field_type if types.get(name, field_type) == field_type else StringType()
        )
    return (
        StructType(
            [StructField(*entry) for entry in types.items() if entry[0] != _FILLER]
        )
        or StringType()
    )


def _to_storage_type(variant_type: str) -> DataType:
    return DataType.fromDDL(
        _NAME_OR_TYPE_PATTERN.sub(
            lambda match: _VARIANT_TO_STORAGE_TYPE.get(match[1], match[0]), variant_type
        )
    )
