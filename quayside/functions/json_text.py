"""Strict JSON parsing and type-checked access to JSON values."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

JSON_OBJECT_TYPE = "map<string,variant>"

# By default, Spark's JSON parser also accepts single quotes and NaN.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The variant types that each column type accepts without coercion.
_VARIANT_TYPES = {
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
}

# Spark's parsers stop after the first value and silently drop the rest of ``{...}{...}``. To detect this, the input is
# parsed as the first element of an array whose second element must be this sentinel, which is random to prevent spoofing.
_SENTINEL = f"seal{secrets.token_hex(8)}"


def is_flat_object(text: Column) -> Column:
    """Check that the text starts with ``{`` and its only ``}`` is the last character, ruling out trailing content."""
    without_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    return text.startswith("{") & text.endswith("}") & ~without_last_byte.contains("}")


def parse_value(text: Column, target_type: str = "variant") -> Column:
    """Parse ``text`` as a single JSON value of ``target_type``; null if it is malformed or of an incompatible type."""

    def unwrap_value(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == _SENTINEL,
            F.try_variant_get(pair, "$[0]", target_type),
        )

    # Bind the parse result to a lambda variable so that both uses share one parse.
    validated = F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(text))), unwrap_value
    )[0]
    return F.when(
        is_flat_object(text), F.try_parse_json(text).try_cast(target_type)
    ).otherwise(validated)


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of exact field names to variants; null if ``text`` is not a single object."""
    return parse_value(text, JSON_OBJECT_TYPE)


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct; null if ``text`` is not a single object matching ``schema``.

    A string field accepts any value and stores its JSON text.
    """
    # Nest the record so that its field names cannot collide with the corrupt record column.
    envelope_schema = (
        StructType()
        .add("list", ArrayType(StructType().add("value", schema)))
        .add("error", StringType())
    )
    wrapped_json = F.concat(F.lit('{"list":[{"value":'), text, F.lit("}]}"))
    parsed = F.array(
        F.from_json(
            wrapped_json,
            envelope_schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
        )
    )
    record = F.transform(
        parsed, lambda x: F.when(x["error"].isNull(), F.get(x["list"], 0)["value"])
    )[0]
    return F.when(_is_single_object(text), record)


def is_misparsed_by_spark(line: Column) -> Column:
    """Check whether Spark's JSON file reader would neither parse a line as a single object nor flag it as corrupt.

    The reader keeps only the first object of ``{...}{...}``, explodes arrays, skips whitespace-only lines, and infers
    an encoding from a byte order mark or a NUL. This check does not materialise the parsed value.
    """
    has_encoding_hint = line.startswith(
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ) | line.contains("\0")
    is_corrupt = (
        F.get_json_object(line, "$").isNull() & line.rlike(r"\S") & ~has_encoding_hint
    )
    return ~(F.is_valid_utf8(line) & (_is_single_object(line) | is_corrupt))


def is_non_null_variant(value: Column) -> Column:
    """Check that a variant is neither SQL NULL nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def variant_matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a variant's JSON type matches ``data_type``. The string "12.5" does not count as a number."""
    variant_schema = F.schema_of_variant(value)
    if isinstance(data_type, StructType):
        return variant_schema.startswith("OBJECT")
    if isinstance(data_type, ArrayType):
        return variant_schema.startswith("ARRAY")
    return F.substring_index(variant_schema, "(", 1).isin(*_VARIANT_TYPES[data_type])


def scalar(value: Column, data_type: DataType) -> Column:
    """Cast a variant to string, boolean, bigint or double; null if its JSON type does not match."""
    return F.when(variant_matches_type(value, data_type), value.try_cast(data_type))


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))


def _is_single_object(text: Column) -> Column:
    """Check that the text is one object with no trailing content. The object itself may still be malformed."""
    has_no_trailing_content = F.get_json_object(
        _wrap_with_sentinel(text), "$[1]"
    ).eqNullSafe(_SENTINEL)
    return is_flat_object(text) | (
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & has_no_trailing_content
    )
