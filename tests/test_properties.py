"""Property-based tests that check invariants against randomly generated inputs."""

import csv
import io
import json
import random
from functools import reduce

from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.json_text import parse_object, parse_record
from quayside.operators.evolution import evolve_schema, is_additive_change
from quayside.operators.inference import infer_schemas, build_string_schema
from quayside.sources.readers import read_batch
from quayside.sources.records import parse_csv_records
from tests.compare import row_multiset, collect_row_counts

FULL_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("a b", StringType())
    .add(
        "box",
        StructType()
        .add("depth", DoubleType())
        .add("lid", StructType().add("x", "long").add("y", "long")),
    )
    .add(
        "items",
        ArrayType(
            StructType().add("sku", StringType()).add("sizes", ArrayType(LongType()))
        ),
    )
    .add(
        "labels",
        MapType(
            StringType(), StructType().add("text", StringType()).add("rank", LongType())
        ),
    )
)


def random_subschema(rng, data_type):
    """Return the type with a random, shuffled subset of its fields at every nesting level."""
    if isinstance(data_type, StructType):
        fields = rng.sample(data_type.fields, rng.randint(1, len(data_type)))
        return StructType(
            [
                StructField(field.name, random_subschema(rng, field.dataType))
                for field in fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(random_subschema(rng, data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, random_subschema(rng, data_type.valueType))
    return data_type


def evolve_schemas(schemas):
    return reduce(
        lambda acc, schema: evolve_schema(acc, schema).schema, schemas, StructType()
    )


def test_schema_evolution_is_additive_and_yields_same_fields_in_any_order():
    rng = random.Random(5)
    for _ in range(300):
        schemas = [random_subschema(rng, FULL_SCHEMA) for _ in range(4)]
        final, intermediate, reversed_order = (
            evolve_schemas(schemas),
            evolve_schemas(schemas[:2]),
            evolve_schemas(schemas[::-1]),
        )

        assert (
            is_additive_change(intermediate, final)
            and final.names[: len(intermediate)] == intermediate.names
        )
        assert all(
            is_additive_change(schema, final) for schema in schemas
        ) and is_additive_change(final, FULL_SCHEMA)
        assert is_additive_change(final, reversed_order) and is_additive_change(
            reversed_order, final
        )
        assert evolve_schemas(schemas + schemas) == final


def test_csv_written_by_stdlib_round_trips(spark):
    rng = random.Random(5)
    tokens = ["a", " ", ",", '"', "\\", "\n", "\r\n", "\r", "🙂"]
    files, expected = [], []
    for file_id in range(500):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerows([["x", "y", "z"], *records])
        files.append((file_id, buffer.getvalue()))
        expected += [(file_id, record) for record in records]

    parsed_df = parse_csv_records(
        spark.createDataFrame(files, "file int, body string")
    ).select("file", "values")
    assert sorted(map(tuple, parsed_df.collect())) == sorted(expected)


def malformed_json_lines():
    """Generate test lines by truncating, concatenating and appending suffixes to valid JSON."""
    rng = random.Random(5)
    valid = [
        '{"a":1}',
        '{"a": "}{", "b": [1, {"c": null}]}',
        '{"a": {"b": "\\"]}"}}',
        "{}",
        "[{}]",
        '"a"',
        "5",
        "null",
    ]
    suffixes = [*" ,}]{[:", "", '"', ',"device":"tv"', "}]} junk", '},{"value":{}']
    suffixes += [',"value":{}', ',"x"]', "] ", '],"x":[1']
    fragments = (
        valid
        + suffixes
        + [line[:end] for line in valid for end in range(1, len(line), 3)]
    )
    concatenated = {
        "".join(rng.choices(fragments, k=rng.randint(1, 3))) for _ in range(3000)
    }
    return sorted(
        line
        for line in concatenated | {a + b for a in valid for b in fragments}
        if line.strip()
    )


def is_single_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_json_parsers_match_stdlib_on_single_object_detection(spark):
    line_col = F.col("line")
    lines = malformed_json_lines()
    parsed_df = spark.createDataFrame(zip(lines), "line string").select(
        line_col,
        parse_object(line_col).isNotNull(),
        parse_record(line_col, build_string_schema("a", "b")).isNotNull(),
    )
    assert collect_row_counts(parsed_df) == row_multiset(
        *(
            (line, is_single_json_object(line), is_single_json_object(line))
            for line in lines
        )
    )


def test_batch_preserves_malformed_lines_as_corrupt_records(spark, land):
    lines = malformed_json_lines()
    batch = read_batch(spark, land("day/feed", {"0.json": "\n".join(lines)}), "json")
    corrupt_records = collect_row_counts(batch.rows(batch.schema), "_corrupt_record")
    assert corrupt_records == row_multiset(
        *([None if is_single_json_object(line) else line] for line in lines)
    )


def test_inferred_schema_is_same_for_files_and_dataframe(spark, land):
    rng = random.Random(5)
    scalars = [None, "", "a", '{}"', "{ }", 1, 2**70, 0.5, True]

    def random_value(depth):
        children = (
            [random_value(depth - 1) for _ in range(rng.randrange(3))] if depth else []
        )
        return rng.choice(
            [
                rng.choice(scalars),
                children,
                dict(zip(["", 'k"'], children, strict=False)),
            ]
        )

    lines = [
        json.dumps({f"field {rng.randrange(400)}": random_value(2) for _ in range(2)})
        for _ in range(300)
    ]
    batch = read_batch(spark, land("day/feed", {"0.json": "\n".join(lines)}), "json")
    assert (
        batch.schema.fields
        == infer_schemas(spark.createDataFrame(zip(lines), "line string"))[()].fields
    )
