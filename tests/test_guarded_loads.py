"""Tests for behaviour of the incremental, validated and nested loads that is not visible in their returned rows.

All file contents are synthetic, including the malformed ones.
"""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import RowCountMismatchError
from quayside.jobs import guarded_load
from quayside.jobs.guarded_load import (
    audit_and_publish,
    load_with_declared_schema,
    load_with_quarantine,
)
from quayside.jobs.incremental_load import append_new_files
from quayside.jobs.nested_load import load_nested
from quayside.jobs.nested_split import normalize_nested_feed
from quayside.jobs.schema_watch import profile_json_paths
from quayside.plans.guarded_loads import ingest_nested_json
from quayside.sources.landing import filter_batch_files
from quayside.sources.records import parse_csv_records, json_records
from quayside.tables import Table
from tests.compare import row_multiset, plan_of, collect_row_counts


@pytest.fixture
def files(spark):
    """Provide a factory that builds a DataFrame of one feed's batch files from ``{"<interval>/<file>": body}``."""

    def make_files_df(bodies):
        rows = [
            ("uploads/" + path.replace("/", "/feed/"), body)
            for path, body in bodies.items()
        ]
        archive_df = spark.createDataFrame(rows, "object_key string, body string")
        return filter_batch_files(
            archive_df.withColumn("modified_at", F.timestamp_seconds(F.lit(0))),
            area="uploads",
        )

    return make_files_df


def lines(*records):
    return "\n".join(
        record if isinstance(record, str) else json.dumps(record) for record in records
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('a,b\n1,"never closed\n\n2,3\n', [["1", "never closed\n\n2,3\n"]]),
        ('a,b\n5" nail,x\n6" nail,y', [['5" nail', "x"], ['6" nail', "y"]]),
        ('\n \r\na,b\r\n"","""",\r\n,\r\n', [["", '"', ""], ["", ""]]),
        ('a\n"x\\"\nlone\rreturn\n\t', [["x\\"], ["lone\rreturn"], ["\t"]]),
        ('a\n"' + '""' * 100_000 + '"', [['"' * 100_000]]),
    ],
    ids=[
        "unclosed quote",
        "quote inside a value",
        "blank lines",
        "odd characters",
        "long value",
    ],
)
def test_parse_csv_records_handles_edge_cases(files, body, expected):
    assert [
        row["values"] for row in parse_csv_records(files({"d1/0": body})).collect()
    ] == expected


@pytest.mark.parametrize("last_step", ["publish", "set_bookmarks"])
def test_retrying_interrupted_append_is_idempotent(
    lakehouse, files, monkeypatch, last_step
):
    initial_files = {"d1/a": '{"id": 1}'}
    updated_files = initial_files | {
        "d1/same_content": '{"id": 1}',
        "d2/b": '\n{"id": 2}',
        "d2/empty": "",
    }
    append_new_files(lakehouse, "feed", files(initial_files), ["id"])

    original_method = getattr(Table, last_step)

    def fail_on_loaded_files_table(table, *args, **kwargs):
        return (
            1 / 0
            if "loaded_files" in table.name
            else original_method(table, *args, **kwargs)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, last_step, fail_on_loaded_files_table)
        append_new_files(lakehouse, "feed", files(updated_files), ["id"])
    for _ in range(2):
        table = append_new_files(
            lakehouse, "feed", files(updated_files | {"d3/c": "cut {"}), ["id"]
        )

    assert collect_row_counts(
        table.read(), "id", "line_no", "ingested_date", "load_no"
    ) == row_multiset(
        ("1", 1, "d1", 1), ("1", 1, "d1", 2), ("2", 2, "d2", 2), (None, 1, "d3", 2)
    )


def test_declared_schema_load_preserves_rescued_values(lakehouse, files):
    table = lakehouse.raw("feed")
    body = lines({"price": "12.50", "Price": 1, "gone": None}, {"price": 3}, "cut {")
    load_with_declared_schema(
        table, files({"d1/a": body}), StructType.fromDDL("price double")
    )
    assert collect_row_counts(
        table.read(), "price", "rescued_values", "_corrupt_record"
    ) == row_multiset(
        (None, '{"Price":1,"price":"12.50"}', None),
        (3.0, None, None),
        (None, None, "cut {"),
    )


def test_rerun_overwrites_interval_in_table_and_quarantine(lakehouse, files):
    table = lakehouse.raw("feed")
    quarantine = lakehouse.raw("quarantine")
    reject_reason = F.when(F.col("id").isNull(), "no_id")
    mixed_body = lines({"id": "old", "more": 1}, "cut {")
    load_with_quarantine(
        table,
        quarantine,
        files({"d1/a": mixed_body, "d2/a": mixed_body, "d3/a": mixed_body}),
        ["id"],
        reject_reason,
    )
    rerun_files_df = files({"d1/a": lines({"id": "new"}), "d2/a": "{}", "d3/a": "\n"})

    assert load_with_quarantine(
        table, quarantine, rerun_files_df, ["id"], reject_reason
    ) == {"d1": 1, "d2": 1}
    assert collect_row_counts(
        table.read(), "id", "other_fields", "ingested_date"
    ) == row_multiset(("new", "{}", "d1"), ("old", '{"more":1}', "d3"))
    assert collect_row_counts(
        quarantine.read(), "reason", "ingested_date"
    ) == row_multiset(("no_id", "d2"), ("corrupt", "d3"))


def test_row_count_mismatch_prevents_publish(lakehouse, files, monkeypatch):
    table = lakehouse.raw("feed")
    quarantine = lakehouse.raw("quarantine")
    monkeypatch.setattr(
        guarded_load, "json_records", lambda files_df: json_records(files_df).limit(1)
    )
    with pytest.raises(RowCountMismatchError):
        load_with_quarantine(
            table, quarantine, files({"d1/a": "{}\n{}"}), ["id"], F.lit(None)
        )
    assert not table.exists() and not quarantine.exists()


def test_failed_audit_withholds_batch_and_preserves_published_partition(
    spark, lakehouse
):
    table = lakehouse.raw("feed")
    withheld_table = lakehouse.raw("withheld")

    def load_batch(*rows):
        audit_and_publish(
            table,
            withheld_table,
            spark.createDataFrame(rows, "n int, ingested_date string"),
            F.col("n") > 0,
        )
        return collect_row_counts(table.read()), collect_row_counts(
            withheld_table.read()
        )

    assert load_batch((1, "d1"), (None, "d2")) == (
        row_multiset((1, "d1")),
        row_multiset((None, "d2")),
    )
    assert load_batch((-1, "d1"), (2, "d2")) == (
        row_multiset((1, "d1"), (2, "d2")),
        row_multiset((-1, "d1")),
    )


def test_nested_schema_evolves_and_type_mismatches_are_rescued(lakehouse, files):
    table = lakehouse.raw("feed")
    initial_files = {
        "d1/a": lines(
            {"context": {"os": "a", "later": None}, "errors": [], "flags": {"x": 1}}
        )
    }
    load_nested(table, files(initial_files), ["context", "errors"])
    mismatched_records = [
        {"context": {"os": 5, "later": 3}},
        {"errors": [{"code": "high"}, 7]},
    ]
    new_files = {
        "d2/a": lines(
            {"context": {"later": 2}, "errors": [{"code": 1}, {"code": 2}]},
            *mismatched_records,
        ),
        "d3/a": "cut {",
    }
    reports = load_nested(table, files(new_files), ["context", "errors"])

    assert [report.added for report in reports] == [
        {"context.later": "bigint", "errors[].code": "bigint"},
        {},
    ]
    # The array was empty in the first batch, so its element struct starts with the placeholder field.
    assert collect_row_counts(
        table.read(), "context", "errors", "flags", "_rescued_record", "_corrupt_record"
    ) == row_multiset(
        (("a", None), [], '{"x":1}', None, None),
        ((None, 2), [[None, 1], [None, 2]], None, None, None),
        ((None, 3), None, None, json.dumps(mismatched_records[0]), None),
        (None, [[None, None], None], None, json.dumps(mismatched_records[1]), None),
        (None, None, None, None, "cut {"),
    )


def test_nested_feed_is_normalized_into_flat_parent_and_child_tables(lakehouse, files):
    order = {
        "line_no": "own field",
        "to": {"city": "x"},
        "to_city": "y",
        "items": [{"sku": "a", "tags": ["t", None]}, {"sku": 2, "tags": []}],
        "grid": [[1, 2], [3]],
    }
    outputs = normalize_nested_feed(
        lakehouse, "feed", files({"d1/a": lines(order, "", "cut {")})
    )
    tables = {spec.name: table.read() for spec, table in outputs}

    assert {spec.name: spec.parent for spec, _ in outputs} == {
        "feed": None,
        "feed_grid": "feed",
        "feed_grid_value": "feed_grid",
        "feed_items": "feed",
        "feed_items_tags": "feed_items",
    }
    assert all(
        sql_type in ("string", "int", "bigint")
        for df in tables.values()
        for _, sql_type in df.dtypes
    )
    assert collect_row_counts(
        tables["feed"],
        "line_no",
        "line_no_2",
        "to_city",
        "to_city_2",
        "_corrupt_record",
    ) == row_multiset((1, "own field", "x", "y", None), (3, None, None, None, "cut {"))
    assert collect_row_counts(
        tables["feed_items"], "line_no", "items_no", "sku"
    ) == row_multiset((1, 1, "a"), (1, 2, "2"))
    assert collect_row_counts(
        tables["feed_items_tags"], "items_no", "tags_no", "value"
    ) == row_multiset((1, 1, "t"), (1, 2, None))
    assert collect_row_counts(
        tables["feed_grid_value"], "grid_no", "value_no", "value"
    ) == row_multiset((1, 1, 1), (1, 2, 2), (2, 1, 3))


def test_fields_differing_only_in_case_become_separate_columns(lakehouse, files):
    record = {"ID": 1, "id": 2, "items": [{"SKU": "upper", "sku": "lower"}]}
    records_df, items_df = (
        table.read()
        for _, table in normalize_nested_feed(
            lakehouse, "feed", files({"d1/a": lines(record)})
        )
    )
    assert collect_row_counts(records_df, "ID", "id_2") == row_multiset((1, 2))
    assert collect_row_counts(items_df, "SKU", "sku_2") == row_multiset(
        ("upper", "lower")
    )


@pytest.mark.parametrize(
    ("hints", "stored"),
    [({}, ["slow", None, None]), ({("context", "ms"): "integer"}, [None, 1, 2])],
)
def test_nested_type_is_inferred_from_first_batch_unless_hinted(
    lakehouse, files, hints, stored
):
    table = lakehouse.raw("feed")
    second_batch = lines({"context": {"ms": 1}}, {"context": {"ms": 2}})
    load_nested(
        table,
        files({"d1/a": lines({"context": {"ms": "slow"}}), "d2/a": second_batch}),
        ["context"],
        hints=hints,
    )
    assert collect_row_counts(table.read(), "context.ms") == row_multiset(*zip(stored))


def test_initially_empty_array_infers_type_from_first_elements(lakehouse, files):
    table = lakehouse.raw("feed")
    load_nested(
        table,
        files({"d1/a": lines({"tags": []}), "d2/a": lines({"tags": ["a"]})}),
        ["tags"],
    )
    assert collect_row_counts(table.read(), "tags") == row_multiset([[]], [["a"]])


@pytest.mark.parametrize("day_of_valid", ["d1", "d2", "d3"])
def test_valid_value_is_returned_when_most_values_have_wrong_type(
    spark, files, tmp_path, day_of_valid
):
    values = [("17.1", 40), (17, "n/a")]
    valid_record, mismatched_record = (
        {"context": {"os": {"version": version}, "network": {"rtt_ms": rtt_ms}}}
        for version, rtt_ms in values
    )
    archive_df = files(
        {
            f"{day_of_valid}/a": lines(valid_record),
            "d2/b": lines(mismatched_record, mismatched_record),
        }
    )
    client_logs_df = archive_df.withColumn(
        "object_key", F.regexp_replace("object_key", "feed", "client_logs")
    )
    client_logs_df.write.parquet(str(tmp_path / "landing_files.parquet"))
    actual = collect_row_counts(
        ingest_nested_json(spark, str(tmp_path)), "os_version", "rtt_ms"
    )
    assert actual == row_multiset(("17.1", 40), (None, None), (None, None))


def test_json_string_column_allows_unlimited_distinct_keys(lakehouse, files):
    records = [
        {
            "flags": {
                f"flag_{row_index}_{flag_index}": True for flag_index in range(1000)
            },
            "context": {"a": 1},
        }
        for row_index in range(101)
    ]
    (report,) = load_nested(
        lakehouse.raw("feed"), files({"d1/a": lines(*records)}), ["context"]
    )
    assert report.partition_rows == 101


def test_json_paths_are_profiled_at_any_depth_without_python_udfs(files):
    paths_df = profile_json_paths(
        files(
            {
                "d1/a": lines(
                    '{"a":' * 300 + "[1, 1]" + "}" * 300, {"x.y": 1, "x": {"y": 2}}
                )
            }
        )
    )
    counts = {
        (row.field_path, row.kind): (row.value_count, row.record_count)
        for row in paths_df.collect()
    }
    assert len(counts) == 303 and counts[
        ".".join("a" * 300) + "[]", "number"
    ] == counts["x.y", "number"] == (2, 1)
    assert not re.search("Python|InArrow|InPandas", plan_of(paths_df))
