"""Profile the schemas of landed batches and detect schema drift before loading.

Inputs are batch files with their contents, as returned by :func:`quayside.sources.landing.filter_batch_files`.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.text import is_full_match
from quayside.functions.times import parse_iso_timestamp
from quayside.operators.discovery import FOLDER_KEYS
from quayside.operators.inference import CORRUPT_RECORD, profile_json_fields, type_label
from quayside.operators.joins import prepare_lookup_join
from quayside.operators.json_paths import path_census
from quayside.sources.records import parse_csv_cells, parse_csv_files, split_text_lines
from quayside.tables import INGESTED_DATE

_METADATA_COLUMNS = ("data_interval", INGESTED_DATE)


def profile_json_columns(files: DataFrame) -> DataFrame:
    """Return each JSON batch's top-level fields, with their types, presence counts and null counts."""
    return (
        profile_json_fields(split_text_lines(files), *FOLDER_KEYS)
        .withColumn(
            "batch_records",
            F.sum("leading_count").over(Window.partitionBy(*FOLDER_KEYS)),
        )
        .filter(F.col("column_name").isNotNull())
        .withColumn("data_type", type_label("variant_type"))
        .select(
            *FOLDER_KEYS,
            "column_name",
            "data_type",
            "present_count",
            "null_count",
            "batch_records",
        )
    )


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Return every field path and JSON type in a nested feed, with the first and last interval it appears in."""
    return (
        path_census(split_text_lines(files), "data_interval")
        .groupBy("field_path", "kind")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("record_count").alias("record_count"),
            F.min("data_interval").alias("first_interval"),
            F.max("data_interval").alias("last_interval"),
        )
    )


def compare_schemas(
    json_files: DataFrame, csv_files: DataFrame, table_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compare each batch with its table's schema, labeling each column as new, missing, same or type_differs."""
    json_columns = profile_json_fields(
        split_text_lines(json_files), *FOLDER_KEYS
    ).select(
        *FOLDER_KEYS, "column_name", type_label("variant_type").alias("batch_type")
    )
    csv_columns = (
        parse_csv_files(csv_files)
        .select(*FOLDER_KEYS, F.explode_outer("header"), F.lit("string"))
        .distinct()
    )
    types_by_table = {
        name: {field.name: field.dataType.simpleString() for field in schema}
        for name, schema in table_schemas.items()
    }
    stored_types = F.from_json(
        F.lit(json.dumps(types_by_table)), "map<string,map<string,string>>"
    )[F.col("table_name")]

    compared_name = F.col("compared")
    table_type = F.col("table_type")
    batch_type = F.col("batch_type")
    status = (
        F.when(table_type.isNull(), "new")
        .when(batch_type.isNull(), "missing")
        .when(table_type == batch_type, "same")
        .otherwise("type_differs")
    )
    # Each batch column also emits its table's column names, so the files are scanned only once.
    return (
        json_columns.union(csv_columns)
        .withColumn(
            "compared",
            F.explode(F.array_append(F.map_keys(stored_types), F.col("column_name"))),
        )
        .filter(~compared_name.isin(CORRUPT_RECORD, *_METADATA_COLUMNS))
        .groupBy(*FOLDER_KEYS, compared_name)
        .agg(
            F.max(F.when(compared_name == F.col("column_name"), batch_type)).alias(
                "batch_type"
            )
        )
        .select(
            *FOLDER_KEYS,
            compared_name.alias("column_name"),
            stored_types[compared_name].alias("table_type"),
            batch_type,
        )
        .withColumn("status", status)
    )


def suggest_types(files: DataFrame, *, min_percent: int = 95) -> DataFrame:
    """Infer the narrowest type matching at least ``min_percent`` of each CSV column's values, and count mismatches."""
    value = F.col("value")
    type_checks = {
        "boolean": F.lower(value).isin("true", "false"),
        "bigint": is_full_match(value, r"-?\d{1,18}"),
        "double": is_full_match(value, r"-?\d+(\.\d+)?"),
        "timestamp": parse_iso_timestamp(value).isNotNull(),
        "string": F.lit(True),
    }
    total_count = F.col("string")
    best_match = F.coalesce(
        *(
            F.when(
                F.col(name) * 100 >= total_count * min_percent,
                F.struct(
                    F.lit(name).alias("suggested_type"),
                    (total_count - F.col(name)).alias("misfit_count"),
                ),
            )
            for name in type_checks
        )
    )
    return (
        parse_csv_cells(files)
        .filter(value.isNotNull())
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in type_checks.items()
            )
        )
        .withColumn("best", best_match)
        .select("table_name", "column_name", total_count.alias("value_count"), "best.*")
    )


def renamed_columns(files: DataFrame, *, min_overlap_percent: int = 10) -> DataFrame:
    """Detect likely renames from the distinct-value overlap of each pair of dropped and added columns in a CSV batch.

    Additive schema evolution would silently split a renamed column in two. The first pass compares only headers;
    the second shuffles only the values of the changed columns.
    """
    pair_keys = ["table_name", "later_interval", "old_name", "new_name"]
    join_candidates = prepare_lookup_join(
        _get_rename_candidates(files), [*FOLDER_KEYS, "column_name"]
    )
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    shared_count = F.col("shared_values")
    has_value = F.col("value").isNotNull()
    meets_threshold = (shared_count > 0) & (
        shared_count * 100 >= F.least("old_values", "new_values") * min_overlap_percent
    )
    return (
        join_candidates(parse_csv_cells(files))
        .groupBy(*pair_keys, "value")
        .agg(
            F.bool_or(has_value & F.col("is_old")).alias("in_old"),
            F.bool_or(has_value & ~F.col("is_old")).alias("in_new"),
        )
        .groupBy(*pair_keys)
        .agg(
            F.count_if(in_old).alias("old_values"),
            F.count_if(in_new).alias("new_values"),
            F.count_if(in_old & in_new).alias("shared_values"),
        )
        .withColumn(
            "likely_rename",
            (F.lower("old_name") == F.lower("new_name")) | meets_threshold,
        )
        .withColumnRenamed("later_interval", "data_interval")
    )


def get_original_column_names(candidates: DataFrame) -> dict[str, dict[str, str]]:
    """Map each renamed column's later names to its original name, per table, given :func:`renamed_columns` output.

    Columns with several likely matches are skipped and left for manual review.
    """
    batch_keys = ["table_name", "data_interval"]
    conflict_count = sum(
        F.count("*").over(Window.partitionBy(*batch_keys, name)) - 1
        for name in ("old_name", "new_name")
    )
    unambiguous = (
        candidates.filter("likely_rename")
        .withColumn("rivals", conflict_count)
        .filter(F.col("rivals") == 0)
    )
    renames: dict[str, dict[str, str]] = defaultdict(dict)
    for table, _, old_name, new_name in sorted(
        unambiguous.select(*batch_keys, "old_name", "new_name").collect()
    ):
        if (original_name := renames[table].get(old_name, old_name)) != new_name:
            renames[table][new_name] = original_name
    return dict(renames)


def _get_rename_candidates(files: DataFrame) -> DataFrame:
    """Return two rows per candidate rename, identifying the batch and column for the old name and for the new one."""
    interval_window = Window.partitionBy("table_name").orderBy("later_interval")
    stack_expr = (
        "stack(2, true, earlier_interval, old_name, false, later_interval, new_name)"
    )
    stack_columns = "is_old, data_interval, column_name"
    return (
        parse_csv_files(files)
        .select(
            "table_name",
            F.col("data_interval").alias("later_interval"),
            F.explode_outer("header").alias("name"),
        )
        .groupBy("table_name", "later_interval")
        .agg(F.collect_set("name").alias("names"))
        .withColumn("earlier_names", F.lag("names").over(interval_window))
        .withColumn("earlier_interval", F.lag("later_interval").over(interval_window))
        .withColumn("old_name", F.explode(F.array_except("earlier_names", "names")))
        .withColumn("new_name", F.explode(F.array_except("names", "earlier_names")))
        .selectExpr(
            "table_name",
            "later_interval",
            "old_name",
            "new_name",
            f"{stack_expr} AS ({stack_columns})",
        )
    )
