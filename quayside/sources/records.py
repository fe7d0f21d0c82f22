"""Parse DataFrames with one row per file into DataFrames with one row per record.

Unlike Spark's file readers, these parsers expose each record's file, line and header. They take a DataFrame
with a ``body`` column, preserve its other columns, and don't shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_text import split_fields, split_records
from quayside.functions.json_text import JSON_OBJECT_TYPE, parse_object, parse_value
from quayside.functions.text import null_if_empty


def split_text_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with a 1-based ``line_no`` that also counts blank lines."""
    # Splitting on a single literal character bypasses the regex engine.
    lines = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    numbered_df = files_df.select("*", F.posexplode(lines).alias("position", "line"))
    return (
        numbered_df.filter(F.trim("line") != "")
        .withColumn("line_no", F.col("position").cast("long") + 1)
        .drop("body", "position")
    )


def json_records(files_df: DataFrame) -> DataFrame:
    """Like :func:`split_text_lines`, but add each line's ``fields`` as a map of variants, or null if it is corrupt."""
    return split_text_lines(files_df).withColumn(
        "fields", F.explode(F.array(parse_object(F.col("line"))))
    )


def parse_json_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file as a JSON object or array of objects, returning one row per object with its ``fields``.

    A whitespace-only file produces no rows. A malformed file produces exactly one row with null ``fields``, even if
    it starts with valid objects.
    """
    document = F.col("document")
    objects = F.coalesce(
        document.try_cast(f"array<{JSON_OBJECT_TYPE}>"),
        F.array(document.try_cast(JSON_OBJECT_TYPE)),
    )
    is_malformed = F.exists("objects", lambda fields: fields.isNull())
    return (
        files_df.filter(F.col("body").rlike(r"\S"))
        .withColumn("document", parse_value(F.col("body")))
        .withColumn("objects", objects)
        .withColumn(
            "fields",
            F.explode(
                F.when(
                    is_malformed, F.array(F.lit(None).cast(JSON_OBJECT_TYPE))
                ).otherwise(F.col("objects"))
            ),
        )
        .drop("body", "document", "objects")
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV file that has records, with its ``header`` names and unparsed ``records``."""
    rows = F.col("rows")
    return (
        files_df.withColumn("rows", F.explode(F.array(split_records(F.col("body")))))
        .filter(F.size(rows) > 1)
        .withColumns(
            {"header": split_fields(rows[0]), "records": F.slice(rows, 2, F.size(rows))}
        )
        .drop("body", "rows")
    )


def parse_csv_records(files_df: DataFrame, *, loose_names: bool = False) -> DataFrame:
    """Return one row per CSV record, with its ``values`` and the ``header`` of its source file.

    If ``loose_names`` is set, header names are trimmed and lowercased.
    """
    parsed_df = parse_csv_files(files_df)
    if loose_names:
        parsed_df = parsed_df.withColumn(
            "header", F.transform("header", lambda name: F.lower(F.trim(name)))
        )
    records_df = parsed_df.withColumn("record", F.explode_outer("records"))
    return records_df.withColumn("values", split_fields(F.col("record"))).drop(
        "records", "record"
    )


def get_csv_value(name: str) -> Column:
    """Return the value of the first column called ``name`` in a :func:`parse_csv_records` row; null if empty or missing."""
    return null_if_empty(
        F.get("values", F.array_position("header", name).cast("int") - 1)
    )


def parse_csv_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot CSV records to one row per cell, with ``column_name`` and ``value`` (null if empty or missing)."""
    cells_df = parse_csv_records(files_df).select(
        "*", F.posexplode_outer("header").alias("position", "column_name")
    )
    return cells_df.withColumn(
        "value", null_if_empty(F.get("values", F.col("position")))
    ).drop("header", "values", "position")
