"""Read a landing folder as a batch of JSON Lines, CSV or Parquet."""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.errors import UnreadableBatchError, UnsupportedFormatError
from quayside.filesystem import FileSystem, FolderSize, literal_path
from quayside.operators.evolution import align_to_schema
from quayside.operators.inference import CORRUPT_RECORD, build_string_schema
from quayside.sources.json_lines import JsonLines, overrides_line_format
from quayside.sources.landing import infer_batch_schema, scan_batch
from quayside.sources.lines import TINY_FILE_BYTES

SUPPORTED_FORMATS = ("json", "csv", "parquet")

# The feeds' CSV dialect: a header row, comma separators, and double quotes escaped by doubling.
CSV_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}

# A CSV folder with this marker file may have line breaks inside values, so its files are not splittable.
MULTILINE_MARKER = "_MULTILINE"
CSV_MULTILINE = {"multiLine": "true", "lineSep": "\n"}

# Spark's file open cost is 4 MiB. Below that mean size, each task has too few rows to write a well-sized file.
_SMALL_FILE_BYTES = 4 << 20

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Batch:
    """A non-empty batch with a known schema, whose rows are read lazily."""

    schema: StructType
    # Returns the rows aligned to a target table schema, which must already have been evolved to fit this batch.
    rows: Callable[[StructType], DataFrame]
    # Whether the rows are spread over many small partitions that should be compacted before writing.
    scattered: bool = False
    # Deletes any temporary copies of the files. The rows cannot be read afterwards.
    release: Callable[[], None] = lambda: None

    @classmethod
    def of_rows(cls, df: DataFrame) -> Batch | None:
        """Create a batch from an already typed DataFrame, or return None if it is empty."""
        return (
            None
            if df.isEmpty()
            else cls(
                df.schema, lambda target_schema: align_to_schema(df, target_schema)
            )
        )

    @classmethod
    def of_json(
        cls, schema: StructType, parse: Callable[[StructType], DataFrame]
    ) -> Batch:
        """Create a batch from a ``parse`` function that can read the JSON text with any given schema."""

        def read_rows(target_schema: StructType) -> DataFrame:
            # Parse a number as a string if its target column is a string, so that 5 doesn't become 5.0.
            string_cols = {
                field.name for field in target_schema if field.dataType == StringType()
            }
            fields = [
                (
                    StructField(field.name, StringType())
                    if field.name in string_cols
                    else field
                )
                for field in schema
            ]
            return align_to_schema(parse(StructType(fields)), target_schema)

        return cls(schema, read_rows)

    def renamed(self, column_mapping: Mapping[str, str]) -> Batch:
        """Return the batch with its columns renamed according to ``column_mapping``."""
        if column_mapping.keys().isdisjoint(self.schema.names):
            return self
        schema = StructType(
            [
                StructField(column_mapping.get(field.name, field.name), field.dataType)
                for field in self.schema
            ]
        )

        def read_rows(target_schema: StructType) -> DataFrame:
            return align_to_schema(
                self.rows(self.schema).toDF(*schema.names), target_schema
            )

        return replace(self, schema=schema, rows=read_rows)


def read_batch(
    spark: SparkSession,
    folder: str,
    source_format: str,
    *,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> Batch | None:
    """Read the visible files directly in ``folder``, regardless of extension. Return None if there are no records.

    JSON types are inferred from all records, CSV columns are strings, and Parquet schemas are merged across files.
    An explicit ``schema`` overrides this; JSON and CSV lines that don't match it are kept in ``_corrupt_record``.
    ``options``, such as ``multiLine``, are passed to Spark's reader.
    """
    source_format = source_format.lower()
    if source_format not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(
            f"Cannot load the format '{source_format}'; expected {', '.join(SUPPORTED_FORMATS)}"
        )
    folder = folder.rstrip("/")
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise UnreadableBatchError(f"The landing folder {folder} does not exist")
    size = fs.size(folder)
    if not size.bytes:
        return None

    default_options = {
        "json": {},
        "csv": CSV_DIALECT,
        "parquet": {"mergeSchema": "true"},
    }[source_format]
    if source_format == "csv" and fs.exists(f"{folder}/{MULTILINE_MARKER}"):
        default_options = default_options | CSV_MULTILINE
    options = dict(options or {})
    is_json_lines = source_format == "json" and not overrides_line_format(options)
    compact_input = is_json_lines and size.bytes < size.files * TINY_FILE_BYTES
    try:
        declared_schema = (
            StructType.fromDDL(schema) if schema and isinstance(schema, str) else schema
        )
        if (
            declared_schema
            and source_format != "parquet"
            and CORRUPT_RECORD not in declared_schema.names
        ):
            declared_schema = StructType(
                [*declared_schema, *build_string_schema(CORRUPT_RECORD)]
            )
        if is_json_lines:
            batch = _read_json_lines(
                JsonLines(spark, folder, size, options), declared_schema, compact_input
            )
        elif source_format == "csv" and not declared_schema and not options:
            batch = _read_csv(spark, folder, size, default_options)
        else:
            reader = spark.read.format(source_format).options(
                **default_options | options
            )
            read_schema = declared_schema or infer_batch_schema(
                spark, reader, folder, size
            )
            batch = (
                Batch.of_rows(
                    scan_batch(spark, reader.schema(read_schema), folder, size)
                )
                if read_schema
                else None
            )
    except SPARK_ERRORS as error:
        raise UnreadableBatchError(
            f"Cannot read {folder} as {source_format}: {format_error(error)}"
        ) from error
    has_small_partitions = (
        not compact_input
        and size.files > 1
        and size.bytes < size.files * _SMALL_FILE_BYTES
    )
    return batch and replace(batch, scattered=has_small_partitions)


def read_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Parquet files, merging their schemas. The footers are read on the executors."""
    return spark.read.parquet(literal_path(folder), mergeSchema=True)


def format_error(error: BaseException) -> str:
    """Return the first line of an error's message, without the JVM stack trace."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _read_json_lines(
    reader: JsonLines, declared_schema: StructType | None, compact_input: bool
) -> Batch | None:
    with ExitStack() as cleanup:
        cleanup.callback(reader.release)
        if compact_input:
            reader.gather()
        if (schema := reader.inspect(declared_schema)) is None:
            return None
        return replace(
            Batch.of_json(schema, reader.parse), release=cleanup.pop_all().close
        )


def _read_csv(
    spark: SparkSession, folder: str, size: FolderSize, dialect: Mapping[str, str]
) -> Batch | None:
    """Read a CSV batch, parsing the header manually because Spark would hide duplicate names by numbering them."""
    header_row = (
        scan_batch(spark, spark.read.format("text"), folder, size)
        .filter(F.trim("value") != "")
        .first()
    )
    if header_row is None:
        return None
    header = next(csv.reader([header_row.value]))
    positional_names = [f"_c{position}" for position in range(len(header))]
    column_names = [
        name or default_name
        for name, default_name in zip(header, positional_names, strict=True)
    ]
    reader = (
        spark.read.format("csv")
        .options(**dialect)
        .schema(build_string_schema(*positional_names))
    )
    return Batch.of_rows(scan_batch(spark, reader, folder, size).toDF(*column_names))
