"""Read a JSON Lines batch in two passes: infer the schema, then parse the records with Spark's JSON file reader.

That reader is the fastest parser, and it preserves the original text of a number or object read into a string column.
It parses every record, regardless of file size. The first pass also detects the few kinds of corrupt line that the
reader would silently lose, and the affected files are read from a sanitized temporary copy instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import FileSystem, FolderSize
from quayside.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_misparsed_by_spark,
    parse_object,
)
from quayside.functions.names import column, make_unique_name, deduplicate_field_names
from quayside.operators.inference import (
    CORRUPT_RECORD,
    infer_schema_with_reader,
    build_string_schema,
)
from quayside.operators.joins import union_all
from quayside.session import clone_session, get_shared_dir
from quayside.sources.landing import scan_batch
from quayside.sources.lines import coalesce_small_files, scan_lines, strip_trailing_cr

# Files are bucketed by a hash of their path, so that a bounded list can identify the ones that need sanitizing.
_NUM_BUCKETS = 4096
_BUCKET_FIELD = "_quayside_lot_"

_CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}


def overrides_line_format(options: Mapping[str, str]) -> bool:
    """Return whether the reader options override the default format of one UTF-8 line per record."""
    enabled_options = {
        name.lower() for name, value in options.items() if str(value).lower() != "false"
    }
    return not enabled_options.isdisjoint(
        ("multiline", "linesep", "encoding", "charset")
    )


class JsonLines:
    """Reader for the files directly in a folder. Call :meth:`inspect`, :meth:`parse` and :meth:`release`, in order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: FolderSize,
        options: Mapping[str, str],
    ) -> None:
        self._spark, self._options = spark, dict(options)
        # The folders to read, each with a predicate that selects the files to include.
        self._parts: list[tuple[str, FolderSize, Column]] = [
            (folder, size, F.lit(True))
        ]
        self._removals: list[Callable[[], None]] = []

    def gather(self) -> None:
        """Compact tiny files into a few large ones, so that each source file is opened only once."""
        [(folder, size, _)] = self._parts
        self._parts = [
            self._mended_copy(coalesce_small_files(self._spark, folder, size))
        ]

    def inspect(self, declared_schema: StructType | None) -> StructType | None:
        """Return the batch's schema, or None if it has no records, and sanitize files that Spark would misparse."""
        [(folder, size, _)] = self._parts
        lines_df = scan_lines(
            clone_session(self._spark, _CASE_SENSITIVE_SETTINGS), folder, size
        )
        bucket = F.pmod(F.xxhash64("_metadata.file_path"), _NUM_BUCKETS)
        if declared_schema:
            bucket_rows = (
                lines_df.filter(is_misparsed_by_spark(F.col("line")))
                .select(bucket)
                .distinct()
                .collect()
            )
            schema = declared_schema
            bad_buckets = [bucket_id for (bucket_id,) in bucket_rows]
        else:
            schema, bad_buckets = self._infer(lines_df, bucket)
        if (declared_schema or not schema) and lines_df.isEmpty():
            return None
        if bad_buckets:
            self._parts = [
                self._mended_copy(lines_df.filter(bucket.isin(bad_buckets))),
                (folder, size, ~bucket.isin(bad_buckets)),
            ]
        return schema or build_string_schema(CORRUPT_RECORD)

    def parse(self, schema: StructType) -> DataFrame:
        """Parse the records. Corrupt ones get null fields, with the raw line in ``_corrupt_record`` if in ``schema``."""
        spark = self._spark
        if deduplicate_field_names(schema).names != schema.names:
            spark = clone_session(spark, _CASE_SENSITIVE_SETTINGS)
        corrupt_col = make_unique_name("_refused_line", schema.names)
        # Null out the partial results that the reader keeps from a corrupt line.
        field_exprs = {
            name: F.when(F.isnull(corrupt_col), column(name)) for name in schema.names
        }
        if CORRUPT_RECORD in field_exprs:
            field_exprs[CORRUPT_RECORD] = F.coalesce(
                strip_trailing_cr(corrupt_col), CORRUPT_RECORD
            )
        options = (
            STRICT_JSON_OPTIONS
            | self._options
            | {"lineSep": "\n", "columnNameOfCorruptRecord": corrupt_col}
        )
        reader = (
            spark.read.format("json")
            .options(**options)
            .schema(StructType([*schema, *build_string_schema(corrupt_col)]))
        )
        df = union_all(
            scan_batch(spark, reader, folder, size).filter(predicate)
            for folder, size, predicate in self._parts
        )
        return df.select([expr.alias(name) for name, expr in field_exprs.items()])

    def release(self) -> None:
        """Delete the temporary copies created by this reader."""
        while self._removals:
            self._removals.pop()()

    def _infer(
        self, lines_df: DataFrame, bucket: Column
    ) -> tuple[StructType, list[int]]:
        """Infer the schema and find the buckets to sanitize in a single pass.

        Each line that Spark would misparse is sanitized and tagged with a marker field whose name encodes its bucket.
        """
        line = F.col("line")
        utf8_line = F.make_valid_utf8("line")
        record = F.when(parse_object(utf8_line).isNotNull(), utf8_line).otherwise(
            f'{{"{CORRUPT_RECORD}":null}}'
        )
        tagged_record = F.regexp_replace(
            record,
            F.lit(r"\A\s*\{"),
            F.format_string(f'{{"{_BUCKET_FIELD}%d":0,', bucket),
        )
        inference_df = lines_df.select(
            F.when(is_misparsed_by_spark(line), tagged_record)
            .otherwise(line)
            .alias("line")
        )
        fields = infer_schema_with_reader(inference_df, self._options)
        bad_buckets = [
            int(field.name.removeprefix(_BUCKET_FIELD))
            for field in fields
            if field.name.startswith(_BUCKET_FIELD)
        ]
        return (
            StructType(
                [field for field in fields if not field.name.startswith(_BUCKET_FIELD)]
            ),
            bad_buckets,
        )

    def _mended_copy(self, lines_df: DataFrame) -> tuple[str, FolderSize, Column]:
        shared_dir = get_shared_dir(self._spark)
        fs = FileSystem(self._spark, shared_dir)
        folder, cleanup = fs.scratch(shared_dir)
        self._removals.append(cleanup)
        # Reading strips one trailing CR per line, so write CRLF to preserve a CR that is part of the line.
        lines_df.select(_sanitize_line(F.col("line"))).write.mode("append").text(
            folder, lineSep="\r\n"
        )
        return folder, fs.size(folder), F.lit(True)


def _sanitize_line(line: Column) -> Column:
    """Convert the line to valid UTF-8 and, if Spark would misparse it, wrap it in a ``_corrupt_record`` JSON object."""
    utf8_line = F.make_valid_utf8(line)
    return F.when(
        is_misparsed_by_spark(utf8_line),
        F.to_json(F.struct(utf8_line.alias(CORRUPT_RECORD))),
    ).otherwise(utf8_line)
