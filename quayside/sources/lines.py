"""Read the non-blank lines of a batch into a ``line`` column, from either very large or single-record files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import FolderSize
from quayside.functions.text import strip_bom
from quayside.session import estimate_task_count
from quayside.sources.landing import scan_batch

# Below this mean size, opening a file costs more than parsing it. Affects only compaction, not the data that is read.
TINY_FILE_BYTES = 256 << 10

# Files above this size are never loaded into memory whole.
WHOLE_FILE_BYTES = 8 << 20

# File extensions that Spark's text reader treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def scan_lines(spark: SparkSession, folder: str, size: FolderSize) -> DataFrame:
    """Read the non-blank lines with Spark's text source, which splits large files across tasks."""
    return filter_non_blank_lines(_scan_text(spark, folder, size))


def coalesce_small_files(
    spark: SparkSession, folder: str, size: FolderSize
) -> DataFrame:
    """Read the lines of many tiny files into a few evenly sized partitions.

    The text source creates a line reader per file, which takes several times as long as reading a tiny file as
    binary. It is therefore used only for files that need splitting or decompressing, if there are any. Each scan
    prunes the other's files without opening them.
    """
    metadata = F.col("_metadata")
    is_tiny = (metadata["file_size"] <= WHOLE_FILE_BYTES) & ~metadata[
        "file_name"
    ].rlike(_COMPRESSED_FILE_PATTERN)
    files_df = scan_batch(spark, spark.read.format("binaryFile"), folder, size)
    lines_df = (
        files_df.filter(is_tiny)
        .select(
            F.explode(F.split(strip_bom(F.col("content").cast("string")), "\n")).alias(
                "value"
            )
        )
        .coalesce(estimate_task_count(spark, size.files * TINY_FILE_BYTES))
    )
    if not files_df.filter(~is_tiny).isEmpty():
        lines_df = lines_df.union(_scan_text(spark, folder, size).filter(~is_tiny))
    return filter_non_blank_lines(lines_df).repartition(
        estimate_task_count(spark, size.bytes)
    )


def filter_non_blank_lines(text_df: DataFrame) -> DataFrame:
    """Return the non-blank lines of an LF-delimited text scan or stream, with the trailing CR stripped."""
    return (
        text_df.withColumn("line", strip_trailing_cr("value"))
        .filter(F.trim("line") != "")
        .drop("value")
    )


def strip_trailing_cr(col_name: str) -> Column:
    """Strip the single trailing CR that a CRLF line ending leaves in a string column."""
    return F.expr(
        rf"if(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def _scan_text(spark: SparkSession, folder: str, size: FolderSize) -> DataFrame:
    return scan_batch(
        spark, spark.read.format("text").option("lineSep", "\n"), folder, size
    )
