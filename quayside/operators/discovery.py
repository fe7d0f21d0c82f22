"""Discover landed datasets and their formats by aggregating a listing of object keys, sizes and modification times.

Partial aggregation reduces each folder to a few rows before the shuffle, so folders with many files cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import get_key_extension
from quayside.sources.landing import LANDING_AREA, filter_dataset_files, in_interval
from quayside.sources.readers import SUPPORTED_FORMATS

FOLDER_KEYS = ("data_interval", "table_name")

JOB_NAME_PREFIX = "ingest_raw_"


def discover_landed_tables(
    listing: DataFrame, interval: str | None = None
) -> DataFrame:
    """Return one row per interval and dataset that has a non-hidden file, with its landing path and load job name."""
    if interval is not None:
        listing = listing.filter(in_interval(interval))
    return (
        filter_dataset_files(listing)
        .select(*FOLDER_KEYS)
        .distinct()
        .withColumns(
            {
                "landing_path": F.format_string(f"{LANDING_AREA}/%s/%s/", *FOLDER_KEYS),
                "job_name": F.concat(F.lit(JOB_NAME_PREFIX), "table_name"),
            }
        )
    )


def folder_formats(listing: DataFrame) -> DataFrame:
    """Return each folder's format, inferred from its first object key, and the number of files in other formats.

    The folder's ``version`` changes whenever one of its files is added, removed or replaced.
    """
    format_stats = (
        filter_dataset_files(listing)
        .groupBy(
            *FOLDER_KEYS, get_key_extension(F.col("object_key")).alias("source_format")
        )
        .agg(
            F.min("object_key").alias("first_key"),
            F.count("*").alias("files"),
            F.bit_xor(F.xxhash64("object_key", "size_bytes", "modified_at")).alias(
                "version"
            ),
        )
    )
    return (
        format_stats.groupBy(*FOLDER_KEYS)
        .agg(
            F.min(F.struct("first_key", "source_format", "files")).alias("first"),
            F.sum("files").alias("all_files"),
            F.hex(F.bit_xor("version")).alias("version"),
        )
        .select(
            *FOLDER_KEYS,
            "first.first_key",
            "first.source_format",
            F.col("first.source_format").isin(*SUPPORTED_FORMATS).alias("supported"),
            (F.col("all_files") - F.col("first.files")).alias("other_format_files"),
            "version",
        )
    )


def folder_inventory(listing: DataFrame) -> DataFrame:
    """Return file counts, sizes and landing times per folder, for sizing loads and detecting small-file problems."""
    return (
        filter_dataset_files(listing)
        .groupBy(*FOLDER_KEYS)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.max("size_bytes").alias("largest_bytes"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"),
        )
    )
