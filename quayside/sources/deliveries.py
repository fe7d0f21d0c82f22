"""Write feed records to a landing directory, ``<root>/<interval>/<dataset>/``, that the interval job can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import UnsupportedFormatError
from quayside.filesystem import FileSystem, literal_path
from quayside.functions.keys import input_file_interval, input_file_key, get_key_segment
from quayside.operators.joins import union_all
from quayside.session import JobPool, create_report_df, generate_unique_token
from quayside.sources.landing import list_landed_intervals
from quayside.sources.readers import CSV_DIALECT, CSV_MULTILINE, MULTILINE_MARKER
from quayside.tables import partition_values

# Quoting every value preserves whitespace and line breaks, and prevents an all-null record from becoming a blank line.
_WRITE_OPTIONS = {
    "json": {},
    "csv": CSV_DIALECT
    | {
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {"compression": "snappy"},
}

# Moves run in parallel because, on an object store, moving a folder copies its files.
_PARALLEL_MOVES = 16


def write_deliveries(
    df: DataFrame,
    landing_root: str,
    dataset: str,
    source_format: str,
    *,
    max_records_per_file: int | None = None,
) -> list[str]:
    """Write one batch per ``data_interval`` value, omitting that column from the files, and return the intervals.

    A single shuffle-free job writes all intervals to a hidden staging folder, and each complete batch is then moved
    into place. Existing batches are never overwritten: ``FileExistsError`` is raised before anything is moved.
    A CSV batch is marked as multiline only if a value contains a line break, so all others remain splittable.
    """
    if source_format not in _WRITE_OPTIONS:
        raise UnsupportedFormatError(
            f"Cannot write the format '{source_format}'; expected {', '.join(_WRITE_OPTIONS)}"
        )
    staging_dir = f"{landing_root}/_staging/{generate_unique_token()}"
    writer = df.write.options(
        maxRecordsPerFile=max_records_per_file or 0, **_WRITE_OPTIONS[source_format]
    )
    writer.save(staging_dir, source_format, partitionBy="data_interval")

    fs = FileSystem(df.sparkSession, landing_root)
    staged_paths = {
        partition_values(name)["data_interval"]: f"{staging_dir}/{name}"
        for name in fs.find(staging_dir, "*=*")
    }
    if existing_intervals := [
        interval
        for interval in staged_paths
        if fs.exists(f"{landing_root}/{interval}/{dataset}")
    ]:
        raise FileExistsError(
            f"{dataset} has already landed under {landing_root} for {', '.join(existing_intervals)}"
        )
    multiline_intervals = (
        _find_multiline_intervals(df.sparkSession, staging_dir)
        if staged_paths and source_format == "csv"
        else ()
    )

    def commit_batch(interval: str) -> None:
        if interval in multiline_intervals:
            fs.touch(f"{staged_paths[interval]}/{MULTILINE_MARKER}")
        fs.move(staged_paths[interval], f"{landing_root}/{interval}/{dataset}")

    with JobPool(df.sparkSession, _PARALLEL_MOVES) as pool:
        list(pool.map(commit_batch, staged_paths))
    return list(staged_paths)


def read_deliveries(
    spark: SparkSession,
    landing_root: str,
    dataset: str,
    source_format: str,
    schema: StructType,
) -> DataFrame:
    """Read all batches that :func:`write_deliveries` wrote for a dataset, adding ``data_interval``."""
    fs = FileSystem(spark, landing_root)
    folders = {
        f"{landing_root}/{interval}/{dataset}"
        for interval in list_landed_intervals(spark, landing_root, dataset)
    }
    multiline_folders = {
        folder for folder in folders if fs.exists(f"{folder}/{MULTILINE_MARKER}")
    }
    dialect = CSV_DIALECT if source_format == "csv" else {}
    scans = (
        spark.read.load(
            sorted(map(literal_path, paths)), source_format, schema, **dialect | options
        )
        for paths, options in (
            (folders - multiline_folders, {}),
            (multiline_folders, CSV_MULTILINE),
        )
        if paths
    )
    dated_dfs = [
        scan.withColumn("data_interval", input_file_interval()) for scan in scans
    ]
    return union_all(
        dated_dfs
        or [create_report_df(spark, [], f"{schema.toDDL()}, data_interval string")]
    )


def _find_multiline_intervals(spark: SparkSession, staging_dir: str) -> set[str]:
    """Return the intervals with multiline CSV values, detected by lines with an odd number of quotes."""
    lines_df = spark.read.schema("value string, data_interval string").text(
        literal_path(staging_dir)
    )
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    folders = (
        lines_df.filter(quote_count % 2 == 1)
        .select(get_key_segment(input_file_key(2), 1))
        .distinct()
        .collect()
    )
    return {partition_values(folder)["data_interval"] for (folder,) in folders}
