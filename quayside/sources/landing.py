"""Represent a landing store as a DataFrame with one row per object, and convert between that form and folders.

Jobs take such a DataFrame, keyed by ``object_key``, so they work the same way on an inventory report, on an archive
table that holds the file contents, and on a live directory tree.
"""

from __future__ import annotations

import io
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside.errors import NotFoundError
from quayside.filesystem import FileSystem, FolderSize, literal_path
from quayside.functions.keys import (
    is_deeper_than,
    is_visible_key,
    input_file_key,
    get_key_segment,
)
from quayside.functions.text import strip_bom
from quayside.session import create_report_df

LANDING_AREA = "landing"
UPLOADS_AREA = "uploads"

# Spark's readers skip most names that start with an underscore, but not all.
VISIBLE_FILE_OPTIONS = {"pathGlobFilter": "[!_]*"}

# Without a recursive lookup, Spark would treat a subfolder such as ``try=2`` as a partition and read only that.
_RECURSIVE_LOOKUP_OPTIONS = VISIBLE_FILE_OPTIONS | {"recursiveFileLookup": "true"}

_LISTING_BATCH_SIZE = 10_000
_FETCH_BLOCK_BYTES = 8 << 20


def filter_dataset_files(objects_df: DataFrame, area: str = LANDING_AREA) -> DataFrame:
    """Filter to the visible files under ``<area>/<interval>/<dataset>/``, including subfolders.

    Adds ``data_interval``, ``table_name`` and ``in_subfolder``.
    """
    key = F.col("object_key")
    return objects_df.filter(
        key.startswith(f"{area}/") & is_visible_key(key) & is_deeper_than(key, 3)
    ).withColumns(
        {
            "data_interval": get_key_segment(key, 2),
            "table_name": get_key_segment(key, 3),
            "in_subfolder": is_deeper_than(key, 4),
        }
    )


def filter_batch_files(
    objects_df: DataFrame, *datasets: str, area: str = LANDING_AREA
) -> DataFrame:
    """Filter to the files that loads read: those directly in a dataset's folder. Defaults to all datasets."""
    files_df = (
        filter_dataset_files(objects_df, area)
        .filter(~F.col("in_subfolder"))
        .drop("in_subfolder")
    )
    return (
        files_df.filter(F.col("table_name").isin(*datasets)) if datasets else files_df
    )


def in_interval(interval: str, area: str = LANDING_AREA) -> Column:
    """Return a key-prefix predicate for one interval, which is pushed down so the scan can skip other intervals."""
    return F.col("object_key").startswith(f"{area}/{interval}/")


def list_landed_intervals(
    spark: SparkSession, landing_root: str, dataset: str | None = None
) -> list[str]:
    """List the interval folders under ``landing_root``, oldest first, optionally only those containing ``dataset``."""
    fs = FileSystem(spark, landing_root)
    return [
        interval
        for interval in fs.find(landing_root, "[^_.]*")
        if fs.is_folder(f"{landing_root}/{interval}/{dataset or ''}")
    ]


def list_landing_tree(
    spark: SparkSession, landing_root: str, intervals: Sequence[str] | None = None
) -> DataFrame:
    """List the landing files as ``object_key``, ``size_bytes`` and ``modified_at``. Keys start with ``landing/``.

    Executors list the dataset folders in parallel. Spark's file sources can't be used because they skip empty files,
    and an empty file can determine a batch's format.
    """
    fs = FileSystem(spark, landing_root)
    if not fs.is_folder(landing_root):
        raise NotFoundError(f"The landing tree {landing_root} does not exist")
    entries = [
        (f"{interval}/{name}",)
        for interval in (
            list_landed_intervals(spark, landing_root)
            if intervals is None
            else intervals
        )
        for name in fs.find(f"{landing_root}/{interval}", "*")
    ]
    arrow_fs, base_path = _get_executor_file_system(fs.qualified(landing_root))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in arrow_fs.get_file_info(
                [f"{base_path}/{name}" for name in batch["entry"].to_pylist()]
            ):
                selector = pyarrow.fs.FileSelector(
                    entry.path, allow_not_found=True, recursive=True
                )
                file_infos = (
                    [entry] if entry.is_file else arrow_fs.get_file_info(selector)
                )
                for chunk in batched(
                    (info for info in file_infos if info.is_file), _LISTING_BATCH_SIZE
                ):
                    yield pa.record_batch(
                        {
                            "object_key": pa.array(
                                [
                                    LANDING_AREA + info.path[len(base_path) :]
                                    for info in chunk
                                ],
                                pa.string(),
                            ),
                            "size_bytes": pa.array(
                                [info.size for info in chunk], pa.int64()
                            ),
                            "modified_at": pa.array(
                                [info.mtime for info in chunk],
                                pa.timestamp("us", "UTC"),
                            ),
                        }
                    )

    return create_report_df(spark, entries, "entry string").mapInArrow(
        list_entries, "object_key string, size_bytes bigint, modified_at timestamp"
    )


def batch_folder_glob(landing_root: str, dataset: str) -> str:
    """Return a glob pattern that matches a dataset's folders in all visible intervals."""
    return f"{literal_path(landing_root)}/[^_.]*/{literal_path(dataset)}"


def scan_batch(
    spark: SparkSession, reader: DataFrameReader, folder: str, size: FolderSize
) -> DataFrame:
    """Read the visible files directly in a batch's folder."""
    df = reader.options(**_RECURSIVE_LOOKUP_OPTIONS).load(literal_path(folder))
    return df.filter(_is_within_depth(spark, folder, 1)) if size.subfolders else df


def infer_batch_schema(
    spark: SparkSession, reader: DataFrameReader, folder: str, size: FolderSize
) -> StructType | None:
    """Infer the schema from only the files that :func:`scan_batch` reads, or return None if there are none."""
    if not size.subfolders:
        return scan_batch(spark, reader, folder, size).schema
    # Filters don't exclude files from schema inference, so pass explicit paths. Any scan holds such a list in memory.
    paths = (
        scan_batch(spark, spark.read.format("binaryFile"), folder, size)
        .select("path")
        .collect()
    )
    return (
        reader.load([literal_path(path) for (path,) in paths]).schema if paths else None
    )


def scan_batches(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    landing_root: str,
    dataset: str,
) -> DataFrame:
    """Read the visible files directly in all of a dataset's folders."""
    df = reader.options(**_RECURSIVE_LOOKUP_OPTIONS).load(
        batch_folder_glob(landing_root, dataset)
    )
    return df.filter(_is_within_depth(spark, landing_root, 3))


def read_files(spark: SparkSession, area_root: str, dataset: str) -> DataFrame:
    """Read a dataset's non-empty batch files under ``area_root`` as ``object_key``, ``modified_at`` and ``body``."""
    return to_archive_layout(
        scan_batches(
            spark,
            spark.read.format("text").option("wholetext", "true"),
            area_root,
            dataset,
        )
    )


def to_archive_layout(wholetext_df: DataFrame) -> DataFrame:
    """Convert a ``wholetext`` scan or stream of batch folders to the archive table schema."""
    return wholetext_df.select(
        input_file_key().alias("object_key"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        strip_bom("value").alias("body"),
    )


def fetch_lines(
    files_df: DataFrame, store_root: str, block_bytes: int = _FETCH_BLOCK_BYTES
) -> DataFrame:
    """Read the non-empty lines of the files at ``<store_root>/<object_key>`` as ``object_key`` and ``value``.

    Executors open the files by key, so no file listing is performed or held in memory. Each file is read by one task
    in line-aligned blocks, and decompressed based on its extension. A missing file fails the job.
    """
    arrow_fs, base_path = _get_executor_file_system(
        FileSystem(files_df.sparkSession, store_root).qualified(store_root)
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                with io.BufferedReader(
                    arrow_fs.open_input_stream(f"{base_path}/{key}")
                ) as stream:
                    blocks = iter(
                        lambda: stream.read(block_bytes) + stream.readline(), b""
                    )
                    for block in chain(
                        [next(blocks, b"").removeprefix(BOM_UTF8)], blocks
                    ):
                        yield pa.record_batch({"object_key": [key], "block": [block]})

    blocks_df = files_df.select("object_key").mapInArrow(
        read_blocks, "object_key string, block binary"
    )
    lines = F.explode(F.split(F.col("block").cast("string"), "\n"))
    return blocks_df.select("object_key", lines.alias("value")).filter(
        F.col("value") != ""
    )


def unpack_files(archive_df: DataFrame, store_root: str) -> int:
    """Write each row's ``body`` to ``<store_root>/<object_key>`` on the executors and return the number of files.

    Each write is atomic, and task retries are idempotent. Keys that are not plain relative file paths (folder
    markers, or keys with an empty, ``.`` or ``..`` segment) are skipped, since no load would read them.
    """
    arrow_fs, base_path = _get_executor_file_system(
        FileSystem(archive_df.sparkSession, store_root).qualified(store_root)
    )
    uploads_are_atomic = arrow_fs.type_name not in ("local", "hdfs")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        created_folders: set[str] = set()
        temp_name = f".draft-{uuid.uuid4().hex}"
        num_written = 0
        for batch in batches:
            for key, body in zip(
                batch["object_key"].to_pylist(), batch["body"], strict=True
            ):
                path = f"{base_path}/{key}"
                folder = path.rpartition("/")[0]
                if folder not in created_folders:
                    arrow_fs.create_dir(folder)
                    created_folders.add(folder)
                write_path = path if uploads_are_atomic else f"{folder}/{temp_name}"
                with arrow_fs.open_output_stream(
                    write_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                if write_path != path:
                    arrow_fs.move(write_path, path)
            num_written += batch.num_rows
        yield pa.record_batch({"files": pa.array([num_written], pa.int64())})

    valid_df = archive_df.filter(~F.col("object_key").rlike(r"(\A|/)\.{0,2}(/|\z)"))
    task_counts_df = valid_df.select("object_key", "body").mapInArrow(
        write_files, "files bigint"
    )
    return sum(row.files for row in task_counts_df.collect())


def _is_within_depth(spark: SparkSession, folder: str, max_depth: int) -> Column:
    """Return a predicate for files at most ``max_depth`` levels below ``folder``. Spark prunes the rest unopened."""
    scheme, _, path = FileSystem(spark, folder).qualified(folder).partition(":")
    max_segments = len([name for name in path.split("/") if name]) + max_depth
    path_without_scheme = F.ltrim(
        F.substr("_metadata.file_path", F.lit(len(scheme) + 2)), F.lit("/")
    )
    return ~is_deeper_than(path_without_scheme, max_segments)


def _get_executor_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow filesystem and path that Python workers can use."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri.rstrip("/")
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    arrow_fs, bucket = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return arrow_fs, bucket.rstrip("/") + path
