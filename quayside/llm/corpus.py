"""Schemas and helpers for the tables of a corpus export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import FileSystem, literal_path
from quayside.operators.evolution import align_to_schema
from quayside.session import estimate_task_count

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table and align its columns and types to its schema in ``SCHEMAS``.

    A small single-file table would be scanned by one task, so it is repartitioned to use the idle cores. Other
    tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = align_to_schema(
        spark.read.parquet(literal_path(path)), StructType.fromDDL(SCHEMAS[name])
    )
    table_size = FileSystem(spark, path).size(path)
    num_tasks = estimate_task_count(spark, table_size.bytes)
    if table_size.files == 1 and 1 < num_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(num_tasks, df.columns[0])
    return df


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from 0 to ``num_folds - 1`` using the CRC-32 of ``doc_id`` as a string. Null ids get fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
