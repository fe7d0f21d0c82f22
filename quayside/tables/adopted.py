"""Partition overwrites for tables created by other tools: managed, stored elsewhere, or not in Parquet format.

These tables keep their location, format and table type, so their partitions cannot be pointed at new folders. They
use Spark's dynamic partition overwrite instead, which swaps the files only after the whole write has succeeded. The
overwritten rows are deleted, so a load into such a table cannot be rolled back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.errors import TableConflict
from quayside.operators.evolution import align_to_schema
from quayside.operators.inference import CORRUPT_RECORD
from quayside.session import clone_session

# Spark's readers for these formats populate _corrupt_record themselves, which would mask the stored values.
_TEXT_FORMATS = ("json", "csv", "xml")


def create_dynamic_overwrite_session(spark: SparkSession) -> SparkSession:
    """Clone the session with dynamic partition overwrite, so only partitions present in the data are replaced."""
    conf = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "hive.exec.dynamic.partition.mode": "nonstrict",
    }
    return clone_session(spark, conf)


def insert_partitions(identifier: str, provider: str, df: DataFrame) -> None:
    """Add any new columns in ``df`` to the table and overwrite the partitions that ``df`` has rows for.

    ``df`` must belong to a session from :func:`create_dynamic_overwrite_session`.
    """
    spark = df.sparkSession
    target_types = {
        field.name: field.dataType
        for field in spark.table(identifier).schema.toNullable()
    }
    source_schema = df.schema.toNullable()
    if conflicts := [
        field.name
        for field in source_schema
        if target_types.get(field.name, field.dataType) != field.dataType
    ]:
        raise TableConflict(
            f"{identifier} was made by another tool, so the type of {', '.join(conflicts)} cannot change"
        )
    if new_fields := StructType(
        [field for field in source_schema if field.name not in target_types]
    ):
        if CORRUPT_RECORD in new_fields.names and provider.lower() in _TEXT_FORMATS:
            spark.sql(
                f"ALTER TABLE {identifier} SET SERDEPROPERTIES ('columnNameOfCorruptRecord' = '_unreadable')"
            )
        spark.sql(f"ALTER TABLE {identifier} ADD COLUMNS ({new_fields.toDDL()})")
    align_to_schema(df, spark.table(identifier).schema.toNullable()).write.insertInto(
        identifier, overwrite=True
    )
