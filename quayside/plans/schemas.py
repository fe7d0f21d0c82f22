"""Schema inference and schema drift reports for the archived batches."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import schema_watch
from quayside.plans.workspace import read_archived_batches
from quayside.sources.feeds import DATASET_TO_FEED, read_feed
from quayside.sources.landing import UPLOADS_AREA

_JSON_DATASETS = ("dataset_a", "dataset_b")
_CSV_DATASETS = ("dataset_c", "dataset_e")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each JSON batch and report how often each field occurs."""
    return schema_watch.profile_json_columns(
        read_archived_batches(spark, data_dir, *_JSON_DATASETS)
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with its table's schema and report new columns, missing columns and type mismatches."""
    datasets = (*_JSON_DATASETS, "dataset_c")
    table_schemas = {
        dataset: read_feed(spark, data_dir, DATASET_TO_FEED[dataset]).schema
        for dataset in datasets
    }
    return schema_watch.compare_schemas(
        read_archived_batches(spark, data_dir, *_JSON_DATASETS),
        read_archived_batches(spark, data_dir, "dataset_c"),
        table_schemas,
    )


def nested_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the client logs with its value types and when it was first seen."""
    return schema_watch.profile_json_paths(
        read_archived_batches(spark, data_dir, "client_logs", area=UPLOADS_AREA)
    )


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a data type for each CSV string column and report the values that would fail to cast."""
    return schema_watch.suggest_types(
        read_archived_batches(spark, data_dir, *_CSV_DATASETS)
    )


def detect_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV columns that were likely renamed upstream between consecutive batches."""
    return schema_watch.renamed_columns(
        read_archived_batches(spark, data_dir, *_CSV_DATASETS)
    )
