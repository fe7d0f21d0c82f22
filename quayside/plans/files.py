"""Plans that write a landing tree and read uploads that require custom readers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quayside.functions.json_text import JSON_OBJECT_TYPE, scalar
from quayside.functions.text import null_if_empty
from quayside.operators.discovery import FOLDER_KEYS, folder_inventory
from quayside.operators.joins import union_all
from quayside.plans.workspace import Workspace, read_archived_batches
from quayside.session import create_report_df, run_concurrently
from quayside.sources.deliveries import read_deliveries, write_deliveries
from quayside.sources.feeds import DATASET_TO_FEED, read_feed
from quayside.sources.landing import UPLOADS_AREA, list_landing_tree
from quayside.sources.records import (
    parse_csv_records,
    get_csv_value,
    parse_json_documents,
)

_FIRST_INTERVAL = "2026-01-01"

# Maps each dataset to (source format, ID field, fields added after the first interval).
_DATASET_SPECS = {
    "dataset_a": ("json", "user_id", ("session_id", "device")),
    "dataset_b": ("json", "product_id", ("category", "in_stock")),
    "dataset_c": ("csv", "review_id", ()),
}


def write_landing_tree(
    spark: SparkSession, data_dir: str, max_records_per_file: int | None = None
) -> DataFrame:
    """Write three feeds to a landing tree, then read it back to count records, distinct IDs and files per folder."""
    landing_root = Workspace(spark, data_dir).landing_root
    schema = "data_interval string, table_name string, source_format string, record_count bigint, distinct_ids bigint"

    def write_and_count(dataset: str) -> DataFrame:
        source_format, id_field, added_fields = _DATASET_SPECS[dataset]
        # Null fields are omitted from JSON records, so nulling the added fields drops them from the first interval.
        feed_df = read_feed(spark, data_dir, DATASET_TO_FEED[dataset]).withColumns(
            {
                name: F.when(F.col("data_interval") != _FIRST_INTERVAL, F.col(name))
                for name in added_fields
            }
        )
        if not write_deliveries(
            feed_df,
            landing_root,
            dataset,
            source_format,
            max_records_per_file=max_records_per_file,
        ):
            return create_report_df(spark, [], schema)
        return (
            read_deliveries(
                spark,
                landing_root,
                dataset,
                source_format,
                feed_df.drop("data_interval").schema,
            )
            .groupBy(
                "data_interval",
                F.lit(dataset).alias("table_name"),
                F.lit(source_format).alias("source_format"),
            )
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct(null_if_empty(id_field)).alias("distinct_ids"),
            )
        )

    counts_df = union_all(
        run_concurrently(
            spark, *(partial(write_and_count, dataset) for dataset in _DATASET_SPECS)
        )
    )
    return counts_df.join(
        folder_inventory(list_landing_tree(spark, landing_root)).select(
            *FOLDER_KEYS, "file_count"
        ),
        list(FOLDER_KEYS),
    )


def scan_csv_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read review comments from CSV files whose quoted values contain commas, quotes and line breaks."""
    records_df = parse_csv_records(
        read_archived_batches(spark, data_dir, "review_comments", area=UPLOADS_AREA)
    )
    column_names = ("review_id", "product_id", "remark", "helpful_votes")
    return records_df.select(
        "data_interval", *(get_csv_value(name).alias(name) for name in column_names)
    )


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price lists from CSV files whose headers differ in column order, case and whitespace."""
    records_df = parse_csv_records(
        read_archived_batches(spark, data_dir, "price_lists", area=UPLOADS_AREA),
        loose_names=True,
    )
    column_names = ("product_id", "price", "currency", "note")
    return records_df.select(
        "object_key", *(get_csv_value(name).alias(name) for name in column_names)
    )


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product specifications from multiline JSON, with one ``is_corrupt`` row per malformed file."""
    fields = F.col("fields")
    dimensions = fields["dimensions"].try_cast(JSON_OBJECT_TYPE)
    return parse_json_documents(
        read_archived_batches(spark, data_dir, "product_specs", area=UPLOADS_AREA)
    ).select(
        "object_key",
        fields["product_id"].cast("string").alias("product_id"),
        fields["name"].cast("string").alias("name"),
        scalar(fields["price"], DoubleType()).alias("price"),
        scalar(dimensions["width_cm"], DoubleType()).alias("width_cm"),
        scalar(dimensions["height_cm"], DoubleType()).alias("height_cm"),
        fields["tags"].try_cast("array<string>").alias("tags"),
        fields.isNull().alias("is_corrupt"),
    )
