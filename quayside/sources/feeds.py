"""Schemas, valid field values, and readers for the exported and raw tables of the web shop's feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.times import parse_iso_date
from quayside.operators.evolution import align_to_schema
from quayside.session import create_report_df
from quayside.tables import INGESTED_DATE, Lakehouse

SCHEMAS = {
    "user_events": """
        user_id string, action string, timestamp string, session_id string, device string, data_interval date""",
    "product_snapshots": """
        product_id string, name string, price double, category string, in_stock boolean, data_interval date""",
    "product_reviews": """
        review_id string, product_id string, user_id string, rating string, timestamp string, data_interval date""",
    "purchase_orders": """
        order_id bigint, user_id string, ordered_at timestamp, amount decimal(10,2),
        order_lines array<struct<product_id:string,quantity:int,unit_price:decimal(10,2)>>,
        shipping struct<service:string,fee:decimal(10,2)>, data_interval date""",
    "landing_files": "object_key string, modified_at timestamp, body string",
    "bucket_listing": "object_key string, size_bytes bigint, modified_at timestamp, etag string",
    "ingest_runs": "run_id bigint, requested_interval string, triggered_at timestamp, run_state string",
}

# Maps each dataset name, used for both its landing folder and its raw table, to its feed.
DATASET_TO_FEED = {
    "dataset_a": "user_events",
    "dataset_b": "product_snapshots",
    "dataset_c": "product_reviews",
    "dataset_d": "purchase_orders",
}

# The interval that a run loads when none is requested.
DEFAULT_INTERVAL = "2026-01-01"

# Deduplication key. Events have no ID, so rows that match on these fields are redeliveries of the same event.
EVENT_FIELDS = ("user_id", "action", "timestamp", "session_id", "device")

# Allowed values and ranges from the feeds' data contract.
ACTIONS = ("click", "view", "scroll", "purchase")
DEVICES = ("mobile", "desktop", "tablet")
CATEGORIES = ("electronics", "apparel", "home", "books")
PRICE_RANGE = (5, 500)
RATINGS = ("1", "2", "3", "4", "5")


def feed_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with an explicit schema, so that no file is opened until a job runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(data_dir, name))


def to_raw_layout(feed_df: DataFrame) -> DataFrame:
    """Convert an exported feed to the schema of its raw table."""
    return feed_df.withColumn(
        INGESTED_DATE, F.col("data_interval").cast("string")
    ).drop("data_interval")


def read_raw_feed(lakehouse: Lakehouse, dataset: str) -> DataFrame:
    """Read a dataset's raw table aligned to its feed schema, or return an empty DataFrame if the table is missing."""
    schema = SCHEMAS[DATASET_TO_FEED[dataset]]
    table = lakehouse.raw(dataset)
    if not table.exists():
        return create_report_df(lakehouse.spark, [], schema)
    dated_df = table.read().withColumn("data_interval", parse_iso_date(INGESTED_DATE))
    return align_to_schema(
        dated_df.filter(F.col("data_interval").isNotNull()), StructType.fromDDL(schema)
    )


def list_delivery_dates(feed_df: DataFrame) -> list[date]:
    """Return the feed's sorted intervals. Collecting them is safe because there is at most one per calendar day."""
    return sorted(
        row.data_interval
        for row in feed_df.select("data_interval").distinct().collect()
    )
