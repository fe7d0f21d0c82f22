"""Generate synthetic feeds of any size, for testing the loader or sizing a cluster.

The two intervals cover both kinds of schema change: the second adds event and product columns and a new reviews feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.draws import KeyedRandom
from quayside.session import estimate_task_count
from quayside.sources.deliveries import write_deliveries
from quayside.sources.feeds import ACTIONS, CATEGORIES, DEVICES, PRICE_RANGE, RATINGS

# Defaults for the sample data.
DEFAULT_NUM_RECORDS = 100
DEFAULT_NUM_USERS = 50
DEFAULT_NUM_PRODUCTS = 100
DEFAULT_SEED = 42

# Start of the week of event times for the first and second interval.
FIRST_WEEK_START = date(2026, 1, 1)
SECOND_WEEK_START = date(2026, 1, 8)

# Approximate size of a record serialized as text.
_RECORD_BYTES = 150


def generate_events(
    spark: SparkSession,
    num_records: int = DEFAULT_NUM_RECORDS,
    *,
    extended: bool,
    num_users: int = DEFAULT_NUM_USERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate user events. With ``extended``, they are a week later and include purchases, sessions and devices."""
    rng = KeyedRandom(F.struct(F.lit("event"), F.lit(extended), "id"), seed)
    actions = [action for action in ACTIONS if extended or action != "purchase"]
    events_df = _generate_ids(spark, num_records).select(
        _random_user_id(rng, num_users),
        rng.choice("action", actions).alias("action"),
        _random_timestamp(rng, SECOND_WEEK_START if extended else FIRST_WEEK_START),
        rng.uuid("session").alias("session_id"),
        rng.choice("device", DEVICES).alias("device"),
    )
    return events_df if extended else events_df.drop("session_id", "device")


def generate_products(
    spark: SparkSession,
    num_records: int = DEFAULT_NUM_RECORDS,
    *,
    extended: bool,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a catalog snapshot. With ``extended``, it has new prices and adds category and stock columns."""
    rng = KeyedRandom(F.struct(F.lit("product"), F.lit(extended), "id"), seed)
    min_price, max_price = PRICE_RANGE
    products_df = _generate_ids(spark, num_records).select(
        F.format_string("p_%05d", "id").alias("product_id"),
        F.format_string("Product %d", "id").alias("name"),
        (rng.integer("cents", min_price * 100, max_price * 100) / 100).alias("price"),
        rng.choice("category", CATEGORIES).alias("category"),
        rng.chance("stock", 0.5).alias("in_stock"),
    )
    return products_df if extended else products_df.drop("category", "in_stock")


def generate_reviews(
    spark: SparkSession,
    num_records: int = DEFAULT_NUM_RECORDS,
    *,
    num_users: int = DEFAULT_NUM_USERS,
    num_products: int = DEFAULT_NUM_PRODUCTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate reviews of the catalog's products, with timestamps in the second week."""
    rng = KeyedRandom(F.struct(F.lit("review"), "id"), seed)
    return _generate_ids(spark, num_records).select(
        rng.uuid("review").alias("review_id"),
        F.format_string("p_%05d", rng.integer("product", 0, num_products - 1)).alias(
            "product_id"
        ),
        _random_user_id(rng, num_users),
        rng.choice("rating", RATINGS).alias("rating"),
        _random_timestamp(rng, SECOND_WEEK_START),
    )


def land_sample_feeds(
    spark: SparkSession,
    landing_root: str,
    num_records: int = DEFAULT_NUM_RECORDS,
    *,
    json_records_per_file: int | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write both sample intervals to ``landing_root``, with ``num_records`` records in each of the five batches."""
    batches = [
        (
            "2026-01-01",
            "dataset_a",
            "json",
            generate_events(spark, num_records, extended=False, seed=seed),
        ),
        (
            "2026-01-01",
            "dataset_b",
            "json",
            generate_products(spark, num_records, extended=False, seed=seed),
        ),
        (
            "2026-01-02",
            "dataset_a",
            "json",
            generate_events(spark, num_records, extended=True, seed=seed),
        ),
        (
            "2026-01-02",
            "dataset_b",
            "json",
            generate_products(spark, num_records, extended=True, seed=seed),
        ),
        (
            "2026-01-02",
            "dataset_c",
            "csv",
            generate_reviews(spark, num_records, seed=seed),
        ),
    ]
    for interval, dataset, source_format, df in batches:
        write_deliveries(
            df.withColumn("data_interval", F.lit(interval)),
            landing_root,
            dataset,
            source_format,
            max_records_per_file=(
                json_records_per_file if source_format == "json" else None
            ),
        )


def _generate_ids(spark: SparkSession, num_records: int) -> DataFrame:
    """Generate sequential IDs. Each partition becomes a file, so a small sample uses a single partition."""
    return spark.range(
        0,
        num_records,
        numPartitions=estimate_task_count(spark, num_records * _RECORD_BYTES),
    )


def _random_user_id(rng: KeyedRandom, num_users: int) -> Column:
    return F.format_string("u_%04d", rng.integer("user", 1, num_users)).alias("user_id")


def _random_timestamp(rng: KeyedRandom, week_start: date) -> Column:
    """Return a random whole-second timestamp within seven days of ``week_start``, as an ISO 8601 string in UTC."""
    timestamp = F.timestamp_add(
        "SECOND",
        rng.integer("second", 0, 7 * 86400),
        F.lit(week_start).cast("timestamp_ntz"),
    )
    return F.concat(
        F.translate(timestamp.cast("string"), " ", "T"), F.lit("+00:00")
    ).alias("timestamp")
