"""Build current reviews, catalog-enriched reviews and product ratings from the string-typed review feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import UNKNOWN, null_if_empty, normalize_category
from quayside.functions.times import to_utc_date, with_parsed_timestamp
from quayside.jobs.products import TIEBREAK_COLUMNS
from quayside.operators.joins import join_as_of
from quayside.operators.merge import max_per_key, merge_into
from quayside.operators.ranking import rank_descending
from quayside.session import checkpoint, run_concurrently
from quayside.sources.feeds import RATINGS
from quayside.tables import Lakehouse, Table


def stars() -> Column:
    """Parse the rating as an integer. The result is null unless the trimmed value is a single digit from 1 to 5."""
    rating = F.trim("rating")
    return F.when(rating.isin(*RATINGS), rating.try_cast("int"))


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each parsed review, by event time rather than arrival time."""
    latest = max_per_key(
        reviews,
        "review_id",
        "reviewed_at",
        "data_interval",
        "rating",
        "product_id",
        "user_id",
    )
    return latest.select(
        "review_id", "product_id", "user_id", "rating", "reviewed_at", "data_interval"
    )


def merge_reviews(
    lakehouse: Lakehouse, reviews: DataFrame, *, anew: bool = False
) -> Table:
    """Upsert one or more complete intervals into the current reviews table. The merge is idempotent.

    Invalid rows are quarantined in ``reviews_rejected`` and leave the existing review unchanged. ``anew`` performs a
    full refresh, discarding previously merged data.
    """
    rejection_reason = (
        F.when(null_if_empty("review_id").isNull(), "no_review_id")
        .when(stars().isNull(), "bad_rating")
        .when(F.col("reviewed_at").isNull(), "bad_time")
    )
    flagged_df = with_parsed_timestamp(reviews, "reviewed_at").withColumn(
        "reason", rejection_reason
    )
    valid_df = (
        flagged_df.filter(F.col("reason").isNull())
        .withColumn("rating", stars())
        .drop("reason", "timestamp")
    )
    rejected_df = flagged_df.filter(F.col("reason").isNotNull()).drop("reviewed_at")

    table = lakehouse.transactions("reviews", "data_interval")
    rejected_table = lakehouse.transactions("reviews_rejected", "data_interval")
    run_concurrently(
        lakehouse.spark,
        lambda: merge_into(
            table, valid_df, latest_versions, moving_key="review_id", anew=anew
        ),
        lambda: rejected_table.publish(
            rejected_table.stage(rejected_df, rebalance=True),
            clearing={} if anew else None,
        ),
    )
    return table


def with_catalog_as_of(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich each review with price and category from the latest snapshot listing its product as of the review date."""
    dated_reviews = with_parsed_timestamp(reviews, "reviewed_at").withColumn(
        "day", to_utc_date("reviewed_at")
    )
    listings = snapshots.select(
        "product_id",
        F.col("data_interval").alias("day"),
        F.struct("data_interval", *TIEBREAK_COLUMNS).alias("listing"),
    )
    return join_as_of(dated_reviews, listings, "product_id", "day", "listing").select(
        "review_id",
        "product_id",
        "timestamp",
        F.col("listing.data_interval").alias("snapshot_date"),
        "listing.price",
        "listing.category",
    )


def build_rating_summary(
    lakehouse: Lakehouse, reviews: DataFrame, snapshots: DataFrame
) -> Table:
    """Write each reviewed product's mean rating and its rank within its latest category."""
    parsed_reviews = with_parsed_timestamp(reviews, "reviewed_at").withColumn(
        "rating", stars()
    )
    ratings = (
        latest_versions(
            parsed_reviews.dropna(
                subset=["review_id", "product_id", "rating", "reviewed_at"]
            )
        )
        .groupBy("product_id")
        .agg(F.count("*").alias("review_count"), F.avg("rating").alias("mean_rating"))
    )
    categorized = snapshots.withColumn(
        "category", normalize_category("category")
    ).filter(F.col("category").isNotNull())
    categories = max_per_key(
        categorized, "product_id", "data_interval", "category"
    ).drop("data_interval")
    # Checkpoint the per-product rows, because ranking scans its input several times.
    products = checkpoint(
        ratings.join(categories, "product_id", "left").fillna({"category": UNKNOWN})
    )

    rating_bucket = F.floor(F.col("mean_rating") * 100)
    ranked = rank_descending(
        products, "category", ["mean_rating", "review_count"], rating_bucket, "rank"
    )
    table = lakehouse.analytics("product_ratings")
    table.overwrite(
        ranked.select(
            "product_id",
            "category",
            "review_count",
            "mean_rating",
            F.col("rank").cast("int").alias("category_rank"),
        )
    )
    return table
