"""Read-only data quality reports on the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match
from quayside.functions.times import parse_iso_timestamp, to_utc_date
from quayside.operators.joins import union_all
from quayside.operators.profiling import unpivot_columns, check_rules, sum_if
from quayside.operators.repeats import aggregate_by_key
from quayside.sources.feeds import (
    EVENT_FIELDS,
    PRICE_RANGE,
    RATINGS,
    list_delivery_dates,
)


def detect_category_drift(
    feed: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each value in the categorical columns, with its first and last interval and whether it is allowed."""
    column_name = F.col("column_name")
    value = F.col("seen_value")
    is_expected = F.coalesce(
        *(
            F.when(column_name == column, value.isin(*allowed))
            for column, allowed in allowed_values.items()
        )
    )
    return (
        unpivot_columns(
            feed,
            ["data_interval"],
            {column: F.col(column) for column in allowed_values},
        )
        .withColumnRenamed("value", "seen_value")
        .filter(value.isNotNull())
        .groupBy(column_name, value)
        .agg(
            F.min("data_interval").alias("first_interval"),
            F.max("data_interval").alias("last_interval"),
            F.count("*").alias("row_count"),
        )
        .withColumn("expected", is_expected)
    )


def report_rule_violations(
    events: DataFrame, snapshots: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count violations of the id, timestamp, price and rating rules per interval, scanning each feed once."""
    has_valid_timestamp = parse_iso_timestamp("timestamp").isNotNull()
    event_rules = {
        "event_user": is_full_match("user_id", r"u_\d{4,}"),
        "event_time": has_valid_timestamp,
    }
    product_rules = {
        "product_key": is_full_match("product_id", r"p_\d{5,}"),
        "product_price": F.col("price").between(*PRICE_RANGE),
    }
    review_rules = {
        "review_rating": F.col("rating").isin(*RATINGS),
        "review_time": has_valid_timestamp,
    }
    return union_all(
        [
            check_rules(events, "data_interval", event_rules),
            check_rules(
                snapshots,
                "data_interval",
                product_rules,
                unique=("product_once", "product_id"),
            ),
            check_rules(
                reviews,
                "data_interval",
                review_rules,
                unique=("review_once", "review_id"),
            ),
        ]
    )


def arrival_lags(feed: DataFrame) -> DataFrame:
    """Count each interval's rows by days from event time to arrival. The lag is null for invalid timestamps."""
    lag_days = F.datediff(
        "data_interval", to_utc_date(parse_iso_timestamp("timestamp"))
    )
    return (
        feed.groupBy("data_interval", lag_days.alias("lag_days"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("data_interval")),
        )
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Count each interval's new events, events resent from earlier intervals, and duplicates within the interval.

    Events are shuffled once. Each is aggregated to a bitmask of its delivery dates instead of a list of its duplicates.
    """
    delivery_dates = list_delivery_dates(events)
    date_array = F.lit(delivery_dates).cast("array<date>")
    position = F.col("position")
    bitmasks = [
        F.bit_or(
            F.expr(
                f"if(position div 64 = {mask_index}, shiftleft(1L, position % 64), 0L)"
            )
        )
        for mask_index in range(len(delivery_dates) // 64 + 1)
    ]

    def was_delivered(_: Column, index: Column) -> Column:
        return F.bit_get(F.col("masks")[F.shiftright(index, 6)], index % 64) == 1

    indexed_events = events.withColumn(
        "position", F.array_position(date_array, F.col("data_interval")).cast("int") - 1
    )
    delivery_counts = (
        aggregate_by_key(
            indexed_events, EVENT_FIELDS, F.array(*bitmasks).alias("masks")
        )
        .groupBy("masks")
        .count()
        .select(
            "count",
            F.posexplode(F.filter(date_array, was_delivered)).alias(
                "position", "data_interval"
            ),
        )
        .groupBy("data_interval")
        .agg(
            sum_if(position == 0, F.col("count")).alias("new_events"),
            sum_if(position > 0, F.col("count")).alias("resent_events"),
        )
    )
    return (
        events.groupBy("data_interval")
        .agg(F.count("*").alias("row_count"))
        .join(delivery_counts, "data_interval")
        .withColumn(
            "extra_copies",
            F.col("row_count") - F.col("new_events") - F.col("resent_events"),
        )
    )


def find_early_arriving_keys(
    feed: DataFrame, parent_feed: DataFrame, key: str
) -> DataFrame:
    """Return the foreign keys in ``feed`` that arrive before their ``parent_feed`` record, or that never get one."""
    reference_counts = (
        feed.filter(F.col(key).isNotNull()).groupBy(key, "data_interval").count()
    )
    parent_keys = parent_feed.groupBy(key).agg(
        F.min("data_interval").alias("first_known")
    )
    return (
        reference_counts.join(parent_keys, key, "left")
        .filter(
            F.col("first_known").isNull()
            | (F.col("data_interval") < F.col("first_known"))
        )
        .groupBy(F.col(key).alias("ref_id"))
        .agg(
            F.min("data_interval").alias("first_referenced"),
            F.min("first_known").alias("first_known"),
            F.sum("count").alias("orphan_rows"),
        )
    )
