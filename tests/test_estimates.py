"""Tests of sketches, samples and models against exact counts and holdout baselines, and of loosely specified runs."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.jobs import audience, models
from quayside.operators.sketches import find_heavy_hitters
from quayside.plans import analytics, files, guarded_loads, quality
from quayside.plans.shared_sql import json_records
from quayside.sources.feeds import DEVICES, read_feed
from tests.compare import (
    assert_matches_sql,
    row_multiset,
    collect_row_counts,
    run_sql,
    sql_rows,
)

CUTOFF = analytics.TRAINING_CUTOFF


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sizeable_dir(request, data_root):
    return str(data_root / request.param)


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    non_null_values = defaultdict(list)
    for feed in ("user_events", "product_reviews"):
        for row in run_sql(data_dir, f"FROM {feed}").to_pylist():
            for interval in (str(row.pop("data_interval")), "all"):
                for column, value in row.items():
                    non_null_values[feed, column, interval] += (
                        [] if value is None else [value]
                    )
    estimates = {
        tuple(row[:3]): tuple(row[3:])
        for row in quality.approx_column_cardinality(spark, data_dir).collect()
    }
    assert estimates == {
        key: (len(values), pytest.approx(len(set(values)), rel=0.02))
        for key, values in non_null_values.items()
    }


def test_approx_rolling_users_is_within_tolerance(spark, data_dir):
    rows = sql_rows(data_dir, "SELECT data_interval, user_id FROM user_events")

    def expected_users(day, lookback_days):
        distinct_users = {
            user
            for interval, user in rows
            if day - timedelta(lookback_days) <= interval <= day and user is not None
        }
        return pytest.approx(len(distinct_users), rel=0.02)

    estimates = {
        row[0]: tuple(row[1:])
        for row in analytics.approx_rolling_users(spark, data_dir).collect()
    }
    daily_counts = Counter(day for day, _ in rows)
    assert estimates == {
        day: (
            count,
            expected_users(day, 0),
            expected_users(day, 6),
            expected_users(day, 999),
        )
        for day, count in daily_counts.items()
    }


def test_approx_heavy_users_finds_all_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        sql_rows(
            data_dir,
            "SELECT user_id, count(*) FROM user_events WHERE user_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    estimates = dict(quality.approx_heavy_users(spark, data_dir).collect())
    assert {
        user for user, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    assert all(
        exact_counts[user] >= 0.004 * total
        and abs(count - exact_counts[user]) <= 0.001 * total
        for user, count in estimates.items()
    )


def test_heavy_hitters_stay_accurate_when_sketch_capacity_is_exceeded(spark):
    bucket = F.col("id") % 10_000
    key = (
        F.when(bucket < 3333, "third")
        .when(bucket < 3383, "on the line")
        .when(bucket < 3422, "just under")
    )
    df = spark.range(1_000_000).select(
        F.coalesce(key, F.col("id").cast("string")).alias("key")
    )
    estimates = dict(
        find_heavy_hitters(df, "key", share=0.005, tolerance=0.001).collect()
    )
    assert estimates == {
        "third": pytest.approx(333_300, abs=500),
        "on the line": pytest.approx(5000, abs=500),
    }


def test_user_sample_contains_all_rows_for_ten_percent_of_users(spark, shop_dir):
    feeds = ("user_events", "product_reviews", "purchase_orders")
    feed_counts = [
        Counter(user for (user,) in sql_rows(shop_dir, f"SELECT user_id FROM {feed}"))
        for feed in feeds
    ]
    users = set().union(*feed_counts) - {None}
    sample = analytics.sample_users_consistent(spark, shop_dir).collect()
    assert abs(len(sample) - len(users) / 10) <= 1.5 * math.sqrt(len(users))
    assert all(
        user in users and row_counts == [counts[user] for counts in feed_counts]
        for user, *row_counts in sample
    )


def test_user_sample_depends_only_on_user_id_and_seed(spark, lakehouse, shop_dir):
    orders_df = read_feed(spark, shop_dir, "purchase_orders")

    def collect_sample(df, seed):
        sample_df = audience.write_user_sample(lakehouse, {"orders": df}, seed=seed)[
            "orders"
        ].read()
        assert sample_df.schema == orders_df.schema
        return collect_row_counts(sample_df)

    pre_cutoff_df = orders_df.where(F.col("data_interval") < CUTOFF).repartition(3)
    assert (
        collect_sample(pre_cutoff_df, 1)
        == collect_sample(orders_df, 1) & collect_row_counts(pre_cutoff_df)
        != collect_sample(pre_cutoff_df, 2)
    )


def test_device_imputation_is_as_accurate_as_majority_baseline(spark, sizeable_dir):
    labelled_sql = f"""SELECT user_id, lower(trim(device)) AS label, data_interval FROM user_events
        WHERE user_id IS NOT NULL AND label IN {DEVICES}"""
    train_counts = defaultdict(Counter)
    holdout = set()
    for user, label, interval in sql_rows(
        sizeable_dir, f"{labelled_sql} ORDER BY data_interval"
    ):
        if interval < CUTOFF:
            train_counts[user][label] += 1
        elif user in train_counts:
            holdout.add((user, label))
    result_df = analytics.impute_missing_device(spark, sizeable_dir)
    predictions = {row.user_id: row for row in result_df.collect()}

    accuracy = np.mean(
        [predictions[user].predicted_device == label for user, label in holdout]
    )
    baseline_accuracy = np.mean(
        [
            max(sorted(train_counts[user]), key=train_counts[user].get) == label
            for user, label in holdout
        ]
    )
    assert accuracy >= baseline_accuracy - 0.01
    assert all(
        row.predicted_device in DEVICES and 1 / 3 <= row.confidence <= 1
        for row in predictions.values()
    )
    missing_rows_sql = """SELECT user_id, count(*) - count(device) AS missing_rows FROM user_events
        WHERE user_id IS NOT NULL GROUP BY 1"""
    assert_matches_sql(
        result_df.select("user_id", "missing_rows"), sizeable_dir, missing_rows_sql
    )


def test_rating_predictions_beat_product_mean_baseline(spark, sizeable_dir):
    valid_ratings_sql = """SELECT user_id, product_id, TRY_CAST(rating AS INTEGER) AS stars, data_interval FROM product_reviews
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND trim(rating, ' ') IN ('1', '2', '3', '4', '5')"""
    ratings = run_sql(sizeable_dir, valid_ratings_sql).to_pandas()
    train = ratings[ratings.data_interval < CUTOFF]
    holdout = ratings[ratings.data_interval >= CUTOFF]
    predictions = analytics.predict_ratings(spark, sizeable_dir).toPandas()
    baseline = predictions.product_id.map(
        train.groupby("product_id").stars.mean()
    ).fillna(train.stars.mean())

    key_columns = ["user_id", "product_id"]
    assert predictions.set_index(key_columns).actual_rating.to_dict() == pytest.approx(
        holdout.groupby(key_columns).stars.mean().to_dict()
    )
    assert predictions.predicted_rating.between(1, 5).all()
    actual = predictions.actual_rating
    assert ((predictions.predicted_rating - actual) ** 2).mean() < (
        (baseline - actual) ** 2
    ).mean()


def test_purchase_predictions_beat_click_count_and_base_rate_baselines(
    spark, sizeable_dir
):
    sessions_sql = f"""
        SELECT session_id, count(*) FILTER (word = 'click') AS click_count, bool_or(word = 'purchase') AS purchased
        FROM (SELECT *, coalesce(lower(trim(action, ' ')), '') AS word FROM user_events WHERE session_id <> '')
        GROUP BY 1 HAVING bool_or(word <> 'purchase') AND (min(data_interval) < '{CUTOFF}') = """
    result_df = analytics.predict_session_purchase(spark, sizeable_dir)
    assert_matches_sql(
        result_df.drop("purchase_probability"), sizeable_dir, sessions_sql + "false"
    )
    predictions = result_df.toPandas()
    base_rate = (
        run_sql(sizeable_dir, sessions_sql + "true").to_pandas().purchased.mean()
    )

    def roc_auc(scores):
        num_positives = predictions.purchased.sum()
        return (
            scores.rank()[predictions.purchased].mean() - (num_positives + 1) / 2
        ) / (len(predictions) - num_positives)

    assert roc_auc(predictions.purchase_probability) >= roc_auc(predictions.click_count)
    assert ((predictions.purchase_probability - predictions.purchased) ** 2).mean() < (
        (base_rate - predictions.purchased) ** 2
    ).mean()


def test_holdout_labels_do_not_leak_into_models(spark, shop_dir):
    events_df, reviews_df = (
        read_feed(spark, shop_dir, name) for name in ("user_events", "product_reviews")
    )
    is_holdout = F.col("data_interval") >= CUTOFF

    def assert_predictions_unchanged(
        model, original_df, modified_df, *key_and_score_columns
    ):
        before, after = (
            {
                row[:-1]: row[-1]
                for row in collect_row_counts(model(df, CUTOFF), *key_and_score_columns)
            }
            for df in (original_df, modified_df)
        )
        assert after == pytest.approx(before)

    relabelled_events_df = events_df.withColumn(
        "device", F.when(is_holdout, "tablet").otherwise(F.col("device"))
    )
    assert_predictions_unchanged(
        models.likely_devices,
        events_df,
        relabelled_events_df,
        "user_id",
        "predicted_device",
        "confidence",
    )
    relabelled_reviews_df = reviews_df.withColumn(
        "rating",
        F.when(is_holdout, F.translate("rating", "2345", "1111")).otherwise(
            F.col("rating")
        ),
    )
    assert_predictions_unchanged(
        models.score_ratings,
        reviews_df,
        relabelled_reviews_df,
        "user_id",
        "product_id",
        "predicted_rating",
    )
    scored_session_ids = [
        row.session_id for row in models.score_sessions(events_df, CUTOFF).collect()
    ]
    is_holdout_purchase = F.col("session_id").isin(scored_session_ids) & (
        F.lower(F.trim("action")) == "purchase"
    )
    assert_predictions_unchanged(
        models.score_sessions,
        events_df,
        events_df.where(~is_holdout_purchase.eqNullSafe(True)),
        "session_id",
        "purchase_probability",
    )


@pytest.mark.parametrize("export", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "cutoff",
    [CUTOFF, CUTOFF.replace(day=2), CUTOFF.replace(day=1)],
    ids=["usual", "little", "none"],
)
def test_predictions_stay_in_range_with_edge_case_or_empty_training_data(
    spark, request, export, cutoff
):
    data_dir = request.getfixturevalue(export)
    events_df, reviews_df = (
        read_feed(spark, data_dir, name) for name in ("user_events", "product_reviews")
    )
    assert all(
        0 < row.confidence <= 1
        for row in models.likely_devices(events_df, cutoff).collect()
    )
    assert all(
        1 <= row.predicted_rating <= 5
        for row in models.score_ratings(reviews_df, cutoff).collect()
    )
    assert all(
        0 <= row.purchase_probability <= 1
        for row in models.score_sessions(events_df, cutoff).collect()
    )


def test_write_landing_tree_preserves_all_records(spark, data_dir):
    feeds = [
        ("a", "json", "user_id", "user_events"),
        ("b", "json", "product_id", "product_snapshots"),
        ("c", "csv", "review_id", "product_reviews"),
    ]
    expected_sql = " UNION ALL ".join(
        f"""SELECT data_interval::VARCHAR AS data_interval, 'dataset_{suffix}' AS table_name, '{source_format}' AS source_format,
            count(*) AS record_count, count(DISTINCT nullif({id_column}, '')) AS distinct_ids,
            ceil(count(*) / 1000)::BIGINT AS file_count FROM {feed} GROUP BY 1"""
        for suffix, source_format, id_column, feed in feeds
    )
    assert_matches_sql(
        files.write_landing_tree(spark, data_dir, max_records_per_file=1000),
        data_dir,
        expected_sql,
    )


def test_split_nested_feed_preserves_all_log_records_and_errors(spark, data_dir):
    logs_sql = (
        f"SELECT record FROM ({json_records("table_name = 'client_logs'", 'uploads')})"
    )
    error_counts = [
        len(json.loads(record or "{}").get("errors") or [])
        for (record,) in sql_rows(data_dir, logs_sql)
    ]
    table_counts = collect_row_counts(
        guarded_loads.split_nested_feed(spark, data_dir),
        "table_name",
        "row_count",
        "record_count",
    )
    assert table_counts >= row_multiset(
        ("client_logs", len(error_counts), len(error_counts)),
        ("client_logs_errors", sum(error_counts), np.count_nonzero(error_counts)),
    )
