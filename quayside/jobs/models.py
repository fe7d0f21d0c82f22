"""Lightweight models that predict missing values in the feeds. Each trains only on intervals before ``cutoff``.

Models are fitted on aggregates and applied as column expressions, so only a few coefficients are collected to
the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import normalize_category, normalize_category_or_unknown
from quayside.jobs.reviews import stars
from quayside.operators.joins import join_lookup
from quayside.session import checkpoint
from quayside.sources.feeds import DEVICES

_LOWEST_RATING, _HIGHEST_RATING = 1.0, 5.0

# The effect of clicks on purchases saturates, so it is fitted as a linear spline with knots at these click counts.
_CLICK_KNOTS = (1, 2, 4, 6)


def likely_devices(
    events: DataFrame, cutoff: date, *, prior_weight: float = 1.0
) -> DataFrame:
    """Return each user's most likely device, its probability, and the number of the user's rows with no device.

    The probability is the device's share of the user's labelled rows, smoothed towards the global distribution with
    a pseudocount of ``prior_weight``.
    """
    label = F.when(F.col("data_interval") < cutoff, normalize_category("device"))
    user_events_df = events.filter(F.col("user_id").isNotNull()).withColumn(
        "label", label
    )
    device_counts = [
        F.count_if(F.col("label") == device).alias(device) for device in DEVICES
    ]
    global_counts = user_events_df.agg(*device_counts).first()
    prior = {
        device: (global_counts[device] + 1) / (sum(global_counts) + len(DEVICES))
        for device in DEVICES
    }

    labelled_count = sum(map(F.col, DEVICES))
    candidates = [
        F.struct(
            (
                (F.col(device) + prior_weight * prior[device])
                / (labelled_count + prior_weight)
            ).alias("confidence"),
            F.lit(device).alias("predicted_device"),
        )
        for device in DEVICES
    ]
    return (
        user_events_df.groupBy("user_id")
        .agg(F.count_if(F.col("device").isNull()).alias("missing_rows"), *device_counts)
        .withColumn("best", F.greatest(*candidates))
        .select("user_id", "missing_rows", "best.predicted_device", "best.confidence")
    )


def score_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual and predicted rating for each user-product pair reviewed on or after ``cutoff``.

    The prediction is the global mean plus a product effect and a user effect. Effects are zero for products and
    users not seen in training.
    """
    ratings_df = reviews.select(
        "user_id", "product_id", stars().alias("stars"), "data_interval"
    ).dropna()
    training_df = ratings_df.filter(F.col("data_interval") < cutoff)
    global_mean, product_effects_df = _estimate_shrunk_effects(
        training_df, "product_id", F.col("stars")
    )
    baseline = (global_mean or (_LOWEST_RATING + _HIGHEST_RATING) / 2) + F.coalesce(
        "product_id_effect", F.lit(0.0)
    )
    training_with_effects_df = join_lookup(
        training_df, product_effects_df, ["product_id"]
    )
    _, user_effects_df = _estimate_shrunk_effects(
        training_with_effects_df, "user_id", F.col("stars") - baseline
    )

    holdout_df = ratings_df.filter(F.col("data_interval") >= cutoff)
    pairs_df = holdout_df.groupBy("user_id", "product_id").agg(
        F.avg("stars").alias("actual_rating")
    )
    scoring_df = join_lookup(
        join_lookup(pairs_df, product_effects_df, ["product_id"], "left"),
        user_effects_df,
        ["user_id"],
        "left",
    )
    prediction = baseline + F.coalesce("user_id_effect", F.lit(0.0))
    clipped_prediction = F.least(
        F.greatest(prediction, F.lit(_LOWEST_RATING)), F.lit(_HIGHEST_RATING)
    )
    return scoring_df.select(
        "user_id",
        "product_id",
        "actual_rating",
        clipped_prediction.alias("predicted_rating"),
    )


def _estimate_shrunk_effects(
    df: DataFrame, key: str, value: Column
) -> tuple[float | None, DataFrame]:
    """Return the global mean of ``value`` and each key's deviation from it as ``<key>_effect``.

    Deviations are shrunk towards zero, more strongly for keys with fewer rows. The shrinkage strength is not a
    hyperparameter: it is the ratio of within-group to between-group variance, estimated by one-way ANOVA.
    """
    group_stats_df = checkpoint(
        df.groupBy(key).agg(
            F.count("*").cast("double").alias("n"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
        )
    )
    group_count, row_count, sum_squared_sizes, global_mean, ss_between, ss_within = (
        group_stats_df.selectExpr(
            "count(*)",
            "sum(n)",
            "sum(n * n)",
            "sum(n * mean) / sum(n)",
            "sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)",
            "sum(n * variance)",
        ).first()
    )

    effect = F.lit(0.0)
    if group_count > 1 and row_count > group_count:
        within_variance = ss_within / (row_count - group_count)
        between_variance = (ss_between - (group_count - 1) * within_variance) / (
            row_count - sum_squared_sizes / row_count
        )
        if between_variance > 0:
            effect = (
                (F.col("mean") - global_mean)
                * F.col("n")
                / (F.col("n") + within_variance / between_variance)
            )
    return global_mean, group_stats_df.select(key, effect.alias(f"{key}_effect"))


def score_sessions(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the purchase probability of each session first delivered on or after ``cutoff``.

    Uses logistic regression on click count, other activity and device. Purchase events are excluded from the
    features to avoid label leakage.
    """
    action = normalize_category_or_unknown("action")
    is_non_purchase = action != "purchase"
    sessions_df = checkpoint(
        events.filter(F.col("session_id") != "")
        .groupBy("session_id")
        .agg(
            F.count_if(action == "click").alias("click_count"),
            F.count_if(is_non_purchase & (action != "click")).alias("other_count"),
            F.bool_or(
                is_non_purchase & (normalize_category_or_unknown("device") == "desktop")
            ).alias("on_desktop"),
            F.bool_or(~is_non_purchase).alias("purchased"),
            (F.min("data_interval") < cutoff).alias("for_training"),
        )
        .filter(F.col("click_count") + F.col("other_count") > 0)
    )
    features = [
        *(F.least("click_count", F.lit(knot)).cast("double") for knot in _CLICK_KNOTS),
        F.log1p("click_count"),
        F.log1p("other_count"),
        F.col("on_desktop").cast("double"),
    ]
    # Aggregate identical sessions into one weighted example, so the cost of fitting doesn't grow with traffic.
    examples_df = (
        sessions_df.filter("for_training")
        .groupBy("click_count", "other_count", "on_desktop", "purchased")
        .count()
    )
    probability = _fit_logistic(
        checkpoint(examples_df),
        features,
        F.col("purchased").cast("double"),
        F.col("count"),
    )
    return sessions_df.filter(~F.col("for_training")).select(
        "session_id",
        "click_count",
        "purchased",
        probability.alias("purchase_probability"),
    )


def _fit_logistic(
    examples_df: DataFrame, features: list[Column], label: Column, weight: Column
) -> Column:
    """Fit a weighted logistic regression and return the predicted probability as a column expression.

    Returns a constant if the training data does not contain both classes.
    """
    total_weight, positive_weight = examples_df.agg(
        F.sum(weight), F.sum(weight * label)
    ).first()
    if not total_weight or positive_weight in (0, total_weight):
        return F.lit(((positive_weight or 0) + 1) / ((total_weight or 0) + 2))
    training_df = examples_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.alias("label"),
        weight.alias("weight"),
    )
    # This solver only takes steps that lower the loss. Plain Newton steps diverge once the weights are large.
    model = LogisticRegression(
        weightCol="weight", regParam=10 / total_weight, tol=1e-5
    ).fit(training_df)
    terms = [
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features, strict=True)
    ]
    logit = sum(terms, model.intercept)
    return 1 / (1 + F.exp(-logit))
