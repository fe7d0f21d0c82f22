"""Tests for the interval load job, synthetic feeds, and landing zone reads and writes."""

import re
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from quayside.sources import synthetic
from quayside.sources.deliveries import read_deliveries, write_deliveries
from tests.compare import row_multiset, collect_row_counts

DAY_1, DAY_2 = "2026-01-01", "2026-01-02"


def get_load_outcomes(run):
    return {dataset.name: report.outcome for dataset, report in run.loads.items()}


def test_synthetic_values_cover_expected_domains(spark):
    base_events, extended_events = (
        synthetic.generate_events(spark, 3000, extended=flag).toPandas()
        for flag in (False, True)
    )
    assert set(base_events.action) == {"click", "view", "scroll"}
    assert set(extended_events.action) == {"click", "view", "scroll", "purchase"}
    assert set(extended_events.device) == {"mobile", "desktop", "tablet"}
    assert set(base_events.user_id) == {f"u_{i:04d}" for i in range(1, 51)}
    assert base_events.timestamp.str.fullmatch(
        r"2026-01-0[1-7]T\d\d:\d\d:\d\d\+00:00"
    ).all()
    assert (
        extended_events.timestamp.min()[:10],
        extended_events.timestamp.max()[:10],
    ) == ("2026-01-08", "2026-01-14")
    assert (
        extended_events.session_id.is_unique
        and extended_events.session_id.str.fullmatch(
            r"\w{8}-\w{4}-4\w{3}-\w{4}-\w{12}"
        ).all()
    )

    products = synthetic.generate_products(spark, 3000, extended=True).toPandas()
    assert list(products.loc[12, ["product_id", "name"]]) == ["p_00012", "Product 12"]
    assert (
        products.price.between(5, 500).all()
        and (products.price.round(2) == products.price).all()
    )
    assert set(products.category) == {"electronics", "apparel", "home", "books"}
    assert 0.45 < products.in_stock.mean() < 0.55

    reviews = synthetic.generate_reviews(spark, 3000).toPandas()
    assert set(reviews.rating) == set("12345")
    assert set(reviews.product_id) == {f"p_{i:05d}" for i in range(100)}


def test_synthetic_data_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        collect_row_counts(synthetic.generate_reviews(spark, seed=seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert baseline < collect_row_counts(synthetic.generate_reviews(spark, 333, seed=1))


def test_only_csv_batches_with_embedded_line_breaks_are_marked_multiline(
    spark, landing_root
):
    rows = [('say "hi"', DAY_1), ("one\rtwo", DAY_2)]
    feed_df = spark.createDataFrame(rows, "note string, data_interval string")
    write_deliveries(feed_df, landing_root, "feed", "csv")
    assert [
        marker.parts[-3] for marker in Path(landing_root).glob("*/feed/_MULTILINE")
    ] == [DAY_2]
    assert collect_row_counts(
        read_deliveries(
            spark, landing_root, "feed", "csv", feed_df.select("note").schema
        )
    ) == row_multiset(*rows)


def test_write_deliveries_limits_records_per_file_and_never_overwrites(
    spark, landing_root
):
    df = spark.range(5).withColumn("data_interval", F.lit(DAY_1))
    assert write_deliveries(df.limit(0), landing_root, "feed", "csv") == []
    assert not Path(landing_root, DAY_1).exists()
    write_deliveries(df, landing_root, "feed", "csv", max_records_per_file=1)
    with pytest.raises(FileExistsError, match=DAY_1):
        write_deliveries(df, landing_root, "feed", "csv")
    contents = sorted(
        path.read_text() for path in Path(landing_root, DAY_1, "feed").glob("*.csv")
    )
    assert contents == [f'"id"\n"{i}"\n' for i in range(5)]


def test_create_namespaces_creates_all_three_idempotently(spark, lakehouse):
    lakehouse.create_namespaces()
    lakehouse.create_namespaces()
    names = [
        re.sub(".*_", "", database.name)
        for database in spark.catalog.listDatabases(f"{lakehouse.prefix}*")
    ]
    assert sorted(names) == ["analytics", "raw", "transactions"]
