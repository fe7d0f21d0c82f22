"""Test operators against brute-force references and under skew, where one key holds a third of the rows."""

import random
import re
from datetime import datetime
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions.times import parse_iso_timestamp
from quayside.operators.components import find_connected_components
from quayside.operators.joins import join_lookup
from quayside.operators.ranking import rank_descending
from quayside.plans import quality, quality_sql
from quayside.sources.feeds import EVENT_FIELDS
from tests.compare import assert_matches_sql, plan_of, collect_row_counts
from tests.odd_feeds import MALFORMED_TIMESTAMPS

# Disable broadcast joins and lower the AQE thresholds so that test-sized partitions count as large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def parse_instants(spark, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(
        df.repartition(4)
        .select("text", F.unix_seconds(parse_iso_timestamp("text")))
        .collect()
    )


def expected_instant(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text, re.ASCII
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        int(parsed.timestamp())
        if abs(parsed.utcoffset().total_seconds()) <= 18 * 3600
        else None
    )


def test_timestamp_parsing_matches_stdlib(spark):
    rng = random.Random(1)

    def random_two_digits(limit):
        return f"{rng.randrange(limit):02d}"

    texts = [
        rng.choice(["0001", "1582", "1900", "1969", "2024", "9999"])
        + f"-{random_two_digits(14)}-{random_two_digits(33)}T{random_two_digits(24)}:{random_two_digits(62)}:{random_two_digits(62)}"
        + rng.choice(
            [
                "Z",
                "+00:00",
                "-18:00",
                f"+{random_two_digits(20)}:{random_two_digits(60)}",
                f"-{random_two_digits(20)}:{random_two_digits(60)}",
            ]
        )
        for _ in range(2000)
    ]
    malformed = [
        *MALFORMED_TIMESTAMPS,
        "2026-01-05T10:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    expected = {text: expected_instant(text) for text in texts} | dict.fromkeys(
        malformed
    )
    assert parse_instants(spark, texts + malformed) == expected


def test_timestamp_parsing_rejects_invalid_mutations(spark):
    """Try every one- or two-character mutation and every time-of-day string over small edge-case alphabets."""
    valid = "2026-01-11T01:10:11+01:00"
    replacements = ["", *"01-+:.TZ \t１", "11"]
    texts = {
        valid[:i] + first_sub + valid[i + 1 : j] + second_sub + valid[j + 1 :]
        for i, j in combinations(range(len(valid) + 1), 2)
        for first_sub, second_sub in product(replacements, repeat=2)
    }
    texts.update(
        f"2026-01-11T{''.join(time_chars)}Z" for time_chars in product("1:+.", repeat=8)
    )
    assert parse_instants(spark, list(texts)) == {
        text: expected_instant(text) for text in texts
    }


@pytest.mark.parametrize("edges_per_contraction", [1, 20])
def test_connected_components_are_exact_with_small_contraction_batches(
    spark, configure, edges_per_contraction
):
    configure(
        {
            **LARGE_DATA_CONF,
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_contraction),
        }
    )
    rng = random.Random(edges_per_contraction)
    nodes = rng.sample(
        [f"{prefix}{i}" for prefix in ("", "ｚ", "🙂") for i in range(300)], 900
    )
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:600]
    other_nodes = nodes[600:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [rng.sample(other_nodes, 2) for _ in range(200)]

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a string, b string"), batches_per_contraction=1
    )
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_bucketed_rank_matches_window_rank(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "least(id % 5, 2) AS shelf",
        "pmod(hash(id), 97) / 10 AS score",
        "id % 3 AS n",
    )
    ranked_df = rank_descending(df, "shelf", ["score", "n"], F.floor("score"), "rank")
    expected_df = df.withColumn(
        "rank",
        F.rank().over(
            Window.partitionBy("shelf").orderBy(F.desc("score"), F.desc("n"))
        ),
    )
    assert collect_row_counts(ranked_df, "id", "rank") == collect_row_counts(
        expected_df, "id", "rank"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_splits_hot_key_when_joining_own_aggregate(spark, configure, how):
    configure(LARGE_DATA_CONF)
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    lookup_df = (
        df.groupBy("key").agg(F.max("value").alias("greatest")).filter("greatest > ''")
    )
    assert "skew=true" in plan_of(join_lookup(df, lookup_df, ["key"], how))
    assert "skew=true" not in plan_of(df.join(lookup_df, "key", how))


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a skewed dataset in which a third of the rows share one etag, directory, product and day."""
    output_dir = tmp_path_factory.mktemp("skewed")
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id)) AS id", "string(if(id % 3 = 0, 0, id % 5000)) AS key"
    )
    interval_expr = "DATE '2026-01-01' AS data_interval"
    tables = {
        "bucket_listing": [
            "format_string('landing/%s/a/%s.xml', key, id) AS object_key",
            "1L AS size_bytes",
            "timestamp_seconds(0) AS modified_at",
            "key AS etag",
        ],
        "product_reviews": [
            "id AS review_id",
            "key AS product_id",
            "'2026-01-02T00:00:00Z' AS timestamp",
            interval_expr,
        ],
        "product_snapshots": ["key AS product_id", interval_expr],
        "ingest_runs": [
            "key AS requested_interval",
            "timestamp_seconds(-1) AS triggered_at",
            "'success' AS run_state",
        ],
    }
    for name, columns in tables.items():
        df.selectExpr(*columns).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_resent_events_audit_matches_sql_over_long_date_range(spark, tmp_path):
    interval_expr = (
        "date_add(DATE '2026-01-01', pmod(hash(id), 128) * 2) AS data_interval"
    )
    events_df = spark.range(3000).selectExpr(
        *(f"string(id % 400) AS {name}" for name in EVENT_FIELDS), interval_expr
    )
    pq.write_table(events_df.toArrow(), tmp_path / "user_events.parquet")
    assert_matches_sql(
        quality.resent_events_audit(spark, str(tmp_path)),
        str(tmp_path),
        quality_sql.RESENT_EVENTS,
    )
