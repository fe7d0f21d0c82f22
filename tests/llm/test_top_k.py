"""Tests for exact top-k search against brute-force scoring of every pair."""

from __future__ import annotations

import random

import duckdb
import pytest

from quayside.llm import runs, runs_sql
from quayside.llm.top_k import top_k
from quayside.session import create_report_df
from tests.compare import row_multiset, plan_of, collect_row_counts
from tests.llm.samples import with_conflicting_columns, write_export

VECTOR_SCHEMA = "vec_id bigint, vector map<bigint,bigint>"


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if not exclude_self or vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def assert_run_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(runs_sql.NEAREST_EMBEDDINGS).fetchall()
    assert expected and collect_row_counts(
        runs.search_embeddings(spark, data_dir)
    ) == row_multiset(*expected)


@pytest.mark.parametrize(
    ("k", "exclude_own", "scale"), [(5, True, 1), (500, False, 10**8)]
)
def test_blockwise_search_matches_reference_for_sparse_vectors_with_ties(
    spark, k, exclude_own, scale
):
    rng = random.Random(k)
    terms = [rng.getrandbits(60) for _ in range(25)]
    vectors = [
        (
            vec_id,
            {
                term: rng.randint(-3, 3) * scale
                for term in rng.sample(terms, rng.randint(0, 6))
            },
        )
        for vec_id in range(150)
    ]
    queries = vectors[::2]
    candidates = vectors + [vectors[7]] * 30
    candidates_df = with_conflicting_columns(
        create_report_df(spark, candidates, VECTOR_SCHEMA), "score", "count", "terms"
    )
    result_df = top_k(
        create_report_df(spark, queries, VECTOR_SCHEMA),
        candidates_df,
        k,
        block_size=40,
        exclude_own=exclude_own,
    )
    assert collect_row_counts(result_df) == row_multiset(
        *reference_top_k(queries, candidates, k, exclude_own)
    )
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_overflowing_scores_are_clamped_to_bigint_range(spark):
    vectors_df = create_report_df(
        spark, [(0, {1: 2**62}), (1, {1: 4}), (2, {1: -4}), (3, {1: 1})], VECTOR_SCHEMA
    )
    expected = row_multiset((1, 2**63 - 1), (3, 2**62), (2, -(2**63)))
    assert (
        collect_row_counts(
            top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3), "vec_id", "score"
        )
        == expected
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_report_df(spark, [(0, {1: 1})], VECTOR_SCHEMA)
    empty_df = create_report_df(spark, [], VECTOR_SCHEMA)
    assert (
        not top_k(vectors_df, empty_df, 3).collect()
        and not top_k(empty_df, vectors_df, 3).collect()
    )


def test_search_matches_sql_on_edge_case_embeddings(spark, tmp_path):
    invalid_vectors = [None, [0.5, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    valid_vectors = [
        [0.5, -0.25],
        [],
        [0.001, -0.001],
        [1.0],
        [0.5, -0.25, 3.0],
        [0.5, -0.25],
    ]
    rows = [
        (10 * i, vector) for i, vector in enumerate(valid_vectors + invalid_vectors)
    ]
    assert_run_matches_sql(
        spark,
        write_export(tmp_path, embeddings=[*rows, rows[0], (0, [2.0]), (None, [1.0])]),
    )


def test_search_matches_sql_on_exported_embeddings(spark, shop_dir):
    assert_run_matches_sql(spark, shop_dir)
