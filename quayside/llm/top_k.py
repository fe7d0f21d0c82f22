"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into blocks, and each block gets an inverted index that maps each term to its postings:
the candidates containing it and their weights. Queries are scored in small batches by iterating over their non-zero
terms and accumulating the weighted postings in a dense score array. Each block selects its top k per query, and the
results are merged. Every query is scored against every block without materialising the cross join as rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    prepare_workers,
)

# Number of scores accumulated at once. Small enough to fit in a CPU core's cache.
_SCORES_PER_BATCH = 1 << 17


class _SparseEntries(NamedTuple):
    """The non-zero entries of sparse vectors, sorted by term."""

    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def quantise_to_sparse(vector: Column | str, scale: float) -> Column:
    """Quantise a dense vector to a sparse map from index to floor(scale * x), dropping zeros.

    Returns null if the vector is null or has a null or non-finite component.
    """
    scaled = F.transform(
        vector,
        lambda x, i: F.struct(
            i.alias("at"), F.floor(x.cast("double") * scale).alias("x")
        ),
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.map_from_entries(F.filter(scaled, lambda entry: entry.x != 0))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_size: int = 8192,
    exclude_own: bool = True,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, a map from integer term to integer weight. Ties are broken by ascending
    ``vec_id``, and candidates that share no term with the query score 0. With ``exclude_own``, candidates with the
    query's ID are skipped. Rows with a null ID, vector or weight are dropped. Duplicate candidates get consecutive
    ranks, and queries with the same ID share one ranking. Scores are clamped to the bigint range. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    query_df, candidate_df = _to_sparse_rows(queries).distinct(), _to_sparse_rows(
        candidates
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_size)) for df in (query_df, candidate_df)
    )
    # Cap duplicates at k to limit skew: identical rows hash to the same block, and at most k of them can be ranked.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    candidate_df = (
        candidate_df.groupBy(candidate_df.columns)
        .count()
        .withColumn("count", copies)
        .drop("count")
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(
            query_rows, candidate_rows.sort_by("vec_id"), k, exclude_own
        )

    block_keys = ("query_block", "candidate_block")
    block_results = (
        _replicate_to_blocks(
            query_df,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .groupBy(*block_keys)
        .cogroup(
            _replicate_to_blocks(
                candidate_df,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            ).groupBy(*block_keys)
        )
        .applyInArrow(
            search, "query_id bigint, vec_id array<bigint>, score array<bigint>"
        )
    )
    # Spark keeps only each task's top k per query before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    matches = block_results.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_sparse_rows(vectors: DataFrame) -> DataFrame:
    sparse_df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.map_keys("vector").cast("array<bigint>").alias("terms"),
        F.map_values("vector").cast("array<bigint>").alias("weights"),
    )
    return sparse_df.filter(
        F.isnotnull("vec_id") & F.forall("weights", lambda weight: weight.isNotNull())
    )


def _replicate_to_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it for every block on the other side."""
    return df.select(
        "*",
        F.pmod(F.hash(*df.columns), num_blocks).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    score_dtype = _choose_score_dtype(_build_inverted_index(queries), postings)
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidates), 1))
    empty = np.empty(0, np.int64)
    ids, scores = [empty], [empty]
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_scores = _accumulate_scores(
            _build_inverted_index(batch),
            postings,
            np.zeros((len(candidates), len(batch)), score_dtype),
        )
        for query_id, query_scores in zip(
            query_ids[start : start + batch_size], batch_scores.T, strict=True
        ):
            eligible = (
                np.flatnonzero(candidate_ids != query_id)
                if exclude_own
                else np.arange(len(query_scores))
            )
            top_indices = eligible[_select_top_k_indices(query_scores[eligible], k)]
            ids.append(candidate_ids[top_indices])
            scores.append(query_scores[top_indices])
    offsets = sizes_to_offsets(np.array([len(top_ids) for top_ids in ids[1:]]))
    list_columns = {
        "vec_id": to_list_array(np.concatenate(ids), offsets),
        "score": to_list_array(np.concatenate(scores), offsets),
    }
    return pa.table({"query_id": query_ids} | list_columns)


def _build_inverted_index(vectors: pa.Table) -> _SparseEntries:
    (terms, offsets), (weights, _) = (
        flatten_lists(vectors[name].combine_chunks()) for name in ("terms", "weights")
    )
    order = np.argsort(terms, kind="stable")
    return _SparseEntries(
        terms[order],
        np.repeat(np.arange(len(vectors)), np.diff(offsets))[order],
        weights[order],
    )


def _choose_score_dtype(queries: _SparseEntries, postings: _SparseEntries) -> type:
    """Return the narrowest integer dtype that can accumulate the scores without overflow."""
    max_l1_norm = np.bincount(queries.rows, np.abs(queries.weights.astype(float))).max(
        initial=1
    )
    bound = max_l1_norm * np.abs(postings.weights.astype(float)).max(initial=1)
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _accumulate_scores(
    queries: _SparseEntries, postings: _SparseEntries, scores: np.ndarray
) -> np.ndarray:
    """Accumulate inner products term by term into ``scores``, which has a row per candidate and a column per query."""
    terms, term_index = np.unique(queries.terms, return_inverse=True)
    query_weights = np.zeros((len(terms), scores.shape[1]), scores.dtype)
    query_weights[term_index, queries.rows] = queries.weights
    starts, ends = (
        np.searchsorted(postings.terms, terms, side) for side in ("left", "right")
    )
    for start, end, weights in zip(starts, ends, query_weights, strict=True):
        candidate_indices = postings.rows[start:end]
        partial_scores = np.multiply.outer(
            postings.weights[start:end].astype(scores.dtype), weights
        )
        partial_scores += scores.take(candidate_indices, axis=0)
        scores[candidate_indices] = partial_scores
    return (
        np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores without sorting, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )
