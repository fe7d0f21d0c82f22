"""Tests for SimHash grouping and vantage-point tree search against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quayside.llm import runs
from quayside.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from quayside.llm.vantage_tree import (
    SAMPLE_PER_SHARD,
    _route_to_shards,
    _fit_top_tree,
    find_near_pairs,
)
from quayside.session import create_report_df
from tests.compare import row_multiset, collect_row_counts
from tests.llm.samples import (
    read_exported_rows,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    tokens = split_words(text)
    shingles = [
        " ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(points: list[int], radius: int) -> list[tuple[int, int]]:
    values = np.array(points, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1)
    ).tolist()


def groups(rows: list[tuple]) -> list[tuple[int | None, str, int | None]]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for left, right in brute_force_pairs(fingerprints, 2):
        labels = [labels[left] if label == labels[right] else label for label in labels]
    min_id_by_label = dict(
        sorted(
            ((label, row[0]) for label, row in zip(labels, rows) if row[0] is not None),
            reverse=True,
        )
    )
    return [
        (row[0], f"{fingerprint:016x}", min_id_by_label.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Return the edge-case rows plus a chain of texts, each differing from the previous one by one word."""
    tokens = prose(7, 400).split()
    edited_texts = [" ".join(["changed"] * step + tokens[step:]) for step in range(12)]
    return make_edge_case_rows() + [
        (300 - step, text, "en", "src0", 0) for step, text in enumerate(edited_texts)
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_near_pairs_from_overlapping_shards_match_brute_force(spark, radius):
    rng = random.Random(radius)
    uniform_points = [rng.getrandbits(64) for _ in range(1500)]
    neighbours = [
        point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for point in uniform_points
    ]
    dense_cluster = [
        uniform_points[0] ^ (rng.getrandbits(10) << 54) for _ in range(400)
    ]
    points = sorted({*uniform_points, *neighbours, *dense_cluster, 0, 1, 2**64 - 1})
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()
    pairs_df = find_near_pairs(
        create_report_df(spark, zip(signed_points), "fingerprint bigint"),
        radius,
        shard_size=500,
    )
    assert collect_row_counts(pairs_df) == row_multiset(
        *(
            sorted((signed_points[a], signed_points[b]))
            for a, b in brute_force_pairs(points, radius)
        )
    )


def test_spanning_mode_returns_minimal_pair_count_for_dense_cluster(spark):
    assert find_near_pairs(spark.range(4096), 2, spanning=True).count() == 4095


def test_shard_sizes_stay_close_to_sample_estimate():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    top_tree = _fit_top_tree(points[: 20 * SAMPLE_PER_SHARD], 2)
    shard_sizes = np.bincount(
        np.concatenate([shards for shards, _ in _route_to_shards(top_tree, points, 2)])
    )
    assert shard_sizes.max() < 2 * len(points) / 20 and shard_sizes.sum() < 4 * len(
        points
    )


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    rows = make_near_duplicate_rows()
    result = find_near_duplicate_groups(
        with_conflicting_columns(make_df(spark, rows), "fingerprint", "root")
    ).collect()
    assert row_multiset(
        *(
            (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
            for row in result
        )
    ) == row_multiset(*groups(rows))
    assert len({row.fingerprint for row in result if row.component_id == 289}) > 1


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = make_near_duplicate_rows()
    docs_df = with_conflicting_columns(make_df(spark, rows), "key", "words")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == row_multiset(
        *{
            row[:2]
            for row, assignment in zip(rows, groups(rows))
            if assignment[0] == assignment[2]
        }
    )


def test_groups_match_reference_on_exported_documents(spark, shop_dir):
    expected = groups(
        [
            (row["doc_id"], row["text"])
            for row in read_exported_rows(shop_dir, "documents")
        ]
    )
    assert collect_row_counts(
        runs.group_near_duplicates(spark, shop_dir)
    ) == row_multiset(*expected)
