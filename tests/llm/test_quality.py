"""Tests for the quality classifier on unseen documents. The junk texts are synthetic."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pytest

from quayside.llm import runs
from quayside.llm.quality import (
    TrainingSettings,
    _ftrl_update,
    _compute_ftrl_weights,
    score_quality,
    train_quality_model,
)
from tests.compare import row_multiset, collect_row_counts
from tests.llm.samples import (
    make_document_rows,
    make_documents_df,
    read_exported_rows,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_export,
)

SMALL_TRAINING_SETTINGS = TrainingSettings(hash_bits=14, labels_per_shard=70, epochs=2)


def text_of(doc_id: int) -> str:
    """Return prose for odd IDs and one of two kinds of junk text for even IDs."""
    if doc_id % 2:
        return prose(doc_id)
    return f"word{doc_id} " * 40 if doc_id % 4 else prose(doc_id).replace(" ", "### ")


def make_label_rows(doc_ids: range) -> list[tuple]:
    return [(doc_id, doc_id % 2, 0) for doc_id in doc_ids]


def test_unregularised_ftrl_matches_gradient_descent_with_per_bucket_learning_rate():
    settings = TrainingSettings(l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 5))
    weights = np.zeros(5)
    squared_gradient_sum = np.zeros(5)
    for features, label in zip(rng.random((30, 5)), rng.integers(0, 2, 30)):
        _ftrl_update(state, np.arange(5), features, label, settings)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= (
            settings.alpha / (settings.beta + np.sqrt(squared_gradient_sum)) * gradient
        )
    assert _compute_ftrl_weights(*state, settings) == pytest.approx(weights)
    assert not _compute_ftrl_weights(*state, replace(settings, l1=100)).any()


def test_sharded_training_generalises_to_unseen_junk_regardless_of_partitioning(spark):
    corpus_df = make_documents_df(spark, map(text_of, range(300)))
    labels_df = make_df(spark, make_label_rows(range(200)), "labels")
    model = train_quality_model(corpus_df, labels_df, SMALL_TRAINING_SETTINGS)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in score_quality(corpus_df, model).collect()
    )
    retrained_model = train_quality_model(
        corpus_df.union(corpus_df).repartition(5),
        labels_df.union(labels_df),
        SMALL_TRAINING_SETTINGS,
    )
    assert (retrained_model.weights == model.weights).all()


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows()), "score", "label", "shard"
    )
    labels_df = make_df(
        spark,
        [
            *make_label_rows(range(16)),
            (3, 0, 0),
            (None, 1, 0),
            (100, None, None),
            (999, 1, 0),
        ],
        "labels",
    )
    scored_rows = score_quality(
        docs_df,
        train_quality_model(
            docs_df, labels_df, replace(SMALL_TRAINING_SETTINGS, max_labels=12)
        ),
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )


def test_scores_default_to_one_half_without_labels(spark):
    corpus_df = make_documents_df(spark, ["a b", None])
    model = train_quality_model(
        corpus_df, make_df(spark, [], "labels"), SMALL_TRAINING_SETTINGS
    )
    assert collect_row_counts(score_quality(corpus_df, model), "score") == row_multiset(
        (0.5,), (0.5,)
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [
        label
        for label in make_label_rows(range(60))
        if zlib.crc32(str(label[0]).encode()) % 4 == 2
    ]
    data_dir = write_export(
        tmp_path, documents=make_document_rows(map(text_of, range(60))), labels=held_out
    )
    assert held_out and not runs.fit_quality_classifier(spark, data_dir).weights.any()


def test_predicts_held_out_labels_of_exported_documents(spark, shop_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_exported_rows(shop_dir, "labels")
    }
    rows = runs.classify_quality(spark, shop_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
