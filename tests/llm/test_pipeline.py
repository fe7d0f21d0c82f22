"""End-to-end pipeline tests, plus an empty-input check for every run. Texts and addresses are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quayside.llm import runs
from quayside.llm.__main__ import main
from quayside.llm.corpus import read_corpus_table
from tests.compare import collect_row_counts
from tests.llm.samples import (
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_export,
)


@pytest.mark.parametrize("run", [*runs.RUNS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, run):
    assert not run(spark, write_export(tmp_path)).collect()


def test_cli_writes_run_result_to_parquet(spark, tmp_path):
    data_dir = write_export(tmp_path, pages=[(1, "url", "<p>Text")])
    output_path = str(tmp_path / "output")
    main(["extract_pages", "--data-dir", data_dir, "--output", output_path])
    assert spark.read.parquet(output_path).collect() == [(1, "url", "Text", 4)]


def test_all_stages_handle_edge_case_rows_without_labels(spark, tmp_path):
    data_dir = write_export(tmp_path, documents=make_edge_case_rows())
    docs_df = read_corpus_table(spark, data_dir, "documents")
    assert collect_row_counts(
        corpus_pipeline.keep_good_documents(spark, docs_df, data_dir)
    ) == collect_row_counts(docs_df)
    assert collect_row_counts(
        corpus_pipeline.mask_personal_data(spark, docs_df, data_dir)
    ) == collect_row_counts(docs_df)
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} < {
        row[0] for row in make_edge_case_rows()
    }


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    good_texts = [prose(seed) for seed in range(10, 90)]
    junk_texts = [prose(seed).replace(" ", "### ") for seed in range(90, 130)]
    pii_text = (
        f"{prose(200)} {'the ' * 10}Ixmar kim@example.org {'or an ' * 5}{prose(201)}"
    )
    texts = [
        *good_texts,
        *junk_texts,
        good_texts[0],
        good_texts[1].replace(" ", "\n"),
        pii_text,
    ]
    rows = [
        (1000 + row[0], *row[1:]) for row in make_document_rows(texts)
    ] + make_edge_case_rows()
    labels = [
        (1000 + i, int(i < len(good_texts)), 0)
        for i in range(0, len(good_texts) + len(junk_texts), 2)
    ]
    data_dir = write_export(tmp_path, documents=rows, labels=labels)

    docs_df = read_corpus_table(spark, data_dir, "documents")
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_df = with_conflicting_columns(
            docs_df, "score", "spans", "copy", "fingerprint"
        )
        stage(spark, conflicting_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(docs_df.filter("doc_id >= 1000").collect())
    filtered, deduplicated, masked, mixed = (
        [row.text for row in sorted(stage_rows)] for stage_rows in stage_outputs
    )

    assert filtered == good_texts + texts[-3:]
    assert deduplicated == [*good_texts, pii_text]
    assert masked == [
        *good_texts,
        pii_text.replace("Ixmar kim@example.org", " [EMAIL]"),
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[2])
    assert set(mixed) < set(masked) and len(set(mixed)) < len(mixed)
    digest_columns = "doc_id", "n_tokens", "ids_sha256"
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir), *digest_columns
    ) == collect_row_counts(runs.with_token_round_trip(docs_df), *digest_columns)
