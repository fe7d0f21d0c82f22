"""Tests for BPE encoding and token counts, using the ``tokenizers`` library as the reference implementation."""

from __future__ import annotations

import json
import os
import random
import string
import struct
import tracemalloc
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import runs, tokenizer
from quayside.llm.bpe import decode_tokens, encode_texts, load_tokenizer, round_trip
from quayside.llm.runs import BYTE_TOKENIZER, WORD_TOKENIZER
from quayside.llm.token_counts import (
    LINE_START_PATTERN,
    BoundaryCrossingRule,
    count_section_tokens,
    join_fields,
    split_sections,
)
from quayside.llm.tokenizer import MergeTable, TrieTokenizer
from quayside.session import create_report_df
from tests.compare import row_multiset, plan_of, collect_row_counts
from tests.llm.samples import (
    make_documents_df,
    read_exported_rows,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "file", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", " ", " ", "'s", "'", "a", "É", "the", "1", "<|endoftext|>"]
)


def read_tokenizer_json(file: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json(file))


@cache
def own(file: str) -> TrieTokenizer:
    return TrieTokenizer(read_tokenizer_json(file))


def reference_round_trip(file: str, text: str | None) -> tuple[list[int], str]:
    ids = library(file).encode(text or "", add_special_tokens=False).ids
    return ids, library(file).decode(ids, skip_special_tokens=False)


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference(file, texts):
    ids = own(file).encode(pa.array(["sliced off", *texts])[1:])
    assert list(zip(ids.to_pylist(), own(file).decode(ids).to_pylist())) == [
        reference_round_trip(file, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.randoms(use_true_random=False),
    st.sets(st.text("ab", min_size=1, max_size=80), min_size=1),
)
def test_trie_encoding_matches_rank_based_merging(rng, words):
    vocabulary, ranks = {"a": 0, "b": 1}, {}
    for _ in range(12):
        pair = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
        if "".join(pair) not in vocabulary:
            vocabulary["".join(pair)], ranks[pair] = len(vocabulary), len(ranks)

    def merge_by_rank(word: str) -> tuple[int, ...]:
        parts = list(word)
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(parts)) if pair in ranks
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(vocabulary[part] for part in parts)

    assert MergeTable(vocabulary, list(ranks)).encode_words(words) == {
        word: merge_by_rank(word) for word in words
    }


def test_shared_prefix_is_traversed_once(monkeypatch):
    merge_table = MergeTable({"a": 0, "b": 1, "c": 2}, [])
    visited_symbols = []
    original_extend = merge_table._extend
    monkeypatch.setattr(
        merge_table,
        "_extend",
        lambda last, symbol: (
            visited_symbols.append(symbol),
            original_extend(last, symbol),
        ),
    )
    merge_table.encode_words(["aaaab", "aaaac", "aaaabc"])
    assert visited_symbols.count("a") == 4


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 100)
    for text in map(prose, range(4)):
        assert own(WORD_TOKENIZER).encode(pa.array([text])).to_pylist() == [
            reference_round_trip(WORD_TOKENIZER, text)[0]
        ]


def generate_rare_words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return "".join(
        " " + "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(count)
    )


@parametrize_tokenizers
def test_encoding_many_uncached_words_has_bounded_peak_memory(file):
    trie_tokenizer = TrieTokenizer(read_tokenizer_json(file))
    text = generate_rare_words(0, 12_000)
    texts = pa.array([text])
    tracemalloc.start()
    try:
        ids = trie_tokenizer.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [reference_round_trip(file, text)[0]]
    assert peak_bytes < 8 << 20


def test_cache_respects_size_limit_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 10_000)
    trie_tokenizer = TrieTokenizer(read_tokenizer_json(WORD_TOKENIZER))
    for text in [f"harbour harbour{punctuation}" for punctuation in ".,!"] + [
        generate_rare_words(seed, 500) for seed in range(3)
    ]:
        assert trie_tokenizer.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(WORD_TOKENIZER, text)[0]
        ]
        for token_cache in trie_tokenizer._chunk_memo, trie_tokenizer._word_memo:
            assert token_cache._seen.nbytes <= 10_000
            assert "harbour" in token_cache._seen["text"].to_pylist()


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(read_tokenizer_json(BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="dropout"):
        TrieTokenizer(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))
    with pytest.raises(ValueError, match="before one of its parts"):
        MergeTable({"a": 0, "aa": 1, "aaa": 2}, [["aa", "a"], ["a", "a"]])


@parametrize_tokenizers
def test_encodes_and_decodes_edge_case_rows(spark, file):
    shared_tokenizer = load_tokenizer(spark, file)
    df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows()), "token_ids", "decoded"
    )
    result = decode_tokens(encode_texts(df, shared_tokenizer), shared_tokenizer)
    expected = row_multiset(
        *(
            (row[0], *reference_round_trip(file, row[1]), "odd.name")
            for row in make_edge_case_rows()
        )
    )
    assert (
        collect_row_counts(result, "doc_id", "token_ids", "decoded", "`odd.name`")
        == expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_report_df(
        spark, [(None,), ([None, 64, -1, 10**6, 65],), ([127],)], "token_ids array<int>"
    )
    decoded_df = decode_tokens(df, load_tokenizer(spark, BYTE_TOKENIZER))
    assert collect_row_counts(decoded_df, "decoded") == row_multiset(
        ("",), ("ab",), (library(BYTE_TOKENIZER).decode([127]),)
    )


def test_round_trip_uses_single_udf_without_shuffle(spark):
    plan = plan_of(
        round_trip(
            make_documents_df(spark, ["a b"]), load_tokenizer(spark, WORD_TOKENIZER)
        )
    )
    assert plan.count("encode_and_decode(") == 1 and "Exchange" not in plan


def test_exported_document_digests_match_reference(spark, shop_dir):
    def compute_digests(ids: list[int], decoded: str) -> tuple:
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    expected = [
        (
            row["doc_id"],
            *compute_digests(*reference_round_trip(WORD_TOKENIZER, row["text"])),
        )
        for row in read_exported_rows(shop_dir, "documents")
    ]
    assert collect_row_counts(runs.encode_documents(spark, shop_dir)) == row_multiset(
        *expected
    )


@cache
def token_spans(text: str | None) -> list[tuple[int, int]]:
    return library(BYTE_TOKENIZER).encode(text or "", add_special_tokens=False).offsets


def count_span_tokens(
    text: str | None, start: int | None, end: int | None, rule: str
) -> tuple[int, int, int]:
    spans = token_spans(text)
    if start is None or end is None or end <= start:
        return 0, 0, len(spans)
    n_tokens = sum(
        start <= {"first": a, "middle": (a + b) // 2, "last": b - 1}[rule] < end
        for a, b in spans
    )
    return (
        n_tokens,
        sum(a < end and b > start and (a < start or b > end) for a, b in spans),
        len(spans),
    )


@pytest.mark.parametrize("rule", BoundaryCrossingRule)
def test_section_token_counts_follow_boundary_crossing_rule(spark, rule):
    bounds = [
        (0, 2),
        (2, 7),
        (7, 8),
        (5, 6),
        (0, 10**6),
        (-3, 4),
        (9, 3),
        (4, 4),
        (None, 5),
        (1, None),
        (2, 7),
    ]
    texts = [row[1] for row in make_edge_case_rows()]
    rows = [
        (doc_id, text, [("part", *span) for span in bounds])
        for doc_id, text in enumerate(texts)
    ] + [(-1, "ab", None)]
    sections_df = create_report_df(
        spark,
        rows,
        "doc_id bigint, text string, parts array<struct<name:string,start:int,end:int>>",
    )
    conflicting_df = with_conflicting_columns(
        sections_df, "sections", "counts", "col", "start"
    )
    result = count_section_tokens(
        conflicting_df, "parts", load_tokenizer(spark, BYTE_TOKENIZER), rule
    )
    expected = [
        (doc_id, section, *count_span_tokens(text, start, end, rule))
        for doc_id, text in enumerate(texts)
        for section, (start, end) in enumerate(bounds)
    ]
    columns = "doc_id", "section", "n_tokens", "n_crossing", "doc_tokens"
    assert collect_row_counts(result, *columns) == row_multiset(
        *expected, (-1, None, 0, 0, 1)
    )


def test_line_and_field_sections_cover_full_text(spark):
    shared_tokenizer = load_tokenizer(spark, BYTE_TOKENIZER)
    documents_df = make_documents_df(spark, ["😀\n\nb", None])
    lines_df = count_section_tokens(
        documents_df,
        split_sections("text", LINE_START_PATTERN, "line"),
        shared_tokenizer,
    )
    assert collect_row_counts(lines_df, "doc_id", "start", "end") == row_multiset(
        (0, 0, 2), (0, 2, 3), (0, 3, 4), (1, None, None)
    )

    record_df = create_report_df(
        spark,
        [(1, "Hello", None, "world")],
        "doc_id int, title string, lead string, body string",
    )
    fields_df = count_section_tokens(
        join_fields(record_df, ["title", "lead", "body"], " "),
        "sections",
        shared_tokenizer,
    )
    assert collect_row_counts(
        fields_df, "name", "n_tokens", "n_crossing"
    ) == row_multiset(("title", 2, 0), ("lead", 0, 1), ("body", 1, 1))


def test_section_token_counts_require_lossless_tokenizer(spark):
    with pytest.raises(ValueError, match="spell out"):
        count_section_tokens(
            make_documents_df(spark, []),
            "sections",
            load_tokenizer(spark, WORD_TOKENIZER),
        )


def test_exported_sentence_token_counts_sum_to_document_totals(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_exported_rows(data_dir, "documents")
    }
    totals = dict.fromkeys(texts, 0)
    for row in runs.count_sentence_tokens(spark, data_dir).collect():
        assert row[-3:] == count_span_tokens(
            texts[row.doc_id], row.start, row.end, "middle"
        )
        totals[row.doc_id] += row.n_tokens
    assert totals == {doc_id: len(token_spans(text)) for doc_id, text in texts.items()}
