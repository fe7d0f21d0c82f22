"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from quayside.session import create_report_df
from tests.compare import plan_of
from tests.llm.samples import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def compute_similarities(
    spark, sketch: OrderMinHash, original: str, *others: str
) -> list[float]:
    similarity = fingerprint_similarity(
        sketch.fingerprint(F.lit(original)), sketch.fingerprint("text")
    )
    return [
        value
        for _, value in sorted(
            make_documents_df(spark, others).select("doc_id", similarity).collect()
        )
    ]


def test_components_hash_lowest_ranked_kmer_occurrences_in_text_order(spark):
    def hash_rows(schema: str, rows: list[tuple]) -> list[int]:
        return [
            value
            for (value,) in create_report_df(spark, rows, schema)
            .select(F.hash("*"))
            .collect()
        ]

    text = prose(1, 60) + " again and" * 20
    kmer_counts = Counter()
    occurrences = []
    for kmer in hash_rows("first string, second string", list(pairwise(text.split()))):
        kmer_counts[kmer] += 1
        occurrences.append((kmer, kmer_counts[kmer]))
    ranks = hash_rows("kmer bigint, occurrence int", occurrences)
    kmer_tuples = []
    for offset in range(-(2**31), 2**31, 2**28):
        min_positions = sorted(
            range(len(ranks)), key=lambda i: (ranks[i] - offset) % 2**32
        )[:3]
        kmer_tuples.append(([ranks[i] % 2**32 for i in sorted(min_positions)],))
    actual = with_fingerprint(
        make_documents_df(spark, [text]), OrderMinHash(components=16, tuple_size=3)
    ).first()
    assert actual.fingerprint == hash_rows("kmers array<bigint>", kmer_tuples)


def test_similarity_decreases_with_edit_distance(spark):
    original = prose(1, 2000).split()
    other = prose(2, 2000).split()
    edited = [
        " ".join(other[:count] + original[count:])
        for count in (0, 100, 500, 1000, 2000)
    ]
    expected = [
        ((2000 - count) / (2000 + count)) ** 2 for count in (0, 100, 500, 1000, 2000)
    ]
    actual = compute_similarities(
        spark, OrderMinHash(components=512), " ".join(original), *edited
    )
    assert actual == pytest.approx(expected, abs=0.08)


def test_reordering_and_repetition_reduce_similarity(spark):
    first = prose(1, 1000)
    second = prose(2, 1000)
    sketch = OrderMinHash(components=256)
    swapped = f"{first} {second}", f"{second} {first}"
    assert (
        compute_similarities(
            spark, OrderMinHash(components=256, tuple_size=1), *swapped
        )[0]
        > 0.98
    )
    assert compute_similarities(spark, sketch, *swapped) == pytest.approx(
        [0.5], abs=0.12
    )
    assert (
        compute_similarities(
            spark,
            OrderMinHash(kmer_tokens=4, token_pattern=CHARACTER_PATTERN),
            "ab" * 50,
            "ab" * 500,
        )[0]
        < 0.1
    )


@pytest.mark.parametrize(
    "alphabet",
    [range(0x4E00, 0x5000), range(ord("a"), ord("z"))],
    ids=["chinese", "one word"],
)
def test_text_without_spaces_stays_similar_after_edit(spark, alphabet):
    original, other = (
        "".join(map(chr, random.Random(seed).choices(alphabet, k=8000)))
        for seed in (1, 2)
    )
    edited_score, unrelated_score = compute_similarities(
        spark, OrderMinHash(), original, original[:7600] + other[:400], other
    )
    assert 0.6 < edited_score < 1 and unrelated_score == 0


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    result_df = with_fingerprint(
        with_conflicting_columns(make_df(spark, make_edge_case_rows()), "fingerprint")
    )
    rows = result_df.select("text", fingerprint_to_hex("fingerprint")).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        re.fullmatch("[0-9a-f]{512}", fingerprint) for _, fingerprint in rows
    )
    token_fingerprints = {
        (tuple((text or "").encode().split()), fingerprint)
        for text, fingerprint in rows
    }
    assert (
        len(token_fingerprints)
        == len(dict(token_fingerprints))
        == len(set(dict(token_fingerprints).values()))
    )
    assert not re.search("Python|Pandas|InArrow|Exchange", plan_of(result_df))


def test_empty_input_returns_no_rows(spark):
    assert not with_fingerprint(make_documents_df(spark, [])).collect()
