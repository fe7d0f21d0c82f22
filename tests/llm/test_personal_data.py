"""Tests for PII sanitisation against a reference implementation. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product
from math import log

import regex

from quayside.llm import runs
from quayside.llm.personal_data import DisclosurePolicy, sanitise
from tests.compare import row_multiset, plan_of, collect_row_counts
from tests.llm.samples import (
    make_documents_df,
    read_exported_rows,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TERM_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*|[0-9]+")
FILLER = "and so on " * 10


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(match)[::-1])
    )
    return 13 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        lambda match: max(map(int, match.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", is_card, digits),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
        digits,
    ),
}


def find_entity_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid, _) in ENTITY_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_term_spans(
    texts: list[str], policy: DisclosurePolicy = DisclosurePolicy()
) -> list[list[tuple[str, int, int]]]:
    cooccurrence_rows = defaultdict(set)
    window_rows = defaultdict(set)
    for row_id, text in enumerate(texts):
        term_matches = list(TERM_PATTERN.finditer(text))
        for kind, start, end in find_entity_spans(text):
            *_, normalise = ENTITY_RULES[kind]
            entity = f"{kind} {normalise(text[start:end])}"
            before = [m[0] for m in term_matches if m.start() < start]
            after = [m[0] for m in term_matches if m.end() > end]
            for term in before[-policy.window :] + after[: policy.window]:
                window_rows[entity, term.lower()].add(row_id)
            for term in ["", *TERM_PATTERN.findall(text)]:
                cooccurrence_rows[entity, term.lower()].add(row_id)
    doc_freq = Counter(
        term
        for text in texts
        for term in {token.lower() for token in TERM_PATTERN.findall(text)}
    )
    masked_terms = set()
    for (entity, term), row_ids in cooccurrence_rows.items():
        distinct_text_count = len({texts[row_id] for row_id in row_ids})
        if term and distinct_text_count >= policy.min_texts:
            entity_prob = len(cooccurrence_rows[entity, ""]) / len(texts)
            if (
                log(len(row_ids) / doc_freq[term] / entity_prob)
                >= policy.generalise_at * -log(entity_prob)
                > 0
            ):
                rows_to_mask = (
                    row_ids
                    if distinct_text_count >= policy.min_distant_texts
                    else window_rows[entity, term]
                )
                masked_terms |= {(row_id, term) for row_id in rows_to_mask}
    return [
        [
            ("term", *m.span())
            for m in TERM_PATTERN.finditer(text)
            if (row_id, m[0].lower()) in masked_terms
        ]
        for row_id, text in enumerate(texts)
    ]


def collect_sanitised(
    spark, texts: list[str], policy: DisclosurePolicy = DisclosurePolicy()
) -> list:
    return sorted(sanitise(make_documents_df(spark, texts), policy).collect())


def test_spans_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [*" .-+@_()é😀\n", "a", "Zo", "1", "00", "255", "256"]
    fragments += ["1.2.3", "x@y.z", "4111 1111 1111 1111", "+4930555012"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2000)]
    policy = DisclosurePolicy(window=2, generalise_at=0.45)
    term_spans_by_row = find_term_spans(texts, policy)
    actual = [
        [span[:3] for span in row.spans]
        for row in collect_sanitised(spark, texts, policy)
    ]
    assert actual == [
        find_entity_spans(text) + term_spans
        for text, term_spans in zip(texts, term_spans_by_row)
    ]
    assert {span[0] for spans in actual for span in spans} == {*ENTITY_RULES, "term"}


def test_identifying_terms_are_removed_or_generalised(spark):
    pii_texts = [
        "Write to Zorvath of Quillby at zv@example.org 😀 and Zorvath will answer",
        "In Quillby ZORVATH reads ZV@example.org and likes to",
        "Ixmar pays with 4111-1111-1111-1111",
        "Ixmar pays with 4111-1111-1111-1111",
        "Call +1 (555) 010-4477@example.org or 192.0.2.1",
    ]
    clean_texts = [
        "Quillby is a town",
        *(f"to and in of at {prose(seed, 20)}" for seed in range(200)),
    ]
    assert [
        row.sanitised_text
        for row in collect_sanitised(
            spark, pii_texts + clean_texts, DisclosurePolicy(min_texts=2)
        )
    ] == [
        "Write to  of [NAME] at [EMAIL] 😀 and  will answer",
        "In [NAME]  reads [EMAIL] and likes to",
        "Ixmar pays with [CARD]",
        "Ixmar pays with [CARD]",
        "Call [PHONE] or [IP]",
        *clean_texts,
    ]


def test_unique_name_is_removed_only_near_an_entity(spark):
    texts = ["ask Ixmar at i@example.org", "ask Quillby at home", *["ask at home"] * 50]
    assert [row.sanitised_text for row in collect_sanitised(spark, texts)] == [
        "ask  at [EMAIL]",
        *texts[1:],
    ]


def test_distant_name_is_removed_when_it_cooccurs_with_email_in_distinct_texts(spark):
    distinct_texts = [
        f"Zorvath {word} {FILLER}zv@example.org" for word in ("quibbles", "dawdles")
    ]
    duplicate_texts = [f"Ixmar {FILLER}i@example.org"] * 2
    texts = [*distinct_texts, *duplicate_texts, *[FILLER] * 50]
    assert [row.sanitised_text for row in collect_sanitised(spark, texts)] == [
        f" quibbles {FILLER}[EMAIL]",
        f" dawdles {FILLER}[EMAIL]",
        *[f"Ixmar {FILLER}[EMAIL]"] * 2,
        *texts[4:],
    ]
    strict_rows = collect_sanitised(spark, texts, DisclosurePolicy(min_distant_texts=1))
    assert [row.sanitised_text.strip() for row in strict_rows[:4]] == [
        f"{FILLER}[EMAIL]"
    ] * 4


def test_distant_cooccurrences_count_towards_disclosure_risk_of_nearby_term(spark):
    texts = [
        f"{FILLER}Zorvath zv@example.org",
        *[f"Zorvath {FILLER}zv@example.org"] * 4,
        *[FILLER] * 50,
    ]
    expected = [f"{FILLER} [EMAIL]", *[f" {FILLER}[EMAIL]"] * 4, *texts[5:]]
    assert [row.sanitised_text for row in collect_sanitised(spark, texts)] == expected


def test_other_numbers_do_not_truncate_card_context_window(spark):
    # The name and card details are synthetic test data.
    texts = [
        "Ixmar Zorvath, 42, card 4111 1111 1111 1111 exp 12/27 cvv 123",
        *["card exp cvv"] * 50,
    ]
    assert (
        collect_sanitised(spark, texts)[0].sanitised_text
        == " , , card [CARD] exp / cvv "
    )


def test_long_character_runs_and_many_entities_avoid_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    expected = [*texts[:3], "[EMAIL]", " [EMAIL] " * 20_000]
    assert [row.sanitised_text for row in collect_sanitised(spark, texts)] == expected


def test_masks_every_name_in_long_contact_list(spark):
    names = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    contact_list = "".join(f"{name}: {name}@example.org\n" for name in names)
    assert collect_sanitised(spark, [contact_list, "other"])[
        0
    ].sanitised_text == ": [EMAIL]\n" * len(names)


def test_masks_listed_and_distant_names_in_near_duplicate_contact_lists(spark):
    names = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    contact_list = "".join(f"{name}: {name}@example.org\n" for name in names)
    texts = [
        *(f"Zorvath{punctuation} {FILLER}{contact_list}" for punctuation in ".!"),
        FILLER,
    ]
    expected = [
        *(
            f"{punctuation} {FILLER}" + ": [EMAIL]\n" * len(names)
            for punctuation in ".!"
        ),
        FILLER,
    ]
    assert [row.sanitised_text for row in collect_sanitised(spark, texts)] == expected


def test_entity_in_every_document_is_masked_without_removing_terms(spark):
    assert [
        row.sanitised_text
        for row in collect_sanitised(spark, ["hi a@b.c", "hi a@b.c!"])
    ] == ["hi [EMAIL]", "hi [EMAIL]!"]


def test_preserves_edge_case_text_and_columns_without_python_udfs(spark):
    rows = make_edge_case_rows() + [(None, "a@b.c", None, None, None)] * 2
    result_df = sanitise(
        with_conflicting_columns(make_df(spark, rows), "SPANS", "row_id", "term")
    )
    expected = [
        (row[0], "[EMAIL]" if row[1] == "a@b.c" else row[1], "row_id", "odd.name")
        for row in rows
    ]
    assert collect_row_counts(
        result_df, "doc_id", "sanitised_text", "row_id", "`odd.name`"
    ) == row_multiset(*expected)
    assert not re.search("Python|Pandas|InArrow", plan_of(result_df))


def test_spans_match_reference_on_exported_documents(spark, shop_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    rows = read_exported_rows(shop_dir, "documents")
    expected = []
    for row, term_spans in zip(rows, find_term_spans([row["text"] for row in rows])):
        entity_spans = find_entity_spans(row["text"])
        counts = [
            sum(span[0] == kind for span in entity_spans) for kind in ENTITY_RULES
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(format_spans(entity_spans).encode()).hexdigest(),
                format_spans(entity_spans + term_spans),
            )
        )
    assert collect_row_counts(runs.find_personal_data(spark, shop_dir)) == row_multiset(
        *expected
    )
