"""Redact PII and the terms that could be used to re-identify it. Runs entirely in the JVM.

Based on Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). The protected
entities are email addresses, IP addresses, card numbers and phone numbers, detected by regex. Masking an entity is not
enough if a nearby name rarely occurs without it, so co-occurrences are counted over the whole corpus. A term's
*disclosure* of an entity is the fraction of the entity's information content that the term reveals::

    disclosure = PMI(entity; term) / IC(entity) = 1 - log p(entity | term) / log p(entity)

It is 0 for a term that is independent of the entity and 1 for a term that never occurs without it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match
from quayside.llm.expressions import (
    count_less_than,
    find_all,
    bind_once,
    empty_if_null,
    prefix_scan,
    make_temp_column_names,
)
from quayside.operators.joins import join_lookup
from quayside.session import checkpoint

TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++"
TERM_KIND = "term"

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,replacement:string>>"


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one type of PII entity.

    A match of ``pattern`` is an entity if it passes ``is_valid``, and ``identity`` normalises it to a canonical form.
    ``clue`` is a cheap prefilter regex that must match somewhere in every entity.
    """

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: is_full_match(octet, "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.reverse(find_all(match, "[0-9]")), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear and avoid stack overflows.
ENTITY_KINDS = (
    EntityKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    EntityKind(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, F.trim
    ),
    EntityKind(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for redacting terms that disclose an entity.

    A term co-occurs with an entity in every document that contains both, at any distance. It is replaced with a class
    placeholder when its disclosure reaches ``generalise_at``, and removed when it reaches ``remove_at``.

    ``min_texts`` is the number of distinct texts in which the pair must co-occur. By default one is enough within
    ``window`` terms on either side of the entity, so a name that appears only once in the corpus, next to an address,
    is also redacted. Terms outside the window must also meet ``min_distant_texts``; setting it to 1 redacts every rare
    word in a document that contains an entity.
    """

    window: int = 10
    min_texts: int = 1
    generalise_at: float = 0.9
    remove_at: float = 1.0
    min_distant_texts: int = 2


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised_text``, the full ``text`` with each span replaced.

    A span is ``(kind, start, end, replacement)``, with zero-based, end-exclusive code point offsets. Entity spans come
    first, ordered by :data:`ENTITY_KINDS` and then by start, and are replaced with a placeholder for their kind. They
    are followed by spans of kind ``term`` for every occurrence of a term that discloses one of the document's entities
    under ``policy``. Overlapping spans are merged and use the replacement of the first.

    A document without entities has no spans and keeps its text, even if null or empty. Only documents with entities
    are checkpointed and shuffled. Duplicate rows each contribute to the counts.

    Returns one row per input row, including duplicates. Other columns pass through unchanged, including nulls, and
    added columns overwrite existing ones of the same name. Empty input returns an empty DataFrame.
    """
    text = empty_if_null("text")
    row_id_col, redactions_col = make_temp_column_names(documents, "row_id", "verdicts")
    pii_docs = checkpoint(
        documents.filter(_has_entity(text)).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    clean_docs = documents.filter(~_has_entity(text))

    redactions_by_row = (
        _find_disclosing_terms(
            documents,
            pii_docs.select(F.col(row_id_col).alias("row_id"), "text"),
            policy,
        )
        .groupBy("row_id", "term")
        .agg((F.max("disclosure") >= policy.remove_at).alias("is_removed"))
        .groupBy(F.col("row_id").alias(row_id_col))
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "is_removed"))).alias("listed")
        )
        .select(row_id_col, "listed.term", "listed.is_removed")
        .select(row_id_col, F.struct("term", "is_removed").alias(redactions_col))
    )
    spans = F.concat(
        *(_find_entity_spans(text, kind) for kind in ENTITY_KINDS),
        _find_term_spans(text, F.col(redactions_col)),
    )
    with_spans = (
        pii_docs.join(redactions_by_row, row_id_col, "left")
        .withColumn("spans", spans)
        .drop(row_id_col, redactions_col)
    )
    return with_spans.withColumn(
        "sanitised_text", replace_spans(text, F.col("spans"))
    ).union(
        clean_docs.withColumns(
            {"spans": F.array().cast(_SPANS_TYPE), "sanitised_text": F.col("text")}
        )
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace one or more spans in the text. Overlapping spans use the replacement of the one that starts first."""

    def build_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(context.characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(context.covered, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), span.replacement),
            )

        suffix = slice_text(
            F.element_at(context.covered, -1), F.size(context.characters)
        )
        return F.concat(
            F.array_join(F.transform(context.spans, render_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # Indexing into a UTF-8 string is O(n), so split it into a character array for O(1) access.
        fields = F.split(text, "").alias("characters"), prefix_scan(
            sorted_spans.end, F.greatest
        ).alias("covered")
        return bind_once(F.struct(sorted_spans.alias("spans"), *fields), build_text)

    def compare_spans(a: Column, b: Column) -> Column:
        return F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end)

    return bind_once(F.array_sort(spans, compare_spans), replace_sorted_spans)


def _has_entity(text: Column) -> Column:
    has_match = F.lit(False)
    for kind in ENTITY_KINDS:
        has_match |= text.rlike(kind.clue) & F.exists(
            find_all(text, kind.pattern), kind.is_valid
        )
    return text.rlike("[@0-9]") & has_match


def _extract_terms(text: Column) -> Column:
    return F.transform(find_all(text, TERM_PATTERN), lambda term: F.lower(term))


def _get_entity_term_pairs(pii_docs: DataFrame, window: int) -> DataFrame:
    """Return each row's distinct pairs of ``entity`` and nearby ``term``, plus a null-term pair for each entity.

    The window is measured in terms of the full text, starting at the nearest term that extends outside the entity.
    """
    text = F.col("text")

    def find_mentions(kind: EntityKind, terms: Column) -> Column:
        def get_preceding_terms(count: Column) -> Column:
            return F.slice(
                terms.match,
                F.greatest(count - window, F.lit(0)) + 1,
                F.least(count, F.lit(window)),
            )

        def build_mention(span: Column) -> Column:
            entity_hash = F.xxhash64(F.lit(kind.name), kind.identity(span.match))
            before = bind_once(
                count_less_than(terms.start, span.start), get_preceding_terms
            )
            after = F.slice(
                terms.match, count_less_than(terms.end, span.end + 1) + 1, window
            )
            nearby_terms = F.transform(
                F.concat(before, after), lambda term: F.lower(term)
            )
            return F.struct(
                entity_hash.alias("entity"),
                F.concat(nearby_terms, F.array(F.lit(None))).alias("terms"),
            )

        return F.transform(
            F.filter(
                _locate_matches(text, kind.pattern),
                lambda span: kind.is_valid(span.match),
            ),
            build_mention,
        )

    # Extracting a field from an array of structs copies it, so do it once per row rather than once per entity.
    term_arrays = bind_once(
        _locate_matches(text, TERM_PATTERN),
        lambda spans: F.struct(
            *(spans[key].alias(key) for key in ("match", "start", "end"))
        ),
    )
    mention_array = bind_once(
        term_arrays,
        lambda terms: F.concat(*(find_mentions(kind, terms) for kind in ENTITY_KINDS)),
    )
    mentions = pii_docs.withColumn("text_hash", F.xxhash64(text)).select(
        "row_id", "text_hash", F.inline(mention_array)
    )
    return checkpoint(
        mentions.select(
            "row_id", "text_hash", "entity", F.explode("terms").alias("term")
        ).distinct()
    )


def _group_entities_by_cohort(entity_term_pairs: DataFrame) -> DataFrame:
    """Replace each entity with its ``cohort`` and the cohort's document count, ``with_entity``.

    Entities that appear in exactly the same texts have identical co-occurrence counts, so they are scored as one cohort.
    Otherwise a contact directory would produce a cross product of thousands of addresses and thousands of names.
    """
    counts_by_text = (
        entity_term_pairs.filter(F.isnull("term"))
        .groupBy("entity", "text_hash")
        .count()
    )
    cohorts = counts_by_text.groupBy("entity").agg(
        F.bit_xor("text_hash").alias("cohort"), F.sum("count").alias("with_entity")
    )
    return checkpoint(
        join_lookup(entity_term_pairs, cohorts, ["entity"]).drop("entity").distinct()
    )


def _find_disclosing_terms(
    documents: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``row_id, term, disclosure`` for the terms to redact.

    An entity that appears in every document has zero information content, so no term discloses it.
    """
    information_content = F.log(documents.count() / F.col("with_entity"))

    def compute_disclosure(joint_count: Column) -> Column:
        return 1 - F.try_divide(
            F.log(F.col("with_term") / joint_count), information_content
        )

    exploded_terms = F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias(
        "term"
    )
    term_counts = (
        documents.select(exploded_terms)
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    cohort_term_pairs = _group_entities_by_cohort(
        _get_entity_term_pairs(pii_docs, policy.window)
    )
    nearby_terms = cohort_term_pairs.select(
        "row_id", "cohort", "term", F.lit(True).alias("is_beside")
    )
    cooccurrences = checkpoint(
        join_lookup(pii_docs.select("row_id", exploded_terms), term_counts, ["term"])
        .join(cohort_term_pairs.filter(F.isnull("term")).drop("term"), "row_id")
        # Prune pairs that would miss the threshold even at their maximum possible co-occurrence count.
        .filter(
            compute_disclosure(F.least("with_term", "with_entity"))
            >= policy.generalise_at
        )
        .join(nearby_terms, ["row_id", "cohort", "term"], "left")
    )
    counts_by_text = cooccurrences.groupBy("cohort", "term", "text_hash").count()
    joint_counts = counts_by_text.groupBy("cohort", "term").agg(
        F.sum("count").alias("with_both"), F.count("*").alias("texts")
    )
    return (
        join_lookup(
            cooccurrences,
            joint_counts.filter(F.col("texts") >= policy.min_texts),
            ["cohort", "term"],
        )
        .filter(F.isnotnull("is_beside") | (F.col("texts") >= policy.min_distant_texts))
        .select(
            "row_id", "term", compute_disclosure(F.col("with_both")).alias("disclosure")
        )
        .filter(F.col("disclosure") >= policy.generalise_at)
    )


def _find_entity_spans(text: Column, kind: EntityKind) -> Column:
    return _find_spans(
        text,
        kind.name,
        kind.pattern,
        lambda match: F.when(kind.is_valid(match), f"[{kind.name.upper()}]"),
    )


def _find_term_spans(text: Column, redactions: Column) -> Column:
    def lookup_is_removed(term: Column) -> Column:
        # Use binary search: Spark's map lookup is a linear scan, which would be quadratic for a directory of thousands of names.
        position = count_less_than(redactions.term, term)
        return bind_once(
            position,
            lambda index: F.when(
                F.get(redactions.term, index) == term, redactions.is_removed[index]
            ),
        )

    def get_replacement(term: Column) -> Column:
        placeholder = (
            F.when(term.rlike("^[0-9]"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        return bind_once(
            bind_once(F.lower(term), lookup_is_removed),
            lambda is_removed: F.when(is_removed, "").when(~is_removed, placeholder),
        )

    return F.when(
        redactions.isNotNull(),
        _find_spans(text, TERM_KIND, TERM_PATTERN, get_replacement),
    ).otherwise(F.array())


def _find_spans(
    text: Column, kind: str, pattern: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Return a span for each match of ``pattern`` that has a non-null replacement."""

    def build_span(match_info: Column) -> Column:
        fields = {
            "kind": F.lit(kind),
            "start": match_info.start,
            "end": match_info.end,
            "replacement": get_replacement(match_info.match),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.filter(
        F.transform(_locate_matches(text, pattern), build_span),
        lambda span: span.replacement.isNotNull(),
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return ``match, start, end`` for each match of ``pattern``. Offsets are prefix sums of match and gap lengths."""

    def build_match_info(match: Column, end: Column) -> Column:
        return F.struct(
            match.alias("match"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        return F.zip_with(
            matches,
            prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                )
            ),
            build_match_info,
        )

    return bind_once(find_all(text, pattern), add_offsets)
