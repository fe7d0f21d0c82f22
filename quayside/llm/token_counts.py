"""Per-section and per-field token counts that sum to the document's token count.

Encoding each section separately would count tokens that a model never sees, because words merge with their leading
whitespace. Instead, each document is encoded once and its tokens' character spans are joined to the section spans. Both
are sorted within the document's row, so the interval join is a binary search and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    iter_row_slices,
    to_utf8_buffer,
)
from quayside.llm.bpe import SLICE_BYTES
from quayside.llm.expressions import bind_once, empty_if_null, prefix_scan
from quayside.llm.tokenizer import TrieTokenizer

# Zero-width patterns that match at the start of a new section.
LINE_START_PATTERN = r"(?<=\n)"
SENTENCE_START_PATTERN = r"(?<=[.!?] |\n)(?=\S)"


class BoundaryCrossingRule(StrEnum):
    """Which character of a token determines its section when the token crosses a boundary.

    For even-length tokens, ``MIDDLE`` uses the second of the two middle characters.
    """

    FIRST = "first"
    MIDDLE = "middle"
    LAST = "last"


def split_sections(text: Column | str, boundary_pattern: str, name: str) -> Column:
    """Split the text into contiguous sections, all called ``name``, at each match of the zero-width ``boundary_pattern``."""
    sizes = F.filter(
        F.transform(
            F.split(empty_if_null(text), boundary_pattern), lambda part: F.length(part)
        ),
        lambda size: size > 0,
    )
    return bind_once(
        sizes,
        lambda bound_sizes: _build_contiguous_sections(
            bound_sizes, F.array_repeat(F.lit(name), F.size(bound_sizes))
        ),
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add ``sections``, one per field including its trailing separator.

    Null fields are treated as empty strings.
    """
    parts = [
        F.concat(empty_if_null(field), F.lit(separator)) for field in fields[:-1]
    ] + [empty_if_null(fields[-1])]
    sections = _build_contiguous_sections(
        F.array(*map(F.length, parts)), F.lit(list(fields))
    )
    return df.withColumns({"text": F.concat(*parts), "sections": sections})


def count_section_tokens(
    documents: DataFrame,
    sections: Column | str,
    tokenizer: Broadcast[TrieTokenizer],
    rule: BoundaryCrossingRule = BoundaryCrossingRule.MIDDLE,
) -> DataFrame:
    """Return one row per section: ``doc_id, section, name, start, end, n_tokens, n_crossing, doc_tokens``.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point offsets. ``section`` is
    the index in that array, ``n_tokens`` counts the tokens assigned to the section by ``rule``, and ``n_crossing`` counts
    the tokens that lie only partly inside it, regardless of assignment. Sections may overlap or leave gaps; if they do
    neither, their ``n_tokens`` sum to ``doc_tokens``. Sections are clipped to the text, and those with reversed or null
    bounds are treated as empty.

    A document without sections, such as a null or empty text, produces one row with a null section and zero tokens.
    Null and duplicate ``doc_id`` values pass through, other columns are dropped, and empty input returns an empty DataFrame.
    """
    if not tokenizer.value.is_lossless:
        raise ValueError(
            "Character spans need a tokenizer whose tokens spell out the text"
        )
    rule = BoundaryCrossingRule(rule)

    @F.arrow_udf("doc_tokens bigint, n_tokens array<bigint>, n_crossing array<bigint>")
    def assign_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in iter_row_slices(texts, SLICE_BYTES):
                yield _assign_tokens_to_sections(
                    tokenizer.value, texts[row_slice], spans[row_slice], rule
                )

    with_sections = documents.select(
        "doc_id", "text", F.coalesce(sections, F.array()).alias("sections")
    )
    with_counts = with_sections.select(
        "doc_id",
        "sections",
        assign_tokens(empty_if_null("text"), "sections").alias("counts"),
    )
    section_counts = with_counts.select("doc_id", "sections", "counts.*").select(
        "doc_id",
        "doc_tokens",
        F.posexplode_outer(F.arrays_zip("sections", "n_tokens", "n_crossing")),
    )
    return section_counts.select(
        "doc_id",
        F.col("pos").alias("section"),
        *(F.col(f"col.sections.{name}") for name in ("name", "start", "end")),
        *(
            F.coalesce(f"col.{name}", F.lit(0)).alias(name)
            for name in ("n_tokens", "n_crossing")
        ),
        "doc_tokens",
    )


def _build_contiguous_sections(sizes: Column, names: Column) -> Column:
    def build_section(entry: Column) -> Column:
        return F.struct(
            entry["name"].alias("name"),
            (entry["end"] - entry["size"]).alias("start"),
            entry["end"].alias("end"),
        )

    return F.transform(
        F.arrays_zip(
            names.alias("name"), sizes.alias("size"), prefix_scan(sizes).alias("end")
        ),
        build_section,
    )


def _assign_tokens_to_sections(
    tokenizer: TrieTokenizer,
    texts: pa.Array,
    sections: pa.Array,
    rule: BoundaryCrossingRule,
) -> pa.StructArray:
    """Assign tokens to sections for a batch of texts, using character offsets into the concatenated batch."""
    token_ids, text_token_offsets = flatten_lists(tokenizer.encode(texts))
    utf8_bytes, text_byte_offsets = to_utf8_buffer(texts)
    byte_to_char_offset = sizes_to_offsets((utf8_bytes & 0xC0) != 0x80)
    token_byte_offsets = sizes_to_offsets(
        pc.binary_length(tokenizer.spellings).to_numpy()[token_ids]
    )
    # A token that starts inside a multi-byte character spans that whole character.
    token_starts = byte_to_char_offset[token_byte_offsets[:-1] + 1] - 1
    token_ends = byte_to_char_offset[token_byte_offsets[1:]]

    sections_per_text = pc.list_value_length(sections).to_numpy()
    text_starts, text_ends = (
        np.repeat(byte_to_char_offset[bounds], sections_per_text)
        for bounds in (text_byte_offsets[:-1], text_byte_offsets[1:])
    )
    spans = sections.flatten()
    relative_starts, relative_ends = (
        pc.struct_field(spans, name).cast(pa.int64()) for name in ("start", "end")
    )
    starts = np.clip(
        text_starts + relative_starts.fill_null(len(utf8_bytes)).to_numpy(),
        text_starts,
        text_ends,
    )
    ends = np.clip(
        text_starts + relative_ends.fill_null(0).to_numpy(), starts, text_ends
    )

    if rule is BoundaryCrossingRule.MIDDLE:
        anchor_offsets = (token_starts + token_ends) // 2
    else:
        anchor_offsets = (
            token_starts if rule is BoundaryCrossingRule.FIRST else token_ends - 1
        )
    n_assigned = np.searchsorted(anchor_offsets, ends) - np.searchsorted(
        anchor_offsets, starts
    )
    n_overlapping = np.searchsorted(token_starts, ends) - np.searchsorted(
        token_ends, starts, "right"
    )
    n_contained = np.maximum(
        np.searchsorted(token_ends, ends, "right")
        - np.searchsorted(token_starts, starts),
        0,
    )
    n_crossing = np.where(ends > starts, n_overlapping - n_contained, 0)
    section_offsets = sizes_to_offsets(sections_per_text)
    return pa.StructArray.from_arrays(
        [
            np.diff(text_token_offsets),
            to_list_array(n_assigned, section_offsets),
            to_list_array(n_crossing, section_offsets),
        ],
        ["doc_tokens", "n_tokens", "n_crossing"],
    )
