"""Order MinHash fingerprints for estimating edit similarity between texts. Runs entirely in the JVM.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is tagged with its occurrence
number, so repeats are counted. Each fingerprint component takes the first few k-mers under a random permutation,
restores their text order, and hashes the resulting tuple. Unlike plain MinHash, this detects reordered passages.

All permutations are derived from a single hash: its values form a ring, and each component starts at a different point
(Shrivastava and Li, "Densifying One Permutation Hashing via Rotation", 2014). Each text therefore needs two sorts,
regardless of the number of components. If a text has fewer k-mers than components, adjacent components are often equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import count_less_than, find_all, to_hex, bind_once

CHARACTER_PATTERN = "(?s)."

# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
)
# Matches a word, or one character of those scripts. Long runs are split so a text without spaces isn't a single k-mer.
WORD_OR_CHUNK_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,32}}+|[{_UNSPACED_SCRIPT_RANGES}]"
)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketch configuration.

    A k-mer is ``kmer_tokens`` consecutive matches of ``token_pattern``. Each component hashes ``tuple_size`` k-mers.
    """

    components: int = 64
    tuple_size: int = 2
    kmer_tokens: int = 2
    token_pattern: str = WORD_OR_CHUNK_PATTERN

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of 32-bit integer components.

        A text shorter than a k-mer counts as one k-mer, so null, empty and blank texts have the same fingerprint.
        """
        kmers = F.sort_array(bind_once(find_all(text, self.token_pattern), self._kmers))
        return bind_once(
            F.sort_array(bind_once(kmers, _hash_with_occurrence)), self._components
        )

    def _kmers(self, tokens: Column) -> Column:
        """Return each k-mer as a packed (hash, position) pair."""

        def encode_kmer(start: Column) -> Column:
            return _pack_pair(
                F.hash(
                    *(
                        F.get(tokens, start + offset)
                        for offset in range(self.kmer_tokens)
                    )
                ),
                start,
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(tokens) - self.kmer_tokens, F.lit(0))
            ),
            encode_kmer,
        )

    def _components(self, hash_ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = F.array(
                *(
                    hash_ring[(start + offset) % F.size(hash_ring)]
                    for offset in range(self.tuple_size)
                )
            )
            in_text_order = F.sort_array(
                F.transform(
                    min_kmers,
                    lambda x: _pack_pair(_unpack_low(x), _unpack_low(_unpack_high(x))),
                )
            )
            return F.hash(F.transform(in_text_order, _unpack_low))

        start_points = F.lit(
            [(i << 32) // self.components - (1 << 31) for i in range(self.components)]
        )
        return F.transform(
            F.transform(
                start_points,
                lambda point: count_less_than(hash_ring, _pack_pair(point, F.lit(0))),
            ),
            hash_tuple,
        )


def with_fingerprint(
    documents: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    Identical texts get identical fingerprints, and null text is treated as empty.

    Returns one row per input row, including duplicates, so empty input gives empty output. An existing
    ``fingerprint`` column is overwritten; all other columns are preserved, including nulls.
    """
    return documents.withColumn("fingerprint", sketch.fingerprint("text"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint components: 1 for identical texts, near 0 for unrelated ones."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per component."""
    return F.array_join(
        F.transform(fingerprint, lambda x: to_hex(_unpack_low(x), 8)), ""
    )


def _hash_with_occurrence(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number. ``kmers`` must be sorted (hash, position) pairs."""

    def mark_run_start(kmer: Column, i: Column) -> Column:
        return F.when(
            _unpack_high(kmer) == _unpack_high(F.get(kmers, i - 1)), -1
        ).otherwise(i)

    def number_occurrences(run_starts: Column) -> Column:
        def enumerate_run(start: Column, run_index: Column) -> Column:
            return F.sequence(
                F.lit(1),
                F.coalesce(F.get(run_starts, run_index + 1), F.size(kmers)) - start,
                F.lit(1),
            )

        return F.flatten(F.transform(run_starts, enumerate_run))

    occurrences = bind_once(
        F.array_remove(F.transform(kmers, mark_run_start), -1), number_occurrences
    )
    return F.zip_with(
        kmers,
        occurrences,
        lambda kmer, occurrence: _pack_pair(
            F.hash(_unpack_high(kmer), occurrence), _unpack_low(kmer)
        ),
    )


def _pack_pair(high: Column, low: Column) -> Column:
    """Pack a signed and an unsigned 32-bit integer into one bigint, which sorts like a struct but much faster."""
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low)


def _unpack_high(pair: Column) -> Column:
    return F.shiftright(pair, 32)


def _unpack_low(pair: Column) -> Column:
    return pair.bitwiseAND(0xFFFFFFFF)
