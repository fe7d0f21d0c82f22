"""Near-duplicate document detection with SimHash (Charikar, 2002).

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the similarity search, so
any number of exact copies costs no more to search than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import flatten_lists, iter_row_slices, prepare_workers
from quayside.llm.expressions import split_lowercase_words, make_temp_column_names
from quayside.llm.vantage_tree import find_near_pairs
from quayside.operators.components import find_connected_components
from quayside.operators.joins import join_lookup
from quayside.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASHES_PER_BATCH = 1 << 16


def with_simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a bigint containing the bits that are set in more than half of the text's shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count each time. A shorter text forms a single shingle, and a null text or one without words has fingerprint 0.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                pa.array(_majority_bits(*flatten_lists(batch[row_slice])))
                for row_slice in iter_row_slices(batch, _HASHES_PER_BATCH)
            )

    [words_col] = make_temp_column_names(documents, "words")
    num_shingles = F.greatest(F.size(words_col) - shingle_words + 1, F.lit(1))
    word_fields = [f"word_{i}" for i in range(shingle_words)]
    shingles = F.arrays_zip(
        *(
            F.slice(words_col, start, num_shingles).alias(field)
            for start, field in enumerate(word_fields, 1)
        )
    )
    hashes = F.transform(
        shingles,
        lambda shingle: F.xxhash64(
            F.concat_ws(" ", *(shingle[field] for field in word_fields))
        ),
    )
    fingerprint = compute_fingerprints(
        F.when(F.size(words_col) > 0, hashes).otherwise(F.array(F.lit(0)))
    )
    return (
        documents.withColumn(words_col, split_lowercase_words("text"))
        .withColumn("fingerprint", fingerprint)
        .drop(words_col)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, is_representative`` for every input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words are treated like any
    others. ``component_id`` is null only if every ``doc_id`` in the component is null. If different texts share the
    smallest id, the one with the smallest ``text_hash`` is the representative. Other columns are dropped, and empty
    input returns an empty DataFrame.
    """
    fingerprinted = with_simhash(documents.select("doc_id", "text"), shingle_words)
    doc_fingerprints = checkpoint(
        fingerprinted.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    unique_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_near_pairs(
        unique_fingerprints.select("fingerprint"), max_distance, spanning=True
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    components = join_lookup(with_roots.drop("first"), representatives, ["root"])
    return join_lookup(doc_fingerprints, components, ["fingerprint"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the representative row of each component from :func:`find_near_duplicate_groups`, with all columns.

    Exactly one row is kept even if the representative is duplicated, and all null and empty texts are deduplicated to
    one row. Empty input returns an empty DataFrame.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    [join_key] = make_temp_column_names(documents, "key")
    representative_keys = groups.filter("is_representative").select(
        F.struct("doc_id", "text_hash").alias(join_key)
    )
    keyed_docs = documents.withColumn(
        join_key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    # Duplicate rows are dropped map-side before the only shuffle of the texts, and the join reuses that partitioning.
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representative_keys.distinct(), join_key, "left_semi")
        .drop(join_key)
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each segment of ``hashes`` delimited by ``offsets``. Segments must be non-empty."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    fingerprints = np.zeros(len(starts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * np.add.reduceat((hashes >> bit) & 1, starts) > sizes
        ).astype(np.int64) << bit
    return fingerprints
