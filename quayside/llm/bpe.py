"""Encode text to BPE token ids and decode it again, without a shuffle.

Each task encodes the distinct words of its batches with :class:`~quayside.llm.tokenizer.TrieTokenizer`. Time and
memory are linear in the text length, even if the text is a single long word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import iter_row_slices, prepare_workers
from quayside.llm.expressions import empty_if_null
from quayside.llm.tokenizer import TrieTokenizer

# Bytes of text per slice. A slice's unseen words share one trie, whose working arrays take about 30 times this size.
SLICE_BYTES = 1 << 20


def load_tokenizer(
    spark: SparkSession, file: str, folder: str | None = None
) -> Broadcast[TrieTokenizer]:
    """Load a ``tokenizer.json`` and broadcast it. The broadcast size depends on the vocabulary, not on the data.

    A relative ``file`` is resolved against ``folder``, which defaults to the TOKENIZER_DIR environment variable.
    """
    prepare_workers(spark)
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    return spark.sparkContext.broadcast(TrieTokenizer(path.read_text(encoding="utf-8")))


def encode_texts(
    documents: DataFrame, tokenizer: Broadcast[TrieTokenizer]
) -> DataFrame:
    """Add ``token_ids``, the token ids of the full ``text``. Null or empty text yields an empty array.

    Ties between merges go to the leftmost. Rows and other columns are handled as in :func:`round_trip`.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                tokenizer.value.encode(texts[row_slice])
                for row_slice in iter_row_slices(texts, SLICE_BYTES)
            )

    return documents.withColumn("token_ids", encode(empty_if_null("text")))


def decode_tokens(df: DataFrame, tokenizer: Broadcast[TrieTokenizer]) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null and unknown ids are skipped, and a null array is treated as empty."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                tokenizer.value.decode(ids[row_slice])
                for row_slice in iter_row_slices(ids, SLICE_BYTES // 4)
            )

    return df.withColumn("decoded", decode(F.coalesce("token_ids", F.array())))


def round_trip(documents: DataFrame, tokenizer: Broadcast[TrieTokenizer]) -> DataFrame:
    """Encode the full ``text`` and decode the resulting ids, in a single pass.

    Adds ``n_tokens``, ``packed_ids`` and ``decoded``. The ids are packed as little-endian unsigned 32-bit integers,
    the layout that training jobs memory-map. Null or empty text has no ids and decodes to an empty string.

    Returns one row per input row, including duplicates. Other columns are preserved, including nulls, unless an
    output column has the same name. Empty input produces empty output.
    """

    @F.arrow_udf("packed_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts, SLICE_BYTES):
                ids = tokenizer.value.encode(texts[row_slice])
                packed_ids = pa.array(
                    [row.values.to_numpy().astype("<u4").tobytes() for row in ids],
                    pa.binary(),
                )
                yield pa.StructArray.from_arrays(
                    [packed_ids, tokenizer.value.decode(ids)], ["packed_ids", "decoded"]
                )

    result = encode_and_decode(empty_if_null("text"))
    n_tokens = (F.octet_length(result.packed_ids) / 4).cast("bigint")
    return documents.withColumns(
        {
            "n_tokens": n_tokens,
            "packed_ids": result.packed_ids,
            "decoded": result.decoded,
        }
    )
