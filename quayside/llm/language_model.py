"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Tokens are a text's words, with A to Z lowercased, plus an end-of-text token. N-grams are identified by 64-bit hashes.
They are never pruned, so the model grows with its corpus and is sharded by hash range. Scoring broadcasts the shards
if their measured size is small enough, and otherwise shuffles the lookup keys to the shards. Both strategies produce
the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    flatten_lists,
    to_list_array,
    compute_ngram_keys,
    sizes_to_offsets,
    iter_row_slices,
    prepare_workers,
)
from quayside.llm.bloom import LogFrequencyBloomFilter, get_shard_index
from quayside.llm.expressions import split_lowercase_words, empty_if_null
from quayside.session import checkpoint

# Additive smoothing, so that out-of-vocabulary tokens get a non-zero probability.
PSEUDO_COUNT = 0.1

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_COUNT_BATCH_TOKENS = 1 << 20
_SCORE_BATCH_TOKENS = 1 << 17

# Maps ascending, distinct keys to their Bloom filter count estimates and, for unigrams, their exact counts.
_Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelSummary:
    """A model's build parameters and the exact totals of its training corpus."""

    order: int
    bloom: LogFrequencyBloomFilter
    texts: int
    tokens: int
    distinct_tokens: int
    shard_count: int
    stored_bytes: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` has one row per key range, with its ``filter``, ``tokens`` and exact ``counts``."""

    shards: DataFrame
    summary: ModelSummary


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 2,
    bloom: LogFrequencyBloomFilter = LogFrequencyBloomFilter(),
    shard_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in ``text``.

    Counts are pre-aggregated before the shuffle, so a frequent n-gram emits only one entry per million tokens.
    One shard is created per ``shard_bytes`` of text for each n-gram order. Null text is treated as empty, and
    duplicate rows are counted every time they occur.
    """
    prepare_workers(documents.sparkSession)
    num_texts, corpus_bytes = _measure_corpus(documents)
    shard_count = max(1, math.ceil(corpus_bytes * order / shard_bytes))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["words"], _COUNT_BATCH_TOKENS):
                for length, keys in enumerate(
                    compute_ngram_keys(batch["words"][row_slice], order)[0], 1
                ):
                    distinct_keys, counts = np.unique(keys, return_counts=True)
                    shard_rows = _group_by_shard(
                        distinct_keys, shard_count, counts=counts.astype(np.int32)
                    )
                    yield shard_rows.append_column(
                        "is_token", pa.repeat(length == 1, len(shard_rows))
                    )

    def build_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams = unigrams = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            ngrams = _merge_counts(*ngrams, batch)
            unigrams = _merge_counts(*unigrams, batch.filter(batch["is_token"]))
        arrays = {
            "filter": bloom.build(*ngrams),
            "tokens": unigrams[0],
            "counts": unigrams[1],
        }
        row = {"shard": shard_key[0].as_py(), "total": int(unigrams[1].sum())}
        yield pa.RecordBatch.from_pylist(
            [row | {name: values.tobytes() for name, values in arrays.items()}]
        )

    partial_counts_df = _hash_words(documents).mapInArrow(
        count_ngrams,
        "shard bigint, keys array<bigint>, counts array<int>, is_token boolean",
    )
    # Add a placeholder row per shard so that shards with no n-grams still get a filter.
    placeholder_df = documents.sparkSession.range(0, shard_count, 1, 1).select(
        "id", F.array(), F.array(), F.lit(False)
    )
    shards_df = checkpoint(
        partial_counts_df.union(placeholder_df)
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard bigint, total bigint, filter binary, tokens binary, counts binary",
        )
    )
    num_tokens, filter_bytes, token_bytes = shards_df.agg(
        F.sum("total"), F.sum(F.octet_length("filter")), F.sum(F.octet_length("tokens"))
    ).first()
    summary = ModelSummary(
        order,
        bloom,
        num_texts,
        num_tokens,
        token_bytes // 8,
        shard_count,
        filter_bytes + 2 * token_bytes,
    )
    return LanguageModel(shards_df, summary)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    *,
    context_weight: float = 0.3,
    max_broadcast_bytes: int = 256 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Score the full ``text`` of each row, returning ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the text's log10 probability from the Bloom filter counts. Each order is interpolated with the next
    lower one, with weight ``context_weight`` if its context is known. ``base_score`` is the baseline: the log10
    probability from exact unigram counts. ``n_known`` is the number of the text's tokens that were seen in training.

    Null or empty text has only the end-of-text token. A model trained on an empty corpus gives every text a score
    of 0. Null and duplicate ``doc_id`` values are passed through, other columns are dropped, and empty input
    produces empty output.
    """
    if not 0 <= context_weight < 1:
        raise ValueError("context_weight must be at least 0 and less than 1")
    prepare_workers(documents.sparkSession)
    summary = model.summary
    score_fn = partial(_score_batch, summary, context_weight)
    schema = f"doc_id {documents.select('doc_id').dtypes[0][1]}, {_SCORE_SCHEMA}"
    if summary.stored_bytes > max_broadcast_bytes:
        return _score_distributed(documents, model, score_fn, schema, block_bytes)
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        _collect_shards(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["words"], _SCORE_BATCH_TOKENS):
                yield score_fn(batch[row_slice], broadcast_counts.value.look_up)

    return _hash_words(documents, "doc_id").mapInArrow(score_batches, schema)


@dataclass(frozen=True)
class _NgramCounts:
    """In-memory n-gram counts for a single shard, or for all shards concatenated."""

    bloom: LogFrequencyBloomFilter
    filters: np.ndarray
    filter_offsets: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact = np.zeros(len(keys), np.int64)
        if len(self.tokens):
            indices = np.searchsorted(self.tokens[:-1], keys)
            exact = np.where(
                self.tokens[indices] == keys, self.token_counts[indices], exact
            ).astype(np.int64)
        return self.bloom.read(self.filters, self.filter_offsets, keys), exact


def _collect_shards(model: LanguageModel) -> _NgramCounts:
    """Collect the shards one partition at a time, so the driver holds only one copy of the model."""
    sizes = sorted(
        model.shards.select(
            "shard", F.octet_length("filter"), F.octet_length("tokens")
        ).collect()
    )
    _, filter_bytes, token_bytes = np.array(sizes).T
    filter_offsets = sizes_to_offsets(filter_bytes)
    token_offsets = sizes_to_offsets(token_bytes // 8)
    filters = np.empty(filter_offsets[-1], np.uint8)
    tokens = np.empty(token_offsets[-1], np.uint64)
    counts = np.empty(token_offsets[-1], np.min_scalar_type(model.summary.tokens))
    for row in model.shards.toLocalIterator():
        filters[filter_offsets[row.shard] : filter_offsets[row.shard + 1]] = (
            np.frombuffer(row.filter, np.uint8)
        )
        tokens[token_offsets[row.shard] : token_offsets[row.shard + 1]] = np.frombuffer(
            row.tokens, np.uint64
        )
        counts[token_offsets[row.shard] : token_offsets[row.shard + 1]] = np.frombuffer(
            row.counts, np.int64
        )
    return _NgramCounts(model.summary.bloom, filters, filter_offsets, tokens, counts)


def _score_distributed(
    documents: DataFrame,
    model: LanguageModel,
    score_fn: Callable[[pa.RecordBatch, _Lookup], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Partition the texts into blocks, look up each block's distinct n-grams in the shards, and score the blocks."""
    summary = model.summary
    block_count = max(1, math.ceil(_measure_corpus(documents)[1] / block_bytes))
    # Assign blocks by row position so that duplicate rows do not cause skew. Checkpoint to keep the assignment stable.
    assigned_df = documents.select(
        "doc_id",
        "text",
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), block_count),
    )
    blocks_df = checkpoint(
        _hash_words(assigned_df.toDF("doc_id", "text", "block"), "block", "doc_id")
    )

    def build_requests(texts: pa.Table) -> pa.Table:
        keys = np.unique(
            np.concatenate(
                compute_ngram_keys(texts["words"].combine_chunks(), summary.order)[0]
            )
        )
        shard_rows = _group_by_shard(keys, summary.shard_count)
        return pa.table(
            shard_rows.append_column(
                "block", pa.repeat(texts["block"][0], len(shard_rows))
            )
        )

    def look_up_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
        [row] = shard.to_pylist()
        bits = np.frombuffer(row["filter"], np.uint8)
        tokens = np.frombuffer(row["tokens"], np.uint64)
        counts = _NgramCounts(
            summary.bloom,
            bits,
            np.array([0, len(bits)]),
            tokens,
            np.frombuffer(row["counts"], np.int64),
        )
        keys, offsets = flatten_lists(requests["keys"].combine_chunks())
        estimated, exact = (
            to_list_array(values, offsets)
            for values in counts.look_up(keys.view(np.uint64))
        )
        return (
            requests.select(["block", "shard"])
            .append_column("estimated", estimated)
            .append_column("exact", exact)
        )

    def score_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
        in_key_order = responses.sort_by("shard")
        counts = tuple(
            flatten_lists(in_key_order[name].combine_chunks())[0]
            for name in ("estimated", "exact")
        )
        return pa.table(
            score_fn(texts.combine_chunks().to_batches()[0], lambda _: counts)
        )

    # Every block requests the frequent n-grams. With very many blocks, salt by "lane" to split a shard across tasks.
    salt_buckets = math.ceil(block_count / 100_000)
    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, "shard bigint, keys array<bigint>, block bigint"
    )
    salted_shards_df = model.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1).cast("bigint")))
    )
    responses_df = (
        requests_df.withColumn("lane", F.col("block") % salt_buckets)
        .groupBy("shard", "lane")
        .cogroup(salted_shards_df.groupBy("shard", "lane"))
        .applyInArrow(
            look_up_counts,
            "block bigint, shard bigint, estimated array<double>, exact array<bigint>",
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _score_batch(
    summary: ModelSummary,
    context_weight: float,
    texts: pa.RecordBatch,
    look_up: _Lookup,
) -> pa.RecordBatch:
    keys, offsets = compute_ngram_keys(texts["words"], summary.order)
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    estimated, exact = look_up(distinct_keys)
    token_index, *higher_order_indices = inverse.reshape(summary.order, -1)
    starts = offsets[:-1]

    total = summary.tokens + PSEUDO_COUNT * (summary.distinct_tokens + 1)
    counts = estimated[token_index]
    token_counts = exact[token_index]
    probability = np.minimum((counts + PSEUDO_COUNT) / total, 1)
    for ngram_index in higher_order_indices:
        context_counts = np.roll(counts, 1)
        context_counts[starts] = summary.texts
        # An n-gram cannot be more frequent than its prefix or suffix. Clamping removes many false positives.
        counts = np.minimum(estimated[ngram_index], np.minimum(counts, context_counts))
        weight = context_weight * (context_counts > 0)
        probability = (
            weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probability
        )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((token_counts + PSEUDO_COUNT) / total), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )


def _measure_corpus(documents: DataFrame) -> tuple[int, int]:
    """Return the number of texts and their total size in bytes, including 8 bytes per end-of-text key."""
    num_texts, corpus_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length(empty_if_null("text")) + 8)
    ).first()
    return num_texts, corpus_bytes or 0


def _hash_words(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    return documents.select(
        *passthrough_cols,
        F.transform(split_lowercase_words("text"), lambda word: F.xxhash64(word)).alias(
            "words"
        ),
    )


def _group_by_shard(
    keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Group ascending keys and their values into one row of list columns per shard."""
    shards, sizes = np.unique(get_shard_index(keys, shard_count), return_counts=True)
    columns = {"keys": keys.view(np.int64), **values}
    return pa.record_batch(
        {"shard": shards}
        | {
            name: to_list_array(array, sizes_to_offsets(sizes))
            for name, array in columns.items()
        }
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, partial_counts: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(
        np.concatenate(
            [keys, flatten_lists(partial_counts["keys"])[0].view(np.uint64)]
        ),
        return_inverse=True,
    )
    return keys, np.bincount(
        inverse, np.concatenate([counts, flatten_lists(partial_counts["counts"])[0]])
    ).astype(np.int64)
