"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). FTRL is sequential, so shards of examples
are trained in parallel and their states are averaged after each epoch (McDonald, Hall and Mann, "Distributed Training
Strategies for the Structured Perceptron", 2010). Shard assignment and example order are hash-based, so the model is
deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import compute_ngram_keys, iter_row_slices, prepare_workers
from quayside.llm.expressions import find_all
from quayside.session import checkpoint

# A run of letters and digits, or a run of ASCII punctuation.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_TOKENS_PER_BATCH = 1 << 17
# Each threshold is an indicator feature, set when a text has fewer tokens. The last is always set and acts as the bias.
_LENGTH_BINS = np.array([4, 8, 16, 32, 64, np.inf])


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the quality classifier.

    ``max_labels`` caps the number of labelled training documents; larger sets are sampled by a hash of ``doc_id``.
    ``alpha`` and ``beta`` control the FTRL learning rate, and ``l1`` and ``l2`` control regularisation.
    """

    order: int = 2
    hash_bits: int = 18
    max_labels: int = 40_000
    labels_per_shard: int = 5_000
    epochs: int = 6
    alpha: float = 4.0
    beta: float = 0.3
    l1: float = 0.5
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash bucket, for n-grams of length up to ``order``."""

    weights: np.ndarray
    order: int


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 is good, 0 is bad) from ``text`` alone, joining on ``doc_id``.

    Labels with a null ``doc_id`` or ``quality`` are dropped, and multiple labels for a document are averaged. Duplicate
    documents count once. With no training examples, the model scores every text 0.5.
    """
    prepare_workers(documents.sparkSession)
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = checkpoint(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_labels)
    )
    num_shards = max(1, math.ceil(sampled_labels.count() / settings.labels_per_shard))
    example_hash = F.xxhash64("doc_id", "text")
    examples = checkpoint(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.pmod(example_hash, num_shards).alias("shard"),
            example_hash.alias("turn"),
            "label",
            _hash_tokens().alias("tokens"),
        )
        .dropDuplicates(["turn"])
        .repartitionById(num_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "turn")
    )
    state = np.zeros((2, 1 << settings.hash_bits))
    for _ in range(settings.epochs):
        state = _train_epoch(examples, state, settings)
    return QualityModel(_compute_ftrl_weights(*state, settings), settings.order)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good quality. Null text is scored as an empty string.

    Returns one row per input row, including duplicates. Other columns pass through unchanged, including nulls, and
    an existing ``score`` column is overwritten. Empty input returns an empty DataFrame.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = broadcast_model.value.weights
        order = broadcast_model.value.order
        for batch in batches:
            for row_slice in iter_row_slices(batch, _TOKENS_PER_BATCH):
                buckets, values, offsets = _extract_features(
                    batch[row_slice], order, len(weights)
                )
                yield pa.array(
                    _sigmoid(np.add.reduceat(weights[buckets] * values, offsets[:-1]))
                )

    return documents.withColumn("score", predict_probability(_hash_tokens()))


def _hash_tokens() -> Column:
    return F.transform(find_all("text", _TOKEN_PATTERN), lambda token: F.hash(token))


def _extract_features(
    token_hashes: pa.Array, order: int, bucket_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in CSR form: bucket indices, values and row offsets. No row is empty.

    An n-gram's value is the square root of its relative frequency, so text length only affects the length features in
    the first buckets. The next bucket is reserved for consecutive repeats of any token.
    """
    ngram_keys, offsets = compute_ngram_keys(token_hashes, order)
    lengths = np.diff(offsets)
    repeat_indices = np.repeat(
        np.arange(len(lengths)) * bucket_count + len(_LENGTH_BINS), lengths
    )
    is_repeat = ngram_keys[0] == np.roll(ngram_keys[0], 1)
    is_repeat[offsets[:-1]] = False
    ngram_indices = [
        repeat_indices
        + 1
        + (keys % np.uint64(bucket_count - len(_LENGTH_BINS) - 1)).view(np.int64)
        for keys in ngram_keys
    ]
    length_rows, length_buckets = np.nonzero(lengths[:, None] < _LENGTH_BINS)
    flat_indices = np.concatenate(
        [
            length_rows * bucket_count + length_buckets,
            repeat_indices[is_repeat],
            *ngram_indices,
        ]
    )
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(unique_indices, bucket_count)
    values = np.where(buckets < len(_LENGTH_BINS), 1, np.sqrt(counts / lengths[rows]))
    return buckets, values, np.searchsorted(rows, np.arange(len(offsets)))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Train each shard for one epoch from ``state`` and return the mean of the resulting states.

    One state per shard is collected to the driver; the shard count is the minimum that the settings allow.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_states: dict[int, np.ndarray] = {}
        for batch in batches:
            for row_slice in iter_row_slices(batch["tokens"], _TOKENS_PER_BATCH):
                buckets, values, offsets = _extract_features(
                    batch["tokens"][row_slice], settings.order, 1 << settings.hash_bits
                )
                for i, example in enumerate(
                    batch[row_slice].select(["shard", "label"]).to_pylist()
                ):
                    if example["shard"] not in shard_states:
                        shard_states[example["shard"]] = broadcast_state.value.copy()
                    feature_slice = slice(offsets[i], offsets[i + 1])
                    _ftrl_update(
                        shard_states[example["shard"]],
                        buckets[feature_slice],
                        values[feature_slice],
                        example["label"],
                        settings,
                    )
        for shard, shard_state in shard_states.items():
            yield pa.record_batch(
                {"shard": [shard], "state": [shard_state.astype(np.float32).tobytes()]}
            )

    state_rows = sorted(
        examples.mapInArrow(train_partition, "shard bigint, state binary").collect()
    )
    broadcast_state.destroy()
    states = [
        np.frombuffer(row.state, np.float32).reshape(state.shape) for row in state_rows
    ]
    return np.mean(states or [state], axis=0, dtype=np.float64)


def _ftrl_update(
    state: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: float,
    settings: TrainingSettings,
) -> None:
    """Apply one FTRL step in place. ``state`` holds the per-bucket sums of adjusted and squared gradients."""
    adjusted_grad_sum, squared_grad_sum = state[:, buckets]
    weights = _compute_ftrl_weights(adjusted_grad_sum, squared_grad_sum, settings)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    sigma = (
        np.sqrt(squared_grad_sum + gradient**2) - np.sqrt(squared_grad_sum)
    ) / settings.alpha
    state[:, buckets] = (
        adjusted_grad_sum + gradient - sigma * weights,
        squared_grad_sum + gradient**2,
    )


def _compute_ftrl_weights(
    adjusted_grad_sum: np.ndarray,
    squared_grad_sum: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """Return the closed-form FTRL weights that minimise the regularised loss for the accumulated gradients."""
    soft_thresholded = (
        np.clip(adjusted_grad_sum, -settings.l1, settings.l1) - adjusted_grad_sum
    )
    return soft_thresholded / (
        (settings.beta + np.sqrt(squared_grad_sum)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
