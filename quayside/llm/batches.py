"""Helpers for processing Arrow batches of strings and lists within a task, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quayside.session import ship_library

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size, unless it is already configured.

    By default a batch holds up to 64 MiB of documents, and each task keeps several copies of it off-heap.
    """
    ship_library(spark)
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, None) or "8m"
    )


def iter_row_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of non-null strings or lists, each about ``target_size`` bytes or elements. Rows are never split.

    Unused Arrow memory is released to the OS after the last slice. Spark reuses workers across stages, so an idle
    worker would otherwise retain its peak allocation.
    """
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    sizes = (
        pc.binary_length(values) if is_string else pc.list_value_length(values)
    ).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    yield from (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    )
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of non-null numeric lists, and the offsets of the lists."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. The inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings, and the offsets of the strings."""
    large_strings = texts.cast(pa.large_string())
    _, offset_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes unsigned 64-bit keys uniformly."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def compute_ngram_keys(
    token_hashes: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the 64-bit key of the n-gram ending at each token, for n from 1 to ``order``, and the text offsets.

    An end-of-text token is appended to every text, so none is empty. N-grams that extend before the start of a text
    are padded.
    """
    hashes, offsets = flatten_lists(token_hashes)
    end_of_text, padding = 1 << 62, 1 << 61
    tokens = mix_hash64(
        np.insert(hashes.astype(np.int64), offsets[1:], end_of_text).view(np.uint64)
    )
    offsets = offsets + np.arange(len(offsets))
    keys = [tokens]
    for _ in range(order - 1):
        history = np.roll(keys[-1], 1)
        history[offsets[:-1]] = padding + len(keys)
        keys.append(mix_hash64(mix_hash64(history) + tokens))
    return keys, offsets
