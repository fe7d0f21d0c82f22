"""A Bloom filter that stores counts on a logarithmic scale.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A key whose count is quantised to level q is
inserted as the q members (key, 1) to (key, q), and a lookup probes these until the first miss. Most n-grams are rare,
so the average key needs little more than one member. A level is never underestimated, and is overestimated by d with
a probability of about ``2 ** -(hashes * d)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quayside.llm.batches import mix_hash64


def get_shard_index(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, splitting the key space into ``shard_count`` equal ranges."""
    return _scale_to_range(keys, np.uint64(shard_count))


@dataclass(frozen=True)
class LogFrequencyBloomFilter:
    """Builds and queries filters, using ``hashes`` bits per member and a factor of ``base`` between levels."""

    hashes: int = 6
    base: float = 2.0

    def __post_init__(self) -> None:
        if self.hashes < 1 or self.base <= 1:
            raise ValueError("A filter needs at least one hash and a base above 1")

    @cached_property
    def _least_counts(self) -> np.ndarray:
        """The minimum count of each level, starting at level 0."""
        return np.unique(
            [
                0,
                *np.ceil(
                    self.base ** np.arange(math.ceil(64 / math.log2(self.base)) + 2.0)
                ),
            ]
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a packed bit array for distinct keys and their counts, sized so that about half of its bits are set."""
        levels = np.searchsorted(self._least_counts, counts, "right") - 1
        bits = np.zeros(
            64 * (1 + math.ceil(levels.sum() * self.hashes / math.log(2) / 64)), bool
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for position in self._positions(keys, level, np.uint64(len(bits))):
                bits[position] = True
        return np.packbits(bits, bitorder="little")

    def read(
        self, filters: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level.

        ``filters`` holds the concatenated bytes of one filter per shard, and ``offsets`` holds their boundaries.
        """
        shards = get_shard_index(keys, len(offsets) - 1)
        shard_bits = (8 * np.diff(offsets)).astype(np.uint64)
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        for level in range(1, len(self._least_counts) - 1):
            active_keys = keys[active]
            filter_starts = offsets[shards[active]]
            num_bits = shard_bits[shards[active]]
            is_member = np.ones(len(active), np.uint8)
            for position in self._positions(active_keys, level, num_bits):
                is_member &= filters.take(filter_starts + (position >> 3)) >> (
                    position.astype(np.uint8) & 7
                )
            active = active[is_member.view(bool)]
            if not len(active):
                break
            levels[active] = level
        return (self._least_counts[levels] + self._least_counts[levels + 1] - 1) / 2

    def _positions(
        self, keys: np.ndarray, level: int, num_bits: np.ndarray | np.uint64
    ) -> Iterator[np.ndarray]:
        """Yield the bit positions of each (key, level), all derived from one hash (Kirsch and Mitzenmacher, 2006)."""
        probe = mix_hash64(keys + np.uint64(level))
        step = probe << 32
        for _ in range(self.hashes):
            yield _scale_to_range(probe, num_bits)
            probe += step


def _scale_to_range(keys: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """Map unsigned 64-bit keys monotonically onto ``range(size)`` without division, for a size up to 2 ** 32."""
    scaled = keys >> 32
    scaled *= size
    scaled >>= 32
    return scaled.view(np.int64)
