"""Deterministic pseudorandom values.

Each value is a hash of a seed, a salt and a key. It doesn't depend on partitioning or row order, so a task that is
retried after an executor loss produces the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 53


@dataclass(frozen=True)
class KeyedRandom:
    """Generates independent random values per ``key``. Use a different ``salt`` for each value in the same row."""

    key: Column
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key),
                F.lit(high - low + 1),
            )
            + low
        )

    def chance(self, salt: str, probability: float) -> Column:
        return self.integer(salt, 0, _RESOLUTION - 1) < int(probability * _RESOLUTION)

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def uuid(self, salt: str) -> Column:
        """Return a string formatted as a version 4 UUID."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:{salt}:"), self.key.cast("string")))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )
