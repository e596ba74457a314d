"""Deterministic pseudorandom columns derived from a seed and the row ID.

``rand(seed)`` depends on partitioning, so a retried task or another branch of the query plan could see different
values. Hashing the ID gives the same result on every evaluation, so the values are safe to use as join keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import first_match


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate random columns for a table. The same name repeats a sample; different names give independent ones."""

    seed: int
    table: str

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{self.table}:{name}"), "id")
        return F.shiftrightunsigned(row_hash, 11) / float(2**53)

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.fraction(name) < probability

    def between(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + F.floor(self.fraction(name) * (high - low + 1))

    def one_of(self, name: str, values: Sequence[Any]) -> Column:
        """Sample uniformly from ``values``."""
        return F.get(
            F.lit(list(values)), self.between(name, 0, len(values) - 1).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.fraction(name) * sum(weights.values())
        cum_weights = accumulate(weights.values())
        return first_match(
            ((sample < bound, value) for value, bound in zip(weights, cum_weights)),
            list(weights)[-1],
        )
