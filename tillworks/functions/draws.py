"""Deterministic pseudorandom values derived from a seed, a stream name and the row number.

Unlike ``rand(seed)``, these values do not depend on partitioning, so task retries and different
cluster sizes produce the same rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

from tillworks.functions.numbers import HUNDREDTH

DOUBLE_PRECISION_BITS = 53


@dataclass(frozen=True)
class RandomDraws:
    """Random value generator keyed on the ``row_number`` column. Each ``name`` selects an independent stream."""

    seed: int
    row_number: str

    def uniform(self, name: str) -> Column:
        """Sample a uniform double in [0, 1)."""
        row_hash = xxhash64(
            lit(f"{self.seed}:{self.row_number}:{name}"), self.row_number
        )
        return shiftrightunsigned(row_hash, 64 - DOUBLE_PRECISION_BITS) / float(
            2**DOUBLE_PRECISION_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer in [``low``, ``high``] by rounding a uniform value, so both endpoints have half weight."""
        return floor(self.uniform(name) * (high - low) + 0.5) + low

    def money(self, name: str, low: int, high: int) -> Column:
        """Sample a uniform amount from ``low`` to ``high`` in whole cents."""
        return self.integer(name, low * 100, high * 100) * lit(HUNDREDTH)

    def choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a key of ``probabilities``, using its value as the probability."""
        sample = self.uniform(name)
        thresholds = list(accumulate(probabilities.values()))[:-1]
        index = sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), lit(0)
        )
        return lit(list(probabilities))[index]
