"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

`rand(seed)` depends on partitioning, so its output can change with cluster size or task
retries. Hashing the row key gives each row the same values regardless of partitioning.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_ntz_literal, subtract_interval
from tillbook.schema import MONEY

_DOUBLE_STEPS = 2**53


class RowRandom:
    """Random values for the row identified by `key`. Different salts give independent values."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in [0, `bound`)."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._key), F.lit(bound)
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return self.below(salt, high - low + 1) + low

    def fraction(self, salt: str) -> Column:
        """Return a random double in [0, 1)."""
        return self.below(salt, _DOUBLE_STEPS) / _DOUBLE_STEPS

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(1 - self.fraction(f"{salt} radius")) * -2)
        return radius * F.cos(self.fraction(f"{salt} angle") * math.tau) * stddev + mean

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(word_array(values), self.below(salt, len(values)).cast("int"))

    def amount(self, salt: str, low: Decimal | int, high: Decimal | int) -> Column:
        """Return a random amount from `low` to `high`, inclusive, with cent precision."""
        cents = self.between(salt, int(low * 100), int(high * 100))
        return (cents * F.expr("0.01")).cast(MONEY)

    def moment(self, salt: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp from `start` to `end`, inclusive, in one-second steps."""
        seconds = self.between(salt, 0, int((end - start).total_seconds()))
        return subtract_interval(timestamp_ntz_literal(end), 0, seconds)


def word_array(words: Sequence[str]) -> Column:
    """Build an array literal from strings, which must not contain newlines."""
    return F.split(F.lit("\n".join(words)), "\n")
