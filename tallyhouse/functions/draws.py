"""Deterministic pseudorandom expressions.

Each value is a hash of a seed, a label and the row key. Unlike `rand()`, it does not depend on row
order, partitioning or other rows, so task retries produce the same values.
"""

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from tallyhouse.functions.columns import Value, literal

DEFAULT_SEED = 42


class RandomDraws:
    """Builds random-value SQL expressions for rows identified by the `key` columns.

    Draws with different labels or key columns are independent. Bounds can be numbers or SQL expressions.
    """

    def __init__(self, *key: str, seed: int = DEFAULT_SEED):
        self.key = key
        self.seed = seed

    def ticket(self, label: str) -> str:
        """Return a seeded 64-bit hash of the row key, usable as a random sort key."""
        columns = ", ".join(self.key)
        return f"xxhash64(xxhash64({self.seed:d}L, {literal(label)}, {literal(columns)}), {columns})"

    def fraction(self, label: str) -> str:
        """Return a uniform random value in [0, 1)."""
        return f"(shiftrightunsigned({self.ticket(label)}, 11) / {2**53}D)"

    def chance(self, label: str, probability: float) -> str:
        """Return a predicate that is true with the given probability."""
        return f"({self.fraction(label)} < {literal(probability)})"

    def number(self, label: str, low: float | str, high: float | str) -> str:
        """Return a uniform random double between `low` and `high`."""
        return f"({low} + (({high}) - ({low})) * {self.fraction(label)})"

    def integer(self, label: str, low: int | str, high: int | str) -> str:
        """Return a uniform random integer between `low` and `high`, inclusive."""
        return f"({low} + pmod({self.ticket(label)}, ({high}) - ({low}) + 1))"

    def sample(self, label: str, count: str, size: str) -> str:
        """Sample an array of min(`count`, `size`) distinct integers from 1 to `size`, in random order.

        Uses Floyd's algorithm, which takes one step per sampled value regardless of population size.
        """
        item_draws = RandomDraws(*self.key, "number", seed=self.seed)
        pick = item_draws.integer(label, 1, "number")
        merge_fn = f"(taken, number) -> array_append(taken, if(array_contains(taken, {pick}), number, {pick}))"
        upper_bounds = (
            f"slice(sequence(greatest(0L, {size} - {count}), {size}), 2, INT({count}))"
        )
        picks = f"aggregate({upper_bounds}, CAST(array() AS ARRAY<BIGINT>), {merge_fn})"
        return f"sort_array(transform({picks}, number -> struct({item_draws.ticket(f'{label} order')}, number AS n))).n"

    def time(self, label: str, earliest: datetime, latest: datetime) -> str:
        """Return a uniform random timestamp between the inclusive bounds, at one-second resolution."""
        seconds = self.integer(label, 0, int((latest - earliest).total_seconds()))
        return f"timestampadd(SECOND, {seconds}, {literal(earliest)})"

    def weighted(self, label: str, weights: Mapping[Value, float]) -> str:
        """Choose a key from `weights` with probability proportional to its weight."""
        if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
            raise ValueError(
                f"weights must not be negative or all zero: {dict(weights)}"
            )
        cum_weights = list(accumulate(weights.values()))
        branches = " ".join(
            f"WHEN {self.chance(label, cum_weight / cum_weights[-1])} THEN {literal(value)}"
            for value, cum_weight in zip(weights, cum_weights, strict=True)
        )
        return f"CASE {branches} END"
