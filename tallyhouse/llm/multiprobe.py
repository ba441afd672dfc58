"""Gaussian (2-stable) LSH tables with query-directed probing (Datar et al., 2004; Lv et al., 2007)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, run_offsets

_BATCH_ROWS = 256


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantise random projections (`lines`) into slots of `width`; a bucket is a tuple of slots.

    Vectors are first mapped onto the unit sphere by adding one dimension (Neyshabur and Srebro, 2015).
    This reduces maximum inner product search to nearest neighbour search.
    """

    lines: np.ndarray
    shifts: np.ndarray
    # A bucket key is the dot product of its slot indices with these, so moving to an adjacent slot adds a constant.
    factors: np.ndarray
    perturbations: np.ndarray
    largest_norm: float
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        largest_norm: float,
        tables: int,
        lines: int,
        probes: int,
        seed: int,
    ) -> Self:
        """Generate random hash tables for vectors whose norm is at most `largest_norm`."""
        rng = np.random.default_rng(seed)
        return cls(
            lines=rng.standard_normal((dimensions + 1, tables * lines)),
            # The integer part leaves slot boundaries unchanged but avoids key collisions between tables.
            shifts=rng.random((tables, lines)) + rng.integers(1, 16, (tables, lines)),
            factors=rng.integers(1 << 40, size=(tables, lines)),
            perturbations=perturbation_sets(lines, probes),
            largest_norm=largest_norm,
        )

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        scaled = vectors / self.largest_norm
        slots = np.floor(
            self._positions(scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
        )
        return (slots.astype(np.int64) * self.factors).sum(axis=2)

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the keys to probe per query and table: its own bucket, then those across the nearest boundaries."""
        positions = self._positions(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        )
        slots = np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate((positions - slots, slots + 1 - positions), axis=2), axis=2
        )
        key_deltas = np.take_along_axis(
            np.hstack((-self.factors, self.factors))[None], boundary_order, axis=2
        )
        base_keys = (slots.astype(np.int64) * self.factors).sum(axis=2, keepdims=True)
        return base_keys + (
            key_deltas.astype(np.float64) @ self.perturbations.T
        ).astype(np.int64)

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index the vectors and yield, for each query, the sorted row indices found in its probed buckets."""
        keys = np.concatenate(
            [self.bucket_keys(batch) for batch in _iter_batches(vectors)]
        )
        order = np.argsort(keys, axis=None)
        members = order // keys.shape[1]
        offsets = run_offsets(keys.ravel()[order])
        buckets = keys.ravel()[order[offsets[:-1]]]
        sizes = np.diff(offsets)
        for batch in _iter_batches(queries):
            for probes in self.probe_keys(batch).reshape(len(batch), -1):
                bucket_indices = np.minimum(
                    np.searchsorted(buckets, probes), len(buckets) - 1
                )
                hits = bucket_indices[buckets[bucket_indices] == probes]
                is_candidate = np.zeros(len(vectors), bool)
                is_candidate[members[concat_ranges(offsets[hits], sizes[hits])]] = True
                yield np.flatnonzero(is_candidate)

    def _positions(
        self, vectors: np.ndarray, extra_coordinate: np.ndarray
    ) -> np.ndarray:
        projected = np.column_stack((vectors, extra_coordinate)) @ self.lines
        return projected.reshape(-1, *self.shifts.shape) / self.width + self.shifts


def perturbation_sets(lines: int, count: int) -> np.ndarray:
    """Return the `count` best perturbation sets, empty set first, as 0/1 rows indexed by boundary rank.

    The larger the sum of squared distances from the query to a set's boundaries, the less likely its
    bucket is to contain a neighbour. The expected squared distance depends only on rank, so one probe
    sequence serves all queries. Boundaries of opposite ranks share a projection and are mutually exclusive.
    """
    rank = np.arange(1, lines + 1)
    near_scores = rank * (rank + 1) / (4 * (lines + 1) * (lines + 2))
    expected_scores = np.concatenate(
        (near_scores, (1 - rank / (lines + 1) + near_scores)[::-1])
    )

    selected = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(selected) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * lines - 1 - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * lines:
            for successor in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [np.isin(np.arange(2 * lines), boundaries) for boundaries in selected],
        np.float64,
    )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BATCH_ROWS] for start in range(0, len(rows), _BATCH_ROWS)
    )
