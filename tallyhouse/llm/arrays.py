"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """Return the first `count` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


_LEVEL_FACTORS = odd_constants(64)


def ngram_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of size `length`, given the hashes of n-grams of size `covered`."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * _LEVEL_FACTORS[covered.bit_length()] + hashes[step:]
        covered += step
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window` values."""
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the start index of every sliding window that fits within a single row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent non-empty spans per row. Return row indices, starts and ends, sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def sum_by_row(rows: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    """Sum integer values by row index."""
    return np.bincount(rows, values, row_count).astype(np.int64)


def build_struct_lists(
    rows: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.Array:
    """Build an Arrow list of structs for each row. The field arrays must be sorted by row index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), structs
    )


def flatten_structs(lists: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into row indices and one array per requested field. Null lists are treated as empty."""
    structs = lists.flatten()
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(
        structs.field(name).to_numpy(zero_copy_only=False) for name in fields
    )
