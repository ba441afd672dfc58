"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Strings are left-aligned and
processed column by column from right to left, inserting each column's symbols in a single batch.
Only one row index per string stays in memory between iterations. The partial BWT and LCP array
are spilled to a file that is written once and read once, sequentially.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from tallyhouse.llm.tasks import open_storage
from tallyhouse.llm.texts import Texts

END = 0


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays in suffix order. Empty suffixes sort first, and ties are broken by string index."""

    # Alphabet rank of the byte preceding each suffix, or END if the suffix is the entire string.
    symbols: np.ndarray
    # LCP length in bytes between each suffix and the previous one.
    prefixes: np.ndarray


def build_bwt(strings: Texts, work_folder: str) -> BurrowsWheelerTransform:
    """Build the BWT and LCP array, spilling to a temporary subdirectory of `work_folder`."""
    in_alphabet = np.bincount(strings.data, minlength=256) > 0
    encoded = np.cumsum(in_alphabet).astype(np.min_scalar_type(in_alphabet.sum()))[
        strings.data
    ]
    lengths = np.diff(strings.bounds)
    rows = active_ids = np.zeros(0, np.int64)
    max_len = lengths.max(initial=0)
    with _open_spill_store(work_folder) as spill:
        spill.write(
            BurrowsWheelerTransform(
                *(
                    np.zeros(len(strings), dtype)
                    for dtype in (encoded.dtype, np.min_scalar_type(max_len))
                )
            )
        )
        for column in reversed(range(max_len)):
            # A string becomes active at its last column. Until then, its empty-suffix row holds END.
            new_ids = np.flatnonzero(lengths == column + 1)
            bwt = spill.read()
            bwt.symbols[new_ids] = encoded[strings.bounds[new_ids] + column]
            rows, prev_lcp, next_lcp = _extend_suffixes(
                bwt, np.concatenate((new_ids, rows))
            )
            order = np.argsort(rows)
            rows, active_ids = rows[order], np.concatenate((new_ids, active_ids))[order]
            symbols = (
                encoded[strings.bounds[active_ids] + column - 1] if column else END
            )
            spill.write(
                _insert_suffixes(bwt, rows, symbols, prev_lcp[order], next_lcp[order])
            )
        return spill.read()


def suffix_array(bwt: BurrowsWheelerTransform, strings: Texts) -> np.ndarray:
    """Return each suffix's start offset in `strings.data` by following the LF mapping from each string's end."""
    symbol_order = np.argsort(bwt.symbols, kind="stable")
    lf_mapping = np.empty_like(symbol_order)
    lf_mapping[symbol_order] = np.arange(len(symbol_order))
    starts = np.empty_like(symbol_order)
    rows = np.arange(len(strings))
    positions = strings.bounds[1:]
    while len(rows):
        starts[rows] = positions
        is_active = bwt.symbols[rows] != END
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return starts


def _extend_suffixes(
    bwt: BurrowsWheelerTransform, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend suffixes left by one symbol, returning their new rows and their LCPs with both neighbours.

    `rows` must be ascending. The neighbours of `cS` extend the nearest rows before and after `S` with
    symbol `c`. Each new LCP is one more than the minimum LCP between that row and `S`.
    """
    symbols = bwt.symbols[rows]
    symbol_order = np.argsort(bwt.symbols, kind="stable")
    is_extended = np.zeros(len(symbol_order), bool)
    is_extended[rows] = True
    ranks = np.empty_like(rows)
    ranks[np.argsort(symbols, kind="stable")] = np.flatnonzero(
        is_extended.take(symbol_order)
    )

    prev_rows = symbol_order.take(ranks - 1, mode="clip")
    next_rows = symbol_order.take(ranks + 1, mode="clip")
    # END rows, one per inactive string, rank first but do not produce an extended suffix.
    return (
        ranks + len(rows),
        _extended_lcp(bwt, prev_rows, rows),
        _extended_lcp(bwt, rows, next_rows),
    )


def _extended_lcp(
    bwt: BurrowsWheelerTransform, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    same_symbol = (start_rows < end_rows) & (
        bwt.symbols[start_rows] == bwt.symbols[end_rows]
    )
    min_lcp = bwt.prefixes[end_rows]
    non_adjacent = np.flatnonzero(same_symbol & (start_rows + 1 < end_rows))
    range_bounds = np.column_stack(
        (start_rows[non_adjacent] + 1, end_rows[non_adjacent])
    ).ravel()
    min_lcp[non_adjacent] = np.minimum(
        min_lcp[non_adjacent], np.minimum.reduceat(bwt.prefixes, range_bounds)[::2]
    )
    return (min_lcp + 1) * same_symbol


def _insert_suffixes(
    bwt: BurrowsWheelerTransform,
    rows: np.ndarray,
    symbols: np.ndarray | int,
    prev_lcp: np.ndarray,
    next_lcp: np.ndarray,
) -> BurrowsWheelerTransform:
    size = len(bwt.symbols) + len(rows)
    is_existing = np.ones(size, bool)
    is_existing[rows] = False
    merged = BurrowsWheelerTransform(
        np.empty(size, bwt.symbols.dtype), np.empty(size, bwt.prefixes.dtype)
    )
    merged.symbols[is_existing], merged.prefixes[is_existing] = bwt
    merged.symbols[rows], merged.prefixes[rows] = symbols, prev_lcp
    has_next = rows + 1 < size
    merged.prefixes[rows[has_next] + 1] = next_lcp[has_next]
    return merged


class _SpillStore:
    """Spills the partial BWT to a file between iterations. Each file is deleted once it has been read."""

    def __init__(self, filesystem: FileSystem, folder: str) -> None:
        self._storage = filesystem
        self._folder = folder
        self._step = 0
        self._layout = []

    def write(self, bwt: BurrowsWheelerTransform) -> None:
        self._step += 1
        self._layout = [(len(array), array.dtype) for array in bwt]
        with self._storage.open_output_stream(
            f"{self._folder}/{self._step}", compression=None
        ) as stream:
            for array in bwt:
                stream.write(array)

    def read(self) -> BurrowsWheelerTransform:
        path = f"{self._folder}/{self._step}"
        bwt = BurrowsWheelerTransform(
            *(np.empty(size, dtype) for size, dtype in self._layout)
        )
        with self._storage.open_input_stream(path, compression=None) as stream:
            if any(
                stream.readinto(array) < array.nbytes for array in bwt if len(array)
            ):
                raise OSError(f"{path} ends too early")
        self._storage.delete_file(path)
        return bwt


@contextmanager
def _open_spill_store(work_folder: str) -> Iterator[_SpillStore]:
    filesystem, base_path = open_storage(work_folder)
    spill_folder = f"{base_path}/transform-{uuid4().hex}"
    filesystem.create_dir(spill_folder)
    try:
        yield _SpillStore(filesystem, spill_folder)
    finally:
        filesystem.delete_dir(spill_folder)
