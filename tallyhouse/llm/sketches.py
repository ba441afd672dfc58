"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    odd_constants,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    window_starts,
)
from tallyhouse.llm.texts import Texts

EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


class PackedSets(NamedTuple):
    """Sets stored in one flat array. Set `i` is `elements[bounds[i]:bounds[i + 1]]`, sorted ascending."""

    elements: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: Texts, shingle_size: int) -> PackedSets:
    """Return the distinct 64-bit hashes of each text's lower-cased word shingles.

    A text with at least one word but fewer than `shingle_size` yields a single shingle.
    """
    words = texts.lowered().words()
    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    starts = window_starts(padded_offsets, shingle_size)
    shingles = ngram_hashes(padded_hashes, shingle_size)[starts]
    offsets = np.searchsorted(starts, padded_offsets)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return PackedSets(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def similarity_sketches(sets: PackedSets, num_bins: int) -> np.ndarray:
    """Compute a sketch per set. Two sets match in each bin with probability equal to their Jaccard similarity.

    Each round hashes all elements into random bins, and each bin keeps the minimum hash from the first
    round that hit it. After `num_bins` rounds, each further round targets a single bin, which guarantees
    that every bin of a non-empty set is filled. A set is skipped once its sketch is full, which takes
    one or two rounds for a long text.
    """
    sketches = np.full((len(sets.bounds) - 1, num_bins), EMPTY_BIN, np.uint64)
    set_sizes = np.diff(sets.bounds)
    unfilled = np.flatnonzero(set_sizes)
    elements = sets.elements
    bin_offsets = offsets_to_row_indices(sets.bounds) * num_bins
    for round_idx, salt in enumerate(odd_constants(2 * num_bins)):
        if not len(unfilled):
            break
        hashes = mix64(elements ^ salt)
        bins = (
            hashes.astype(np.uint32).astype(np.int64) * num_bins >> 32
            if round_idx < num_bins
            else round_idx - num_bins
        )
        np.minimum.at(
            sketches.ravel(),
            bin_offsets + bins,
            hashes >> _ROUND_BITS | round_idx << 64 - _ROUND_BITS,
        )
        has_empty_bins = sketches[unfilled].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, set_sizes[unfilled])
            unfilled = unfilled[has_empty_bins]
            elements = elements[is_active]
            bin_offsets = bin_offsets[is_active]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into `num_bands` equal LSH bands and return one hash per band."""
    count, size = sketches.shape
    return mix64(
        (sketches * odd_constants(size))
        .reshape(count, num_bands, size // num_bands)
        .sum(axis=2)
    ).view(np.int64)
