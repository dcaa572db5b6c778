"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix,
    offsets,
    ranges,
    run_starts,
    split_words,
)
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

EMPTY_BIN = np.iinfo(np.uint64).max

_MAX_BANDS, _MAX_BAND_ROWS = 64, 8
# Passes are batched together as long as the batch needs at most this many hashes.
_HASH_BATCH_SIZE = 1 << 18


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if their sketches match in all ``rows`` of a band."""

    bands: int
    rows: int


def choose_banding(similarity: float, miss_rate: float) -> Banding:
    """Return the most selective banding that stays within ``miss_rate`` at the threshold."""
    for rows in range(_MAX_BAND_ROWS, 0, -1):
        band_miss_rate = max(1 - similarity**rows, miss_rate)
        bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        if bands <= _MAX_BANDS:
            break
    return Banding(bands, rows)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words has one shingle, and a text without words has none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    starts = offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], counts)] = hash_words(words)
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += padded[offset : offset + len(shingles)]
    sizes = np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def fast_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of ``size`` bins for each set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.
    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from its
    earliest pass. After ``size`` passes, each further pass maps all elements to one fixed bin, so
    every bin of a non-empty set is filled. Most sketches fill up and stop after a few passes.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    next_pass = 0
    while len(elements):
        n_passes = max(
            1,
            min(
                next_pass // 2, _HASH_BATCH_SIZE // len(elements), 2 * size - next_pass
            ),
        )
        passes = np.arange(next_pass, next_pass + n_passes, dtype=np.uint64)[:, None]
        hashed = mix(elements + (passes + 1) * GOLDEN_GAMMA)
        bins = np.where(
            passes < size, (hashed >> 40) * size >> 24, passes - size
        ).astype(np.int64)
        values = passes << 40 | hashed & (1 << 40) - 1
        np.minimum.at(
            sketches.reshape(-1), (set_ids * size + bins).ravel(), values.ravel()
        )
        is_active = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        next_pass = next_pass + n_passes
    return sketches


def band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return the LSH bucket of each set in each band."""
    size = banding.bands * banding.rows
    bin_hashes = mix(
        fast_sketches(sets, size) + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return bin_hashes.reshape(len(sets), *banding).sum(axis=2).view(np.int64)
