"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017), vectorized over a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
)
from pitchlake.llm.words import hash_ngrams, split_words

SIGNATURE_SIZE = 128

_MAX_FALSE_NEGATIVE_RATE = 1e-6
_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles (A-Z lowercased) and per-text offsets.

    A text shorter than ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0
    )
    shingle_counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
    shingles = hash_ngrams(padded_hashes, width)[
        concat_ranges(sizes_to_offsets(words.counts + pad_lengths)[:-1], shingle_counts)
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], sizes_to_offsets(is_distinct)[offsets]


def _draw_value_and_swap(
    elements: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's hash value (``rank`` plus a fraction) and its Fisher-Yates swap index for that rank."""
    random_bits = mix64(elements, rank)
    swap_indices = rank + (
        (random_bits >> _FRACTION_BITS) * (SIGNATURE_SIZE - rank)
        >> (64 - _FRACTION_BITS)
    )
    return random_bits & (
        2**_FRACTION_BITS - 1
    ) | rank << _FRACTION_BITS, swap_indices.view(np.int64)


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature of ``SIGNATURE_SIZE`` slots per set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity. Each element
    permutes the slots and assigns its j-th slot a value in [j, j + 1); each slot keeps the minimum. Because an
    element uses each rank only once, the minima come from more distinct elements than with independent hashes,
    which reduces variance. A set exits early once all its slots are filled, since higher ranks cannot lower them.
    """
    signatures = np.full((len(offsets) - 1, SIGNATURE_SIZE), _EMPTY_SLOT)
    set_indices = sizes_to_parent_indices(np.diff(offsets))
    values, swap_indices = _draw_value_and_swap(elements, 0)
    np.minimum.at(
        signatures.reshape(-1), set_indices * SIGNATURE_SIZE + swap_indices, values
    )

    # Only small sets have empty slots after the first rank, so only their elements need permutation state.
    is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
    elements = elements[is_active]
    set_indices = set_indices[is_active]
    row_offsets = np.arange(len(elements)) * SIGNATURE_SIZE
    permutations = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements))
    permutations[row_offsets + swap_indices[is_active]] = 0
    for rank in range(1, SIGNATURE_SIZE):
        if not len(elements):
            break
        values, swap_indices = _draw_value_and_swap(elements, rank)
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * SIGNATURE_SIZE + permutations[row_offsets + swap_indices],
            values,
        )
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        row_offsets = row_offsets[is_active]
    return signatures


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``threshold`` is at most 1e-6, or 1 if none is."""
    valid_sizes = (
        rows
        for rows in range(1, SIGNATURE_SIZE + 1)
        if (1 - threshold**rows) ** (SIGNATURE_SIZE // rows) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` signature slots to an LSH bucket key. Bands are hashed independently."""
    num_bands = SIGNATURE_SIZE // rows_per_band
    slot_hashes = mix64(signatures + mix64(np.arange(SIGNATURE_SIZE)))
    return (
        slot_hashes[:, : num_bands * rows_per_band]
        .reshape(len(signatures), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
