"""Shared NumPy utilities for hashing and ragged arrays.

A ragged array is a flat array plus ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer pair, broadcasting the arrays against each other."""
    return mix64(
        first.astype(np.uint64) + mix64((second.astype(np.uint64) + 1) * GOLDEN_GAMMA)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, vectorized over short spans in eight-byte steps."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    sizes = ends - starts
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_chunks + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each index, truncated at the array's end."""
    window_hashes = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        window_hashes[:-step] *= GOLDEN_GAMMA
        window_hashes[:-step] += hashes[step:]
    return mix64(window_hashes)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each ragged row along the last axis, returning 0 for empty rows."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[..., is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    return sums
