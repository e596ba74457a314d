"""NumPy helpers for ragged arrays in Arrow's list layout: a flat values array split into segments by offsets."""

from collections.abc import Callable

import numpy as np

# SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_to_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ID of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every sliding window that fits within a segment, and the window count per segment."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return ranges(offsets[:-1], counts), counts


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def covered(starts: np.ndarray, window_size: int, total_length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by windows beginning at ``starts``. Meant for short windows."""
    mask = np.zeros(total_length, bool)
    for offset in range(window_size):
        mask[starts + offset] = True
    return mask


def search_sorted_hashes(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in the sorted ``keys``, returning the indices of the matches in ``queries`` and in ``keys``.

    Most queries are expected to miss, so a bitmap of the keys' low bits prefilters them before the binary search.
    """
    low_bits_mask = np.uint64((1 << min((16 * len(keys)).bit_length(), 24)) - 1)
    bitmap = np.zeros(int(low_bits_mask) + 1, bool)
    bitmap[(keys & low_bits_mask).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(queries & low_bits_mask).view(np.int64)])
    key_indices = np.minimum(np.searchsorted(keys, queries[candidates]), len(keys) - 1)
    is_match = keys[key_indices] == queries[candidates]
    return candidates[is_match], key_indices[is_match]


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every n-gram in ``symbols``."""

    def combine(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        return left * np.uint64(pow(GOLDEN_RATIO_64, shift, 2**64)) + right

    return _reduce_windows(symbols.astype(np.uint64, copy=False), ngram_size, combine)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    return _reduce_windows(
        values, window_size, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window with ``combine``, in O(log window_size) passes."""
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        values = combine(values[:-shift], values[shift:], shift)
        width += shift
    return values
