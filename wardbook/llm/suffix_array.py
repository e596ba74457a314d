"""Build the suffix array of one shard by induced sorting (SA-IS), and its longest common prefix (LCP) array.

SA-IS follows Nong, Zhang and Chan (2009), and the permuted LCP array follows Kärkkäinen, Manzini and
Puglisi (2009).
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardbook.llm.arrays import lengths_to_offsets, ranges, run_offsets

_EMPTY_SLOT = -1
_MIN_VECTORIZED_WIDTH = 96
_MAX_COMPARISON_WIDTH = 4096
_COMPARISON_BATCH_SIZE = 2**22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols are small non-negative integers."""
    text = np.zeros(
        len(symbols) + 1, np.min_scalar_type(int(symbols.max(initial=0)) + 1)
    )
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in ``suffix_array``.

    If both suffixes are preceded by the same symbol, the value is reducible: it is one less than at the previous
    position. Only the irreducible values are computed by direct comparison.
    """
    if not len(symbols):
        return np.zeros(0, np.int32)
    predecessors = np.empty(len(symbols), np.int32)
    predecessors[suffix_array] = np.append(len(symbols), suffix_array[:-1])
    is_reducible = (predecessors[1:] > 0) & (
        symbols[:-1] == symbols.take(predecessors[1:] - 1)
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(len(symbols), np.int32)
    match_ends[irreducible] = irreducible + make_lcp_matcher(symbols)(
        irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(symbols), dtype=np.int32)


def make_lcp_matcher(symbols: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a function that computes the LCP length for pairs of suffixes.

    The empty suffix at the end of the input is allowed. Pass ``max_length`` to stop comparing at that length.
    """
    windows = sliding_window_view(
        np.append(symbols, np.zeros(_MAX_COMPARISON_WIDTH, symbols.dtype)),
        _MAX_COMPARISON_WIDTH,
    )

    def compute_lcp_lengths(
        left: np.ndarray, right: np.ndarray, max_length: int = len(symbols)
    ) -> np.ndarray:
        limits = np.minimum(len(symbols) - np.maximum(left, right), max_length)
        lengths = np.zeros(len(left), np.int64)
        active, width = np.arange(len(left)), 16
        while len(active):
            mismatches = (
                windows[left[active] + lengths[active], :width]
                != windows[right[active] + lengths[active], :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active] += np.where(is_full_match, width, first_mismatch)
            active = active[is_full_match & (lengths[active] < limits[active])]
            width = max(
                16,
                min(
                    4 * width,
                    _MAX_COMPARISON_WIDTH,
                    _COMPARISON_BATCH_SIZE // (len(active) + 1),
                ),
            )
        return np.minimum(lengths, limits)

    return compute_lcp_lengths


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``text`` with SA-IS. The text must end in a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        suffix_array = np.empty(len(text), np.int32)
        suffix_array[lengths_to_offsets(bucket_sizes)[text]] = np.arange(len(text))
        return suffix_array
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    induce = _make_induced_sorter(text, is_s_type, bucket_sizes)
    substring_order = induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    return induce(
        lms_positions[
            _sort_suffixes(_rank_lms_substrings(text, lms_positions, substring_order))
        ]
    )


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). The type of a run depends on the symbol after it."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring from one leftmost S-type (LMS) position to the next."""
    lms_index_at = np.full(len(text), _EMPTY_SLOT, np.int32)
    lms_index_at[lms_positions] = np.arange(len(lms_positions))
    sorted_lms = lms_index_at.take(substring_order)
    sorted_lms = sorted_lms[sorted_lms != _EMPTY_SLOT]
    starts = lms_positions[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[sorted_lms] + 1

    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    lengths = lengths[pairs]
    left_positions = ranges(starts[pairs], lengths)
    mismatches = text.take(left_positions) != text.take(
        left_positions + np.repeat(starts[pairs + 1] - starts[pairs], lengths)
    )
    is_new = np.ones(len(sorted_lms) - 1, bool)
    is_new[pairs] = np.logical_or.reduceat(mismatches, lengths_to_offsets(lengths)[:-1])

    ranks = lengths_to_offsets(is_new)
    reduced_text = np.empty(len(sorted_lms), np.min_scalar_type(ranks[-1]))
    reduced_text[sorted_lms] = ranks
    return reduced_text


def _make_induced_sorter(
    text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that induces the order of all suffixes from the sorted LMS suffixes."""
    bucket_ends = np.cumsum(bucket_sizes)
    # For each suffix, the bucket of the suffix that starts one position earlier, or 0 if that one has the other type.
    prev_s_buckets, prev_l_buckets = (
        np.roll(text * type_mask, 1) for type_mask in (is_s_type, ~is_s_type)
    )
    l_type_counts = np.bincount(prev_l_buckets, minlength=len(bucket_sizes))
    l_type_counts[0] = 0
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes)

    def induce(lms_suffixes: np.ndarray) -> np.ndarray:
        suffix_array = -is_l_slot.astype(np.int32)
        lms_counts = np.bincount(text[lms_suffixes], minlength=len(bucket_sizes))
        suffix_array[ranges(bucket_ends - lms_counts, lms_counts)] = lms_suffixes
        _run_induction_pass(suffix_array, prev_l_buckets, bucket_ends - bucket_sizes)

        reversed_array = np.where(is_l_slot, suffix_array, _EMPTY_SLOT)[::-1].copy()
        reversed_array[-1] = len(text) - 1
        _run_induction_pass(reversed_array, prev_s_buckets, len(text) - bucket_ends)
        return reversed_array[::-1]

    return induce


def _run_induction_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, inserting the predecessor of each suffix at the head of its bucket.

    The slots up to the next empty one are independent, so they are processed as one vectorized batch. A plain loop
    is faster for small batches, such as those within a long run of one symbol.
    """
    slots_view = memoryview(suffix_array)
    buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    position, lookahead = 0, 1024
    while position < len(suffix_array):
        batch = suffix_array[position : position + lookahead]
        first_empty = batch.argmin()
        if batch[first_empty] == _EMPTY_SLOT:
            batch = batch[:first_empty]
        lookahead = 2 * len(batch) + 1024
        if len(batch) < _MIN_VECTORIZED_WIDTH:
            for suffix in slots_view[position : position + _MIN_VECTORIZED_WIDTH]:
                if bucket := buckets_view[suffix]:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            position += _MIN_VECTORIZED_WIDTH
            continue
        targets = prev_buckets.take(batch)
        by_target = targets.argsort(kind="stable")[
            len(batch) - np.count_nonzero(targets) :
        ]
        targets = targets.take(by_target)
        offsets = run_offsets(targets)
        unique_targets = targets.take(offsets[:-1])
        counts = offsets[1:] - offsets[:-1]
        first_slots = heads.take(unique_targets)
        suffix_array[
            (first_slots - offsets[:-1]).repeat(counts) + np.arange(len(targets))
        ] = (batch.take(by_target) - 1)
        heads[unique_targets] = first_slots + counts
        position += len(batch)
