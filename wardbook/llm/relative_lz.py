"""Deduplicate passages against earlier documents using relative Lempel-Ziv parsing.

The parsing follows Kuruppu, Puglisi and Zobel (2010), applied to words instead of characters.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import lengths_to_segment_ids, ranges, window_starts
from wardbook.llm.frames import PassthroughFrame, keyed_text_columns
from wardbook.llm.repeats import (
    RepeatSearchConfig,
    remove_spans,
    find_repeated_spans,
    with_spans,
)
from wardbook.llm.suffix_array import make_lcp_matcher, build_suffix_array
from wardbook.llm.units import WordTokens

# A block's regions are parsed in lockstep, one factor per iteration, so the longest region bounds the iteration count.
_REGION_WORDS = 256


def remove_copied_passages(
    docs: DataFrame,
    min_words: int = 13,
    block_words: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are computed on the original input,
    so the first document containing a passage keeps it. Adds:

    - ``n_words`` and ``n_removed``
    - ``spans``: the maximal removed ranges, as word offsets ``start`` (inclusive) and ``end`` (exclusive)
    - ``kept_text``: the remaining words, joined by single spaces

    The corpus is partitioned into reference blocks (see ``repeats``), and each document is greedily factorized against
    every block that may contain one of its passages. Factors of at least ``min_words`` are duplicates. A greedy parse
    can split a passage, so windows crossing factor boundaries are also checked, which makes the result exact.
    ``block_words`` bounds per-task memory and doesn't affect the result.

    Null texts have no words, and texts shorter than ``min_words`` keep all their words. Long texts are split across
    blocks. Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows with a null
    id are excluded from matching. Empty input returns an empty result. Other columns pass through unless their names
    collide with an output column.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    search = RepeatSearchConfig(
        units=WordTokens,
        window=min_words,
        frame=min_words,
        gram=(min_words + 2) // 3,
        region_size=max(_REGION_WORDS, min_words),
        shard_size=block_words,
        earlier_only=True,
        in_shard=partial(_find_duplicates_in_block, min_words),
    )
    passthrough = PassthroughFrame(
        docs,
        **keyed_text_columns(id_column, text_column),
        has_id=F.col(id_column).isNotNull()
    )
    annotated_df = with_spans(
        passthrough.rows, find_repeated_spans(passthrough.rows.filter("has_id"), search)
    )
    return passthrough.deliver(
        annotated_df.withColumn("rest", remove_spans(WordTokens, "text", "spans")),
        "n_removed",
        "spans",
        n_words=F.col("rest.size"),
        kept_text=F.col("rest.kept").cast("string"),
    )


class ReferenceBlock:
    """A multi-document suffix array in which each position is matched only against documents with smaller ids."""

    def __init__(self, symbols: np.ndarray, ids: np.ndarray):
        self._match = make_lcp_matcher(symbols)
        suffix_array = build_suffix_array(symbols)
        # Among suffixes with a smaller id, the longest match is the nearest one on either side in the suffix array.
        self._sources = np.empty((2, len(suffix_array)), np.int64)
        for sources, scan_order in zip(
            self._sources, (suffix_array, suffix_array[::-1])
        ):
            sources[scan_order] = np.append(scan_order, len(suffix_array))[
                _find_previous_smaller_indices(ids[scan_order])
            ]

    def longest_matches(self, positions: np.ndarray, max_length: int) -> np.ndarray:
        """Return the length of each position's longest match in an earlier document, capped at ``max_length``."""
        lengths = self._match(
            np.tile(positions, 2), self._sources[:, positions].ravel(), max_length
        )
        return lengths.reshape(2, -1).max(axis=0)

    def factors(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse the given ranges and return each factor's position and length. Literals have length 0."""
        positions, lengths = [], []
        longest_range = int((ends - starts).max())
        while len(starts):
            positions.append(starts)
            lengths.append(self.longest_matches(starts, longest_range))
            starts = starts + np.maximum(lengths[-1], 1)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return np.concatenate(positions), np.concatenate(lengths)


def _find_duplicates_in_block(
    window: int, block: WordTokens, ids: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of windows that occur under a smaller id in this block, and of all other windows."""
    encoded_words = block.values().dictionary_encode()
    region_ids = np.arange(len(ids))
    # A unique separator after each region stops matches at the boundary and shifts all later regions by one position.
    symbols = np.insert(
        encoded_words.indices.to_numpy(),
        block.offsets[1:],
        len(encoded_words.dictionary) + region_ids,
    )
    reference = ReferenceBlock(symbols, np.repeat(ids, np.diff(block.offsets) + 1))
    positions, lengths = reference.factors(
        block.offsets[:-1] + region_ids, block.offsets[1:] + region_ids
    )

    in_factor = np.zeros(len(symbols), bool)
    in_factor[ranges(positions, np.maximum(lengths - window + 1, 0))] = True
    starts, counts = window_starts(block.offsets, window)
    shifted_starts = starts + lengths_to_segment_ids(counts)
    is_duplicate = in_factor[shifted_starts]
    boundary_windows = np.flatnonzero(~is_duplicate)
    is_duplicate[boundary_windows] = (
        reference.longest_matches(shifted_starts[boundary_windows], window) == window
    )
    return starts[is_duplicate], starts[~is_duplicate]


def _find_previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest previous smaller value, or -1, using pointer jumping."""
    nearest = np.arange(-1, len(values) - 1)
    unresolved = np.arange(1, len(values))
    while len(unresolved):
        candidates = nearest[unresolved]
        unresolved = unresolved[
            (candidates >= 0) & (values[candidates] >= values[unresolved])
        ]
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
