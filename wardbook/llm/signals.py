"""Compute the document-level signals used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wardbook.llm.arrays import (
    covered,
    search_sorted_hashes,
    hash_ngrams,
    positions_to_segment_ids,
    lengths_to_segment_ids,
    mix64,
    segment_sums,
    window_starts,
)
from wardbook.llm.batches import make_text_udf, build_struct_array
from wardbook.llm.units import WordTokens, hash_slices

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_REPEAT_WINDOW = 3

SIGNALS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
]


def compute_text_signals(text_column: str) -> Column:
    """Return a struct column of ``SIGNALS``, all 0 for a null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines that contain a word
    are counted; ``n_dup_lines`` is the number that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once in the text, including the first occurrence.
    """
    return make_text_udf(
        _compute_signals_batch, ", ".join(f"{name} long" for name in SIGNALS)
    )(text_column)


def _compute_signals_batch(texts: pa.Array) -> pa.Array:
    words = WordTokens(texts)
    is_char_start = words.in_word & (words.data & 0xC0 != 0x80)
    class_flags = np.zeros(256, np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES.values()):
        class_flags[list(characters.encode())] |= 1 << bit
    class_flags = class_flags.take(words.data)
    n_lines, n_distinct_lines = _count_lines(words)
    return build_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=segment_sums(is_char_start, words.text_offsets),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        **{
            name: segment_sums(class_flags >> bit & 1, words.text_offsets)
            for bit, name in enumerate(_CHARACTER_CLASSES)
        },
    )


def _count_lines(words: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_ids = positions_to_segment_ids(words.text_offsets, starts)
    num_texts = len(words.offsets) - 1
    _, first_indices = np.unique(
        hash_slices(words.data, starts, ends - starts) + mix64(text_ids),
        return_index=True,
    )
    return np.bincount(text_ids, minlength=num_texts), np.bincount(
        text_ids[first_indices], minlength=num_texts
    )


def _count_repeated_words(words: WordTokens) -> np.ndarray:
    starts, counts = window_starts(words.offsets, _REPEAT_WINDOW)
    ngram_hashes = hash_ngrams(words.symbols(), _REPEAT_WINDOW)[starts] + mix64(
        lengths_to_segment_ids(counts)
    )
    sorted_hashes = np.sort(ngram_hashes)
    repeated_indices, _ = search_sorted_hashes(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], ngram_hashes
    )
    return segment_sums(
        covered(starts[repeated_indices], _REPEAT_WINDOW, len(words.starts)),
        words.offsets,
    )
