"""Tokenize a text column into a flat sequence of bytes or words. Null texts are treated as empty."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    ranges,
    mix64,
    segment_sums,
)
from wardbook.llm.batches import build_list_array, whole

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array whose values have the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class ByteTokens:
    """The UTF-8 bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = whole(texts.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def symbols(self) -> np.ndarray:
        """Return the integer value of each byte."""
        return self.data

    def bounds(
        self, start_indices: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the ``count`` bytes at each start index."""
        return start_indices, start_indices + count

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return each of the given byte ranges as a binary value."""
        return pa.array(
            [
                self.data[start : start + count].tobytes()
                for start, count in zip(start_indices, counts)
            ],
            pa.binary(),
        )

    def keeping(self, keep_mask: np.ndarray) -> pa.Array:
        """Return each text with only the bytes selected by ``keep_mask``."""
        return to_binary_array(
            self.data[keep_mask], segment_sums(keep_mask, self.offsets)
        )


class WordTokens:
    """The words of a batch of texts. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Each text in ``data`` is terminated by a line feed, and ``text_offsets``
    holds the byte offsets of the texts. ``in_word`` is a mask of the bytes that belong to words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable = not_white_space,
    ):
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = ByteTokens(
            pc.binary_join_element_wise(
                texts.cast(pa.large_binary()).fill_null(b""), empty, line_feed
            )
        )
        self.data = terminated.data
        self.text_offsets = terminated.offsets
        self.in_word = is_word_byte(self.data)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def values(self) -> pa.Array:
        """Return the words as binary values."""
        return to_binary_array(self.data[self.in_word], self.ends - self.starts)

    def bounds(
        self, start_indices: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the ``count`` words at each start index."""
        return self.starts[start_indices], self.ends[start_indices + count - 1]

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return each of the given word ranges, joined by single spaces."""
        return pc.binary_join(
            build_list_array(self.values().take(ranges(start_indices, counts)), counts),
            b" ",
        )

    def keeping(self, keep_mask: np.ndarray) -> pa.Array:
        """Return each text with only the words selected by ``keep_mask``, joined by single spaces."""
        return pc.binary_join(
            build_list_array(
                self.values().filter(keep_mask), segment_sums(keep_mask, self.offsets)
            ),
            b" ",
        )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)

    long_slices = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_slices] - 1) >> 3
    chunk_offsets = 8 * ranges(np.ones(len(long_slices), np.int64), chunk_counts)
    chunk_lengths = np.minimum(
        np.repeat(lengths[long_slices], chunk_counts) - chunk_offsets, 8
    )
    tail_chunks = (
        uint64_view[np.repeat(starts[long_slices], chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[chunk_lengths]
    )
    tail_chunks = mix64(
        tail_chunks + chunk_offsets.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    hashes[long_slices] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
    )
    return mix64(hashes)
