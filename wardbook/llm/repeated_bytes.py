"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in a corpus."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import lengths_to_segment_ids, run_offsets, window_starts
from wardbook.llm.frames import DOCUMENT_KEY, PassthroughFrame, keyed_text_columns
from wardbook.llm.repeats import (
    RepeatSearchConfig,
    covered,
    is_shared_across_documents,
    remove_spans,
    find_repeated_spans,
    with_spans,
)
from wardbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from wardbook.llm.units import ByteTokens, WordTokens
from wardbook.sources.files import materialize


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_shared_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a single document. Matches are computed on the
    original input and may overlap, but never cross document boundaries. Adds:

    - ``n_bytes`` and ``n_removed``
    - ``spans``: the maximal removed ranges, as byte offsets ``start`` (inclusive) and ``end`` (exclusive)
    - ``kept_bytes``: the remaining bytes. A span may split a multi-byte character.
    - ``kept_text``: ``kept_bytes`` as valid UTF-8, with partial characters replaced by U+FFFD

    A duplicate passage of many short words can be shorter than ``min_bytes``, in which case it is kept. If
    ``min_shared_words`` is set, every sequence of that many words shared with another document is reported, whether or
    not it is removed. Words are split on ASCII whitespace and compared without normalization. This runs a second
    search, removes no additional text, and adds:

    - ``shared_spans``: the maximal shared ranges, as word offsets ``start`` (inclusive) and ``end`` (exclusive)
    - ``n_shared_words``: the number of words in those ranges

    Identical substrings are co-located in the same shard (see ``repeats``), and a suffix array is built for each shard
    by induced sorting. ``shard_bytes`` bounds per-task memory and doesn't affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are split across
    shards. Ids only label rows and may be null or non-unique: a duplicate row counts as a second occurrence of its
    text. Empty input returns an empty result. Other columns pass through unless their names collide with an output
    column.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_shared_words is not None and min_shared_words < 1:
        raise ValueError("min_shared_words must be at least 1")
    ngram_size = max(min_bytes // 6, 1)
    search = RepeatSearchConfig(
        units=ByteTokens,
        window=min_bytes,
        frame=(min_bytes + ngram_size) // 2,
        gram=ngram_size,
        region_size=max(shard_bytes // 16, min_bytes),
        shard_size=shard_bytes,
        earlier_only=False,
        in_shard=partial(_find_repeats_in_shard, min_bytes),
    )
    passthrough = PassthroughFrame(docs, **keyed_text_columns(id_column, text_column))
    spans_df = find_repeated_spans(passthrough.rows, search)
    extra_columns = {}
    if min_shared_words is not None:
        passages_df = _find_shared_passages(
            passthrough.rows, min_shared_words, max(shard_bytes // 4, 1)
        )
        spans_df = materialize(spans_df.join(passages_df, DOCUMENT_KEY, "full"))
        shared_spans = F.coalesce("shared_spans", F.array())
        extra_columns = {
            "shared_spans": shared_spans,
            "n_shared_words": covered(shared_spans),
        }
    annotated_df = with_spans(passthrough.rows, spans_df)
    return passthrough.deliver(
        annotated_df.withColumn("rest", remove_spans(ByteTokens, "text", "spans")),
        "n_removed",
        "spans",
        n_bytes=F.col("rest.size"),
        kept_bytes=F.col("rest.kept"),
        kept_text=F.make_valid_utf8(F.col("rest.kept").cast("string")),
        **extra_columns,
    )


def _find_shared_passages(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return documents that share ``min_words`` consecutive words with another, with the ranges as ``shared_spans``."""
    search = RepeatSearchConfig(
        units=WordTokens,
        window=min_words,
        frame=min_words,
        gram=(min_words + 2) // 3,
        region_size=max(shard_words // 16, min_words),
        shard_size=shard_words,
        earlier_only=False,
        in_shard=partial(_find_shared_windows_in_shard, min_words),
        others_only=True,
    )
    return find_repeated_spans(texts, search).withColumnRenamed("spans", "shared_spans")


def _find_repeats_in_shard(
    window: int, shard: ByteTokens, _: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the shard's repeated windows, and of one representative per distinct window.

    Suffixes that start with the same window are adjacent in the suffix array. Those whose window crosses a region
    boundary are still sorted but get zero weight, so no separators are needed between regions.
    """
    suffix_array = build_suffix_array(shard.data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(shard.data, suffix_array) < window).take(suffix_array),
        dtype=np.int32,
    )

    starts, counts = window_starts(shard.offsets, window)
    weights = np.zeros(len(suffix_array), np.uint8)
    weights[starts] = np.repeat(np.minimum(copies, 2).astype(np.uint8), counts)
    weights = weights.take(suffix_array)
    suffix_array, group_ids, weights = (
        column[weights > 0] for column in (suffix_array, group_ids, weights)
    )

    group_offsets = run_offsets(group_ids)
    group_sizes = np.diff(group_offsets)
    is_repeated = np.zeros(len(shard.data), bool)
    is_repeated[suffix_array] = np.repeat(group_sizes > 1, group_sizes) | (weights > 1)
    return np.flatnonzero(is_repeated), suffix_array[group_offsets[:-1]]


def _find_shared_windows_in_shard(
    window: int, shard: WordTokens, ids: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of windows shared between documents in the shard, and of the representatives.

    The representatives are one occurrence of each shared window and every occurrence of the rest. A window found in
    only one document here may still match in another slice, in which case all its occurrences must be reported.
    """
    symbols = shard.values().dictionary_encode().indices.to_numpy()
    suffix_array = build_suffix_array(symbols)
    group_ids = np.cumsum(
        (compute_permuted_lcp(symbols, suffix_array) < window).take(suffix_array),
        dtype=np.int32,
    )

    starts, counts = window_starts(shard.offsets, window)
    region_ids = np.full(len(suffix_array), -1, np.int32)
    region_ids[starts] = lengths_to_segment_ids(counts)
    region_ids = region_ids.take(suffix_array)
    suffix_array, group_ids, region_ids = (
        column[region_ids >= 0] for column in (suffix_array, group_ids, region_ids)
    )

    group_offsets = run_offsets(group_ids)
    is_shared = is_shared_across_documents(
        group_offsets, ids[region_ids], copies[region_ids] > 1
    )
    is_representative = ~is_shared
    is_representative[group_offsets[:-1]] = True
    return np.sort(suffix_array[is_shared]), suffix_array[is_representative]
