"""Test byte-level and word-level substring deduplication against brute-force references."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    in_order,
    prose,
    generate_overlapping_texts,
    split_words,
)
from wardbook.llm.relative_lz import ReferenceBlock, remove_copied_passages
from wardbook.llm.repeated_bytes import remove_repeated_bytes
from wardbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def sliding_windows(tokens, size: int):
    return (tokens[start : start + size] for start in range(len(tokens) - size + 1))


def build_removal_mask(tokens, size: int, is_repeat) -> list[bool]:
    mask = [False] * len(tokens)
    for start, window in enumerate(sliding_windows(tokens, size)):
        if is_repeat(window):
            mask[start : start + size] = [True] * size
    return mask


def reference_remove_repeated_bytes(rows, size: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, size)
    )
    result = []
    for doc_id, data in encoded:
        mask = build_removal_mask(data, size, lambda window: counts[window] > 1)
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        result.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(removed for removed, _ in groupby(mask)),
                kept_bytes,
            )
        )
    return in_order(result)


def reference_remove_copied_passages(rows, size: int) -> list[tuple]:
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    by_id_desc = sorted((row for row in tokenized if row[0] is not None), reverse=True)
    min_ids = {
        window: doc_id
        for doc_id, words in by_id_desc
        for window in sliding_windows(words, size)
    }

    def deduplicate(doc_id, words) -> tuple:
        mask = build_removal_mask(
            words, size, lambda window: doc_id is not None and min_ids[window] < doc_id
        )
        return (
            doc_id,
            len(words),
            sum(mask),
            " ".join(word for word, removed in zip(words, mask) if not removed),
        )

    return in_order(deduplicate(*row) for row in tokenized)


def reference_shared_passages(rows, size: int) -> list[tuple]:
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    doc_freq = Counter(
        window for _, words in tokenized for window in set(sliding_windows(words, size))
    )
    result = []
    for doc_id, words in tokenized:
        mask = build_removal_mask(words, size, lambda window: doc_freq[window] > 1)
        boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
        result.append((doc_id, sum(mask), boundaries[0::2], boundaries[1::2]))
    return in_order(result)


def collect_shared_passages(result) -> list[tuple]:
    return collect_sorted_rows(
        result.select(
            "doc_id", "n_shared_words", "shared_spans.start", "shared_spans.end"
        )
    )


def collect_byte_results(result) -> list[tuple]:
    return collect_sorted_rows(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40), st.integers(1, 12))
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats):
    data = bytes(pattern * repeats + pattern[: len(pattern) // 2])
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("alphabet", [2, 200, 100_000])
def test_suffix_array_on_input_long_enough_for_large_batches(alphabet):
    base = np.random.default_rng(alphabet).integers(0, alphabet, 60_000)
    symbols = np.concatenate([base, base[500:650], base[:100]])
    values = symbols.tolist()
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(values)), key=lambda start: values[start : start + 200]
    )


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(400, 2**20), (60, 2**20), (60, 1500), (3, 20_000)]
)
def test_repeated_bytes_match_brute_force_with_whole_and_split_partitions(
    spark, size, shard_bytes
):
    rows = generate_overlapping_texts(seed=size)
    result = remove_repeated_bytes(documents(spark, rows), size, shard_bytes)
    assert collect_byte_results(result) == reference_remove_repeated_bytes(rows, size)


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=1300))
    at_limit = text[:400]
    too_short = text[400:799]
    split_text = text[800:1250]
    rows = [
        (1, f"<{at_limit}é"),
        (2, f"[{at_limit}è"),
        (3, f"<{too_short}>"),
        (4, f"[{too_short}]"),
    ]
    rows += [(5, split_text), (6, split_text[:225]), (7, split_text[225:])]
    result = {
        row.doc_id: row
        for row in remove_repeated_bytes(documents(spark, rows, 1)).collect()
    }
    assert [result[doc_id].n_removed for doc_id in range(1, 8)] == [
        401,
        401,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (result[1].spans, result[1].kept_bytes, result[1].kept_text) == (
        [(1, 402)],
        b"<\xa9",
        "<�",
    )


@pytest.mark.parametrize(("size", "shard_bytes"), [(51, 2**20), (13, 800), (2, 12_000)])
def test_shared_passages_match_brute_force_and_do_not_affect_removal(
    spark, size, shard_bytes
):
    rows = generate_overlapping_texts(seed=size)
    result = remove_repeated_bytes(
        documents(spark, rows), shard_bytes=shard_bytes, min_shared_words=size
    )
    assert collect_shared_passages(result) == reference_shared_passages(rows, size)
    assert collect_byte_results(result) == reference_remove_repeated_bytes(rows, 400)


def test_passage_repeated_across_slices_is_shared_only_if_in_another_document(spark):
    rows = [(1, "a b c " * 1000), (2, "a b c " * 17), (3, "x y z " * 1000)]
    result = remove_repeated_bytes(
        documents(spark, rows), shard_bytes=1600, min_shared_words=51
    )
    assert collect_shared_passages(result) == [
        (1, 3000, [0], [3000]),
        (2, 51, [0], [51]),
        (3, 0, [], []),
    ]


@pytest.mark.parametrize(("size", "block_words"), [(13, 2**18), (13, 200), (2, 3000)])
def test_copied_passages_match_brute_force_with_whole_and_split_partitions(
    spark, size, block_words
):
    rows = generate_overlapping_texts(seed=size + block_words)
    result = remove_copied_passages(documents(spark, rows), size, block_words)
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == reference_remove_copied_passages(rows, size)


def test_lz_factors_are_greedy_and_reference_only_smaller_doc_ids():
    first = [1, 2, 3, 90]
    second = [3, 4, 5, 6, 91]
    third = [1, 2, 3, 4, 5, 6, 7, 92]
    block = ReferenceBlock(
        np.array(first + second + third), np.repeat([1, 2, 3], [4, 5, 8])
    )
    positions, lengths = block.factors(np.array([9]), np.array([16]))
    assert list(zip(positions, lengths)) == [(9, 3), (12, 3), (15, 0)]
    assert block.factors(np.array([0]), np.array([3]))[1].tolist() == [0, 0, 0]


def test_detects_passage_split_by_greedy_parse(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(1, " ".join(words[:14])), (2, " ".join(words[8:21])), (3, " ".join(words))]
    result = remove_copied_passages(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 21),
    ]


def test_long_documents_are_searched_without_truncation(spark):
    rng = random.Random(3)
    long_text = prose(rng, 60_000)
    suffix = prose(rng, 90)
    rows = [
        (1, f"{long_text} {suffix}"),
        (2, suffix),
        (3, long_text[100_000:250_000]),
        (4, "x" * 200_000),
    ]
    docs = documents(spark, rows)
    assert collect_byte_results(
        remove_repeated_bytes(docs, shard_bytes=2**16)
    ) == reference_remove_repeated_bytes(rows, 400)
    result = remove_copied_passages(docs, block_words=2**13)
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == reference_remove_copied_passages(rows, 13)
