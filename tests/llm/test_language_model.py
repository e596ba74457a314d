"""Test the GRU against a reference implementation, and document scores against unigram counts and held-out text."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    in_order,
    lower_ascii,
    prose,
    generate_overlapping_texts,
    split_words,
)
from wardbook.llm import gru
from wardbook.llm.arrays import lengths_to_offsets
from wardbook.llm.language_model import ModelSettings, score_documents

CLASSES, CLASS_SIZE, STATE_SIZE = 3, 4, 5


@pytest.fixture
def weights() -> gru.Weights:
    template = gru.initialize_weights(
        np.ones((CLASSES, CLASS_SIZE)), 3, STATE_SIZE, seed=0
    )
    return gru.unflatten_weights(
        np.random.default_rng(1).normal(0, 0.7, len(gru.flatten_weights(template))),
        template,
    )


def reference_log_likelihoods(weights: gru.Weights, symbols) -> list[float]:
    """Compute log-likelihoods directly from the model definition, one symbol at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, result = np.zeros(STATE_SIZE), []
    for prev_symbol, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        state = state * (prev_symbol != gru.END_SYMBOL)
        input_proj = np.split(
            weights["input"] @ weights["embedding"][prev_symbol] + weights["gate_bias"],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        ) + update * state
        class_id, member_id = divmod(symbol, CLASS_SIZE)
        class_log_prob = log_softmax(weights["class"] @ state + weights["class_bias"])[
            class_id
        ]
        result.append(
            class_log_prob
            + log_softmax(
                weights["member"][class_id] @ state + weights["member_bias"][class_id]
            )[member_id]
        )
    return result


def reference_unigram_rows(rows, is_held_out) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(lower_ascii(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return in_order(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    )


def assert_unigram_columns(result, expected) -> None:
    actual = collect_sorted_rows(
        result,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("window", [1, 7, 64])
def test_hidden_state_carries_across_windows_and_resets_between_texts(weights, window):
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, 12, length), gru.END_SYMBOL]
        for length in [0, 900, 3, 0, *rng.integers(0, 9, 300)]
    ]
    symbols = np.concatenate(texts).astype(np.uint8)
    actual = gru.log_likelihoods(
        weights, symbols, lengths_to_offsets([len(text) for text in texts]), window
    )
    assert actual == pytest.approx(
        [value for text in texts for value in reference_log_likelihoods(weights, text)]
    )


def test_gradients_match_finite_differences(weights):
    batch = np.array(
        [[3, 7, gru.END_SYMBOL, 11, 4, 4], [5, 1, 9, 2, gru.END_SYMBOL, 6]], np.uint8
    )
    inputs = np.insert(batch[:, :-1], 0, gru.END_SYMBOL, axis=1).T
    gradients, _ = gru.compute_gradients(
        weights, inputs, batch.T.ravel(), slice(None), np.zeros((STATE_SIZE, 2))
    )

    def loss(params):
        return -sum(
            sum(reference_log_likelihoods(gru.unflatten_weights(params, weights), seq))
            for seq in batch
        )

    params = gru.flatten_weights(weights)
    numerical_gradients = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert gru.flatten_weights(gradients) == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def test_counts_match_brute_force_with_broadcast_or_joined_vocabulary(spark):
    rows = [
        *generate_overlapping_texts(seed=1),
        (7001, prose(random.Random(1), 40_000)),
    ]
    expected = reference_unigram_rows(
        rows, lambda doc_id: doc_id is None or doc_id % 5 == 0
    )
    scores = []
    for common_words, partitions in [(2**18, 1), (0, 5)]:
        settings = ModelSettings(common_words=common_words, shard_tokens=10_000)
        result = score_documents(
            documents(spark, rows, partitions), F.col("doc_id") % 5 != 0, settings
        ).toArrow()
        assert_unigram_columns(result, expected)
        scores.append(
            [row[-1] for row in collect_sorted_rows(result, "doc_id", "text", "score")]
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-4) and max(scores[0]) < 0


def test_model_learns_word_order_and_context_beyond_unigram_baseline(spark):
    rng = random.Random(4)

    def generate_words() -> list[str]:
        return [
            word
            for suffix in rng.choices("abcd", k=12)
            for word in (f"open{suffix}", "and", "then", f"shut{suffix}")
        ]

    rows = [(doc_id, " ".join(generate_words())) for doc_id in range(1020)]
    rows += [
        (doc_id, " ".join(rng.sample(generate_words(), 48)))
        for doc_id in range(2000, 2020)
    ]
    held_out_rows = (
        score_documents(documents(spark, rows), F.col("doc_id") < 1000)
        .filter("held_out")
        .collect()
    )
    # A model can only reach a perplexity below 2 by remembering the opening word for three steps.
    assert all(
        row.perplexity < 1.8 and row.score > row.base_score
        for row in held_out_rows
        if row.doc_id < 2000
    )
    assert all(
        row.score < row.base_score for row in held_out_rows if row.doc_id >= 2000
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    rows = [(1, "a b"), (2, None)]
    result = score_documents(
        documents(spark, rows), F.lit(None).cast("boolean")
    ).toArrow()
    assert_unigram_columns(result, reference_unigram_rows(rows, lambda _: True))
    assert all(-20 < score < 0 for score in result["score"].to_pylist())
