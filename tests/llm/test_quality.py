"""Test quality signals against a pure-Python reference, and the false rejection bound of calibrated cutoffs."""

import random
from collections import Counter
from math import comb

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    in_order,
    prose,
    generate_overlapping_texts,
    split_words,
)
from wardbook.llm.quality import (
    CertifiedCutoffs,
    RiskLimits,
    apply_thresholds,
    binomial_upper_bound,
    calibrate,
    evaluate_quality,
)

LABELS = "doc_id long, quality int"


def reference_base_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def generate_text_with_symbols(rng: random.Random, n_symbols: int) -> str:
    """Generate 100 words and append "#" to the first `n_symbols` of them."""
    return " ".join(
        word + "#" * (i < n_symbols)
        for i, word in enumerate(prose(rng, 100).lower().split())
    )


def test_signals_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    multiline_text = "a b\n\n \n \na b\r\na b\n#*$%&|<>!\na b"
    passage = prose(rng, 15)
    rows = [
        *generate_overlapping_texts(seed=3),
        (500, multiline_text),
        (501, prose(rng, 200_000)),
    ]
    rows += [
        (502, f"{passage} {prose(rng, 30)} {passage}"),
        (503, f"{passage} {prose(rng, 29)} {passage}"),
    ]
    result = evaluate_quality(
        documents(spark, rows), spark.createDataFrame([], LABELS)
    ).toArrow()
    actual = collect_sorted_rows(
        result,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    )
    expected = in_order(
        (doc_id, *reference_base_signals(text)) for doc_id, text in rows
    )
    assert in_order((*counts, not kept) for *counts, kept in actual) == expected
    assert [row[-1] for row in actual if row[0] in (502, 503)] == [True, False]


@pytest.mark.parametrize(("errors", "trials"), [(0, 59), (3, 200), (40, 500)])
def test_binomial_tail_at_upper_bound_equals_significance_level(errors, trials):
    rate = binomial_upper_bound(errors, trials, 0.01)
    tail = sum(
        comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(errors + 1)
    )
    assert tail == pytest.approx(0.01)
    assert (
        binomial_upper_bound(trials, trials, 0.01)
        == binomial_upper_bound(0, 0, 0.01)
        == 1
    )


def test_per_stratum_cutoffs_generalize_to_unlabeled_documents(spark):
    rng = random.Random(2)
    # A symbol count that indicates low quality in a story is normal in a manual.
    symbol_ranges = {
        ("story", 1): (0, 1),
        ("story", 0): (15, 40),
        ("manual", 1): (5, 40),
        ("manual", 0): (60, 100),
    }
    cases = [case for case in symbol_ranges for _ in range(800 if case[1] else 200)]
    rows = [
        (n, generate_text_with_symbols(rng, rng.randint(*symbol_ranges[case])), case[0])
        for n, case in enumerate(cases)
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(
        [(n, quality) for n, (_, quality) in enumerate(cases) if n % 2], LABELS
    )

    thresholds = calibrate(docs, labels)
    assert thresholds["story"].cutoffs == {"symbols": 0.1} and thresholds[
        "manual"
    ].cutoffs == {"symbols": 0.5}
    for stratum in ("story", "manual"):
        certified = thresholds[stratum]
        assert certified.bound == pytest.approx(
            binomial_upper_bound(0, certified.holdout, 0.05 / 3)
        )
    kept_by_id = dict(
        collect_sorted_rows(apply_thresholds(docs, thresholds), "doc_id", "kept")
    )
    assert [kept_by_id[n] for n in range(0, len(cases), 2)] == [
        bool(quality) for _, quality in cases[::2]
    ]


def test_cutoff_exceeding_false_rejection_limit_is_not_certified(spark):
    rng = random.Random(3)
    cases = [(0, 1)] * 540 + [(30, 1)] * 60 + [(30, 0)] * 600
    docs = documents(
        spark,
        [
            (n, generate_text_with_symbols(rng, n_symbols))
            for n, (n_symbols, _) in enumerate(cases)
        ],
    )
    labels = spark.createDataFrame(
        [(n, quality) for n, (_, quality) in enumerate(cases)], LABELS
    )
    assert calibrate(docs, labels)["en"].cutoffs == {}
    lenient = calibrate(docs, labels, RiskLimits(false_rejection=0.2))["en"]
    assert (
        lenient.cutoffs == {"symbols": 0.25}
        and lenient.rejected / lenient.holdout < lenient.bound <= 0.2
    )


def test_calibration_ignores_duplicates_and_null_labels(spark):
    rng = random.Random(4)
    clean_text = generate_text_with_symbols(rng, 0)
    rows = [
        (n, clean_text if n < 400 else generate_text_with_symbols(rng, 90 * (n < 450)))
        for n in range(900)
    ]
    labels = [(n, int(n < 400) if n < 450 else None) for n in range(900)] + [
        (None, 1),
        (0, 0),
    ]
    thresholds = calibrate(
        documents(spark, rows), spark.createDataFrame(labels, LABELS)
    )
    assert list(thresholds) == [None] and thresholds[None].cutoffs == {}


def test_cutoff_is_inclusive_and_unknown_strata_use_pooled_cutoffs(spark):
    rng = random.Random(5)
    cases = [(25, "en"), (26, "en"), (26, None), (51, None), (51, "xx")]
    docs = documents(
        spark,
        [
            (n, generate_text_with_symbols(rng, n_symbols), lang)
            for n, (n_symbols, lang) in enumerate(cases)
        ],
    )
    result = apply_thresholds(
        docs,
        {
            "en": CertifiedCutoffs({"symbols": 0.25}),
            None: CertifiedCutoffs({"symbols": 0.5}),
        },
    )
    assert collect_sorted_rows(result, "doc_id", "kept", "failed_rule") == [
        (0, True, None),
        (1, False, "symbols"),
        (2, True, None),
        (3, False, "symbols"),
        (4, False, "symbols"),
    ]
