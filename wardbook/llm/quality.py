"""Quality filters with thresholds calibrated to bound the false rejection rate.

Calibration follows "Learn then Test" (Angelopoulos, Bates, Candès, Jordan and Lei, 2021): propose increasingly strict
cutoffs on a training split of the labels, then validate them with exact binomial tests on a holdout split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.bloom import with_possible_hit
from wardbook.llm.frames import PassthroughFrame, steps, text_or_empty
from wardbook.llm.signals import SIGNALS, compute_text_signals

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if the ratio ``count / per`` exceeds a cutoff. Candidates are ordered from lenient to strict."""

    count: str
    per: str
    candidates: tuple[float, ...]

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = {
    "symbols": QualityRule(
        "n_symbols", "n_words", (2.0, 1.0, 0.5, 0.25, 0.1, 0.05, 0.02)
    ),
    "punctuation": QualityRule(
        "n_punctuation", "word_chars", (0.6, 0.4, 0.3, 0.2, 0.15, 0.1)
    ),
    "capitals": QualityRule("n_capitals", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    "digits": QualityRule("n_digits", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    "repeated_lines": QualityRule(
        "n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)
    ),
    "repeated_words": QualityRule(
        "n_repeat_words", "n_words", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)
    ),
    "long_words": QualityRule(
        "word_chars", "n_words", (30.0, 20.0, 15.0, 12.0, 10.0, 8.0, 7.0)
    ),
    "short_words": QualityRule(
        "n_words", "word_chars", (0.8, 0.6, 0.5, 0.4, 0.33, 0.28)
    ),
    "short_lines": QualityRule("n_lines", "n_words", (0.8, 0.6, 0.4, 0.3, 0.2, 0.15)),
}


@dataclass(frozen=True)
class RiskLimits:
    """Calibration settings for bounding the false rejection rate.

    With probability ``confidence``, no stratum's cutoffs reject more than ``false_rejection`` of its good texts.
    ``holdout_share`` is the fraction of good labels held out for validation. A cutoff is proposed only if it rejects
    more than ``bad_per_good`` bad texts per good one. Strata outside the top ``most_strata`` by label count are pooled.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_share: float = 0.75
    bad_per_good: float = 5.0
    most_strata: int = 256


@dataclass(frozen=True)
class CertifiedCutoffs:
    """Per-rule cutoffs for one stratum, with holdout counts and the upper ``bound`` on the false rejection rate."""

    cutoffs: Mapping[str, float] = field(default_factory=dict)
    holdout: int = 0
    rejected: int = 0
    bound: float = 0.0


# Certified cutoffs by stratum. The None key is the pooled fallback for strata with too few labels to calibrate alone.
Thresholds = Mapping[str | None, CertifiedCutoffs]


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: RiskLimits = RiskLimits(),
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Calibrate the rules on ``labels`` and apply them. See ``calibrate`` and ``apply_thresholds``."""
    thresholds = calibrate(docs, labels, limits, stratum_column, id_column, text_column)
    return apply_thresholds(docs, thresholds, stratum_column, text_column)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    limits: RiskLimits = RiskLimits(),
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Thresholds:
    """Calibrate per-stratum cutoffs on all labelled texts that pass the base rules.

    ``labels`` contains ids and ``quality`` (1 for good, 0 for bad). The training split, made up of all bad texts and
    some of the good ones, is used to build a greedy path where each step tightens the rule with the highest gain. The
    steps are tested in order on the good holdout texts using the exact binomial bound, and the last step before the
    first failure is selected. Fixed-sequence testing needs no correction within a stratum; across strata, the
    significance level is Bonferroni-corrected.

    Null ids and labels are ignored. Identical texts are deduplicated and count as good if any of their labels is good.
    Ties in gain go to the most lenient cutoff. A stratum gets no cutoffs if none can be certified.
    """
    doc_id = F.col(id_column).cast("long").alias("id")
    stratum = F.col(stratum_column).cast("string").alias("stratum")
    texts = docs.select(doc_id, stratum, text_or_empty(text_column).alias("text"))
    in_holdout = F.col("good") & (
        F.pmod("text_hash", F.lit(1000)) < 1000 * limits.holdout_share
    )
    with steps(docs.sparkSession) as stage:
        doc_labels = stage(
            labels.select(doc_id, "quality")
            .dropna()
            .groupBy("id")
            .agg(F.max("quality").alias("quality"))
        )
        # Bloom-filter out unlabelled texts before computing signals, and shuffle only the signals, not the text.
        labelled = stage(
            with_possible_hit(texts, doc_labels, "id")
            .filter("possible_hit")
            .withColumns(
                {
                    "text_hash": F.xxhash64("text"),
                    "signals": compute_text_signals("text"),
                }
            )
            .select("id", "stratum", "text_hash", "signals.*")
            .filter(~_base_failed())
            .join(doc_labels, "id")
            .groupBy("stratum", "text_hash", *SIGNALS)
            .agg((F.max("quality") > 0).alias("good"))
            .withColumn("holdout", in_holdout)
        )
        strata = _find_certifiable_strata(labelled.filter("holdout"), limits)
        labelled = labelled.withColumn(
            "stratum", F.when(F.col("stratum").isin(strata), F.col("stratum"))
        )
        path = _propose_cutoff_path(
            labelled.filter("NOT holdout"), [*strata, None], limits
        )
        return _validate_cutoff_path(labelled.filter("holdout"), path, limits)


def apply_thresholds(
    docs: DataFrame,
    thresholds: Thresholds,
    stratum_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Evaluate each document against the thresholds, without a shuffle. Adds the ``SIGNALS`` columns and:

    - ``base_failed``: true if the text has fewer than 50 words, or more than half of them are in repeated runs
    - ``failed_rule``: the first rule in ``RULES`` whose cutoff is exceeded, or null
    - ``kept``: true if the text passes both checks

    Null or empty texts have no words and fail the base rules. Long texts are not truncated. Null or unknown strata use
    the pooled cutoffs, a value equal to its cutoff passes, and duplicate rows get the same result. Empty input returns
    an empty result. Other columns pass through unless their names collide with an output column.
    """
    passthrough = PassthroughFrame(
        docs,
        stratum=F.col(stratum_column).cast("string"),
        signals=compute_text_signals(text_column),
    )
    failed_rule = _first_failed_rule(
        {stratum: certified.cutoffs for stratum, certified in thresholds.items()}
    )
    return passthrough.deliver(
        passthrough.rows.select("*", "signals.*"),
        *SIGNALS,
        base_failed=_base_failed(),
        failed_rule=failed_rule,
        kept=~_base_failed() & failed_rule.isNull(),
    )


def binomial_upper_bound(errors: int, trials: int, level: float) -> float:
    """Return the Clopper-Pearson upper bound: the error rate at which ``P(X <= errors)`` equals ``level``."""
    if errors >= trials:
        return 1.0
    counts = np.arange(errors + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > log(level) else (low, rate)
    return high


_Cutoffs = Mapping[str | None, Mapping[str, float]]


def _base_failed() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _first_failed_rule(cutoffs: _Cutoffs) -> Column:
    strata = [stratum for stratum in cutoffs if stratum is not None]
    stratum_index = F.zeroifnull(
        F.array_position(F.lit(strata).cast("array<string>"), F.col("stratum"))
    ).cast("int")
    failures = []
    for name, rule in RULES.items():
        rule_cutoffs = [
            cutoffs.get(stratum, {}).get(name, inf) for stratum in [None, *strata]
        ]
        if min(rule_cutoffs) < inf:
            failures.append(
                F.when(rule.value() > F.get(F.lit(rule_cutoffs), stratum_index), name)
            )
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _find_certifiable_strata(holdout_df: DataFrame, limits: RiskLimits) -> list[str]:
    """Return the strata whose holdout is large enough to pass the test with zero rejections."""
    sizes = (
        holdout_df.dropna(subset="stratum")
        .groupBy("stratum")
        .count()
        .orderBy(F.desc("count"), "stratum")
    )
    sizes = sizes.take(limits.most_strata)
    alpha = (1 - limits.confidence) / (len(sizes) + 1)
    return [
        stratum
        for stratum, size in sizes
        if binomial_upper_bound(0, size, alpha) <= limits.false_rejection
    ]


def _propose_cutoff_path(
    train_df: DataFrame, strata: Sequence[str | None], limits: RiskLimits
) -> list[_Cutoffs]:
    """Greedily build a sequence of increasingly strict cutoffs, starting with none.

    Each step runs one aggregation over the texts that still pass.
    """
    candidates = [
        (name, cutoff) for name, rule in RULES.items() for cutoff in rule.candidates
    ]
    rejection_flags = F.array(
        *(RULES[name].value() > cutoff for name, cutoff in candidates)
    )
    gain = F.when(
        F.col("good"), -limits.bad_per_good / (1 - limits.holdout_share)
    ).otherwise(1.0)
    path = [{stratum: {} for stratum in strata}]
    while best_candidates := (
        train_df.filter(_first_failed_rule(path[-1]).isNull())
        .select(
            "stratum",
            gain.alias("gain"),
            F.posexplode(rejection_flags).alias("move", "rejects"),
        )
        .filter("rejects")
        .groupBy("stratum", "move")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain > 0")
        .groupBy("stratum")
        .agg(F.min(F.struct(-F.col("gain"), "move"))["move"])
        .collect()
    ):
        path.append(
            path[-1]
            | {
                stratum: path[-1][stratum] | dict([candidates[index]])
                for stratum, index in best_candidates
            }
        )
    return path


def _validate_cutoff_path(
    holdout_df: DataFrame, path: list[_Cutoffs], limits: RiskLimits
) -> Thresholds:
    alpha = (1 - limits.confidence) / len(path[0])
    rejection_aggs = (F.count(_first_failed_rule(cutoffs)) for cutoffs in path)
    thresholds = dict.fromkeys(path[0], CertifiedCutoffs())
    for stratum, size, *counts in (
        holdout_df.groupBy("stratum").agg(F.count("*"), *rejection_aggs).collect()
    ):
        for cutoffs, n_rejected in zip(path, counts):
            if (
                bound := binomial_upper_bound(n_rejected, size, alpha)
            ) > limits.false_rejection:
                break
            thresholds[stratum] = CertifiedCutoffs(
                cutoffs[stratum], size, n_rejected, bound
            )
    return thresholds
