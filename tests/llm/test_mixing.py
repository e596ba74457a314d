"""Test source targets against iterative redistribution, and samples against their expected size and probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wardbook.llm.mixing import mix_sources, explode_copies

SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_size = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_size * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sources_reach_redistributed_targets_deterministically(spark):
    rng = random.Random(1)
    counts = {"": 900, "B": 8, "a": 150, "b": 3000, "～": 600, "😀": 1000, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ]
    columns = ("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    mixed_rows = collect_sorted_rows(
        mix_sources(spark.createDataFrame(rows, SCHEMA), (1, 2, 3)), *columns
    )
    assert (
        collect_sorted_rows(
            mix_sources(
                spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), (1, 2, 3)
            ),
            *columns,
        )
        == mixed_rows
    )

    sizes, sampled_sizes = Counter(), Counter()
    for _, source, size, _, _, copies, sampled_size in mixed_rows:
        assert sampled_size == size * copies and 0 <= copies <= 3
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    targets = reference_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(counts)}
    )
    assert [row[:3] for row in mixed_rows] == rows and targets["a"] == 3 * sizes["a"]
    assert {row[1]: row[3] for row in mixed_rows} == sizes
    assert {row[1]: row[4] for row in mixed_rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    size = (
        F.when(F.col("id") < 5, 20_000).when(F.col("id") % 2 == 0, 100).otherwise(120)
    )
    docs = spark.range(40_005).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source"), size.alias("size")
    )
    slope = (0.4 * 4_500_000 - 5 * 20_000) / (20_000 * (100**2 + 120**2))
    samples = []
    for seed in (1, 2):
        mixed_pdf = mix_sources(docs, {"web": 1}, share=1.4, seed=seed).toPandas()
        extra_copies = (mixed_pdf.copies - 1).groupby(mixed_pdf["size"])
        assert extra_copies.mean().to_dict() == pytest.approx(
            {100: 100 * slope, 120: 120 * slope, 20_000: 1}, abs=0.01
        )
        assert extra_copies.sum()[[100, 120]].sum() == round(20_000 * 220 * slope)
        samples.append(set(mixed_pdf.doc_id[mixed_pdf.copies == 2]))
    assert samples[0] != samples[1]


def test_sample_can_include_a_subset_of_duplicate_rows(spark):
    docs = spark.createDataFrame([(None, "web", 10)] * 10, SCHEMA)
    assert Counter(
        collect_sorted_rows(mix_sources(docs, [1], share=0.3), "copies")
    ) == {(1,): 3, (0,): 7}


def test_named_weights_empty_documents_and_exploded_copies(spark):
    rows = [
        (1, "books", 10**12),
        (2, "books", None),
        (3, "books", -4),
        (4, "spam", 10**12),
        (5, None, 0),
    ]
    mixed_df = mix_sources(spark.createDataFrame(rows, SCHEMA), {"books": 5, None: 1})
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "taken") == [
        (1, 2e12, 2 * 10**12),
        (2, 2e12, 0),
        (3, 2e12, 0),
        (4, 0, 0),
        (5, 0, 0),
    ]
    assert collect_sorted_rows(explode_copies(mixed_df), "doc_id", "copy") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
    ]
