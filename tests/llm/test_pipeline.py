"""Test each pipeline stage on a synthetic corpus seeded with low-quality, duplicate and contaminated documents."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, main
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, apply_random_edits, prose, split_words
from wardbook.llm.queries import read_table
from wardbook.sources.files import materialize

CLEAN = range(600)
JUNK = range(1000, 1060)
COPIES = range(2000, 2040)
LEAKS = range(3000, 3010)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: prose(rng, rng.randint(120, 300)) for doc_id in CLEAN}
    items = [(n, f"{prose(rng, 20)}? {prose(rng, 8)}.") for n in LEAKS]
    texts |= {
        n: [prose(rng, 90).replace(" ", "### "), prose(rng, 9), None][n % 3]
        for n in JUNK
    }
    texts |= {n: apply_random_edits(rng, texts[n % 15], n % 2) for n in COPIES}
    texts |= {n: f"{prose(rng, 70)} {item} {prose(rng, 70)}" for n, item in items}
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in texts.items()]
    labels = [(n, int(n not in JUNK)) for n in texts if n % 2]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, corpus) -> dict:
    docs = read_table(spark, corpus, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, corpus))
    return results


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [*CLEAN, *COPIES, *LEAKS]),
        ("near_duplicates", [*CLEAN, *LEAKS]),
        ("decontamination", [*CLEAN]),
    ],
)
def test_each_filter_drops_only_its_target_documents(after, stage, kept):
    assert [doc_id for (doc_id,) in collect_sorted_rows(after[stage], "doc_id")] == kept


def test_source_mixing_resamples_to_target_weights(after):
    total_words = sum(
        len(split_words(text))
        for (text,) in collect_sorted_rows(after["decontamination"], "text")
    )
    word_counts = Counter()
    for source, text in collect_sorted_rows(after["source_mixing"], "source", "text"):
        word_counts[source] += len(split_words(text))
    assert word_counts == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, "c": total_words / 2}, rel=0.02
    )


def test_pipeline_writes_mixed_corpus_as_shards(spark, corpus, after, tmp_path):
    main([corpus, str(tmp_path / "shards")])
    sharded_df = spark.read.parquet(str(tmp_path / "shards")).select(
        after["sharding"].columns
    )
    assert_same_rows(sharded_df, after["sharding"])
    assert_same_rows(
        sharded_df.drop("curve_index", "shard", "slot"), after["source_mixing"]
    )
    assert (
        len(set(collect_sorted_rows(sharded_df, "shard", "slot"))) == sharded_df.count()
    )
    assert set(collect_sorted_rows(sharded_df, "shard")) == {
        (shard,) for shard in range(24)
    }
