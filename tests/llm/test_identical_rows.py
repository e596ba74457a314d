"""Test skew handling when a third of the corpus is duplicates of one row with a null id.

The duplicates must be spread across tasks without affecting correctness.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, prose, run_concurrently
from wardbook.llm import language_model
from wardbook.llm.identical_rows import salted_join
from wardbook.llm.language_model import ModelSettings, score_documents
from wardbook.llm.mixing import mix_sources
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.relative_lz import remove_copied_passages
from wardbook.llm.repeated_bytes import remove_repeated_bytes
from wardbook.llm.sharding import assign_shards, stored_size_bytes
from wardbook.llm.urls import filter_urls
from wardbook.sources.files import materialize

ROWS, REPEATS = 9000, 3000
DUPLICATE_TEXT = "http://example.org/a " + " ".join(f"word{i}" for i in range(13))

OPERATORS = {
    "language model": lambda docs: score_documents(
        docs, settings=ModelSettings(shard_tokens=10_000)
    ),
    "near duplicates": group_near_duplicates,
    "repeated bytes": lambda docs: remove_repeated_bytes(docs, min_bytes=90),
    "copied passages": remove_copied_passages,
    "mixing": lambda docs: mix_sources(
        docs.filter(F.isnull("doc_id")), [1], share=0.5, size_column="n_chars"
    ),
    "urls": lambda docs: filter_urls(docs, docs, id_column="doc_id", url_column="text"),
    "shards": lambda docs: assign_shards(
        docs, 4, ["lang", "source"], stored_size_bytes()
    ),
}


@pytest.fixture(scope="module")
def shard_sizes() -> list[int]:
    return []


@pytest.fixture(scope="module")
def results(spark, shard_sizes):
    """Run each operator with AQE and auto-broadcast disabled, recording each output row's partition id in ``task``."""
    session = spark.newSession()
    rng = random.Random(3)
    original_train_wave = language_model._train_wave
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Read one file per task, so the partitions of a materialized result reflect the tasks that wrote it.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    rows = [(doc_id, prose(rng, 14)) for doc_id in range(ROWS - REPEATS)] + [
        (None, DUPLICATE_TEXT)
    ] * REPEATS
    docs = materialize(documents(session, rows, partitions=8))

    def spy_train_wave(shards, *args):
        shard_sizes.extend(
            size for _, size in shards.groupBy("shard").count().collect()
        )
        return original_train_wave(shards, *args)

    def make_job(operator):
        return (
            lambda: operator(docs).withColumn("task", F.spark_partition_id()).toArrow()
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_train_wave", spy_train_wave)
        return run_concurrently(
            {name: make_job(operator) for name, operator in OPERATORS.items()}
        )


def count_duplicate_row_values(results, operator_name: str, column: str) -> Counter:
    rows = collect_sorted_rows(results[operator_name].result(), "doc_id", column)
    return Counter(value for doc_id, value in rows if doc_id is None)


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicates_are_distributed_across_tasks(results, name):
    rows_per_task = count_duplicate_row_values(results, name, "task")
    assert (
        rows_per_task.total() == REPEATS and max(rows_per_task.values()) < 0.7 * REPEATS
    )


def test_training_uses_all_duplicates_without_shard_skew(results, shard_sizes):
    assert len(count_duplicate_row_values(results, "language model", "score")) == 1
    assert sum(shard_sizes) == ROWS and max(shard_sizes) < 0.1 * ROWS


def test_exactly_one_duplicate_is_representative(results):
    assert count_duplicate_row_values(
        results, "near duplicates", "is_representative"
    ) == {True: 1, False: REPEATS - 1}
    assert results["near duplicates"].result().num_rows == ROWS


def test_sampling_takes_duplicates_up_to_target_size(results):
    assert count_duplicate_row_values(results, "mixing", "copies") == {
        0: REPEATS / 2,
        1: REPEATS / 2,
    }


def test_duplicates_get_identical_results(results):
    assert count_duplicate_row_values(results, "repeated bytes", "n_removed") == {
        len(DUPLICATE_TEXT): REPEATS
    }
    assert count_duplicate_row_values(results, "copied passages", "n_removed") == {
        0: REPEATS
    }
    assert count_duplicate_row_values(results, "urls", "verdict") == {"block": REPEATS}


def test_duplicates_get_unique_shard_slots(results):
    assert (
        len(set(collect_sorted_rows(results["shards"].result(), "shard", "slot")))
        == ROWS
    )


def test_salted_join_is_deterministic_for_task_retries(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    joined_df = salted_join(
        spark.range(ROWS).withColumn("id", F.col("id") % 2), spark.range(ROWS), ["id"]
    )
    assert "_slice" in get_physical_plan(joined_df)
    assert (
        joined_df._jdf.queryExecution().toRdd().outputDeterministicLevel().toString()
        != "INDETERMINATE"
    )
