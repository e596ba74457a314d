"""Test every operator and pipeline stage with empty tables, null values and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, build_edge_case_texts, prose, run_concurrently
from wardbook.llm.decontamination import flag_contaminated, split_items
from wardbook.llm.extraction import extract_main_text, learn_weights
from wardbook.llm.language_model import score_documents
from wardbook.llm.mixing import mix_sources
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.quality import evaluate_quality
from wardbook.llm.queries import URL_RULES, read_table
from wardbook.llm.relative_lz import remove_copied_passages
from wardbook.llm.repeated_bytes import remove_repeated_bytes
from wardbook.llm.sharding import assign_shards, stored_size_bytes
from wardbook.llm.urls import filter_urls

# Each entry pairs an operator with one of its output columns. Operators take the documents and a table loader.
OPERATORS = {
    "language model": (lambda docs, _: score_documents(docs), "score"),
    "repeated bytes": (lambda docs, _: remove_repeated_bytes(docs), "n_removed"),
    "copied passages": (lambda docs, _: remove_copied_passages(docs), "n_removed"),
    "near duplicates": (lambda docs, _: group_near_duplicates(docs), "n_shingles"),
    "quality": (
        lambda docs, load_table: evaluate_quality(docs, load_table("labels")),
        "kept",
    ),
    "urls": (
        lambda docs, _: filter_urls(
            docs, docs, URL_RULES, id_column="doc_id", url_column="text"
        ),
        "listed",
    ),
    "shards": (
        lambda docs, _: assign_shards(
            docs, 3, ["lang", "n_chars"], stored_size_bytes()
        ),
        "slot",
    ),
    "mixing": (
        lambda docs, _: mix_sources(docs, [1, 2], size_column="n_chars"),
        "copies",
    ),
    "leaks": (
        lambda docs, load_table: flag_contaminated(
            docs, split_items(load_table("benchmark"))
        ),
        "contaminated",
    ),
    "extraction": (
        lambda docs, _: extract_main_text(
            docs, learn_weights(docs, None, "text"), "text"
        ),
        "n_chars",
    ),
}
# Names that collide with the operators' intermediate columns or need quoting.
CONFLICTING_COLUMNS = (
    "id ID version row size count stratum signals digest node home position part rank band _block _slice _carried_0"
    " a.b a`b"
).split()


def odd_documents(spark):
    long_text = prose(random.Random(1), 30_000)
    rows = [
        *build_edge_case_texts(),
        (None, None, None, None),
        (1, long_text, None, "web"),
        (2, long_text[:900], "en", None),
    ]
    return documents(spark, rows)


def add_conflicting_columns(docs, *extra_columns: str):
    return docs.select(
        "*",
        *(
            F.lit(f"my {name}").alias(name)
            for name in [*CONFLICTING_COLUMNS, *extra_columns]
        ),
    )


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(spark, request):
    return odd_documents(spark).filter(F.lit(request.param == "odd rows"))


@pytest.fixture(scope="module")
def operator_results(spark, docs, small_source):
    def make_task(operator, output_column: str):
        input_df = add_conflicting_columns(
            docs.drop(output_column), output_column.upper()
        )
        return lambda: operator(
            input_df, lambda name: read_table(spark, small_source, name)
        ).toArrow()

    return run_concurrently(
        {name: make_task(*entry) for name, entry in OPERATORS.items()}
    )


@pytest.fixture(scope="module")
def stage_results(spark, docs, small_source):
    input_df = add_conflicting_columns(
        docs, "kept", "copies", "contaminated", "is_representative"
    )
    tasks = {
        name: lambda stage=stage: stage(spark, input_df, small_source).toArrow()
        for name, stage in STAGES
    }
    return input_df.toArrow(), run_concurrently(tasks)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(
    operator_results, docs, name
):
    actual = operator_results[name].result()
    output_column = OPERATORS[name][1]
    passthrough = ["doc_id", "lang", "source", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(actual, *passthrough) == collect_sorted_rows(
        add_conflicting_columns(docs), *passthrough
    )
    assert (
        output_column.upper() not in actual.column_names
        and actual[output_column].null_count == 0
    )


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stage_output_is_subset_of_input(stage_results, name):
    input_table, results = stage_results
    actual = results[name].result()
    added_columns = ["curve_index", "shard", "slot"] if name == "sharding" else []
    assert actual.column_names == input_table.column_names + added_columns
    assert set(collect_sorted_rows(actual, *input_table.column_names)) <= set(
        collect_sorted_rows(input_table)
    )
    assert bool(actual.num_rows) == bool(input_table.num_rows)
