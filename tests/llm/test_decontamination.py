"""Test retrieval against exhaustive scoring and leak detection against all-pairs comparison. Items are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    in_order,
    build_edge_case_texts,
    prose,
)
from wardbook.llm.decontamination import LeakSettings, flag_contaminated, split_items
from wardbook.llm.queries import read_table
from wardbook.llm.wand import THRESHOLD, BlockMaxIndex

ITEM_SCHEMA = "item_id long, question string, answer string"


def find_leaks_brute_force(rows, items) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    def ngrams(tokens: list[str]) -> list[tuple]:
        return list(zip(*(tokens[offset:] for offset in range(5))))

    def has_leaked(
        doc_ngrams: set, item_ngrams: list[tuple], question_len: int
    ) -> bool:
        matched = {
            start + i
            for start, ngram in enumerate(item_ngrams)
            if ngram in doc_ngrams
            for i in range(5)
        }
        return len(matched) >= 13 or 0 < 0.8 * question_len <= sum(
            position < question_len for position in matched
        )

    benchmark = [
        (n, ngrams(tokenize(question) + tokenize(answer)), len(tokenize(question)))
        for n, question, answer in items
    ]
    docs = ((doc_id, set(ngrams(tokenize(text)))) for doc_id, text in rows)
    return in_order(
        (doc_id, sorted({n for n, *item in benchmark if has_leaked(doc_ngrams, *item)}))
        for doc_id, doc_ngrams in docs
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_wand_returns_exactly_the_pairs_above_the_threshold(block_size):
    rng = np.random.default_rng(block_size)
    posting_mask = rng.random((60, 400)) < np.linspace(0.01, 0.6, 60)[:, None]
    posting_mask[:, 0] = True
    impacts = posting_mask * (
        1 + rng.exponential(THRESHOLD / 8, posting_mask.shape).astype(np.int64)
    )
    query_mask = rng.random((150, 60)) < rng.random((150, 1)) * 0.3
    index = BlockMaxIndex(*np.nonzero(posting_mask), impacts[posting_mask], block_size)

    scores = query_mask @ impacts
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= THRESHOLD))]
    assert (
        sorted(zip(*index.search(*np.nonzero(query_mask)))) == expected
        and 100 < len(expected) < scores.size / 4
    )


@pytest.mark.parametrize(
    "index_words", [2**21, 400], ids=["one index", "index in parts"]
)
def test_leaks_match_brute_force(spark, index_words):
    rng = random.Random(1)
    items = [
        (n, prose(rng, rng.randint(6, 40)) + "?", prose(rng, rng.randint(0, 20)))
        for n in range(30)
    ]
    rows = build_edge_case_texts()
    for doc_id in range(200):
        _, question, answer = rng.choice(items)
        item_text = f"{question} {answer}"
        excerpt = " ".join(item_text.split()[3 : rng.randint(8, 20)])
        shuffled = " ".join(rng.sample(item_text.split(), len(item_text.split())))
        reformatted = item_text.replace(" ", ",\n")
        variant = rng.choice(
            [
                item_text,
                question.upper(),
                reformatted,
                apply_random_edits(rng, item_text, 2),
                excerpt,
                shuffled,
            ]
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, rng.randint(0, 300))} {variant} {prose(rng, rng.randint(0, 300))}",
            )
        )
    rows += [
        rows[-1],
        (
            300,
            prose(rng, 60_000) + " " + " ".join(question for _, question, _ in items),
        ),
    ]
    items += [items[0], (40, None, None), (41, "Too short?", "")]

    flagged_df = flag_contaminated(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        LeakSettings(index_words=index_words),
    )
    expected = find_leaks_brute_force(rows, items)
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids", "contaminated") == [
        (*row, bool(row[1])) for row in expected
    ]
    assert (300, list(range(30))) in expected and 100 < sum(
        bool(ids) for _, ids in expected
    ) < 180


def test_question_and_answer_overlap_are_measured_separately(spark):
    text = "Which river runs through the old town of Velmora? The slow green Ambrel runs there."
    items = split_items(spark.createDataFrame([(7, text)], "item_id long, text string"))
    rows = [
        (1, f"Quiz: “{text}”"),
        (2, text.partition("?")[0]),
        (3, text.partition("?")[2]),
    ]
    leaks = dict(
        collect_sorted_rows(
            flag_contaminated(documents(spark, rows), items), "doc_id", "leaks"
        )
    )
    overlaps = {
        n: [(leak["question_overlap"], leak["answer_overlap"]) for leak in doc_leaks]
        for n, doc_leaks in leaks.items()
    }
    assert overlaps == {1: [(1, 1)], 2: [(1, 0)], 3: []}
    assert leaks[1][0]["bm25"] > leaks[2][0]["bm25"] > 0


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, build_edge_case_texts()),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)] * len(
        build_edge_case_texts()
    )


def test_finds_all_leaks_in_full_corpus_without_shuffle(spark, medium_source):
    docs = read_table(spark, medium_source, "documents")
    items = split_items(read_table(spark, medium_source, "benchmark"))
    expected = find_leaks_brute_force(
        collect_sorted_rows(docs, "doc_id", "text"), collect_sorted_rows(items)
    )
    flagged_df = flag_contaminated(docs, items)
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids") == expected and any(
        ids for _, ids in expected
    )
    assert "Exchange" not in get_physical_plan(flagged_df)
