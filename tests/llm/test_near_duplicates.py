"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    in_order,
    lower_ascii,
    prose,
    generate_overlapping_texts,
    split_words,
)
from wardbook.llm import near_duplicates
from wardbook.llm.components import find_component_roots
from wardbook.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from wardbook.llm.frames import steps
from wardbook.llm.near_duplicates import group_near_duplicates


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = tuple(split_words(lower_ascii(text)))
    return (
        {words[start : start + size] for start in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def find_groups_brute_force(rows, percent: int = 80, size: int = 5) -> list[tuple]:
    sets = [build_shingle_set(text, size) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    min_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_ids.setdefault(label, doc_id)
    return in_order(
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


def collect_groups(result) -> list[tuple]:
    return collect_sorted_rows(result, "doc_id", "n_shingles", "component_id")


def test_count_tree_candidates_match_overlap_upper_bound():
    rng = np.random.default_rng(0)
    bases = [rng.integers(0, 2**62, size) for size in rng.integers(5, 300, 60)]
    sets = [base[rng.random(len(base)) < 0.93] for base in bases for _ in range(10)]
    sizes = np.array([len(tokens) for tokens in sets])
    vectors = build_count_vectors(np.concatenate(sets), sizes, 64)
    tree = CountTree(vectors, sizes)
    threshold = Fraction(4, 5)
    for query in range(0, len(sets), 7):
        candidates = sorted(tree.candidates(vectors[query], sizes[query], threshold))
        bounds = np.minimum(vectors, vectors[query]).sum(axis=1)
        assert (
            candidates
            == np.flatnonzero(
                meets_jaccard_threshold(bounds, sizes + sizes[query], threshold)
            ).tolist()
        )
        overlaps = np.array(
            [len(np.intersect1d(tokens, sets[query])) for tokens in sets]
        )
        assert set(
            np.flatnonzero(
                meets_jaccard_threshold(overlaps, sizes + sizes[query], threshold)
            )
        ) <= set(candidates)
        assert len(candidates) <= 10


@pytest.mark.parametrize(
    ("percent", "size", "sizes"),
    [
        (80, 5, {}),
        (50, 2, {"block_bytes": 4000, "tile_shingles": 1500, "token_groups": 8}),
    ],
)
def test_groups_match_brute_force(spark, percent, size, sizes):
    rows = generate_overlapping_texts(seed=percent, count=200)
    result = group_near_duplicates(
        documents(spark, rows), percent / 100, size, **sizes
    ).toArrow()
    assert collect_groups(result) == find_groups_brute_force(rows, percent, size)


def test_large_sparse_cluster_stays_connected_across_tiles(spark):
    rng = random.Random(5)
    texts = [prose(rng, 150)]
    for _ in range(300):
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(1, 5)
            )
        )
    long_text = prose(rng, 50_000)
    rows = list(
        enumerate(
            [
                *texts[::-1],
                long_text,
                apply_random_edits(rng, long_text, 500),
                apply_random_edits(rng, long_text, 2500),
            ]
        )
    )
    expected = find_groups_brute_force(rows)
    assert 10 < len({row[2] for row in expected}) < 200
    result = group_near_duplicates(
        documents(spark, rows), block_bytes=50_000, tile_shingles=8000
    )
    assert collect_groups(result) == expected


def test_dissimilar_texts_with_shared_template_are_not_paired(spark, monkeypatch):
    rng = random.Random(6)
    assignment_counts = []
    original_link = near_duplicates._link_in_tiles

    def link_spy(*args):
        assignment_counts.append(args[-1].count())
        return original_link(*args)

    monkeypatch.setattr(near_duplicates, "_link_in_tiles", link_spy)
    template = prose(rng, 104)
    suffixes = [
        " ".join(f"w{n}x{i}" for i in range(rng.randint(8, 24))) for n in range(400)
    ]
    rows = list(
        enumerate(
            f"{template} {suffix}" for suffix in [*suffixes, suffixes[0] + " more"]
        )
    )
    expected = find_groups_brute_force(rows)
    assert 100 < len({row[2] for row in expected}) < 300
    assert (
        collect_groups(
            group_near_duplicates(documents(spark, rows), tile_shingles=4000)
        )
        == expected
    )
    assert sum(assignment_counts) < 2 * len(rows)


def test_threshold_is_inclusive_and_each_group_has_one_representative(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [word.replace("w", "v") for word in words]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:83])),
    ]
    rows += [(5, "Two words"), (5, "Two words"), (None, "two\nWORDS"), (6, ""), (7, "")]
    result = group_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id", "is_representative"
    ) == [
        (None, 1, 5, False),
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
        (5, 1, 5, False),
        (5, 1, 5, True),
        (6, 0, 6, True),
        (7, 0, 7, True),
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    with steps(spark) as stage:
        roots = collect_sorted_rows(
            find_component_roots(spark.createDataFrame(edges, "a long, b long"), stage)
        )
    assert roots == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 260), 500]),
    ]
