"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from wardbook import CheckFailed
from wardbook.operators.checks import compare_totals, require_reconciled
from wardbook.operators.graphs import page_rank
from wardbook.operators.intervals import summarize_overlaps
from wardbook.operators.medians import exact_median
from wardbook.operators.ranges import IdSet
from wardbook.operators.relational import join_top_one, top_n_per_group, update_from
from wardbook.operators.sequences import (
    order_by_number,
    order_by_time,
    with_previous_row,
    with_preceding_totals,
)

START = datetime(2024, 3, 8)


def frame(spark, rows: list[dict]):
    table = pa.Table.from_pylist(rows)
    spark_types = {
        pa.int64(): "bigint",
        pa.float64(): "double",
        pa.string(): "string",
        pa.timestamp("us"): "timestamp_ntz",
    }
    return spark.createDataFrame(
        table,
        ", ".join(
            f"`{field.name}` {spark_types[field.type]}" for field in table.schema
        ),
    )


@pytest.fixture
def events():
    """Return events with few groups and timestamps and both dense and sparse IDs, so every sort level has ties."""
    rng = random.Random(3)
    return [
        {
            "id": row_id,
            "group": rng.choice([1, 1, 1, 2, 3]),
            "time": START + timedelta(hours=rng.randrange(0, 96, 10)),
            "amount": rng.randrange(-5, 10),
        }
        for row_id in rng.sample(range(-40_000, 60_000), 600)
    ]


@pytest.mark.parametrize("keys", [("time", "id"), ("id",)])
def test_previous_row_matches_brute_force(spark, events, keys):
    events = [
        {**event, "group": None if event["group"] == 3 else event["group"]}
        for event in events
    ]
    last_id_by_group, expected = {}, []
    for event in sorted(events, key=lambda event: [event[key] for key in keys]):
        expected.append((event["id"], last_id_by_group.get(event["group"])))
        last_id_by_group[event["group"]] = event["id"]
    order = order_by_time(*keys) if len(keys) > 1 else order_by_number(*keys)
    result_df = with_previous_row(frame(spark, events), ["group"], order, ["id"])
    assert collect_sorted_rows(
        result_df.selectExpr("id", "previous.id as previous_id")
    ) == sorted(expected)


def test_preceding_totals_match_brute_force(spark, events):
    totals, expected = defaultdict(int), []
    for event in sorted(events, key=lambda event: (event["time"], event["id"])):
        expected.append((event["id"], totals[event["group"]]))
        totals[event["group"]] += event["amount"]
    result_df = with_preceding_totals(
        frame(spark, events), ["group"], order_by_time("time", "id"), ["amount"]
    )
    assert collect_sorted_rows(result_df, "id", "amount_before") == sorted(expected)


@pytest.mark.parametrize("longest", [3, 40, 900])
def test_overlaps_match_pairwise_comparison(spark, longest):
    rng = random.Random(longest)
    intervals = []
    for row_id in rng.sample(range(100_000), 400):
        start_time = START + timedelta(hours=rng.randrange(500))
        end_time = start_time + timedelta(hours=rng.randint(1, longest))
        intervals.append(
            {
                "id": row_id,
                "bed": rng.choice([1, 1, 1, 2, row_id]),
                "begins": start_time,
                "ends": end_time,
            }
        )

    def overlaps(a, b):
        return (
            a is not b
            and a["bed"] == b["bed"]
            and a["begins"] < b["ends"]
            and b["begins"] < a["ends"]
        )

    overlapping_ids = {
        (a["id"], a["bed"]): [b["id"] for b in intervals if overlaps(a, b)]
        for a in intervals
    }
    expected = [
        (*key, len(ids), min(ids)) for key, ids in overlapping_ids.items() if ids
    ]
    assert collect_sorted_rows(
        summarize_overlaps(frame(spark, intervals), "bed")
    ) == sorted(expected)


def test_median_is_exact_within_and_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        None: [(4.0, 1)],
        "far apart": [(-1e9, 3), (1e6, 3)],
        "mostly zero": [(0.0, 50), (7.0, 2), (0.0, 1)],
        "one band": [(1e6 + rng.random(), 1) for _ in range(100)],
        "spread": [(rng.uniform(-50, 500), rng.randint(1, 4)) for _ in range(301)],
    }
    rows = [
        {"group": group, "x": value, "times": weight}
        for group, values in groups.items()
        for value, weight in values
    ]
    medians = dict(
        collect_sorted_rows(exact_median(frame(spark, rows), ["group"], "x", "times"))
    )
    assert medians == {
        group: statistics.median(
            value for value, weight in values for _ in range(weight)
        )
        for group, values in groups.items()
    }


@pytest.mark.parametrize("iterations", [0, 4, 12])
def test_page_rank_matches_reference_implementation(spark, iterations):
    nodes = [1, 2, 3, 4, 2**40]
    weights = {(1, 2): 3, (1, 3): 1, (2, 1): 2, (3, 2**40): 5}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    transition_probs = {
        (a, b): weights.get((a, b), 0) / out_weights[a] if out_weights[a] else 1 / 5
        for a in nodes
        for b in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(iterations):
        scores = {
            b: 0.15 / 5 + 0.85 * sum(scores[a] * transition_probs[a, b] for a in nodes)
            for b in nodes
        }

    edges_df = frame(
        spark,
        [
            {"source": a, "target": b, "weight": weight}
            for (a, b), weight in weights.items()
        ],
    )
    ranks = page_rank(
        frame(spark, [{"node": node} for node in nodes]), edges_df, iterations, 0.85
    ).toArrow()
    assert dict(collect_sorted_rows(ranks, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )
    assert dict(collect_sorted_rows(ranks, "node", "weight_out")) == out_weights


def test_id_set_matches_rows_and_pushes_down_range_filters(spark, tmp_path):
    target_ids = [
        -(2**63),
        *(3**power for power in range(30)),
        *range(90_000, 91_000),
        2**63 - 1,
    ]
    id_set = IdSet(
        frame(spark, [{"id": row_id} for row_id in [*target_ids, *target_ids, None]])
    )
    spark.range(100_000).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert collect_sorted_rows(id_set.matching(df)) == [
        (row_id,) for row_id in sorted(target_ids) if 0 <= row_id < 100_000
    ]
    assert (
        all(
            any(low <= row_id <= high for low, high in id_set.ranges)
            for row_id in target_ids
        )
        and len(id_set.ranges) == 16
    )

    recent_id_set = IdSet(
        frame(spark, [{"id": row_id} for row_id in [7, *range(90_000, 91_000)]])
    )
    assert df.filter(recent_id_set.may_hold("id")).count() == 1001
    assert "LessThanOrEqual(id,7)" in get_physical_plan(recent_id_set.matching(df))
    assert IdSet(df.limit(0)).matching(df).isEmpty()


def test_top_n_per_group_is_unchanged_above_window_group_limit_threshold(
    spark, settings, events
):
    df = frame(spark, events)
    expected = top_n_per_group(df, ["group"], ["amount", "id"], 7).toArrow()
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert expected.num_rows == 21
    assert_same_rows(top_n_per_group(df, ["group"], ["amount", "id"], 7), expected)


def test_join_top_one_keeps_left_rows_and_takes_all_columns_from_one_match(spark):
    payments_df = frame(spark, [{"receipt": receipt} for receipt in (1, 2, 3)])
    cashiers_df = spark.sql(
        "SELECT * FROM VALUES (2, 1, 'B'), (1, 1, NULL), (3, 2, 'A') AS t (id, receipt, cashier)"
    )
    assert collect_sorted_rows(
        join_top_one(payments_df, cashiers_df, ["receipt"], "id")
    ) == [(1, 1, None), (2, 3, "A"), (3, None, None)]


def test_update_from_can_set_null_and_does_not_insert(spark):
    target_df = frame(spark, [{"value": "a", "id": 1}, {"value": "b", "id": 2}])
    updates_df = frame(spark, [{"id": 1, "value": None}, {"id": 9, "value": "c"}])
    assert collect_sorted_rows(update_from(target_df, updates_df, ["id"])) == [
        (None, 1),
        ("b", 2),
    ]


def test_compare_totals_handles_null_and_unmatched_groups(spark):
    source_df = frame(spark, [{"day": 1, "amount": 5}, {"day": None, "amount": 2}])
    view_df = frame(spark, [{"day": 2, "amount": 5}, {"day": None, "amount": 2}])
    comparison_df = compare_totals(source_df, view_df, ["day"], "amount")
    assert collect_sorted_rows(comparison_df, "day", "difference", "reconciles") == [
        (None, 0, True),
        (1, -5, False),
        (2, 5, False),
    ]
    require_reconciled(source_df, view_df, "the view", "amount")
    with pytest.raises(CheckFailed, match="the view does not reconcile"):
        require_reconciled(
            source_df, view_df.unionByName(view_df), "the view", "amount"
        )
