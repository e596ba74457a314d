"""Test Hilbert curve indexing, shard invariants and data skipping."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, build_edge_case_texts, prose
from wardbook.llm.sharding import (
    assign_shards,
    hilbert_index,
    stored_size_bytes,
    write_shards,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    grid_df = spark.range(2 ** (dimensions * bits)).select(
        hilbert_index(coords, bits).alias("index"), F.array(coords)
    )
    indexes, points = zip(*collect_sorted_rows(grid_df))
    assert indexes == tuple(range(len(indexes)))
    assert {
        sum(abs(a - b) for a, b in zip(*step)) for step in zip(points, points[1:])
    } == {1}


def test_shards_are_balanced_curve_ranges_regardless_of_partitioning(spark, settings):
    rng = random.Random(1)
    texts = [
        *enumerate(prose(rng, rng.randint(1, 200)) for _ in range(600)),
        *build_edge_case_texts(),
    ]
    rows = [
        (*row, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None]))
        for row in texts
    ]
    rows += rows[:5]

    def collect_layout(num_partitions: int) -> list[tuple]:
        docs = documents(spark, rows, num_partitions).withColumn(
            "size", stored_size_bytes()
        )
        sharded_df = assign_shards(
            docs, 7, ["source", "lang", "n_chars"], F.col("size")
        )
        return collect_sorted_rows(
            sharded_df, "shard", "slot", "curve_index", "size", "doc_id"
        )

    layout = collect_layout(1)
    settings({"spark.sql.adaptive.enabled": "false"})
    assert collect_layout(5) == layout and len(layout) == len(rows)
    assert [row[2] for row in layout] == sorted(row[2] for row in layout)
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, _, size, _ in layout:
        sizes[shard] += size
        slots[shard].append(slot)
    assert list(slots) == list(range(7)) and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert max(abs(size - sizes.total() / 7) for size in sizes.values()) <= max(
        row[3] for row in layout
    )


def test_skewed_cell_is_split_into_even_shards_by_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )
    sharded_df = assign_shards(skewed_df, 24, ["source"], F.lit(None))
    assert {count for _, count in sharded_df.groupBy("shard").count().collect()} == {
        208,
        209,
    }
    assert (
        max(
            count
            for _, count in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 3000
    )


def test_oversized_document_gets_own_shard_and_leaves_empty_shards(spark):
    docs = documents(spark, [(1, "a"), (2, "b" * 3_000_000), (3, None)])
    sharded_df = assign_shards(docs, 5, ["n_chars"], stored_size_bytes())
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [
        (1, 0),
        (2, 2),
        (3, 0),
    ]


def test_filter_on_any_dimension_can_skip_most_shards(spark, tmp_path):
    coords = {
        "x": F.exp(F.col("id") % 64),
        "y": F.format_string("%02d", F.expr("id div 64")),
    }
    grid_df = spark.range(64 * 64).withColumns(coords).withColumnRenamed("id", "doc_id")
    write_shards(
        assign_shards(grid_df, 16, ["x", "y"], F.lit(1)), str(tmp_path / "shards")
    )

    def find_candidate_shards(column_index: int, value) -> set[str]:
        files = tmp_path.glob("shards/shard=*/*.parquet")
        file_stats = {
            file: pq.read_metadata(file).row_group(0).column(column_index).statistics
            for file in files
        }
        return {
            file.parent.name
            for file, stats in file_stats.items()
            if stats.min <= value <= stats.max
        }

    assert (
        len(find_candidate_shards(1, 1e9)) == len(find_candidate_shards(2, "40")) == 4
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 64 * 64
