"""An exact Jaccard join of documents on their word shingles, reduced to groups of near duplicates."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import byte_lengths, numbers, iter_group_batches
from wardbook.llm.components import find_component_roots
from wardbook.llm.count_tree import cluster_similar_sets
from wardbook.llm.frames import (
    DOCUMENT_KEY,
    PassthroughFrame,
    Stage,
    compute_split_size,
    keyed_text_columns,
    steps,
    text_or_empty,
)
from wardbook.llm.identical_rows import salted_join, with_duplicate_index, with_row_id
from wardbook.llm.shingles import ShingleIndex
from wardbook.llm.units import ByteTokens
from wardbook.operators.skew import lookup
from wardbook.sources.files import materialize

# Fixed per-row overhead, in bytes when sizing blocks and in shingles when sizing tiles.
_ROW_BYTES = 256
_SET_WEIGHT = 256

_TILE_KEY = ["home", "tile"]
_SET_COLUMNS = ["node", "n_shingles", "tokens", "weight"]


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    token_groups: int = 128,
    block_bytes: int = 2**22,
    tile_shingles: int = 2**19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``shingle_words``-word shingles, after splitting on ASCII whitespace
    and ASCII lowercasing. Shingles are compared by 64-bit hash; otherwise the join is exact. Adds these columns:

    - ``n_shingles``: the number of distinct shingles
    - ``component_id``: the smallest id in the document's connected component
    - ``is_representative``: true for exactly one row per group, which has that id

    Texts are first deduplicated exactly, then compared within *tiles* of bounded size (see ``shingles``). In each
    tile, a count-vector R-tree with ``token_groups`` dimensions generates candidate pairs, which are verified against
    their tokens. The first pass assigns each text to its most likely bucket, which connects nearly everything. The
    second pass covers buckets that still contain several groups, comparing texts outside the largest group with all
    others. No edge between groups is missed, and pairs within a group are never enumerated. ``block_bytes`` and
    ``tile_shingles`` bound per-task memory and don't affect the result.

    A text shorter than ``shingle_words`` words is a single shingle. A null text or one without words has no shingles
    and forms its own group. Long texts are not truncated. Ids may be duplicated, and duplicate rows are treated like
    any other exact duplicates. Null ids sort last, so ``component_id`` is null only if the group has no other id.
    Empty input produces empty output. Other columns pass through unless their names collide with an output column.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words be at least 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    find_edges = partial(_link_in_tiles, threshold_ratio, token_groups, tile_shingles)
    digest = F.unhex(F.sha2(text_or_empty(text_column), 256))
    passthrough = PassthroughFrame(
        docs,
        **keyed_text_columns(id_column, text_column),
        own_id=F.col(id_column),
        digest=digest,
    )
    with steps(docs.sparkSession) as stage:
        members = stage(
            passthrough.rows.select(
                *DOCUMENT_KEY, "own_id", "digest", F.octet_length("text").alias("bytes")
            )
        )
        total_bytes = members.agg(F.sum(F.col("bytes") + _ROW_BYTES)).first()[0] or 1
        texts = ShingleIndex(
            shingle_words, threshold_ratio, ceil(total_bytes / block_bytes)
        ).describe(passthrough.rows)
        texts = stage(
            texts.withColumn(
                "weight", F.shiftright(F.length("tokens"), 3) + _SET_WEIGHT
            )
        )
        sets = texts.filter(F.size("homes") > 0)

        first_pass_edges = stage(
            find_edges(
                _tile_by_first_bucket(
                    sets, compute_split_size(sets, "weight", tile_shingles), stage
                )
            )
        )
        candidates = _find_candidate_buckets(
            sets, first_pass_edges, threshold_ratio, stage
        )
        second_pass_edges = find_edges(
            _tile_multi_group_buckets(sets, candidates, tile_shingles, stage)
        )
        roots = find_component_roots(first_pass_edges.union(second_pass_edges), stage)
        groups = materialize(_assign_group_ids(members, texts, roots, stage))
    return passthrough.deliver(
        _with_groups(passthrough.rows, groups),
        "n_shingles",
        "component_id",
        is_representative=(F.col("n_shingles") == 0) | F.col("leads"),
    )


def _tile_by_first_bucket(
    sets: DataFrame, tile_shingles: int, stage: Stage
) -> DataFrame:
    """Assign each shingle set to a tile of its first bucket (``home``).

    If a bucket spans several tiles, its most typical set is replicated to all of them to connect their groups.
    """
    sets = sets.select(*_SET_COLUMNS, F.col("homes")[0].alias("home"))
    shared_fraction = (F.col("weight") - _SET_WEIGHT) / F.col("n_shingles")
    oversized_buckets = stage(
        sets.groupBy("home")
        .agg(
            F.ceil(F.sum("weight") / tile_shingles).alias("tiles"),
            F.min(F.struct(-shared_fraction, "node"))["node"].alias("typical"),
        )
        .filter(F.col("tiles") > 1)
    )
    hashed_tile = F.array(F.pmod(F.xxhash64("node"), F.coalesce("tiles", F.lit(1))))
    tiles = F.when(
        F.col("node") == F.col("typical"), F.sequence(F.lit(0), F.col("tiles") - 1)
    ).otherwise(hashed_tile)
    joined = lookup(sets, oversized_buckets, ["home"], spread_by="node")
    return joined.select(
        *_SET_COLUMNS,
        F.col("node").alias("label"),
        "home",
        F.explode(tiles).alias("tile"),
    )


def _find_candidate_buckets(
    sets: DataFrame, edges: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Return one row per set and bucket (``home``) in which it may have a match, with its current group ``label``.

    A pair only needs to be compared in the bucket of its first common shingle, and no earlier shingle of either set
    is in the overlap. This positional filter prunes texts that share a template but differ too much, and it does so
    row by row, however many there are.
    """
    candidates = sets.select(
        "node", "n_shingles", "weight", F.inline(F.arrays_zip("homes", "skipped"))
    )
    candidates = candidates.withColumnRenamed("homes", "home")
    min_skipped = stage(candidates.groupBy("home").agg(F.min("skipped").alias("least")))
    max_overlap = F.col("n_shingles") - F.col("skipped")
    min_union = F.col("n_shingles") + F.col("least")
    return stage(
        lookup(candidates, min_skipped, ["home"], spread_by="node")
        .filter(max_overlap * threshold.denominator >= min_union * threshold.numerator)
        .join(edges.groupBy("node").agg(F.min("leader").alias("label")), "node", "left")
        .select("node", "weight", F.coalesce("label", "node").alias("label"), "home")
    )


def _tile_multi_group_buckets(
    sets: DataFrame, visits: DataFrame, tile_shingles: int, stage: Stage
) -> DataFrame:
    """Assign tiles so that every pair of candidates in a bucket shares one, unless both are in its largest group.

    A bucket's tiles form a grid. Every set is replicated down one column, and sets outside the largest group also
    across one row. Tiles are square to minimize replication, and only as small as needed to keep all tasks busy.
    """
    multi_group_buckets = stage(
        visits.groupBy("home", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            F.sum("weight").alias("whole"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )
    pair_cost = F.col("whole").cast("double") * F.col("outside")
    tile_side = max(
        compute_split_size(multi_group_buckets, "whole", tile_shingles),
        compute_split_size(multi_group_buckets, pair_cost, tile_shingles, dimensions=2),
    )
    height, width = (F.ceil(F.col(name) / tile_side) for name in ("outside", "whole"))
    column, row = (F.pmod(F.xxhash64("node"), count) for count in (width, height))
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tiles = F.when(F.col("label") == F.col("largest"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    assignments = lookup(
        visits, multi_group_buckets, ["home"], "inner", spread_by="node"
    )
    assignments = assignments.select("node", "label", "home", tiles.alias("tiles"))
    return assignments.join(sets.select(*_SET_COLUMNS), "node").select(
        *_SET_COLUMNS, "label", "home", F.explode("tiles").alias("tile")
    )


def _link_in_tiles(
    threshold: Fraction, token_groups: int, tile_shingles: int, placed: DataFrame
) -> DataFrame:
    """Return (``node``, ``leader``) edges connecting similar sets. Small tiles are batched into a single R-tree."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_group_batches(
            batches, _TILE_KEY, lambda rows: rows["weight"].to_numpy(), tile_shingles
        ):
            nodes, sizes = numbers(batch, "node", "n_shingles")
            _, unique_indices = np.unique(nodes, return_index=True)
            shared_bytes_per_shingle = byte_lengths(batch["tokens"]) / sizes
            batch = batch.take(
                unique_indices[
                    np.argsort(-shared_bytes_per_shingle[unique_indices], kind="stable")
                ]
            )

            nodes, sizes, labels = numbers(batch, "node", "n_shingles", "label")
            tokens = ByteTokens(batch["tokens"])
            lengths = np.diff(tokens.offsets) // 8
            leaders = labels[
                cluster_similar_sets(
                    tokens.data.view("<i8"),
                    lengths,
                    sizes,
                    labels,
                    threshold,
                    token_groups,
                )
            ]
            yield pa.record_batch({"node": labels, "leader": leaders}).filter(
                labels != leaders
            )

    return (
        placed.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(find_edges, "node long, leader long")
    )


def _assign_group_ids(
    members: DataFrame, texts: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``n_rows``, ``n_shingles``, ``component_id`` and the representative flag ``leads`` per document key."""
    text_roots = texts.join(roots, "node", "left")
    text_roots = text_roots.select(
        "digest", "n_shingles", F.coalesce("parent", "node").alias("root")
    )
    members = salted_join(members, text_roots, ["digest"]).drop("digest", "bytes")
    members = stage(members.groupBy(members.columns).agg(F.count("*").alias("n_rows")))
    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("own_id"), *DOCUMENT_KEY, "own_id")).alias("leader")
    )
    return lookup(members, representatives, ["root"], "inner").select(
        *DOCUMENT_KEY,
        "n_rows",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("leader.own_id"))
        .otherwise(F.col("own_id"))
        .alias("component_id"),
        (
            (F.col("id") == F.col("leader.id"))
            & (F.col("version") == F.col("leader.version"))
        ).alias("leads"),
    )


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to its group. If the representative document has duplicate rows, only one keeps ``leads`` set."""
    needs_tiebreak = F.col("leads") & (F.col("n_rows") > 1) & (F.col("n_shingles") > 0)
    if groups.filter(needs_tiebreak).isEmpty():
        return salted_join(rows, groups, DOCUMENT_KEY)
    tied_rows = materialize(
        with_row_id(
            salted_join(rows, materialize(groups.filter(needs_tiebreak)), DOCUMENT_KEY)
        )
    )
    resolved = (
        with_duplicate_index(tied_rows, DOCUMENT_KEY)
        .withColumn("leads", F.col("repeat") == 0)
        .drop("row", "repeat")
    )
    return salted_join(rows, groups.filter(~needs_tiebreak), DOCUMENT_KEY).unionByName(
        resolved
    )
