"""Partition a corpus into small shards that co-locate identical windows, for both substring deduplication methods.

1. Each *frame*, a token range no longer than a window, has an *anchor*: its minimizer, or smallest n-gram hash.
   Identical windows have identical anchors, so a window with an anchor that occurs only once cannot be a repeat.
2. Each repeated anchor gets a partition key (``home``) derived from one of its locations. A window goes to the
   partition of its first anchor, so the windows of a copied passage share a partition and are shuffled as one *region*.
3. Each task packs whole partitions into shards and runs the method-specific search on each shard.
4. A partition too large for one task is salted into *slices*, which are searched independently. The 128-bit
   fingerprints of their distinct windows are then compared to find repeats across slices.

Anchors are only used to select candidates. Hash collisions between them add work but never change the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardbook.llm.arrays import (
    hash_ngrams,
    positions_to_segment_ids,
    lengths_to_segment_ids,
    ranges,
    run_offsets,
    mix64,
    sliding_minimum,
)
from wardbook.llm.batches import (
    build_list_array,
    numbers,
    iter_group_batches,
    make_text_udf,
    build_struct_array,
    iter_text_chunks,
    flatten_list_array,
)
from wardbook.llm.frames import DOCUMENT_KEY, Stage, compute_split_size, steps
from wardbook.llm.identical_rows import salted_join
from wardbook.llm.units import ByteTokens, WordTokens
from wardbook.sources.files import materialize

TokenizedTexts = ByteTokens | WordTokens

_HASH_BATCH_SIZE = 2**15
# Slices are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 8

_SPAN_SCHEMA = "id long, version long, start long, end long"
_REGION_SCHEMA = "home int, slice long, slices long, id long, version long, copies long, start long, size long"
_REPRESENTATIVE_SCHEMA = (
    "high long, low long, id long, version long, start long, settled boolean"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for a repeated-window search. All sizes are in tokens: bytes or words, depending on ``units``.

    ``in_shard`` takes a shard's tokenized regions, their document ids, and the number of identical rows each region
    represents. It returns the start positions of the repeated windows and of the *representatives* (``witnesses``):
    the windows to compare against other slices of the same partition.

    With ``earlier_only``, a window is a repeat only if it also occurs under a smaller id. With ``others_only``, it is
    a repeat only if it occurs in another row, and ``in_shard`` receives a hash of the document key as the id.
    """

    units: Callable[[pa.Array], TokenizedTexts]
    window: int
    frame: int
    gram: int
    region_size: int
    shard_size: int
    earlier_only: bool
    in_shard: Callable[
        [TokenizedTexts, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]
    others_only: bool = False


def find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the documents that contain repeats, with their ``spans`` as sorted, maximal ``[start, end)`` ranges.

    ``texts`` must contain the document key and ``text``. Runs eagerly and materializes the result to shared storage.
    """
    texts = texts.select(*DOCUMENT_KEY, "text")
    with steps(texts.sparkSession) as stage:
        anchors = stage(
            texts.mapInArrow(
                partial(_extract_anchor_runs, search), f"{_SPAN_SCHEMA}, anchor long"
            )
        )
        anchor_partitions = _assign_anchor_partitions(anchors, search, stage)
        run = F.struct("start", "end", "home", "slices")
        candidate_runs = stage(
            salted_join(anchors, anchor_partitions.hint("shuffle_hash"), ["anchor"])
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_set(run)).alias("runs"),
                F.count("*").alias("sightings"),
            )
        )
        shard_results = stage(
            salted_join(texts, candidate_runs, DOCUMENT_KEY)
            .dropDuplicates(DOCUMENT_KEY)
            .mapInArrow(
                partial(_extract_candidate_regions, search),
                f"{_REGION_SCHEMA}, text binary",
            )
            .repartition("home", "slice")
            .sortWithinPartitions("home", "slice")
            .mapInArrow(
                partial(_search_shards, search),
                f"meeting long, spans array<struct<{_SPAN_SCHEMA}>>, witnesses array<struct<{_REPRESENTATIVE_SCHEMA}>>",
            )
        )
        cross_slice_spans = (
            shard_results.filter(F.size("witnesses") > 0)
            .select("meeting", "witnesses")
            .groupBy("meeting")
            .applyInArrow(
                lambda bucket: _find_cross_slice_repeats(search, bucket), _SPAN_SCHEMA
            )
        )
        return materialize(
            _merge_spans(
                shard_results.select(F.inline("spans")).unionByName(cross_slice_spans)
            )
        )


def with_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add each document's ``spans`` (empty if it has none) and ``n_removed``, the number of tokens they cover."""
    spans = F.coalesce("spans", F.array())
    return salted_join(df, spans_df, DOCUMENT_KEY, "left").withColumns(
        {"spans": spans, "n_removed": covered(spans)}
    )


def covered(spans: Column) -> Column:
    """Return the number of tokens covered by an array of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(
    tokenize: Callable[[pa.Array], TokenizedTexts], text_column: str, spans_column: str
) -> Column:
    """Return a struct with the text's token count (``size``) and the bytes left after removing its spans (``kept``)."""

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        spans, counts = flatten_list_array(span_lists)
        boundaries = (
            np.column_stack(numbers(spans, "start", "end"))
            + np.repeat(tokens.offsets[:-1], counts)[:, None]
        )
        segment_lengths = np.diff(
            boundaries.ravel(), prepend=0, append=tokens.offsets[-1]
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return build_struct_array(
            size=np.diff(tokens.offsets), kept=tokens.keeping(keep_mask)
        )

    return make_text_udf(remove_from_batch, "size long, kept binary")(
        text_column, spans_column
    )


def is_shared_across_documents(
    group_offsets: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> np.ndarray:
    """Flag each occurrence whose window appears in multiple documents or has an occurrence marked ``known_shared``.

    The occurrences of window ``i`` are at ``group_offsets[i]:group_offsets[i + 1]``.
    """
    group_sizes = np.diff(group_offsets)
    implies_shared = known_shared | (
        doc_ids != np.repeat(doc_ids[group_offsets[:-1]], group_sizes)
    )
    return np.repeat(
        np.logical_or.reduceat(implies_shared, group_offsets[:-1]), group_sizes
    )


def _extract_anchor_runs(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive frames in a document that share an anchor."""
    for chunk in iter_text_chunks(batches):
        tokens = search.units(chunk["text"])
        symbols = tokens.symbols()
        is_run_start = np.zeros(len(symbols) + 1, bool)
        is_run_start[tokens.offsets] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(symbols) - search.frame + 1, _HASH_BATCH_SIZE):
            ngram_hashes = hash_ngrams(
                symbols[offset : offset + _HASH_BATCH_SIZE + search.frame], search.gram
            )
            minimizers = sliding_minimum(ngram_hashes, search.frame - search.gram + 1)
            is_run_start[offset + 1 : offset + len(minimizers)] |= (
                minimizers[1:] != minimizers[:-1]
            )
            local_starts = np.flatnonzero(
                is_run_start[offset : offset + min(len(minimizers), _HASH_BATCH_SIZE)]
            )
            starts.append(offset + local_starts)
            anchors.append(minimizers[local_starts])
        start = np.concatenate(starts)
        doc_index = positions_to_segment_ids(tokens.offsets, start)
        end = np.minimum(
            np.append(start, len(symbols))[1:],
            tokens.offsets[doc_index + 1] - search.frame + 1,
        )
        runs = {
            "start": start - tokens.offsets[doc_index],
            "end": end - tokens.offsets[doc_index],
        }
        keys = {name: chunk[name].take(doc_index) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            keys | runs | {"anchor": np.concatenate(anchors).view(np.int64)}
        ).filter(start < end)


def _assign_anchor_partitions(
    anchors: DataFrame, search: RepeatSearchConfig, stage: Stage
) -> DataFrame:
    """Return the partition key (``home``) and its number of ``slices`` for each anchor that may be part of a repeat."""
    n_frames = F.col("end") - F.col("start")
    # A run longer than one window can contain two identical windows on its own (e.g. periodic text), so count it twice.
    run_weight = F.when(n_frames > search.window - search.frame + 1, 2).otherwise(1)
    occurrences = F.lit(1) if search.earlier_only or search.others_only else run_weight
    location_hash = F.hash(
        *DOCUMENT_KEY, F.floor(F.col("start") * 32 / search.shard_size)
    )
    repeated_anchors = stage(
        anchors.groupBy("anchor")
        .agg(
            F.sum(occurrences).alias("seen"),
            F.min(location_hash).alias("home"),
            F.sum(n_frames + search.window).alias("load"),
        )
        .filter(F.col("seen") > 1)
        .drop("seen")
    )
    slice_load = compute_split_size(
        repeated_anchors, F.col("load") / _SLICES_PER_TASK, 2 * search.shard_size
    )
    n_slices = F.ceil(F.sum("load") / slice_load).alias("slices")
    skewed_partitions = stage(
        repeated_anchors.groupBy("home").agg(n_slices).filter(F.col("slices") > 1)
    )
    return (
        repeated_anchors.join(skewed_partitions, "home", "left")
        .select("anchor", "home", "slices")
        .fillna({"slices": 1})
    )


def _extract_candidate_regions(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit text regions covering the windows whose anchors all repeat. Each such window is in exactly one region."""
    for chunk in iter_text_chunks(batches):
        runs, run_counts = flatten_list_array(chunk["runs"])
        start, end, partition_keys, n_slices = numbers(
            runs, "start", "end", "home", "slices"
        )
        doc_index = lengths_to_segment_ids(run_counts)

        # Adjacent runs form a contiguous segment. A full window cannot start in the trailing frames of a segment.
        segment_ids = np.cumsum(start != np.roll(end, 1))
        segment_offsets = run_offsets(doc_index, segment_ids)
        limit = np.repeat(end[segment_offsets[1:] - 1], np.diff(segment_offsets)) - (
            search.window - search.frame
        )
        partition_offsets = run_offsets(doc_index, segment_ids, partition_keys)
        stop = np.minimum(end, limit)[partition_offsets[1:] - 1]

        region_counts = np.maximum(
            -((start[partition_offsets[:-1]] - stop) // search.region_size), 0
        )
        run_index = np.repeat(partition_offsets[:-1], region_counts)
        region_start = start[run_index] + search.region_size * ranges(
            np.zeros_like(region_counts), region_counts
        )
        size = (
            np.minimum(
                np.repeat(stop, region_counts) - region_start, search.region_size
            )
            + search.window
            - 1
        )

        ids, versions, occurrences = (
            column[doc_index[run_index]]
            for column in numbers(chunk, *DOCUMENT_KEY, "sightings")
        )
        tokens = search.units(chunk["text"])
        yield pa.record_batch(
            {
                "home": partition_keys[run_index],
                "slice": mix64(ids + versions + region_start).view(np.int64)
                % n_slices[run_index],
                "slices": n_slices[run_index],
                "id": ids,
                "version": versions,
                "copies": occurrences // run_counts[doc_index[run_index]],
                "start": region_start,
                "size": size,
                "text": tokens.excerpts(
                    tokens.offsets[doc_index[run_index]] + region_start, size
                ),
            }
        )


def _search_shards(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shard, emit one row of spans, then one row of representatives per fingerprint bucket (``meeting``)."""
    for shard in iter_group_batches(
        batches,
        ["home", "slice"],
        lambda batch: batch["size"].to_numpy(),
        search.shard_size,
    ):
        tokens = search.units(shard["text"])
        ids, versions, copies, partition_keys, n_slices, start = numbers(
            shard, *DOCUMENT_KEY, "copies", "home", "slices", "start"
        )
        shard_to_doc_offset = start - tokens.offsets[:-1]
        repeat_starts, representative_starts = search.in_shard(
            tokens,
            _hash_document_keys(ids, versions) if search.others_only else ids,
            copies,
        )

        region_ids = positions_to_segment_ids(tokens.offsets, repeat_starts)
        span_offsets = run_offsets(
            region_ids, repeat_starts - np.arange(len(repeat_starts))
        )
        region_ids = region_ids[span_offsets[:-1]]
        span_start = repeat_starts[span_offsets[:-1]] + shard_to_doc_offset[region_ids]
        span_end = span_start + np.diff(span_offsets) + search.window - 1
        spans = build_struct_array(
            id=ids[region_ids],
            version=versions[region_ids],
            start=span_start,
            end=span_end,
        )

        representative_starts = representative_starts[
            np.repeat(n_slices > 1, np.diff(tokens.offsets))[representative_starts]
        ]
        region_ids = positions_to_segment_ids(tokens.offsets, representative_starts)
        high, low = _compute_fingerprints(tokens, representative_starts, search.window)
        bucket_keys = (
            partition_keys[region_ids].astype(np.int64) << 32
        ) + high % n_slices[region_ids]
        representatives = build_struct_array(
            high=high,
            low=low,
            id=ids[region_ids],
            version=versions[region_ids],
            start=representative_starts + shard_to_doc_offset[region_ids],
            settled=np.isin(representative_starts, repeat_starts, kind="table"),
        )
        buckets, bucket_sizes = np.unique(bucket_keys, return_counts=True)
        yield pa.record_batch(
            {
                "meeting": np.append(0, buckets),
                "spans": build_list_array(
                    spans, np.append(len(spans), np.zeros_like(bucket_sizes))
                ),
                "witnesses": build_list_array(
                    representatives.take(np.argsort(bucket_keys, kind="stable")),
                    np.append(0, bucket_sizes),
                ),
            }
        )


def _hash_document_keys(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    return ids ^ versions


def _compute_fingerprints(
    tokens: TokenizedTexts, positions: np.ndarray, window: int
) -> np.ndarray:
    data = memoryview(tokens.data)
    starts, ends = (bound.tolist() for bound in tokens.bounds(positions, window))
    digests = b"".join(
        [xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _find_cross_slice_repeats(search: RepeatSearchConfig, bucket: pa.Table) -> pa.Table:
    """Return spans for the repeated windows that are only detected by comparing slices of the same partition."""
    representatives, _ = flatten_list_array(bucket["witnesses"])
    representatives = representatives.take(
        np.lexsort(numbers(representatives, "id", "low", "high"))
    )
    high, low, ids, versions, start, already_reported = numbers(
        representatives, "high", "low", *DOCUMENT_KEY, "start", "settled"
    )
    group_offsets = run_offsets(high, low)
    group_sizes = np.diff(group_offsets)
    if search.earlier_only:
        is_repeated = ids > np.repeat(ids[group_offsets[:-1]], group_sizes)
    elif search.others_only:
        is_repeated = is_shared_across_documents(
            group_offsets, _hash_document_keys(ids, versions), already_reported
        )
    else:
        is_repeated = np.repeat(group_sizes > 1, group_sizes)
    spans = pa.table(
        {"id": ids, "version": versions, "start": start, "end": start + search.window}
    )
    return spans.filter(is_repeated & ~already_reported)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("apart", F.col("start") > previous_max_end)
        .withColumn("number", F.count_if("apart").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
