"""Build shingle sets for a corpus's distinct texts, and prefix-filter join keys for finding similar pairs.

If all sets use the same global order, rarest shingle first, two similar sets share a shingle within a short prefix of
each. Every shingle that occurs in several texts is assigned a join key (the ``homes`` column) derived from one of
those texts, so the prefixes of two similar texts always have a join key in common. A text whose prefix contains only
shingles unique to it cannot be similar to any other.

Shingle frequencies are counted over all texts. Texts are hash-partitioned into *blocks* and shingles into *buckets*,
and each block sends each bucket one *packet*, a row of packed partial counts. This limits skew: however frequent a
shingle is, its bucket receives only one entry for it per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    search_sorted_hashes,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    mix64,
)
from wardbook.llm.batches import iter_chunk_slices
from wardbook.llm.units import ByteTokens, WordTokens, to_binary_array

_BLOCKS_PER_BUCKET = 2

# Counts are keyed by bucket and part of the shingle hash, and tagged with one text in the block that has the shingle.
# Colliding shingles share a count and a join key, which keeps the global order consistent, so no pair is missed.
_BUCKET_BITS, _KEY_BITS, _TAG_BITS = 24, 28, 12
_ENTRY_BYTES = (_KEY_BITS + _TAG_BITS) // 8


@dataclass(frozen=True)
class ShingleIndex:
    """Prefix-filter index of ``words``-word shingles for a Jaccard ``threshold``, split into ``blocks`` text blocks."""

    words: int
    threshold: Fraction
    blocks: int

    def describe(self, texts: DataFrame) -> DataFrame:
        """Return one row per distinct ``digest`` in ``texts``, which must also have a ``text`` column.

        Each row has a unique ``node`` ID, ``n_shingles`` and ``homes`` (the prefix's join keys, most frequent first).
        For each join key, ``skipped`` holds the number of shingles before its first occurrence. If there are any join
        keys, ``tokens`` holds the 64-bit hashes of all the text's shingles that may also occur in another text.
        """
        grouped_texts = (
            texts.select("digest", "text")
            .mapInArrow(_deduplicate_within_task, "digest binary, text string")
            .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(self.blocks)))
            .groupBy("block")
        )
        shingle_stats_df = (
            grouped_texts.applyInArrow(
                lambda block: self._count_block(block),
                "bucket long, block long, entries binary, counts binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                _aggregate_shingle_bucket,
                "block long, bucket long, keys binary, ranks binary, homes binary",
            )
        )
        return grouped_texts.cogroup(shingle_stats_df.groupBy("block")).applyInArrow(
            lambda block, shingle_stats: self._describe_block(block, shingle_stats),
            "digest binary, node long, n_shingles long, homes array<long>, skipped array<long>, tokens binary",
        )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the set sizes. A short text is one shingle."""
        shingle_sets = []
        for chunk_slice in iter_chunk_slices(texts):
            words = WordTokens(pc.ascii_lower(texts[chunk_slice]))
            word_hashes = words.symbols()
            shingles = mix64(hash_ngrams(word_hashes, self.words))
            for start, end in pairwise(words.offsets.tolist()):
                if end - start >= self.words:
                    text_shingles = np.sort(shingles[start : end - self.words + 1])
                else:
                    text_shingles = mix64(
                        hash_ngrams(word_hashes[start:end], end - start)
                    )
                shingle_sets.append(text_shingles[run_offsets(text_shingles)[:-1]])
        return np.concatenate(shingle_sets), np.array(
            [len(shingle_set) for shingle_set in shingle_sets]
        )

    def _count_keys(self, tokens: np.ndarray) -> np.ndarray:
        num_buckets = np.uint64(
            min(ceil(self.blocks / _BLOCKS_PER_BUCKET), 2**_BUCKET_BITS)
        )
        return ((tokens >> 32) * num_buckets >> 32) << _KEY_BITS | tokens & (
            2**_KEY_BITS - 1
        )

    def _count_block(self, rows: pa.Table) -> pa.Table:
        tokens, sizes = self.sets(_deduplicate_block(rows)["text"])
        tags = np.repeat(np.arange(len(sizes), dtype=np.uint64) % 2**_TAG_BITS, sizes)
        entries = np.sort(self._count_keys(tokens) << _TAG_BITS | tags)
        key_offsets = run_offsets(entries >> _TAG_BITS)
        entries = entries[key_offsets[:-1]]
        counts = np.minimum(np.diff(key_offsets), 255).astype(np.uint8)
        buckets = (entries >> _KEY_BITS + _TAG_BITS).view(np.int64)
        bucket_offsets = run_offsets(buckets)
        low_bytes = (
            entries.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_ENTRY_BYTES]
        )
        return pa.table(
            {
                "bucket": buckets[bucket_offsets[:-1]],
                "block": pa.repeat(rows["block"][0], len(bucket_offsets) - 1),
                "entries": to_binary_array(
                    low_bytes.ravel(), np.diff(bucket_offsets) * _ENTRY_BYTES
                ),
                "counts": to_binary_array(counts, np.diff(bucket_offsets)),
            }
        )

    def _describe_block(self, rows: pa.Table, shingle_stats: pa.Table) -> pa.Table:
        rows = _deduplicate_block(rows)
        shingle_stats = shingle_stats.sort_by("bucket")
        tokens, sizes = self.sets(rows["text"])
        ranks = ByteTokens(shingle_stats["ranks"])
        buckets = np.repeat(
            shingle_stats["bucket"].to_numpy().view(np.uint64), np.diff(ranks.offsets)
        )
        shared_indices, stats_indices = search_sorted_hashes(
            buckets << _KEY_BITS | ByteTokens(shingle_stats["keys"]).data.view("<u4"),
            self._count_keys(tokens),
        )
        ranks = ranks.data[stats_indices]
        join_keys = ByteTokens(shingle_stats["homes"]).data.view("<i8")[stats_indices]
        offsets = np.searchsorted(shared_indices, lengths_to_offsets(sizes))

        # The prefix is all but the last (min_overlap - 1) shingles, and shingles unique to the text sort first.
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        shared_in_prefix = np.where(sizes > 0, np.diff(offsets) - min_overlap + 1, 0)
        unshared_counts = sizes - np.diff(offsets)
        join_key_lists = [[] for _ in sizes]
        skipped = [[] for _ in sizes]
        for text_index in np.flatnonzero(shared_in_prefix > 0):
            text_slice = slice(offsets[text_index], offsets[text_index + 1])
            prefix = np.argsort(ranks[text_slice], kind="stable")[
                : shared_in_prefix[text_index]
            ]
            unique_keys, first_indices, key_counts = np.unique(
                join_keys[text_slice][prefix], return_index=True, return_counts=True
            )
            by_count = np.argsort(-key_counts, kind="stable")
            join_key_lists[text_index], skipped[text_index] = (
                unique_keys[by_count].tolist(),
                (unshared_counts[text_index] + first_indices[by_count]).tolist(),
            )
        candidate_tokens = tokens[
            shared_indices[np.repeat(shared_in_prefix > 0, np.diff(offsets))]
        ]
        return pa.table(
            {
                "digest": rows["digest"],
                "node": (rows["block"].to_numpy() << 32) + np.arange(len(sizes)),
                "n_shingles": sizes,
                "homes": pa.array(join_key_lists, pa.list_(pa.int64())),
                "skipped": pa.array(skipped, pa.list_(pa.int64())),
                "tokens": _pack_as_binary(
                    candidate_tokens, "<u8", np.diff(offsets) * (shared_in_prefix > 0)
                ),
            }
        )


def _deduplicate_within_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within each task, to reduce exact duplicates before the shuffle."""
    seen = set()
    for batch in batches:
        new_rows = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _deduplicate_block(rows: pa.Table) -> pa.Table:
    """Return a block's distinct texts, sorted by digest so that the order is deterministic."""
    return rows.take(pc.index_in(pc.unique(rows["digest"]).sort(), rows["digest"]))


def _aggregate_shingle_bucket(packets: pa.Table) -> pa.Table:
    """Return, for each block, its shingles that occur in more than one text, with their frequency rank and join key."""
    counts = ByteTokens(packets["counts"])
    padded = np.zeros((len(counts.data), 8), np.uint8)
    padded[:, :_ENTRY_BYTES] = ByteTokens(packets["entries"]).data.reshape(
        -1, _ENTRY_BYTES
    )
    entries = padded.view("<i8").ravel()
    keys = entries >> _TAG_BITS

    by_key = np.sort(keys << 32 | np.arange(len(keys)))
    key_offsets = run_offsets(by_key >> 32)
    by_key &= 2**32 - 1
    totals = np.add.reduceat(counts.data[by_key], key_offsets[:-1], dtype=np.int64)
    block_counts = np.diff(key_offsets)
    shared_indices = by_key[np.repeat(totals > 1, block_counts)]
    block_counts = block_counts[totals > 1]
    totals = totals[totals > 1]

    packet_indices = lengths_to_segment_ids(np.diff(counts.offsets))[shared_indices]
    text_ids = (
        packets["block"].to_numpy()[packet_indices] << _TAG_BITS
        | entries[shared_indices] % 2**_TAG_BITS
    )
    join_keys = np.repeat(
        np.minimum.reduceat(text_ids, lengths_to_offsets(block_counts)[:-1]),
        block_counts,
    )
    ranks = np.repeat(4 * np.log2(totals), block_counts)
    input_order = np.argsort(shared_indices)
    lengths = np.bincount(packet_indices, minlength=packets.num_rows)
    shingle_stats = {
        "block": packets["block"],
        "bucket": packets["bucket"],
        "keys": _pack_as_binary(keys[shared_indices[input_order]], "<u4", lengths),
        "ranks": _pack_as_binary(ranks[input_order], "u1", lengths),
        "homes": _pack_as_binary(join_keys[input_order], "<i8", lengths),
    }
    return pa.table(shingle_stats).filter(lengths > 0)


def _pack_as_binary(values: np.ndarray, dtype: str, lengths: np.ndarray) -> pa.Array:
    """Pack lists of numbers into binary values to avoid per-element processing in the JVM."""
    return to_binary_array(
        values.astype(dtype).view(np.uint8), lengths * np.dtype(dtype).itemsize
    )
