"""Benchmark contamination detection: BM25 candidate retrieval per passage, followed by n-gram overlap verification."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardbook.llm.arrays import (
    covered,
    search_sorted_hashes,
    hash_ngrams,
    lengths_to_offsets,
    positions_to_segment_ids,
    run_offsets,
    window_starts,
)
from wardbook.llm.batches import (
    build_list_array,
    numbers,
    make_text_udf,
    iter_text_chunks,
    flatten_list_array,
)
from wardbook.llm.frames import (
    DOCUMENT_KEY,
    PassthroughFrame,
    Stage,
    broadcast,
    broadcasting,
    keyed_text_columns,
    steps,
    text_or_empty,
)
from wardbook.llm.identical_rows import salted_join
from wardbook.llm.units import WordTokens
from wardbook.llm.wand import THRESHOLD, BlockMaxIndex
from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.sources.files import materialize

_LETTER_OR_DIGIT = np.array(
    [
        byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_SEARCH_CHUNK_BYTES = 2**21

_LEAKS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["item_id", "shared_words"], pa.int64())
        | dict.fromkeys(["question_overlap", "answer_overlap", "bm25"], pa.float64())
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and candidate retrieval parameters.

    A word in an item is *shared* if it is part of an n-gram of ``gram_words`` words that also occurs in the document.
    A leak requires at least ``min_words`` shared words, or a shared fraction of the question of ``min_overlap``.

    Index terms are n-grams of ``term_words`` words. Passages are ``passage_words`` long and overlap by 50%. An item is
    retrieved if a passage reaches ``retrieval_share`` of the BM25 score of the item's shortest possible leak, assuming
    average term weights. At most roughly ``index_words`` item words are broadcast at a time. Up to that size, the
    documents are scanned once with no shuffle; larger benchmarks require additional passes and a join.
    """

    min_words: int = 13
    min_overlap: float = 0.8
    gram_words: int = 5
    term_words: int = 2
    passage_words: int = 128
    retrieval_share: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    index_words: int = 2**21


def split_items(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split each item's text into a question and an answer (the last sentence, or empty if there is only one)."""
    text = text_or_empty(text_column)
    question = F.coalesce(F.regexp_substr(text, F.lit(r"(?s)^.*[.?!](?=\s+\S)")), text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        F.col(id_column).alias("item_id"),
        question.alias("question"),
        answer.alias("answer"),
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that contain leaked benchmark ``items`` (integer ``item_id``, ``question``, ``answer``).

    Texts are tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and whitespace.
    Each document passage is a query against a BM25 index of the items. Block-max WAND retrieves every item above its
    threshold, with no top-k limit, and each candidate is then verified against the full document. Adds:

    - ``contaminated``, and the sorted ``item_ids`` of the leaked items
    - ``leaks``: per leak, the ``item_id``, ``shared_words``, ``question_overlap``, ``answer_overlap`` (null if there is
      no answer) and highest ``bm25`` score

    Null texts, questions and answers are treated as empty, and items shorter than ``gram_words`` words never match.
    Long texts are not truncated. IDs may be null or duplicated; duplicate documents get the same result, and duplicate
    items are listed once. Either input may be empty. Other columns pass through unless an output has the same name.
    """
    passthrough = PassthroughFrame(docs, **keyed_text_columns(id_column, text_column))
    spark, df = docs.sparkSession, passthrough.rows
    with steps(spark) as stage:
        first_loader, *extra_loaders = _build_index_loaders(items, settings, stage)
        leak_dfs = []
        for loader in extra_loaders:
            with broadcasting(spark, loader()) as index:
                leak_dfs.append(
                    stage(
                        df.select(
                            *DOCUMENT_KEY, F.explode(_search_leaks(index)).alias("leak")
                        )
                    )
                )
        leaks = _search_leaks(broadcast(spark, first_loader()))
        if leak_dfs:
            extra_df = materialize(
                union_all(leak_dfs)
                .groupBy(*DOCUMENT_KEY)
                .agg(F.collect_set("leak").alias("further"))
            )
            df = salted_join(df, extra_df, DOCUMENT_KEY, "left")
            leaks = F.concat(leaks, F.coalesce("further", F.array()))
    return passthrough.deliver(
        df.withColumn("leaks", F.sort_array(F.array_distinct(leaks))),
        contaminated=F.size("leaks") > 0,
        item_ids=F.array_distinct("leaks.item_id"),
        leaks=F.col("leaks"),
    )


class ItemIndex:
    """Inverted index over one shard of the items. Impacts are scaled per item so a single threshold applies to all."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        items = items.sort_by("item")
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        words, lengths = flatten_list_array(items["words"])
        self._words = words.to_numpy().view(np.uint64)
        self._offsets = lengths_to_offsets(lengths)
        self._question_words = items["question_words"].to_numpy()

        item_idx, terms, impacts = numbers(postings, "item", "term", "impact")
        item_idx = np.searchsorted(items["item"].to_numpy(), item_idx)
        term_counts = np.bincount(item_idx)
        min_leak_words = np.clip(
            self._question_words * settings.min_overlap,
            settings.gram_words,
            settings.min_words,
        )
        required_terms = (
            np.minimum(min_leak_words - settings.term_words + 1, term_counts)
            * settings.retrieval_share
        )
        self._thresholds = required_terms * np.bincount(item_idx, impacts) / term_counts
        scaled_impacts = np.ceil(
            impacts / self._thresholds[item_idx] * THRESHOLD
        ).astype(np.int64)
        self._postings = BlockMaxIndex(terms.view(np.uint64), item_idx, scaled_impacts)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the overlap statistics of every retrieved item that passes verification."""
        words = _analyze(texts)
        word_hashes = words.symbols()
        text_idx, item_idx, scores = self._retrieve(word_hashes, words.offsets)
        leaks_by_text = [[] for _ in range(len(texts))]
        for start, end in pairwise(run_offsets(text_idx)):
            text_hashes = word_hashes[
                words.offsets[text_idx[start]] : words.offsets[text_idx[start] + 1]
            ]
            text_ngrams = np.sort(hash_ngrams(text_hashes, self._settings.gram_words))
            for candidate in range(start, end) if len(text_ngrams) else ():
                if leak := self._verify(text_ngrams, item_idx[candidate]):
                    leaks_by_text[text_idx[start]].append(
                        leak | {"bm25": scores[candidate]}
                    )
        return pa.array(leaks_by_text, _LEAKS_TYPE)

    def _retrieve(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (text, item) pairs, sorted by text, with the highest passage score of each pair."""
        term_words = self._settings.term_words
        stride = max(self._settings.passage_words // 2, 1)
        positions, terms = search_sorted_hashes(
            self._postings.terms, hash_ngrams(word_hashes, term_words)
        )
        text_idx = positions_to_segment_ids(offsets, positions)
        passage_offsets = lengths_to_offsets(np.diff(offsets) // stride + 2)
        passage_idx = (
            passage_offsets[text_idx] + (positions - offsets[text_idx]) // stride
        )
        pairs = (passage_idx << 32 | terms)[
            positions + term_words <= offsets[text_idx + 1]
        ]
        pairs = np.sort(np.append(pairs, pairs + (1 << 32)))
        pairs = pairs[run_offsets(pairs)[:-1]]

        passage_idx, item_idx, scores = self._postings.search(
            pairs >> 32, pairs & (2**32 - 1)
        )
        text_idx = positions_to_segment_ids(passage_offsets, passage_idx)
        order = np.lexsort((-scores, item_idx, text_idx))
        best = order[run_offsets(text_idx[order], item_idx[order])[:-1]]
        return (
            text_idx[best],
            item_idx[best],
            scores[best] / THRESHOLD * self._thresholds[item_idx[best]],
        )

    def _verify(self, text_ngrams: np.ndarray, item_idx: int) -> dict | None:
        settings = self._settings
        words = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        item_ngrams = hash_ngrams(words, settings.gram_words)
        starts = np.flatnonzero(
            text_ngrams.take(np.searchsorted(text_ngrams, item_ngrams), mode="clip")
            == item_ngrams
        )
        if not len(starts):
            return None
        is_shared = covered(starts, settings.gram_words, len(words))
        masks = np.split(is_shared, [self._question_words[item_idx]])
        question_overlap, answer_overlap = (
            mask.mean() if len(mask) else None for mask in masks
        )
        if (
            is_shared.sum() < settings.min_words
            and (answer_overlap if question_overlap is None else question_overlap)
            < settings.min_overlap
        ):
            return None
        overlaps = {
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
        }
        return {
            "item_id": self._ids[item_idx],
            "shared_words": is_shared.sum(),
            **overlaps,
        }


def _analyze(texts: pa.Array) -> WordTokens:
    return WordTokens(pc.utf8_lower(texts), _is_word_byte)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII alphanumerics and of non-ASCII characters outside U+0080-U+00BF and U+2000-U+207F."""
    is_word = _LETTER_OR_DIGIT.take(data)
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] <= 0x81]
    is_word[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return is_word


def _build_index_loaders(
    items: DataFrame, settings: LeakSettings, stage: Stage
) -> list[Callable[[], ItemIndex]]:
    """Return one loader per size-bounded index shard. Term weights are computed over all items."""
    question, answer = (
        F.make_valid_utf8(text_or_empty(name)) for name in ("question", "answer")
    )
    texts_df = items.select(
        F.col("item_id").cast("long"), question, F.concat_ws(" ", question, answer)
    )
    analyzed_df = stage(
        texts_df.toDF("item_id", "question", "text")
        .mapInArrow(
            partial(_analyze_items, settings),
            "item_id long, question_words long, words array<long>, terms array<long>",
        )
        .where(F.size("words") >= max(settings.gram_words, settings.term_words))
        .withColumn("item", F.monotonically_increasing_id())
    )
    num_items, total_terms = analyzed_df.agg(
        F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(1))
    ).first()
    term_freqs = analyzed_df.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_freqs = stage(
        term_freqs.groupBy("item", "length", "term").agg(F.count("*").alias("uses"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_items - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = settings.k1 * (
        1 - settings.b + settings.b * F.col("length") * num_items / total_terms
    )
    impact = idf * F.col("uses") * (settings.k1 + 1) / (F.col("uses") + length_norm)
    postings = lookup(
        term_freqs, doc_freqs, ["term"], "inner", spread_by="item"
    ).select("item", "term", impact.alias("impact"))

    num_shards = ceil(total_terms / settings.index_words)

    def load_shard(shard: int) -> ItemIndex:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        return ItemIndex(
            analyzed_df.where(in_shard).drop("terms").toArrow(),
            postings.where(in_shard).toArrow(),
            settings,
        )

    return [partial(load_shard, shard) for shard in range(num_shards)]


def _analyze_items(
    settings: LeakSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _analyze(chunk["text"])
        word_hashes = words.symbols()
        starts, counts = window_starts(words.offsets, settings.term_words)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "question_words": np.diff(_analyze(chunk["question"]).offsets),
                "words": build_list_array(
                    word_hashes.view(np.int64), np.diff(words.offsets)
                ),
                "terms": build_list_array(
                    hash_ngrams(word_hashes, settings.term_words)[starts].view(
                        np.int64
                    ),
                    counts,
                ),
            }
        )


def _search_leaks(index: Broadcast) -> Column:
    search_udf = make_text_udf(
        lambda texts: index.value.leaks(texts),
        from_arrow_type(_LEAKS_TYPE),
        _SEARCH_CHUNK_BYTES,
    )
    return search_udf(F.make_valid_utf8("text"))
