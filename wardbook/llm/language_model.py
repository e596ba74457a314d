"""Scoring documents with a recurrent language model that is trained on the corpus itself."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import gru
from wardbook.llm.arrays import segment_sums
from wardbook.llm.batches import build_list_array, numbers, iter_text_chunks
from wardbook.llm.frames import (
    DOCUMENT_KEY,
    PassthroughFrame,
    Stage,
    broadcasting,
    keyed_text_columns,
    steps,
)
from wardbook.llm.identical_rows import salted_join, with_duplicate_index, with_row_id
from wardbook.llm.units import ByteTokens, WordTokens, to_binary_array
from wardbook.sources.files import materialize

_OOV_SYMBOL = 1
_SUFFIX_BUCKETS = 2**16
_CHUNKS_PER_COUNT = 96
_SCORING_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    The network predicts one of ``classes * class_size`` symbols. ``window`` is the truncated backpropagation length,
    and each task trains on about ``shard_tokens`` tokens. Counts for the ``common_words`` most frequent words are
    broadcast and the rest are joined, so that setting affects only performance.
    """

    classes: int = 16
    class_size: int = 16
    embedding_size: int = 8
    state_size: int = 16
    window: int = 16
    learning_rate: float = 0.03
    smoothing: float = 0.1
    shard_tokens: int = 2**21
    common_words: int = 2**18
    seed: int = 0

    @property
    def symbol_count(self) -> int:
        return self.classes * self.class_size

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.symbol_count - 1)


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train a GRU language model on the rows where ``learn_from`` is true, then score every document in full.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Adds these columns:

    - ``held_out``: whether the row was excluded from training
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training set)
    - ``base_score``: the text's log10 probability under the smoothed unigram baseline
    - ``score``: its log10 probability under the GRU model, and the per-token ``perplexity``

    The network predicts symbols rather than words. The most frequent words have dedicated symbols. Every other word
    maps to the symbol for its two-byte suffix and gets a share of that symbol's probability in proportion to its
    smoothed count. The model therefore covers the full vocabulary plus one out-of-vocabulary word per suffix.
    Training runs for one epoch in three rounds of shards: tasks in a round start from the same weights, and Spark
    averages the results. Shards are assigned by hash, so the model doesn't depend on how the input is partitioned.

    Null or empty text consists of just the end-of-text token. The hidden state is carried through the entire text,
    however long. Ids may be null or duplicated; duplicate rows each count in training and get the same score. A null
    ``learn_from`` is treated as false, and if there are no training rows the untrained model is used for scoring.
    Empty input produces empty output. Other columns pass through unless their names collide with an output column.
    """
    if settings.symbol_count < 4:
        raise ValueError("The network needs at least four symbols")
    spark = docs.sparkSession
    held_out = (
        F.lit(False) if learn_from is None else ~F.coalesce(learn_from, F.lit(False))
    )
    passthrough = PassthroughFrame(
        docs, **keyed_text_columns(id_column, text_column), held_out=held_out
    )
    texts = passthrough.rows.select(*DOCUMENT_KEY, "held_out", "text")
    with steps(spark) as stage:
        counts = stage(
            texts.where(~F.col("held_out"))
            .select("text")
            .mapInArrow(_count_words, "word long, ending int, count long")
            .groupBy("word", "ending")
            .agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary(counts, settings)
        with broadcasting(spark, vocabulary) as broadcast_vocabulary:
            encoded = texts.mapInArrow(
                partial(_encode, broadcast_vocabulary),
                "id long, version long, held_out boolean, symbols binary, n_tokens long, n_common long,"
                " common_evidence double, spelling double, rare array<long>",
            )
            encoded = _mark_duplicate_rows(stage(with_row_id(encoded)), stage)
        weights = _fit(encoded.where(~F.col("held_out")), vocabulary, settings)
        scores = materialize(
            _compute_scores(
                encoded.where(F.isnull("repeat")), counts, vocabulary, weights, settings
            )
        )
    return passthrough.deliver(
        salted_join(passthrough.rows, scores, DOCUMENT_KEY),
        *("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"),
        perplexity=F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")),
    )


class Vocabulary:
    """Corpus statistics that are broadcast to tasks: the common words, the symbol mapping and corpus-wide totals.

    A word's ``evidence`` is the log10 ratio of its smoothed probability to that of an out-of-vocabulary word.
    """

    def __init__(self, counts: DataFrame, settings: ModelSettings):
        top_words = counts.where(F.col("word").isNotNull()).orderBy(
            F.desc("count"), "word"
        )
        top_words = top_words.limit(
            max(settings.common_words, settings.symbol_count)
        ).toArrow()
        self.words, suffixes, word_counts = numbers(
            top_words, "word", "ending", "count"
        )
        by_suffix = (
            counts.groupBy("ending")
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("types"))
            .toArrow()
        )
        tokens, types = np.zeros((2, _SUFFIX_BUCKETS + 1))
        seen_suffixes = by_suffix["ending"].to_numpy()
        tokens[seen_suffixes], types[seen_suffixes] = numbers(
            by_suffix, "tokens", "types"
        )

        self.symbol_type = settings.symbol_type
        self.train_tokens = int(tokens.sum())
        self.unseen_score = log10(
            settings.smoothing / (tokens.sum() + settings.smoothing * (types.sum() + 1))
        )
        self.has_end = bool(tokens[_SUFFIX_BUCKETS])
        self.end_evidence = log10(1 + tokens[_SUFFIX_BUCKETS] / settings.smoothing)
        self.evidence = np.append(np.log10(1 + word_counts / settings.smoothing), 0)

        # Dedicate up to half of the symbols to single words, and the rest to the suffixes with the most tokens left.
        n_dedicated = self.own_symbols = min(
            (settings.symbol_count - 2) // 2, len(self.words)
        )
        np.subtract.at(tokens, suffixes[:n_dedicated], word_counts[:n_dedicated])
        np.subtract.at(types, suffixes[:n_dedicated], 1)
        top_suffixes = np.argsort(-tokens[:_SUFFIX_BUCKETS], kind="stable")[
            : settings.symbol_count - 2 - n_dedicated
        ]
        top_suffixes = top_suffixes[tokens[top_suffixes] > 0]
        self.ending_symbols = np.append(
            np.full(_SUFFIX_BUCKETS, _OOV_SYMBOL), gru.END_SYMBOL
        )
        self.ending_symbols[top_suffixes] = (
            2 + n_dedicated + np.arange(len(top_suffixes))
        )

        symbol_tokens = np.bincount(self.ending_symbols, tokens, settings.symbol_count)
        symbol_types = (
            np.bincount(self.ending_symbols, types, settings.symbol_count) + 1
        )
        symbol_tokens[2 : 2 + n_dedicated] = word_counts[:n_dedicated]
        symbol_types[2 : 2 + n_dedicated] = symbol_types[gru.END_SYMBOL] = 1
        self.symbol_counts = symbol_tokens.reshape(
            settings.classes, settings.class_size
        )
        # Adding a word's evidence to this gives log10 P(word | symbol).
        self.spelling = np.log10(
            settings.smoothing / (symbol_tokens + settings.smoothing * symbol_types)
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and two-byte suffix of every word, and each text's offset into those arrays."""
    words = WordTokens(pc.ascii_lower(texts))
    penultimate_bytes = words.data[words.ends - 2] * (words.ends - words.starts > 1)
    suffixes = penultimate_bytes.astype(np.int32) << 8 | words.data[words.ends - 1]
    return words.symbols().view(np.int64), suffixes, words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, a few million tokens at a time. End-of-text is a null word with a reserved suffix."""
    tokenized = (_tokenize(batch["text"]) for batch in iter_text_chunks(batches))
    while chunks := list(islice(tokenized, _CHUNKS_PER_COUNT)):
        words, suffixes, offsets = zip(*chunks)
        tokens = pa.table(
            {"word": pa.chunked_array(words), "ending": pa.chunked_array(suffixes)}
        )
        counts = tokens.group_by(["word", "ending"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = counts.rename_columns(["word", "ending", "count"])
        yield from counts.to_batches()
        end_counts = {
            "word": [None],
            "ending": [_SUFFIX_BUCKETS],
            "count": [sum(len(part) - 1 for part in offsets)],
        }
        yield pa.record_batch(end_counts, counts.schema)


def _encode(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, along with partial scores for its common words and a list of its rare words."""
    vocabulary: Vocabulary = shared.value
    word_index = pd.Index(vocabulary.words)
    for batch in iter_text_chunks(batches):
        words, suffixes, offsets = _tokenize(batch["text"])
        ranks = word_index.get_indexer(words)
        is_rare = ranks < 0
        symbols = np.where(
            is_rare | (ranks >= vocabulary.own_symbols),
            vocabulary.ending_symbols[suffixes],
            2 + ranks,
        )
        stream = np.insert(
            symbols.astype(vocabulary.symbol_type), offsets[1:], gru.END_SYMBOL
        )
        n_tokens = np.diff(offsets) + 1
        n_rare = segment_sums(is_rare, offsets)
        yield pa.record_batch(
            {name: batch[name] for name in (*DOCUMENT_KEY, "held_out")}
            | {
                "symbols": to_binary_array(
                    stream.view(np.uint8), n_tokens * stream.itemsize
                ),
                "n_tokens": n_tokens,
                "n_common": n_tokens - n_rare - (not vocabulary.has_end),
                "common_evidence": segment_sums(vocabulary.evidence[ranks], offsets)
                + vocabulary.end_evidence,
                "spelling": segment_sums(vocabulary.spelling[symbols], offsets)
                + vocabulary.spelling[gru.END_SYMBOL],
                "rare": build_list_array(words[is_rare], n_rare),
            }
        )


def _mark_duplicate_rows(encoded: DataFrame, stage: Stage) -> DataFrame:
    """Add a ``repeat`` index to duplicate rows after the first, so they are sharded independently and not scored."""
    key_columns = [*DOCUMENT_KEY, "held_out"]
    duplicates = with_duplicate_index(
        encoded.select(*key_columns, "row"), key_columns
    ).where(F.col("repeat") > 0)
    return encoded.join(stage(duplicates.select("row", "repeat")), "row", "left")


def _fit(
    train_df: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> gru.Weights:
    """Train for one epoch, warming up on a single shard so that hidden units stay aligned across later tasks."""
    weights = gru.initialize_weights(
        vocabulary.symbol_counts,
        settings.embedding_size,
        settings.state_size,
        settings.seed,
    )
    n_shards = ceil(vocabulary.train_tokens / settings.shard_tokens)
    shard_id = F.pmod(F.xxhash64(*DOCUMENT_KEY, "repeat"), F.lit(n_shards)).alias(
        "shard"
    )
    sharded = train_df.select(*DOCUMENT_KEY, "symbols", shard_id)
    n_early_shards = ceil(n_shards**0.5)
    for round_index, (start, end) in enumerate(
        [(0, min(1, n_shards)), (1, n_early_shards), (n_early_shards, n_shards)]
    ):
        if start < end:
            round_shards = sharded.where(F.col("shard").between(start, end - 1))
            weights = _train_wave(
                round_shards, weights, settings, settings.learning_rate / 2**round_index
            )
    return weights


def _train_wave(
    shards: DataFrame,
    weights: gru.Weights,
    settings: ModelSettings,
    learning_rate: float,
) -> gru.Weights:
    def train_shard(shard: pa.Table) -> pa.Table:
        shuffled = shard.sort_by([("version", "ascending"), ("id", "ascending")])
        symbols = ByteTokens(shuffled["symbols"]).data.view(settings.symbol_type)
        vector = gru.flatten_weights(
            gru.train(weights, symbols, settings.window, learning_rate)
        )
        return pa.table(
            {
                "tokens": [len(symbols)],
                "vector": build_list_array(vector.astype(np.float64), [len(vector)]),
            }
        )

    averaged = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "tokens long, vector array<double>")
        .select("tokens", F.posexplode("vector").alias("place", "value"))
        .groupBy("place")
        .agg(
            (F.sum(F.col("tokens") * F.col("value")) / F.sum("tokens"))
            .cast("float")
            .alias("value")
        )
        .toArrow()
    )
    return (
        gru.unflatten_weights(averaged.sort_by("place")["value"].to_numpy(), weights)
        if averaged.num_rows
        else weights
    )


def _run_network(
    weights: gru.Weights, settings: ModelSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches, _SCORING_CHUNK_BYTES):
        encoded = ByteTokens(batch["text"])
        symbols = encoded.data.view(settings.symbol_type)
        offsets = encoded.offsets // symbols.itemsize
        scores = segment_sums(
            gru.log_likelihoods(weights, symbols, offsets, settings.window), offsets
        ) / log(10)
        yield pa.record_batch({"row": batch["row"], "network": scores})


def _compute_scores(
    encoded: DataFrame,
    counts: DataFrame,
    vocabulary: Vocabulary,
    weights: gru.Weights,
    settings: ModelSettings,
) -> DataFrame:
    """Compute the scores for each document key. The word join has no hot keys because it excludes common words."""
    network_scores = encoded.select("row", F.col("symbols").alias("text"))
    network_scores = network_scores.mapInArrow(
        partial(_run_network, weights, settings), "row long, network double"
    )
    rare_evidence = F.sum(F.log10(1 + F.col("count") / settings.smoothing))
    rare_word_stats = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), rare_evidence.alias("rare_evidence"))
    )
    evidence = F.col("common_evidence") + F.zeroifnull("rare_evidence")
    return (
        encoded.join(network_scores, "row")
        .join(rare_word_stats, "row", "left")
        .select(
            *DOCUMENT_KEY,
            "n_tokens",
            (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
            F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
            (evidence + F.col("n_tokens") * vocabulary.unseen_score).alias(
                "base_score"
            ),
            (evidence + F.col("spelling") + F.col("network")).alias("score"),
        )
        .dropDuplicates(DOCUMENT_KEY)
    )
