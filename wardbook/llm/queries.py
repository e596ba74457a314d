"""Queries that run each operator with its production parameters over a full corpus table.

A corpus folder contains ``<table>.parquet`` for ``documents``, ``labels``, ``benchmark`` and ``pages``. Each query
returns a report with one row per document or page, with rewritten texts represented by their digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.decontamination import flag_contaminated, split_items
from wardbook.llm.extraction import extract_main_text, learn_weights
from wardbook.llm.frames import text_or_empty, word_count
from wardbook.llm.language_model import score_documents
from wardbook.llm.mixing import mix_sources
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.quality import evaluate_quality
from wardbook.llm.relative_lz import remove_copied_passages
from wardbook.llm.repeated_bytes import remove_repeated_bytes
from wardbook.llm.sharding import assign_shards, stored_size_bytes
from wardbook.llm.urls import UrlRule, filter_urls
from wardbook.sources.files import child, materialize

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
MIN_SHARED_WORDS = 51
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(child(folder, f"{name}.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a recurrent language model and a word-count baseline, using a 10% holdout."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scored_df = score_documents(read_table(spark, folder, "documents"), is_train)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document by dropping all 400-byte substrings that occur more than once.

    ``n_shared_words`` counts the words in passages of over 50 words shared with another document, removed or not.
    """
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_shared_words=MIN_SHARED_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_shared_words",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, at a Jaccard similarity of 0.8 on five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def copied_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed from each document by dropping all 13-word sequences found in an earlier document."""
    deduplicated_df = remove_copied_passages(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    evaluated_df = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rule"
    )


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Check each page's URL against ``URL_RULES`` and the ``listed`` blocklist."""
    evaluated_df = filter_urls(pages.select("page_id", "url"), listed, URL_RULES)
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "possible_hit", "listed"
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size and clustered by source, language and length."""
    size = stored_size_bytes().alias("size")
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    sized_df = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id", *SHARD_DIMENSIONS, size, checksum
        )
    )
    sharded_df = assign_shards(
        sized_df, SHARDS, SHARD_DIMENSIONS, F.col("size"), alike=F.col("text_crc32")
    )
    # Adding a shard shifts every boundary in a byte-balanced layout, so grown_shard is undefined and left null.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a source-reweighted mix of the same size as the corpus."""
    sized_df = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed_df = mix_sources(materialize(sized_df), SOURCE_WEIGHTS)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain part of a benchmark item, and list the matching item ids."""
    items = split_items(read_table(spark, folder, "benchmark"))
    return flag_contaminated(read_table(spark, folder, "documents"), items).select(
        "doc_id", "contaminated", "item_ids"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the article."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )
