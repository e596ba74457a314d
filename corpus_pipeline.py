"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and lay out.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from which it may read
``labels`` or ``benchmark``. Every stage but the last preserves its input columns, regardless of their names. See the
individual operators for how nulls, duplicate rows and empty tables are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.decontamination import flag_contaminated, split_items
from wardbook.llm.frames import PassthroughFrame, steps, word_count
from wardbook.llm.mixing import mix_sources, explode_copies
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.quality import evaluate_quality
from wardbook.llm.queries import SHARD_DIMENSIONS, SHARDS, SOURCE_WEIGHTS, read_table
from wardbook.llm.sharding import assign_shards, stored_size_bytes, write_shards
from wardbook.session import build_session
from wardbook.sources.files import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null, empty and very short texts."""
    passthrough = _wrap_operator_input(docs, "doc_id", "text", "lang")
    return passthrough.deliver(
        evaluate_quality(passthrough.rows, read_table(spark, sf_dir, "labels")).filter(
            "kept"
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    passthrough = _wrap_operator_input(docs, "doc_id", "text")
    return passthrough.deliver(
        group_near_duplicates(passthrough.rows).filter("is_representative")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain part of a benchmark item."""
    passthrough = _wrap_operator_input(docs, "doc_id", "text")
    benchmark_items = split_items(read_table(spark, sf_dir, "benchmark"))
    return passthrough.deliver(
        flag_contaminated(passthrough.rows, benchmark_items).filter("NOT contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that per-source word counts match the source weights."""
    passthrough = _wrap_operator_input(docs, "doc_id", "text", "source")
    sized_df = passthrough.rows.withColumn("size", word_count("text"))
    return passthrough.deliver(explode_copies(mix_sources(sized_df, SOURCE_WEIGHTS)))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``curve_index``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, SHARDS, SHARD_DIMENSIONS, stored_size_bytes())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with steps(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.target)


def _wrap_operator_input(docs: DataFrame, *columns: str) -> PassthroughFrame:
    """Expose only the columns an operator needs, so its output cannot overwrite any other input column."""
    return PassthroughFrame(docs, **{name: F.col(name) for name in columns})


if __name__ == "__main__":
    main()
