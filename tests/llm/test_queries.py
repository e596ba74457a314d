"""Test the production queries on full tables."""

import pickle
import re
import subprocess
import sys
import zlib
from html import unescape
from pathlib import Path

import duckdb
import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents
from wardbook.llm import queries
from wardbook.llm.decontamination import LeakSettings
from wardbook.llm.frames import PickledByValue
from wardbook.specs import load_spec_sql

QUERIES_WITH_SPECS = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(spark, small_source, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_source}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_spec_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, small_source), expected)


def test_shared_passage_over_fifty_words_is_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    rows = [
        (1, f"one {over_limit} two"),
        (2, f"three {over_limit}"),
        (3, f"four {at_limit}"),
        (4, f"{at_limit} five"),
        (5, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.repeated_byte_report(spark, str(tmp_path))
    assert report.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared_words",
    ]
    actual = collect_sorted_rows(report, "doc_id", "n_removed", "n_shared_words")
    assert actual == [(1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0), (5, 0, 0)]


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, large_source):
    result = queries.quality_verdicts(spark, large_source).where("NOT base_failed")
    labeled_pdf = result.join(
        queries.read_table(spark, large_source, "labels"), "doc_id"
    ).toPandas()
    keep_rates = labeled_pdf.kept.groupby(labeled_pdf.quality).mean()
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.1


def test_shard_layout_reports_byte_size_and_checksum(spark, small_source):
    texts = collect_sorted_rows(
        queries.read_table(spark, small_source, "documents"), "doc_id", "text"
    )
    layout = queries.shard_layout(spark, small_source)
    assert collect_sorted_rows(layout, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]


def test_page_texts_extracts_article_blocks_without_shuffle(spark, medium_source):
    def extract_article(html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_rows(
        queries.read_table(spark, medium_source, "pages"), "page_id", "html"
    )
    result = queries.page_texts(spark, medium_source)
    assert collect_sorted_rows(result, "page_id", "text") == [
        (page_id, extract_article(html)) for page_id, html in pages
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_broadcast_value_unpickles_when_package_is_not_importable(tmp_path):
    script = "import pickle, sys; sys.modules['wardbook'] = None; print(pickle.load(sys.stdin.buffer).min_words)"
    payload = pickle.dumps(PickledByValue(LeakSettings(min_words=21)))
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"21"
