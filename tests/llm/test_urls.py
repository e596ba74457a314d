"""Test URL rules and blocklist filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows
from wardbook.llm.bloom import with_possible_hit
from wardbook.llm.queries import URL_RULES
from wardbook.llm.urls import UrlRule, filter_urls


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/y://z": ("org", "/fr/y://z", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/x": ("a.net", "", None, "allow"),
        "http://a.net:8080/": ("a.net:8080", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.NET/\nx": ("É.net", "/\nx", "net/", "block"),
        "http://a.net/"
        + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", "block"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = filter_urls(
        pages(spark, cases), pages(spark, [None, "", "a.net/x"]), URL_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


def test_blocklist_matches_normalized_urls_and_allow_rules_override_it(spark):
    blocklist = [
        "http://spam.example/a?x=1&y=2",
        "http://spam.example/a?x=1&y=2",
        "http://spam.example/open/",
    ]
    cases = {
        "https://someone@WWW.spam.example.:443/a/?y=2&utm_source=feed&x=1#top": (
            True,
            "block",
        ),
        "http://spam.example/open/": (True, "allow"),
        "http://spam.example/A?x=1&y=2": (False, "allow"),
        "http://spam.example/a?x=1": (False, "allow"),
        "http://m.spam.example/a?x=1&y=2": (False, "allow"),
    }
    rules = [UrlRule("allow", "example", "/open"), UrlRule("block", "example", "/open")]
    result = filter_urls(pages(spark, [*cases] * 2), pages(spark, blocklist), rules)
    assert [
        row[1:] for row in collect_sorted_rows(result, "page_id", "listed", "verdict")
    ] == [*cases.values()] * 2


@pytest.mark.parametrize(
    ("most_blocks", "false_share"), [(2**19, (0, 0.02)), (8, (0.3, 1))]
)
def test_join_removes_bloom_false_positives_and_distributes_hot_key(
    spark, settings, most_blocks, false_share
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    crawl_df = spark.range(0, 30_000, 1, 8).select(
        F.col("id").alias("page_id"), skewed_key.alias("number")
    )
    crawl_df = crawl_df.withColumn(
        "url", F.concat(F.lit("http://site.example/"), "number")
    )
    result = filter_urls(
        crawl_df, crawl_df.where("number % 10 = 0"), most_blocks=most_blocks
    )
    assert "ShuffledHashJoin" in get_physical_plan(result)

    actual = result.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(actual) == 30_000
        and ((actual.verdict == "block") == (actual.number % 10 == 0)).all()
    )
    assert false_share[0] < actual.possible_hit[~actual.listed].mean() < false_share[1]
    assert actual.task[actual.number == 0].value_counts().max() < 5000


def test_empty_bloom_filter_and_null_key_never_match(spark):
    keys_df = spark.createDataFrame([(1,), (None,)], "key long")
    assert collect_sorted_rows(with_possible_hit(keys_df, keys_df, "key")) == [
        (None, False),
        (1, True),
    ]
    assert collect_sorted_rows(with_possible_hit(keys_df, keys_df.limit(0), "key")) == [
        (None, False),
        (1, False),
    ]
