"""Test the Bloom filter cascade against exact membership and URL rules against expected matches."""

import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, sort_rows
from tests.support import assert_matches_duckdb, get_executed_plan
from tiermart.llm import bloom, queries
from tiermart.llm.url_filter import classify_urls
from tiermart.operators.frames import create_local_df

RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/es/"),
    ("allow", "example.org", "/es/é 1"),
    ("block", "ads.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "a.b.test", "/"),
    ("block", "b.test", "/xy"),
    ("block", None, "/"),
    ("ignore", "net", "/"),
    ("block", "ne", "t/"),
]
LONG_HOST = "a." * 50_000 + "org"
LONG_PATH = "/" + "b" * 10**6
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http:///es/", "", "/es/", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "http://É.EXAMPLE.org/es/1#a?b",
        "É.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    (
        "http://example.org/es/é 12",
        "example.org",
        "/es/é 12",
        "example.org/es/é 1",
        "allow",
    ),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://x.net/?to=http://ads.test/", "x.net", "/", None, "allow"),
    ("ftp://ads.test", "ads.test", "", "ads.test", "block"),
    ("ftp://ads.test", "ads.test", "", "ads.test", "block"),
    ("http://tie.test/\n", "tie.test", "/\n", "tie.test/", "block"),
    ("http://a.b.test/xy", "a.b.test", "/xy", "a.b.test/", "allow"),
    (f"x://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "org/", "allow"),
]


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "verdict string, host string, path string")


def test_bloom_cascade_is_exact_for_keys_in_universe(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FIRST_LEVEL_ERROR", 0.2)
    universe_df = spark.range(30_000).selectExpr("concat('é', id % 20000) AS key")
    members_df = spark.range(0, 25_000, 9).selectExpr("concat('é', id) AS key")
    cascade = bloom.BloomCascade.of(members_df, universe_df, max_bytes=10_000)
    is_member = cascade.contains(pa.array([f"é{n}" for n in range(20_000)]))
    assert len(cascade.levels) >= 4 and is_member.tolist() == [
        n % 9 == 0 for n in range(20_000)
    ]
    with pytest.raises(ValueError, match="more than 64 bytes"):
        bloom.BloomCascade.of(members_df, universe_df, max_bytes=64)


def test_handles_edge_case_urls_and_rules(spark):
    pages_df = make_documents_df(
        spark, [(None, case[0]) for case in CASES]
    ).withColumnRenamed("text", "url")
    classified_df = classify_urls(pages_df, make_rules_df(spark, RULES))
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(actual) == sort_rows(CASES)

    unmatched_df = classify_urls(
        pages_df, make_rules_df(spark, []), unlisted="block"
    ).select("rule", "verdict")
    assert unmatched_df.collect() == [(None, "block")] * len(CASES)
    assert (
        classify_urls(pages_df.filter("false"), make_rules_df(spark, RULES)).collect()
        == []
    )


def test_query_matches_duckdb_without_join_or_shuffle(spark, large_dir):
    assert_matches_duckdb(spark, queries.url_filter, [large_dir])
    plan = get_executed_plan(queries.url_filter(spark, large_dir))
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
