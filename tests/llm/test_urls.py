"""Tests that URL rule verdicts match a brute-force check of every rule against every URL. All URLs are synthetic."""

import random
import re

import pytest

from flightmart.llm.queries import url_verdicts
from flightmart.llm.urls import apply_url_rules, create_rule_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import ascii_lower, assert_matches_definition, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/#top",
    "http://a.www.example.com/en/x",
    "http://awww.example.com/en/x",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://notexample.com/en/",
    "http://É.net/es/\n?u=http://b.com/",
    "x?y://net/fr/",
    "http://internet/fr/",
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
]


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, pages=enumerate(EDGE_CASE_URLS)),
    ):
        assert_matches_definition(url_verdicts, spark, data_dir)
    plan = (
        url_verdicts(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Arrow|RDD|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_many_rules_with_ties_and_colliding_prefixes(
    spark, table, as_if_large, prefix_bytes
):
    rng = random.Random(9)

    def make_address():
        host = ".".join(rng.choices("abC", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [(rng.choice(["allow", "block"]), *make_address()) for _ in range(300)] + [
        ("block", "a.a", None)
    ]
    pages = [
        (n % 400 or None, "https://" + "".join(make_address())) for n in range(600)
    ] + [(1, "http://a.b/x/")] * 300

    def expected_row(page_id, url):
        host, path = re.search("://([^/]*)(.*)", url).groups()
        matching_rules = [
            (
                len(domain + (prefix or "")),
                verdict == "block",
                len(domain),
                ascii_lower(domain) + (prefix or ""),
                verdict,
            )
            for verdict, domain, prefix in rules
            if ascii_lower(f".{host}").endswith(ascii_lower(f".{domain}"))
            and path.startswith(prefix or "")
        ]
        return (
            page_id,
            "mine",
            ascii_lower(host),
            path,
            *max(matching_rules, default=(None, "block"))[-2:],
        )

    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "/"), ("allow", None, "/")], ["verdict", "host", "path"]
    )
    result = apply_url_rules(
        table("pages", pages), rules_df, default="block", prefix_bytes=prefix_bytes
    )
    expected = [expected_row(*page) for page in pages]
    assert_same_rows(
        result.select("page_id", "digest", "host", "path", "rule", "verdict"), expected
    )


def test_without_rules_everything_is_allowed(spark, table):
    result = apply_url_rules(
        table("pages", [(1, "http://a.test/")]), create_rule_table(spark, [])
    )
    assert_same_rows(result.select("rule", "verdict"), [(None, "allow")])
