"""Test URL rules and PageRank-style trust propagation against hand-computed cases."""

from random import Random

import numpy as np
import pytest

from marquee.llm import queries
from marquee.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    build_host_edges,
    classify_urls,
)
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FAST_PROPAGATION = PropagationConfig(iterations=2)

URL_RULE_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", BLOCK),
    (
        "HTTPS://WWW.Example.NET/en/1?x=/de/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.com/de/\n1", "example.com", "/de/\n1", "example.com/de/", BLOCK),
    ("http://example.com/de", "example.com", "/de", None, ALLOW),
    ("http://example.com?u=http://a.net/", "example.com", "", None, ALLOW),
    ("http://ÉCOLE.org/fr/", "École.org", "/fr/", "org/fr/", ALLOW),
    ("http://spam.org/fr/", "spam.org", "/fr/", "org/fr/", ALLOW),
    ("http://spam.org/en/", "spam.org", "/en/", None, BLOCK),
    ("http://roads.org/", "roads.org", "/", None, ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    ("http://b.net:8080/", "b.net:8080", "/", None, ALLOW),
    ("file:///etc", "", "/etc", None, ALLOW),
    ("a.net/x", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def _make_page(host: str, *linked_hosts: str) -> tuple:
    return (
        0,
        f"https://{host}/",
        "".join(f'<a href="https://{target}/x">x</a>' for target in linked_hosts),
    )


def test_host_edges_include_links_and_parent_domains(spark):
    html = (
        '<A class=x HREF = "HTTP://B.io/1"><a href=//c.io><a href="/local"><a href="http://a.io/">'
        '<img src="http://d.io/"><a data-href="http://e.io/">http://f.io'
        + "<a " * 100_000
    )
    pages = [("a.io", html), ("", html), ("www.a.io", None), ("10.0.0.1", "")]
    assert to_sorted_rows(
        build_host_edges(create_dataframe(spark, "host string, html string", pages))
    ) == [
        ("a.io", "b.io"),
        ("a.io", "c.io"),
        ("a.io", "www.a.io"),
        ("www.a.io", "a.io"),
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = [
        _make_page("good.io", "friend.io"),
        _make_page("friend.io", "worse.io"),
        _make_page("tout.io", "bad.io"),
        _make_page("bad.io", "victim.io"),
        *map(_make_page, ["worse.io", "victim.io"]),
    ]
    rules = [
        UrlRule(ALLOW, "good.io"),
        UrlRule(BLOCK, "bad.io"),
        UrlRule(BLOCK, "worse.io"),
    ]
    classified_df = classify_urls(
        create_dataframe(spark, PAGES_SCHEMA, pages),
        rules,
        propagation=FAST_PROPAGATION,
    )
    unmatched_rows = to_sorted_rows(
        classified_df.filter("rule IS NULL").select(
            "host", "verdict", "trust", "distrust"
        )
    )
    one_hop_score = pytest.approx(0.15 * 0.85)
    assert unmatched_rows == [
        ("friend.io", ALLOW, one_hop_score, one_hop_score),
        ("tout.io", BLOCK, 0.0, one_hop_score),
        ("victim.io", ALLOW, 0.0, 0.0),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            create_dataframe(spark, PAGES_SCHEMA, []), [], propagation=FAST_PROPAGATION
        ).collect()
        == []
    )


def test_query_classifies_every_page_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    rows = result_df.collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows if row.rule)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "html")
    )
