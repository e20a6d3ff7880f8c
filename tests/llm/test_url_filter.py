"""Tests for site rules and the weighted term blocklist. All URLs in this file are synthetic."""

import re
from urllib.parse import urlsplit

from pyspark.sql.functions import lit

from shelfwise.llm import jobs
from shelfwise.llm.tables import read_table
from shelfwise.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    TermBlocklist,
    classify_urls,
)
from tests.llm.corpora import sort_rows

LONG_HOST = "a." * 50_000 + "net"

CASES = [
    (
        "https://WWW.Example.NET/en/1?x#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net?next=/en/", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("a://É.org/fr/xxx://b", "É.org", "/fr/xxx://b", "org/fr/", "allow"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/", "block"),
    ("http://XXX.example.org/", "xxx.example.org", "/", None, "block"),
    ("http://example.org/%77arez2", "example.org", "/%77arez2", None, "block"),
    (
        "http://example.org/essex-alphabet-xxxl",
        "example.org",
        "/essex-alphabet-xxxl",
        None,
        "allow",
    ),
    (
        "http://example.org/casino/casino",
        "example.org",
        "/casino/casino",
        None,
        "allow",
    ),
    ("http://example.org/casino?bonus", "example.org", "/casino", None, "block"),
    ("http://example.org/free-bonus", "example.org", "/free-bonus", None, "allow"),
    ("warez", "", "", None, "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classify_urls_matches_known_cases(spark):
    pages = spark.createDataFrame([case[:1] for case in CASES], "url string")
    classified = classify_urls(
        pages.withColumns({"host": lit(1), "verdict": lit(2)}), jobs.SITE_RULES
    )
    assert sort_rows(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(CASES)
    assert classify_urls(pages.limit(0), {}).collect() == []


def test_longer_host_breaks_ties_and_empty_blocklist_is_allowed(spark):
    pages = spark.createDataFrame(
        [("http://a.org/b/xxx",), ("http://xxx.com/",)], "url string"
    )
    classified = classify_urls(
        pages, {"org/b/": "allow", "a.org/": "block"}, TermBlocklist((), {})
    )
    assert sort_rows(classified.select("rule", "verdict")) == [
        ("a.org/", "block"),
        (None, "allow"),
    ]


def test_url_verdicts_job_applies_longest_matching_rule(spark, small):
    expected = []
    for page in read_table(spark, small, "pages").drop("html").collect():
        url = urlsplit(page.url)
        matching_rules = [
            rule
            for rule in jobs.SITE_RULES
            if f".{url.netloc}".endswith(f".{rule.partition('/')[0]}")
            and url.path.startswith(rule[rule.index("/") :])
        ]
        rule = max(matching_rules, key=len, default=None)
        words = set(re.findall("[a-z]+", page.url.lower()))
        is_spam = (
            words & set(STRICT_TERMS)
            or sum(SOFT_TERMS.get(word, 0) for word in words) >= 2
        )
        verdict = jobs.SITE_RULES.get(rule, "block" if is_spam else "allow")
        expected.append((page.page_id, url.netloc, url.path, rule, verdict))
    assert sort_rows(
        row[:5] for row in jobs.url_verdicts(spark, small).collect()
    ) == sort_rows(expected)
