"""Tests that URL parsing, rule matching and allow/block decisions follow the documented rules."""

import pytest

from spokewise.errors import InputError
from spokewise.llm.queries import URL_RULES
from spokewise.llm.url_filter import judge_urls
from tests.llm.made_up import collect_by_id, with_conflicting_columns

DEEP_HOST = "a." * 5000 + "example.net"
LONG_PATH = "/en/" + "x/" * 50_000

# Synthetic test URLs.
CASES = {
    "https://WWW.Example.NET/en/1?q=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
    "http://a.org/fr/x": ("a.org", "/fr/x", "org/fr/", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?next=http://b.net/": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "://Ä.NET/line\nbreak": ("Ä.net", "/line\nbreak", "net/", "block"),
    "file:///de/": ("", "/de/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{DEEP_HOST}{LONG_PATH}": (
        DEEP_HOST,
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
}


def collect_url_decisions(spark, urls, rules, **options):
    rows = [*enumerate(urls), *enumerate(urls[:1]), (None, "http://a.net/")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    decisions = collect_by_id(judge_urls(pages_df, rules_df, **options), "page_id")
    return [tuple(decisions[page_id])[1:] for page_id in sorted(decisions)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    assert collect_url_decisions(spark, list(CASES), URL_RULES) == list(CASES.values())


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [
        ("b.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("C.org", None, "allow"),
        ("c.org", "", "block"),
        (None, "/", "block"),
    ]
    actual = collect_url_decisions(
        spark, ["http://b.org/xyz", "http://c.org", "file:///"], rules
    )
    assert [row[2:] for row in actual] == [
        ("b.org/", "allow"),
        ("c.org", "block"),
        (None, "allow"),
    ]


def test_full_digests_resolve_hash_prefix_collisions(shuffling_spark):
    rules = [(f"site{index}.test", "/", "allow") for index in range(0, 600, 2)]
    urls = [f"http://site{index}.test/" for index in range(600)]
    actual = collect_url_decisions(
        shuffling_spark, urls, rules, default="block", prefix_bytes=1
    )
    assert [row[3] for row in actual] == ["allow", "block"] * 300


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark):
    assert collect_url_decisions(spark, [], URL_RULES) == []
    assert collect_url_decisions(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]
    with pytest.raises(InputError, match="verdict"):
        collect_url_decisions(spark, [], [("net", "/", None)])
