"""Tests for URL filtering. All URLs in this module are synthetic."""

import re
from functools import cache
from random import Random

import pytest

from rateboard.llm import queries
from rateboard.llm.url_filters import (
    RULE_SCHEMA,
    Rule,
    apply_url_rules,
    select_rarest_tokens,
    create_rule_table,
)
from tests.llm.corpus import stored_rows, with_conflicting_columns
from tests.support.rows import assert_rows_equal, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string"


def split(url):
    match = re.search(r"://([^/?#]*)([^?#]*)(.*)", url or "", re.DOTALL)
    host, path, suffix = match.groups() if match else ("", "", "")
    return host.encode().lower().decode(), path, suffix


@cache
def fits_here(pattern, text):
    if pattern in ("", "|"):
        return not (pattern and text)
    if pattern[0] == "*":
        return any(fits_here(pattern[1:], text[i:]) for i in range(len(text) + 1))
    is_separator = not re.match("[A-Za-z0-9]", text)
    return (
        is_separator if pattern[0] == "^" else text[:1] == pattern[0]
    ) and fits_here(pattern[1:], text[1:])


def match_url_brute_force(url, rules):
    host, path, suffix = split(url)

    def matches_rule(rule):
        pattern, address = rule.pattern, host + path + suffix
        if not rule.match_case:
            pattern, address = pattern.lower(), address.lower()
        host_label_starts = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
        starts = (
            host_label_starts if pattern.startswith("||") else range(len(address) + 1)
        )
        return any(
            fits_here(pattern.removeprefix("||"), address[start:]) for start in starts
        )

    matches = [
        (r.priority, len(r.pattern), r.verdict, r.pattern, r.name)
        for r in rules
        if matches_rule(r)
    ]
    *_, verdict, pattern, name = max(matches, default=("allow", None, None))
    return host, path, name or None, verdict, pattern


def test_query_matches_brute_force_without_python_udfs_or_cross_joins(
    spark, sample_dir, capsys
):
    urls = stored_rows(sample_dir, "pages", "page_id", "url")
    result_df = queries.url_filters(spark, sample_dir)
    expected = [
        (page_id, *match_url_brute_force(url, queries.URL_RULES))
        for page_id, url in urls
    ]
    assert_rows_equal(collect_sorted_rows(result_df), expected)
    result_df.explain()
    assert not re.search("Python|Cartesian|NestedLoop", capsys.readouterr().out)


def test_site_rules_handle_edge_case_urls_and_duplicate_rows(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com/EN/casino": ("com/", "allow"),
        "http://example.com?/en/": (None, "allow"),
        "http://example.com:80/en/": (None, "allow"),
        "http://a.org/b.net/es/": (None, "allow"),
        "ftp://net/es/" + "long/" * 5000: ("net/es/", "block"),
        "http://a.org/page" + "/tag" * 100_000: (None, "allow"),
        "http://a.org/Casino": (None, "block"),
        "http://a.org/casinos": (None, "allow"),
        "a.net/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGE_SCHEMA)
    ).coalesce(1)
    result_df = apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
    expected = [(url, *split(url)[:2], *outcome) for url, outcome in cases.items()] * 2
    assert_rows_equal(
        collect_sorted_rows(result_df, "url", "host", "path", "rule", "verdict"),
        expected,
    )


@pytest.mark.parametrize("broadcasts", ["10m", "-1"], indirect=True)
def test_indexed_rule_lookup_matches_brute_force(spark, broadcasts):
    rng = Random(1)
    parts = ["ad", "ads", "Ad", "x1", ".", ".", "/", "/", "?", "=", "(", "\\", "+"]

    def generate_pattern():
        body = "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(2, 5)))
        return rng.choice(["", "", "||"]) + body + rng.choice(["", "", "|"])

    rules = [
        Rule(
            generate_pattern(),
            rng.choice(["allow", "block"]),
            rng.randrange(2),
            i % 3 == 0,
        )
        for i in range(150)
    ]
    urls = [
        "h://" + "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)
    ]
    invalid_rules = [(None, "block", 9, None, None), ("ad", None, 9, None, None)]
    pages = table(spark, enumerate(urls), PAGE_SCHEMA)
    result_df = apply_url_rules(pages, table(spark, rules + invalid_rules, RULE_SCHEMA))
    expected = [
        (page_id, *match_url_brute_force(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert (
        collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict", "pattern"
        )
        == expected
    )
    assert len({row[-1] for row in expected}) > 30


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    addresses = table(
        spark, [("a.com/en/",), ("b.com/en/x",), ("a.com/",)], "address string"
    )
    expected = [
        ("/ban*/ner", ""),
        ("/en/zz", "en"),
        ("||b.com/en/", "b"),
        ("||com/en/", "en"),
    ]
    patterns = table(spark, [row[:1] for row in expected], "pattern string")
    assert collect_sorted_rows(select_rarest_tokens(patterns, addresses)) == expected


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(
                table(spark, [], PAGE_SCHEMA), create_rule_table(spark, [Rule("a")])
            )
        )
        == []
    )
    result_df = apply_url_rules(
        table(spark, [(1, "h://a")], PAGE_SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_sorted_rows(result_df, "verdict") == [("block",)]
