"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest

from meterhouse import scratch
from meterhouse.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.samples import get_executed_plan, add_conflicting_columns
from tests.support import collect_rows, make_df

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "a.example.org/e": "allow",
    "test": "block",
    "test/é": "allow",
} | {f"site{n}.test/": "allow" for n in range(600)}
HOSTS = [
    "org",
    "EXAMPLE.org",
    "b.a.example.org",
    "notexample.org",
    "example.org:80",
    "É.test",
    "",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/x",
    "/ES/",
    "/en/12?q",
    "?/es/",
    "#/es/",
    "/é\n",
    "/x://example.org/",
]
URLS = [
    f"https://{host}{path}" for host, path in product([*HOSTS, "x.site7.test"], PATHS)
]
URLS += [
    None,
    "",
    "example.org/es/",
    "://",
    f"ftp://{'a.' * 20_000}org/{'b' * 100_000}",
]


def expected_url_classification(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule), verdict == "block", rule, verdict)
        for rule, verdict in RULES.items()
        if f".{host}".endswith(f".{rule.split('/')[0]}")
        and path.startswith("".join(rule.partition("/")[1:]))
    ]
    return host, path, *max(matching_rules, default=(None, "unknown"))[-2:]


def pages(spark, rows):
    schema = "page_id long, url string, host string, rule string"
    return add_conflicting_columns(make_df(spark, schema, rows))


@pytest.mark.parametrize(
    "prefix_bytes", [4, 1], ids=["broadcast", "colliding-and-shuffled"]
)
def test_url_classification_matches_brute_force(spark, monkeypatch, prefix_bytes):
    if prefix_bytes == 1:
        monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    rows = [*enumerate(URLS), *enumerate(URLS[:20]), (None, URLS[13]), (0, URLS[13])]
    result_df = apply_url_rules(
        pages(spark, rows), create_rule_table(spark, RULES), "unknown", prefix_bytes
    )
    assert Counter(collect_rows(result_df)) == Counter(
        (page_id, url, *expected_url_classification(url)) for page_id, url in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_handles_conflicting_invalid_and_missing_rules(spark):
    pages_df = pages(spark, [(1, "http://a.org/x")])
    rule_rows = [("A.org/", "allow"), ("a.org/", "block")]
    rule_rows += [(None, "allow"), ("a.org/x", None), ("/x", "allow")]
    rules_df = make_df(spark, "rule string, verdict string", rule_rows * 2)
    assert collect_rows(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        ("a.org/", "block")
    ]
    assert collect_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages(spark, []), rules_df).isEmpty()
