"""Tests for URL filtering. All URLs defined here are synthetic."""

import re

import pytest

from accesslake.llm import plans
from accesslake.llm.url_filter import classify_urls, learn_url_templates
from tests.llm.support import get_executed_plan, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"
EXAMPLE_SCHEMA = "url string, is_bad boolean"


def run_url_filter(spark, urls: list, tree, rules=()) -> list:
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = with_conflicting_columns(pages, "host", "shape", "verdict")
    result = classify_urls(pages, spark.createDataFrame(list(rules), RULE_SCHEMA), tree)
    return result.orderBy("page_id").collect()


def reference_rule_match(host: str, path: str) -> tuple | None:
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in plans.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matching_rules, key=lambda rule: len(rule[0]), default=None)


@pytest.fixture(scope="module")
def bare_tree(spark):
    return learn_url_templates(spark.createDataFrame([], EXAMPLE_SCHEMA))


def test_template_tree_blocks_bad_branches_and_merges_similar_ones(spark, as_if_large):
    examples = [
        (None, True),
        ("http://small.test/only", True),
        ("http://new.test/a", None),
    ]
    for i in range(40):
        slug = "".join(chr(ord("g") + int(digit)) for digit in str(i))
        examples += [
            *(
                (f"http://shop.test/{segment}/{slug}", True)
                for segment in ("ads", "bets")
            ),
            *(
                (f"http://shop.test/{segment}/{i}.html", i == 0)
                for segment in ("news", "help")
            ),
            *(
                (f"http://even.test/{segment}/{i}", i % 5 == 0)
                for segment in ("en", "fr")
            ),
            (f"http://farm.test/{slug}/{i:04}abcdef", True if i % 2 else None),
        ]
    tree = learn_url_templates(
        with_conflicting_columns(
            spark.createDataFrame(examples, EXAMPLE_SCHEMA), "host"
        )
    )
    expected = {
        "http://shop.test/bets/unseen": ("block", "/{ads and 1 more}/*"),
        "http://shop.test/news/99.html?x": ("allow", "/{help and 1 more}/*"),
        "http://shop.test/ads/exempt": ("allow", "/{ads and 1 more}/*"),
        "http://shop.test/ads/far/deeper": ("allow", "/{ads and 1 more}/*/*"),
        "http://even.test/fr/7": ("allow", "/*/*"),
        "http://farm.test/any/0123456789ab": ("block", "/*/*"),
        "http://small.test/only": ("allow", "/*"),
        "http://other.test/bets/unseen": ("allow", "/*/*"),
    }
    rows = run_url_filter(
        spark, list(expected), tree, [("allow", "shop.test", "/ads/ex")]
    )
    assert [(row.verdict, row.template) for row in rows] == list(expected.values())
    global_bad_rate = (1 + 1 + 82 + 16 + 20 + 1) / (1 + 1 + 160 + 80 + 20 + 2)
    assert rows[0].purity == pytest.approx(
        (80 + 4 * (82 + 4 * global_bad_rate) / 164) / 84
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, bare_tree):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://É.Example.COM/en/A?b#c": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
    }
    host = "a." * 20_000 + "net"
    path = "/fr" * 20_000 + "/" + "a1" * 50_000
    expected[f"http://{host}{path}"] = (host, path, "net/fr/", "block")
    rows = run_url_filter(spark, list(expected) * 2, bare_tree, plans.URL_RULES)
    assert [row[1:5] for row in rows] == list(expected.values()) * 2


def test_handles_host_with_many_rules(spark, bare_tree, as_if_large):
    num_rules = 30_000
    rules = [
        (("allow", "block")[n % 2], "forum.test", f"/u/{n}") for n in range(num_rules)
    ]
    urls = [f"http://www.forum.test/u/{n}/posts" for n in range(2 * num_rules)]
    longest_matches = [
        rules[n if n < num_rules else n // 10] for n in range(2 * num_rules)
    ]
    rows = run_url_filter(spark, urls, bare_tree, rules)
    assert [row[3:5] for row in rows] == [
        (host + path, verdict) for verdict, host, path in longest_matches
    ]


def test_handles_edge_case_rules_and_empty_input(spark, bare_tree):
    rules = [
        ("allow", "a.test", "/"),
        ("block", "A.test", "/"),
        ("block", "b.test", None),
    ] * 2
    rules += [("block", None, "/"), (None, "c.test", "/"), ("maybe", "c.test", "/")]
    rows = run_url_filter(
        spark, ["http://a.test/", "http://b.test", "http://c.test/"], bare_tree, rules
    )
    expected = [("a.test/", "block"), ("b.test", "block"), (None, "allow")]
    assert [row[3:5] for row in rows] == expected
    assert run_url_filter(spark, [], bare_tree, rules) == []


def test_classifies_sample_urls_without_python_udfs(spark, sample_dir):
    urls = dict(
        plans.read_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    )
    result = plans.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    for row in result.collect():
        assert f"://{row.host}{row.path}" in urls.pop(row.page_id)
        assert (row.rule, row.verdict) == (
            reference_rule_match(row.host, row.path) or (None, row.verdict)
        )
        assert row.verdict in ("allow", "block") and 0 < row.purity < 1
    assert not urls
