"""Tests for URL classification against brute-force rule matching. All sites here are fictional."""

import random
import re

from orderlake.llm.plans import URL_RULES
from orderlake.llm.url_filter import classify_urls
from tests.llm.corpora import to_sorted_tuples, table, with_clashing_columns
from tests.rows import physical_plan


def apply_url_rules(spark, pages, rules, **options):
    pages = with_clashing_columns(table(spark, "page_id long, url string", pages))
    rules = with_clashing_columns(
        table(spark, "verdict string, host string, path string", rules)
    )
    return classify_urls(pages, rules, **options)


def reference_url_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_classifies_example_urls(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/#top": ("www.example.com/en/", "allow"),
        "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://awww.example.com/en/": ("example.com/en/", "block"),
        "http://www.example.com/fr/": ("com/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://example.com?/en/": (None, "allow"),
        "ftp://net/es/x://example.com/en/": ("net/es/", "block"),
        "http://x.net/es": (None, "allow"),
        "example.com/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    result = apply_url_rules(
        spark, enumerate(expected), [tuple(rule.values()) for rule in URL_RULES]
    )
    assert [(row.rule, row.verdict) for row in sorted(result.collect())] == list(
        expected.values()
    )
    assert not re.search("Python|Arrow|Join", physical_plan(result))


def test_handles_deeply_nested_rules_skew_and_edge_cases(spark):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "a", "b", "ab", "a-", "É", ""], k=rng.randint(1, 4))
        )

    def generate_path() -> str:
        return "".join(
            rng.choices(["/", "/a", "/a", "/b", "/\U0010ffff"], k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host() or "a", generate_path())
        for _ in range(400)
    ]
    urls = [
        f"x://{generate_host().upper()}{generate_path()}{rng.choice(['', '?a', '#'])}"
        for _ in range(1500)
    ]
    pages = [
        *enumerate(urls),
        *[(7, "x://a.a/a/a")] * 800,
        (None, "x://b/" + "a" * 300_000),
    ]
    assert to_sorted_tuples(
        apply_url_rules(spark, pages, rules).collect()
    ) == to_sorted_tuples(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in pages
    )


def test_handles_incomplete_rules_and_custom_default(spark):
    invalid_rules = [("allow", None, "/"), (None, "org", "/"), ("maybe", "org", "")]
    rules = [("allow", "A.org", None), *invalid_rules]
    result = apply_url_rules(
        spark, [(1, "x://a.org"), (2, "x://b.org/")], rules, default="block"
    )
    assert [row[3:] for row in sorted(result.collect())] == [
        ("a.org", "allow"),
        (None, "block"),
    ]


def test_handles_empty_tables(spark):
    assert apply_url_rules(spark, [], [("block", "org", "/")]).collect() == []
    assert apply_url_rules(spark, [(1, "x://a.org/")], []).first().verdict == "allow"
