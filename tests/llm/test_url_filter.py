from __future__ import annotations

import random
from fnmatch import fnmatchcase
from importlib.resources import files

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sort_rows, plan_of, rows
from tillstar.llm import queries, url_filter
from tillstar.llm.url_filter import build_rule_table, with_url_verdicts

PAGES_SCHEMA = "page_id bigint, url string"
# All URLs are synthetic.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("://NET/", "net", "/", "net/", "block"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "http://É.Example.NET/en/a?b#c",
        "É.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://my-example.net/en/", "my-example.net", "/en/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://a.org/to/http://example.com/de/",
        "a.org",
        "/to/http://example.com/de/",
        None,
        "allow",
    ),
    ("x?y=http://a\n.org/fr/\n", "a\n.org", "/fr/\n", "org/fr/", "allow"),
    (
        f"http://{'a.' * 50_000}net/{'b/' * 50_000}",
        f"{'a.' * 50_000}net",
        f"/{'b/' * 50_000}",
        "net/",
        "block",
    ),
]


def test_sample_data_matches_reference_sql(spark, sample_folder):
    sql = files("tillstar.llm").joinpath("url_verdicts.sql").read_text()
    assert_matches_sql(queries.url_verdicts(spark, sample_folder), sql, sample_folder)


def test_edge_case_rows(spark, as_if_large):
    pages = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in CASES * 2], PAGES_SCHEMA),
        "host",
        "Verdict",
    )
    result = with_url_verdicts(
        pages, build_rule_table(spark, queries.SITE_RULES | url_filter.SPAM_RULES)
    )
    assert rows(result, "url", "host", "path", "rule", "verdict") == sort_rows(
        CASES * 2
    )
    assert_conflicting_columns_preserved(result)
    assert not any(
        node in plan_of(result)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_rule_index_matches_brute_force(spark):
    rng = random.Random(0)

    def join_random_parts(separator, parts, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    literals = ["a", "ab", "b", "c+", "(d"]
    globs = ["a", "ab", "b", "c+", "(d", "a*", "*b", "*"]
    urls = [
        (join_random_parts(".", literals, 4), f"/{join_random_parts('/', literals, 3)}")
        for _ in range(600)
    ]
    rules = {
        join_random_parts(".", globs, 3)
        + rng.choice(["", f"/{join_random_parts('/', globs, 2)}"])
        for _ in range(300)
    }

    def matches(rule, host, path):
        host_glob, slash, path_glob = rule.partition("/")
        return fnmatchcase(f".{host}", f"*.{host_glob}") and fnmatchcase(
            path, f"{slash}{path_glob}*"
        )

    def find_longest_match(*url):
        return max(
            (rule for rule in rules if matches(rule, *url)),
            key=lambda rule: (len(rule), rule),
            default=None,
        )

    pages = table(
        spark,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES_SCHEMA,
    )
    result = with_url_verdicts(
        pages, build_rule_table(spark, dict.fromkeys(rules, "block"))
    )
    assert rows(result, "page_id", "rule") == [
        (page_id, find_longest_match(*url)) for page_id, url in enumerate(urls)
    ]


def test_rule_is_indexed_by_rarest_whole_token(spark):
    expected = {
        "rare.example.com/": "rare",
        "example.com/rare": "example",
        "*rare.com": "com",
    }
    rules = build_rule_table(spark, dict.fromkeys([*expected, "unseen.com"], "block"))
    tokens = table(
        spark, [("com",)] * 3 + [("example",)] * 2 + [("rare",)], "token string"
    )
    index = url_filter._build_rule_index(
        url_filter._compile_rules(rules), tokens, lambda df: df
    )
    assert dict(rows(index, "rule", "token")) == expected


def test_word_boundaries_priorities_ties_and_null_rules(spark):
    rules = [
        ("*^bets^*", "block", 0),
        ("good.org", "allow", 1),
        (None, "block", 9),
        ("x.org", None, 9),
    ]
    rules += [
        ("tie.org", "allow", None),
        ("tie.org", "block", 0),
        ("tie.org", "block", 0),
    ]
    expected = {
        "alphabets.x.org": "review",
        "bets.good.org": "allow",
        "free-bets.org": "block",
        "tie.org": "block",
    }
    pages = table(spark, [(f"http://{host}/bets",) for host in expected], "url string")
    result = with_url_verdicts(
        pages,
        table(spark, rules, "rule string, verdict string, priority int"),
        "review",
    )
    assert rows(result, "host", "verdict") == list(expected.items())


def test_empty_tables(spark):
    assert (
        with_url_verdicts(
            table(spark, [], PAGES_SCHEMA), build_rule_table(spark, queries.SITE_RULES)
        ).count()
        == 0
    )
    without_rules = with_url_verdicts(
        table(spark, [(1, "a://b")], PAGES_SCHEMA), build_rule_table(spark, {})
    )
    assert rows(without_rules, "verdict") == [("allow",)]


def test_rejects_too_many_rules_without_whole_token(spark):
    rules = build_rule_table(spark, {f"*{i}*": "block" for i in range(101)})
    with pytest.raises(ValueError, match="no whole word"):
        with_url_verdicts(table(spark, [(1, "a://b")], PAGES_SCHEMA), rules)
