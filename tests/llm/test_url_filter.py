"""Tests for manual and mined URL rules. All URLs and labels are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rackpulse.llm.url_filter import (
    SITE_RULES,
    TokenRule,
    judge_urls,
    labelled_urls,
    mine_rules,
    url_tokens,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import make_df_with_colliding_columns

EXAMPLES_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs, blocking casino hosts and the shop/pills combination.

    Neither "shop" nor "pills" is blocked on its own.
    """
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["casino", "shop", "clinic", "news", "wiki", "blog"])
        topic = rng.choice(["pills", "books", "maps", "games"])
        is_blocked = host == "casino" or (host, topic) == ("shop", "pills")
        yield f"https://{host}.test/{topic}/{rng.randrange(999)}", is_blocked


@pytest.mark.parametrize("basket_tokens", [1, 12])
def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, basket_tokens):
    noisy_rows = [
        (url, is_blocked != (n % 25 == 0))
        for n, (url, is_blocked) in enumerate(generate_labelled_urls(1, 900))
    ]
    df = make_df_with_colliding_columns(
        spark,
        [*noisy_rows, (None, True), ("https://casino.test/", None)],
        EXAMPLES_SCHEMA,
    )
    rules = mine_rules(df, basket_tokens=basket_tokens)

    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in (
        df.select(url_tokens("url"), "blocked").dropna().collect()
    ):
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = [
        itemset
        for itemset in blocked_counts
        if blocked_counts[itemset] >= max(5, 0.6 * total_counts[itemset])
    ]
    minimal = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert set(rules) == {
        TokenRule(
            itemset,
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    }
    assert set(minimal) == {("host:casino",), ("host:shop", "path:pills")}

    classified_rows = judge_urls(
        make_df(spark, generate_labelled_urls(2, 200), EXAMPLES_SCHEMA), [], rules
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in classified_rows)


def test_mining_avoids_combinatorial_explosion_on_frequent_long_url(spark):
    words = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    rows = [(f"https://wiki.test/{'/'.join(words)}", True)] * 100 + list(
        generate_labelled_urls(3, 200)
    )
    df = make_df(spark, rows, EXAMPLES_SCHEMA)
    classified_df = judge_urls(df.filter("blocked"), [], mine_rules(df))
    assert collect_sorted(classified_df.select("verdict").distinct()) == [("block",)]


def test_mining_finds_rule_among_least_predictive_tokens_of_long_urls(spark):
    filler = "/".join(first + second for first in "abcde" for second in "abcd")
    rows = [(f"https://wiki.test/{filler}/cheap/pills", True)] * 3
    rows += [("https://wiki.test/cheap/pills", True)] * 2
    rows += [(f"https://wiki.test/{filler}", n < 3) for n in range(9)]
    rows += [(f"https://wiki.test/{word}", False) for word in ("cheap", "pills")] * 40
    rules = mine_rules(make_df(spark, rows, EXAMPLES_SCHEMA))
    assert rules == [TokenRule(("path:cheap", "path:pills"), 5, 1.0)]


CASES = [
    (
        "http://A.Example.NET/en/X?q=/de/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://É.magnet/a\nb", "É.magnet", "/a\nb", None, "allow"),
    (
        "a://example.com/de/b://net/",
        "example.com",
        "/de/b://net/",
        "example.com/de/",
        "block",
    ),
    ("https://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
    (
        "https://casino.org/" + "x/" * 50_000,
        "casino.org",
        "/" + "x/" * 50_000,
        None,
        "block",
    ),
    ("casino.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_site_rule_takes_precedence_over_shorter_and_mined_rules(spark):
    pages = make_df_with_colliding_columns(
        spark, [case[:1] for case in CASES], "url string", "host", "rule", "tokens"
    )
    classified_df = judge_urls(pages, SITE_RULES, [TokenRule(("host:casino",), 9, 1.0)])
    columns = ("url", "host", "path", "rule", "verdict")
    rows = classified_df.filter("tokens = 'extra'").select(*columns).collect()
    assert [tuple(row) for row in rows] == CASES


@pytest.mark.parametrize(
    ("quality", "toxic", "blocked"), [(1, 0, False), (0, None, True)]
)
def test_pages_join_labels_on_doc_id_from_url_path(spark, quality, toxic, blocked):
    pages = make_df(spark, [("http://h2.test/en/7.html?p=2",), (None,)], "url string")
    labels = [(7, quality, toxic), (7, None, None), (2, 0, 1)]
    examples = labelled_urls(
        pages, make_df(spark, labels, "doc_id long, quality int, toxic int")
    )
    assert collect_sorted(examples.select("doc_id", "blocked")) == [(7, blocked)]
