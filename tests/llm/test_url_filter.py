"""Tests for URL filtering with curated and mined rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

from repeatlens.llm.queries import CURATED_URLS, url_verdicts
from repeatlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    MinedRule,
    MiningSettings,
    RuleIndex,
    classify_urls,
    mine_rules,
    weak_labels,
)
from tests.llm.corpora import get_physical_plan, table, with_conflicting_columns


def reference_rules(
    rows: list[tuple[str, str]], min_count: int, min_confidence: float
) -> set[MinedRule]:
    counts = Counter()
    for url, verdict in rows:
        parts = re.match("https://(?P<host>[^/]*)(?P<path>.*)", url).groupdict()
        tokens = {
            f"{prefix}:{word}"
            for prefix, part in parts.items()
            for word in re.findall(r"\w+", part)
        }
        counts.update(
            (itemset, verdict)
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        )
    url_counts = {
        itemset: counts[itemset, ALLOW] + counts[itemset, BLOCK]
        for itemset, _ in counts
    }
    rules = [
        MinedRule(itemset, verdict, n, n / url_counts[itemset])
        for (itemset, verdict), n in counts.items()
    ]
    strong_rules = {
        rule.tokens: rule
        for rule in rules
        if rule.support >= min_count and rule.confidence >= min_confidence
    }

    def is_redundant(rule: MinedRule) -> bool:
        subset_rules = (
            strong_rules.get(itemset)
            for size in range(len(rule.tokens))
            for itemset in combinations(rule.tokens, size)
        )
        return any(
            other
            and other.verdict == rule.verdict
            and other.confidence >= rule.confidence
            for other in subset_rules
        )

    return {rule for rule in strong_rules.values() if not is_redundant(rule)}


def make_labelled_urls(seed: int, n_rows: int) -> list[tuple[str, str]]:
    """Generate labelled URLs, blocking only those with both a "free" host and a "prize" path."""
    rng, rows = random.Random(seed), []
    for i in range(n_rows):
        host = rng.choice(["free", "news", "shop", "wiki"])
        topic = rng.choice(["prize", "sport", "help"])
        rows.append(
            (
                f"https://{host}.test/{topic}/{i}",
                BLOCK if (host, topic) == ("free", "prize") else ALLOW,
            )
        )
    return rows


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    long_path = "/".join(f"w{i}" for i in range(22))
    rows = [
        *make_labelled_urls(0, 300),
        *[(f"https://maze.test/{long_path}", BLOCK)] * 12,
    ]
    rows += [(f"https://maze.test/w{i}", ALLOW) for i in range(22)] * 2
    invalid_rows = [
        ("https://free.test/prize", None),
        ("https://free.test/prize", "unsure"),
        (None, BLOCK),
    ]
    labelled_df = with_conflicting_columns(
        table(spark, rows + invalid_rows, "url string, verdict string")
    )
    mined_rules = mine_rules(labelled_df, MiningSettings(min_count=10))
    assert set(mined_rules) == reference_rules(rows, 10, 0.9)
    blocked_itemsets = {rule.tokens for rule in mined_rules if rule.verdict == BLOCK}
    assert {("host:free", "path:prize"), ("path:w0", "path:w9")} <= blocked_itemsets

    holdout_rows = make_labelled_urls(1, 200)
    classified_df = classify_urls(
        table(spark, [(url,) for url, _ in holdout_rows], "url string"), [], mined_rules
    )
    assert [(row.url, row.verdict) for row in classified_df.collect()] == holdout_rows


def test_weak_label_rules_generalize_to_related_hosts_without_blocking_entire_domain(
    spark,
):
    site_labels = {
        "news.example.com/de": BLOCK,
        "news.example.com/en": ALLOW,
        "roads.example.org/de": ALLOW,
    }
    site_labels |= {
        "lucky-casino.example.net/en": BLOCK,
        "wiki.example.net/en/casino": ALLOW,
    }
    rows = [
        (None, ALLOW),
        *(
            (f"https://{site}/{page}", label)
            for site, label in site_labels.items()
            for page in range(9)
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [row[:1] for row in rows], "url string")
    )
    labelled_df = weak_labels(pages_df, CURATED_URLS, ["ads", "casino"])
    assert labelled_df.collect() == rows
    assert weak_labels(pages_df, [], []).select("verdict").distinct().collect() == [
        (ALLOW,)
    ]

    holdout_labels = {
        "https://lucky-slots.test/": BLOCK,
        "https://shop.com/es/": ALLOW,
        "https://shop.test/de/": ALLOW,
    }
    classified_df = classify_urls(
        table(spark, [(url,) for url in holdout_labels], "url string"),
        [],
        mine_rules(labelled_df),
    )
    assert dict(classified_df.select("url", "verdict").collect()) == holdout_labels


def test_high_volume_allowed_host_does_not_affect_other_verdicts(spark):
    rows = [
        *make_labelled_urls(0, 300),
        *[("https://cheap-pills.test/offer", BLOCK)] * 4,
    ]
    pages_df = table(spark, [row[:1] for row in rows], "url string")
    for skewed_rows in ([], [("https://portal.test/offer", ALLOW)] * 2_000):
        mined_rules = mine_rules(
            table(spark, rows + skewed_rows, "url string, verdict string")
        )
        assert (
            classify_urls(pages_df, [], mined_rules).select("url", "verdict").collect()
            == rows
        )


def test_blocks_single_page_abusive_host_despite_host_skew(spark, tmp_path):
    hosts = ["poker-den.test", *["big-casino.test", "portal.test"] * 1_000]
    pages_df = table(
        spark,
        enumerate(f"https://{host}/" for host in hosts),
        "page_id long, url string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = {
        (row.host, row.verdict) for row in url_verdicts(spark, str(tmp_path)).collect()
    }
    assert verdicts == {
        ("poker-den.test", BLOCK),
        ("big-casino.test", BLOCK),
        ("portal.test", ALLOW),
    }


def test_rule_index_matches_brute_force_subset_search():
    rng = random.Random(0)
    rules = [rng.sample("abcdefgh", rng.randint(1, 3)) for _ in range(50)]
    for tokens in (rng.sample("abcdefghij", size) for size in range(10)):
        assert RuleIndex(rules).fitting(tokens) == [
            i for i, rule in enumerate(rules) if set(rule) <= set(tokens)
        ]


def test_longest_curated_rule_takes_precedence_over_mined_rules(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            None,
        ),
        (
            "http://example.net/EN/casino",
            "example.net",
            "/EN/casino",
            "net/",
            BLOCK,
            None,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK, None),
        ("http://example.net", "example.net", "", None, ALLOW, None),
        ("http://internet/", "internet", "/", None, ALLOW, None),
        ("x://org/fr/casino", "org", "/fr/casino", "org/fr/", ALLOW, None),
        ("x://org/it/Casino", "org", "/it/Casino", None, BLOCK, "path:casino"),
        ("x://org/it/Casino", "org", "/it/Casino", None, BLOCK, "path:casino"),
        ("://É.example.com?next=http://x.net/", "É.example.com", "", None, ALLOW, None),
        (
            "a\nb://example.com/de/\nc#d",
            "example.com",
            "/de/\nc",
            "example.com/de/",
            BLOCK,
            None,
        ),
        (
            "x://y/" + "a/" * 50_000 + "casino",
            "y",
            "/" + "a/" * 50_000 + "casino",
            None,
            BLOCK,
            "path:casino",
        ),
        ("example.net/casino", "", "", None, ALLOW, None),
        ("", "", "", None, ALLOW, None),
        (None, "", "", None, ALLOW, None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, row[0]) for row in expected], "page_id long, url string")
    )
    classified_df = classify_urls(
        pages_df, CURATED_URLS, [MinedRule(("path:casino",), BLOCK, 5, 1.0)]
    )
    assert (
        classified_df.select(
            "url", "host", "path", "rule", "verdict", "mined_rule"
        ).collect()
        == expected
    )
    assert "Exchange" not in get_physical_plan(classified_df)
