"""Tests for URL rule mining, URL filtering and page labelling. All sites are fictional."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from starsift.llm import itemsets
from starsift.llm.page_labels import label_pages
from starsift.llm.urls import SiteRule, filter_urls, mine_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELLED_URLS_SCHEMA = "url string, verdict string"


def make_labelled_urls():
    """Map synthetic URLs to (tokens, verdict), blocking all `malware` hosts and `free` hosts with a `spins` path."""
    rng, urls = random.Random(0), {}
    for number in range(400):
        host = rng.choice(["free", "news", "shop", "malware"])
        path = rng.choice(["spins", "books", "help"])
        verdict = (
            "block"
            if host == "malware" or (host, path) == ("free", "spins")
            else "allow"
        )
        urls[f"https://{host}.test/{path}/{number}"] = (
            {f"host:{host}", "host:test", f"path:{path}"},
            verdict,
        )
    return urls


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, verdict) for url, (_, verdict) in make_labelled_urls().items()]
    return mine_url_rules(
        table(
            spark,
            rows + rows[:50] + [(None, "block"), ("x://y", None)],
            LABELLED_URLS_SCHEMA,
        ),
        min_support=0.02,
    )


def brute_force_rules(baskets, least, max_tokens=3):
    supports = Counter(
        (tokens, verdict)
        for basket, verdict in baskets
        for size in range(max_tokens + 1)
        for tokens in combinations(sorted(basket), size)
    )

    def confidence(tokens, verdict):
        return supports[tokens, verdict] / (
            supports[tokens, "allow"] + supports[tokens, "block"]
        )

    for (tokens, verdict), support in supports.items():
        rule_confidence = confidence(tokens, verdict)
        subset_confidences = (
            confidence(subset, verdict)
            for size in range(len(tokens))
            for subset in combinations(tokens, size)
        )
        if (
            tokens
            and support >= least
            and rule_confidence >= 0.9
            and rule_confidence > max(subset_confidences)
        ):
            yield list(tokens), verdict, rule_confidence, support


def test_mined_rules_match_brute_force(mined):
    assert_rows_equal(
        mined.drop("anchor"),
        list(brute_force_rules(make_labelled_urls().values(), least=8)),
    )


def test_rules_for_urls_with_many_shared_tokens_match_brute_force(spark, as_if_large):
    rng, urls = random.Random(1), make_labelled_urls()
    names = ["".join(letters) for letters in product("abcdefg", repeat=2)][:43]
    for number in range(30):
        query = rng.sample(names, 40 if number < 20 else 5) + ["x" * (number + 3)]
        basket = {"host:free", "host:test", *(f"query:{name}" for name in query)}
        urls[f"https://free.test/?{'&'.join(query)}"] = (
            basket,
            "block" if number % 5 else "allow",
        )
    rules_df = mine_url_rules(
        table(
            spark,
            [(url, verdict) for url, (_, verdict) in urls.items()],
            LABELLED_URLS_SCHEMA,
        ),
        min_urls=12,
    )
    expected = list(brute_force_rules(urls.values(), least=12))
    assert sum(tokens[-1].startswith("query:") for tokens, *_ in expected) > 5
    assert_rows_equal(rules_df.drop("anchor"), expected)


@pytest.mark.parametrize(
    "max_tokens, most_itemsets", [(1, 3000), (2, 30_000), (3, 300_000)]
)
def test_itemset_count_is_bounded_for_long_urls(
    spark, monkeypatch, max_tokens, most_itemsets
):
    original_fn = itemsets._grown
    captured_dfs = []
    urls = {}
    monkeypatch.setattr(
        itemsets,
        "_grown",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    for site, number in product("abcdefghij", range(5)):
        names, verdict = [site + letter for letter in "abcdefghijklmnop"], (
            "block" if site < "d" else "allow"
        )
        urls[f"a://{'.'.join(names)}/{number}"] = (
            {f"host:{name}" for name in names},
            verdict,
        )
    rows = [(url, verdict) for url, (_, verdict) in urls.items()]
    rules_df = mine_url_rules(
        table(spark, rows, LABELLED_URLS_SCHEMA), max_tokens=max_tokens
    )
    assert_rows_equal(
        rules_df.drop("anchor"), list(brute_force_rules(urls.values(), 2, max_tokens))
    )
    assert captured_dfs[0].count() < most_itemsets < 10 * 2**17 / 4


def test_frequent_itemsets_match_brute_force_for_mixed_basket_sizes(spark):
    rng = random.Random(2)
    items = ["token", "label", "with blank", *map(str, range(22))]
    rows = [
        (rng.sample(items, rng.choice([0, 1, 2, 6, 20])), rng.choice("ab"))
        for _ in range(60)
    ]
    counts = Counter(
        (tokens, label_key)
        for basket, label in rows
        for size in (1, 2, 3)
        for tokens in combinations(sorted(basket), size)
        for label_key in (label, None)
    )
    assert itemsets.choose_num_groups(8, 3) == 3 < itemsets.choose_num_groups(20, 3)
    actual = itemsets.count_frequent_itemsets(
        table(spark, rows, "basket array<string>, label string"), 4, 3
    )
    assert_rows_equal(
        actual,
        [(list(tokens), label, n) for (tokens, label), n in counts.items() if n >= 4],
    )


def test_very_long_url_counts_toward_support(spark):
    path = "/".join("".join(letters) for letters in product("abcdefghij", repeat=4))
    rows = [(f"a://bad/{path}", "block"), ("a://bad/", "block"), ("a://good/", "allow")]
    assert_rows_equal(
        mine_url_rules(table(spark, rows, LABELLED_URLS_SCHEMA)),
        [(["host:bad"], "block", 1.0, 2, "host:bad")],
    )


def test_rule_matches_only_when_all_tokens_are_present(spark, mined, as_if_large):
    verdicts = {
        "http://my-free.other/Spins.html": "block",
        "http://free.other/": "allow",
        "http://other/spins?free": "allow",
        f"http://malware.other/{'long/' * 20_000}": "block",
    }
    classified_df = filter_urls(
        table(spark, [(url,) for url in verdicts] * 3, "url string"), mined
    )
    assert_rows_equal(
        classified_df.select("url", "verdict"), list(verdicts.items()) * 3
    )


def test_longest_site_rule_overrides_mined_rules(spark, mined):
    site_rules = [
        SiteRule("block", "net"),
        SiteRule("allow", "site.net", "/en/"),
        SiteRule("allow", "org"),
        SiteRule("block", "org"),
    ]
    expected = [
        (
            "http://Malware.SITE.net/en/A?b#c",
            "malware.site.net",
            "/en/A",
            "site.net/en/",
            "allow",
        ),
        ("http://offsite.net/en/", "offsite.net", "/en/", "net/", "block"),
        ("http://site.net?next=x://y/en/", "site.net", "", None, "allow"),
        ("http://Étnet/#/", "Étnet", "/", None, "allow"),
        ("http://org/", "org", "/", "org/", "block"),
        ("site.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = add_conflicting_columns(
        table(spark, [row[:1] for row in expected], "url string")
    ).selectExpr("*", "1 as host")
    classified_df = filter_urls(pages, mined, site_rules)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_conflicting_columns_preserved(classified_df)


def test_uses_default_verdict_without_labels(spark):
    empty_rules = mine_url_rules(table(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        filter_urls(
            table(spark, [("a://b",)], "url string"), empty_rules, default="block"
        )
        .first()
        .verdict
        == "block"
    )
    assert filter_urls(table(spark, [], "url string"), empty_rules).collect() == []


def test_labels_pages_by_visible_text_and_metadata(spark):
    expected = [
        (
            '<html lang="en-GB"><script>casino("</p>")</script><!-- > poker --><a href="/xxx">Casinos</a>',
            "allow",
            None,
        ),
        ("<HTML dir=ltr LANG=de><p>Hallo", "block", "language"),
        (f"<html lang='fr'>{'<p>mot</p>' * 50_000}<b>Casino</b>!", "block", "spam"),
        ('<html><meta content="noai" name="robots">jackpot', "block", "opted_out"),
        ("no markup, no robots and noindex", "allow", None),
        ("<script " * 30_000, "allow", None),
        *[(blank, None, None) for blank in (None, "", " \n", "")],
    ]
    pages = add_conflicting_columns(
        table(spark, [row[:1] for row in expected], "html string")
    )
    labelled_df = label_pages(pages.selectExpr("*", "1 as page", "2 as verdict"))
    assert_rows_equal(labelled_df.select("html", "verdict", "reason"), expected)
    assert_conflicting_columns_preserved(labelled_df)
    assert label_pages(pages.limit(0), spam_words=()).collect() == []
