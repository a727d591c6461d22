"""URL filtering with explicit allow/block site rules and association rules mined from labelled URLs.

Each URL is tokenized into a basket of items such as `host:casino`, `path:de` and `query:ref`. FP-growth finds the
frequent itemsets for each label (see `itemsets`). After pruning, rules are matched through an inverted index
keyed on each rule's rarest token, so a URL is only compared with a rule if it contains that token.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.itemsets import count_frequent_itemsets
from starsift.llm.rows import pack, text_digest, unpack
from starsift.operators.joins import fanout_join, group_size, lookup_join
from starsift.workspace import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_urls: int = 2,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules from rows of `url` and `verdict` (allow or block).

    The output columns are tokens, verdict, confidence, support and anchor. A rule has at most `max_tokens`
    tokens, the rarest of which is its `anchor`. Its `support` is the number of distinct labelled URLs that it
    classifies correctly, and must reach both `min_urls` and the fraction `min_support` of all labelled URLs.
    Its `confidence` is the fraction of matching URLs that it classifies correctly, and must reach `min_confidence`
    and exceed both the base rate and the confidence of any rule on a proper subset of its tokens.

    URLs are never truncated. Duplicate rows count once. Rows with a null URL or a null or unknown verdict are
    dropped, and other columns are ignored. Empty input produces no rules.
    """
    valid_urls = (
        labelled.select("url", "verdict")
        .where("url is not null and verdict in ('allow', 'block')")
        .distinct()
    )
    baskets = valid_urls.select(
        text_digest("url").alias("url"), "verdict", url_tokens("url").alias("basket")
    )
    baskets, metrics = materialize_with_metrics(
        baskets, blocked=F.expr("count_if(verdict = 'block')")
    )
    n_urls = max(get_materialized_size(baskets).rows, 1)
    min_count = max(math.ceil(min_support * n_urls), min_urls, 1)
    counts = (
        baskets.selectExpr("explode(basket) as token")
        .groupBy("token")
        .agg(F.count("*").alias("n"), group_size())
    )
    frequent_tokens = materialize(counts.where(F.col("n") >= min_count))

    itemsets = materialize(
        count_frequent_itemsets(
            _drop_infrequent_tokens(baskets, frequent_tokens), min_count, max_tokens
        )
    )
    antecedent_counts = itemsets.where("label is null").selectExpr(
        "tokens", "n as fits"
    )
    rule_counts = itemsets.where("label is not null").join(antecedent_counts, "tokens")
    rules = rule_counts.selectExpr(
        "tokens", "label as verdict", "n / fits as confidence", "n as support"
    )
    n_blocked = metrics["blocked"] or 0
    base_rate = (
        F.when(F.col("verdict") == "block", n_blocked).otherwise(n_urls - n_blocked)
        / n_urls
    )
    rules = rules.where(
        (F.col("confidence") >= min_confidence) & (F.col("confidence") > base_rate)
    )
    return _with_anchor_token(
        _drop_redundant_rules(materialize(rules)), frequent_tokens
    )


def filter_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL, adding the columns host, path, rule, verdict, mined_tokens and mined_confidence.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path runs from
    there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    The longest matching site rule takes precedence, and `rule` holds its host and path. The verdict otherwise
    falls back to the highest-confidence matching mined rule, then to `default`. Ties prefer block over allow.
    All rows are preserved, including duplicates, and existing columns with these six names are overwritten.
    Empty input produces empty output.
    """
    packed = pack(
        pages,
        host=url_host(url_col),
        path=_url_part(url_col, 2),
        basket=F.array_join(url_tokens(url_col), " "),
    )
    baskets = materialize(packed.groupBy("basket").agg(group_size()))
    postings = baskets.select(
        "basket", F.explode(F.split("basket", " ")).alias("anchor")
    )
    matches = fanout_join(postings, mined_rules, "anchor").where(
        "size(array_except(tokens, split(basket, ' '))) = 0"
    )
    priority = F.struct(
        "confidence", F.expr("verdict = 'block'"), "support", "tokens", "verdict"
    )
    best_matches = baskets.join(
        matches.groupBy("basket").agg(F.max(priority).alias("mined")), "basket", "left"
    )

    joined = lookup_join(packed, best_matches, ["basket"], "left").withColumn(
        "site", _longest_site_rule(site_rules)
    )
    output_cols = {
        "rule": F.col("site.rule"),
        "verdict": F.coalesce("site.verdict", "mined.verdict", F.lit(default)),
        "mined_tokens": F.col("mined.tokens"),
        "mined_confidence": F.col("mined.confidence"),
    }
    return unpack(joined.withColumns(output_cols), ["host", "path", *output_cols])


def url_host(url_col: str) -> Column:
    return F.translate(
        _url_part(url_col, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def url_tokens(url_col: str) -> Column:
    """Return a URL's sorted, distinct alphabetic tokens, each prefixed with `host:`, `path:` or `query:`."""

    def tokenize(part: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url_col, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
        )
    )


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS, group)


def _drop_infrequent_tokens(
    baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Remove infrequent tokens from the labelled baskets, since they cannot appear in any rule."""
    tokens = baskets.select(
        "url", F.col("verdict").alias("label"), F.explode("basket").alias("token")
    )
    tokens_by_url = lookup_join(
        tokens, frequent_tokens, ["token"], "left_semi"
    ).groupBy("url", "label")
    return materialize(
        tokens_by_url.agg(F.collect_list("token").alias("basket")).drop("url")
    )


def _with_anchor_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add an `anchor` column with each rule's least frequent token."""
    rule_tokens = lookup_join(
        rules.withColumn("token", F.explode("tokens")),
        frequent_tokens.select("token", "n"),
        ["token"],
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        F.min(F.struct("n", "token"))["token"].alias("anchor")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens gives the same verdict with equal or higher confidence."""
    subsets = rules.where("size(tokens) > 1").selectExpr(
        "tokens as longer",
        "verdict",
        "confidence as to_beat",
        "explode(transform(sequence(1, shiftleft(1, size(tokens)) - 2),"
        " chosen -> filter(tokens, (token, place) -> getbit(chosen, place) = 1))) as tokens",
    )
    redundant = lookup_join(subsets, rules, ["tokens", "verdict"]).where(
        "confidence >= to_beat"
    )
    return rules.join(
        redundant.selectExpr("longer as tokens", "verdict"),
        ["tokens", "verdict"],
        "left_anti",
    )


def _longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    """Return a (rule, verdict) struct for the longest rule matching the `host` and `path` columns, or null."""
    cases = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules,
            key=lambda rule: (len(rule.host + rule.path), rule),
            reverse=True,
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
