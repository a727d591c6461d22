"""Mine frequent itemsets of bounded size with Spark's FP-growth.

FP-growth has no limit on itemset size: 40 tokens that frequently co-occur produce a trillion frequent subsets.
To find itemsets of up to k tokens, tokens are hash-partitioned into groups, and FP-growth runs on the
*projections* of each basket onto k groups at a time. Each itemset has one canonical projection that includes
every basket containing it, so its count in that projection is exact. The cost then grows with the k-th power
of basket length. Short baskets need only k groups, in which case the projection is the whole basket.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.workspace import materialize, get_materialized_size, create_small_df


def count_frequent_itemsets(
    baskets: DataFrame, least: int, max_tokens: int
) -> DataFrame:
    """Count itemsets of 1 to `max_tokens` tokens, overall and per label, with a minimum support count of `least`.

    `baskets` is a materialized table with columns `basket` (an array of distinct strings) and `label` (a string).
    Returns the columns `tokens` (sorted), `label` (null for the count across all labels) and `n`.
    """
    num_groups = choose_num_groups(
        baskets.agg(F.max(F.size("basket"))).first()[0] or 0, max_tokens
    )
    projections = materialize(_project_baskets(baskets, num_groups, max_tokens))
    if get_materialized_size(projections).rows < least:
        return create_small_df(
            baskets.sparkSession, [], "tokens array<string>, label string, n long"
        )

    itemsets = _grown(projections, least).selectExpr(
        "transform(items, item -> split(item, ' ', 3)) as parts", "freq"
    )
    itemset_counts = itemsets.selectExpr(
        "cast(split(parts[0][0], ',') as array<int>) as projection",
        "array_sort(transform(filter(parts, part -> part[1] = 'token'), part -> part[2])) as tokens",
        "get(filter(parts, part -> part[1] = 'label'), 0)[2] as label",
        "freq as n",
    )
    is_canonical = F.col("projection") == _projection_key(
        _distinct_token_groups("tokens", num_groups), max_tokens
    )
    return itemset_counts.where(
        F.size("tokens").between(1, max_tokens) & is_canonical
    ).drop("projection")


def choose_num_groups(longest: int, max_tokens: int) -> int:
    """Return the group count that minimizes the expected number of subsets in the longest basket's projections."""

    def log_expected_subsets(num_groups: int) -> float:
        return math.log(math.comb(num_groups, max_tokens)) + longest * math.log1p(
            max_tokens / num_groups
        )

    return min(range(max_tokens, max_tokens + longest + 1), key=log_expected_subsets)


def _project_baskets(baskets: DataFrame, num_groups: int, max_tokens: int) -> DataFrame:
    """Return one `items` row per basket and canonical projection.

    Items are prefixed with their projection key so FP-growth counts each projection separately.
    """
    with_groups = baskets.where("size(basket) > 0").withColumn(
        "own", _distinct_token_groups("basket", num_groups)
    )
    candidates = with_groups.withColumns(
        {
            "projection": F.slice("own", 1, 0),
            "rest": F.array_sort(_pad_groups("own", max_tokens)),
        }
    )
    for _ in range(max_tokens):
        candidates = candidates.selectExpr(
            "*", "posexplode(rest) as (place, next)"
        ).selectExpr(
            *with_groups.columns,
            "array_append(projection, next) as projection",
            "slice(rest, place + 2, size(rest)) as rest"
        )
    shared_groups = F.array_intersect("projection", "own")
    canonical = candidates.where(
        (F.size(shared_groups) > 0)
        & (F.col("projection") == _projection_key(shared_groups, max_tokens))
    )

    def encode_item(kind: str, value: Column | str) -> Column:
        return F.concat_ws(
            " ",
            F.array_join(F.col("projection").cast("array<string>"), ","),
            F.lit(kind),
            value,
        )

    projected_tokens = F.filter(
        "basket",
        lambda token: F.array_contains("projection", _token_group(token, num_groups)),
    )
    token_items = F.transform(
        projected_tokens, lambda token: encode_item("token", token)
    )
    return canonical.select(
        F.array_append(token_items, encode_item("label", "label")).alias("items")
    )


def _grown(projections: DataFrame, least: int) -> DataFrame:
    return (
        FPGrowth(minSupport=(least - 0.5) / get_materialized_size(projections).rows)
        .fit(projections)
        .freqItemsets
    )


def _token_group(token: Column, num_groups: int) -> Column:
    return F.pmod(F.hash(token), F.lit(num_groups))


def _distinct_token_groups(tokens: str, num_groups: int) -> Column:
    return F.array_distinct(
        F.transform(tokens, lambda token: _token_group(token, num_groups))
    )


def _pad_groups(groups: Column | str, size: int) -> Column:
    return F.array_union(groups, F.sequence(F.lit(0), F.lit(size - 1)))


def _projection_key(groups: Column, size: int) -> Column:
    """Return the canonical projection key: `groups` padded to `size` with the lowest unused group IDs, then sorted."""
    return F.array_sort(F.slice(_pad_groups(groups, size), 1, size))
