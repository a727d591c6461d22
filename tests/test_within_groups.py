"""Tests for within-group word associations when groups are partitioned across many tasks."""

import re

import numpy as np
import pandas as pd

from starsift.operators import word_sums
from starsift.operators.associations import within_group_associations
from starsift.workspace import create_small_df
from tests.support import assert_rows_equal


def test_partition_count_scales_with_corpus_and_skewed_group_is_not_truncated(
    spark, monkeypatch, plans_run
):
    monkeypatch.setattr(word_sums, "TASK_CELLS", 100)
    rng = np.random.default_rng(4)
    words = list("abcdef")
    shops = np.where(rng.random(600) < 0.4, 0, rng.integers(1, 90, 600))
    y = pd.Series(rng.normal(size=600) + shops % 3)
    token_lists = [rng.choice(words, rng.integers(1, 7)).tolist() for _ in shops]
    x = pd.DataFrame(
        [
            {word: tokens.count(word) / len(set(tokens)) for word in words}
            for tokens in token_lists
        ]
    )
    demeaned_x, demeaned_y = (
        values - values.groupby(shops).transform("mean") for values in (x, y)
    )

    docs = create_small_df(
        spark,
        zip(shops.tolist(), y, token_lists),
        "shop long, y double, tokens array<string>",
    )
    expected = [
        (word, x[word].corr(y), demeaned_x[word].corr(demeaned_y)) for word in words
    ]
    assert_rows_equal(within_group_associations(docs, "y", "shop"), expected)
    partition_counts = re.findall(
        r"hashpartitioning\(shop#\w+, (\d+)\)", "".join(plans_run)
    )
    assert max(map(int, partition_counts)) >= (x > 0).sum().sum() / 100
