"""Sufficient statistics for regressing an outcome on each word's frequency.

Each document is an observation for each word, with x = the word's relative frequency, y = the outcome
and c = the control. An absent word has x = 0 and contributes nothing to any sum, so only the words
that occur are aggregated. The outcome and the control are added to every document as two pseudo-words.
One pass over the text and one shuffle of partial sums then give the vocabulary, the corpus totals
and all correlations, in a table that can be stored, merged or kept as streaming state.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.statistics import pearson_from_sums
from starsift.operators.joins import lookup_join, tasks_for, with_totals
from starsift.operators.moments import summarize
from starsift.operators.text import term_frequencies
from starsift.workspace import materialize, materialize_with_metrics

# Tokens never contain brackets, so these pseudo-words cannot collide with a real word.
OUTCOME = "[outcome]"
CONTROL = "[control]"

# Target number of (document, word) pairs per task in `within_group_sums`.
TASK_CELLS = 2_000_000


def word_sums(
    docs: DataFrame,
    outcome: str | None = None,
    control: str | None = None,
    by: Sequence[str] = (),
    terms: Column | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate tokenized documents by group and word. `docs` may be a streaming DataFrame.

    Columns: by, word, occurrences, the `summarize` columns of x over the documents containing the word,
    sum_xy and sum_xc. `terms` is an array column to use instead of the tokens; `only` restricts the words.
    """
    y, c = (
        F.col(name).cast("double") if name else F.lit(0.0)
        for name in (outcome, control)
    )
    docs = docs.withColumns({"_y": y, "_c": c})
    frequencies = term_frequencies(
        docs,
        [*by, "_y", "_c"],
        terms,
        extras={OUTCOME: F.col("_y"), CONTROL: F.col("_c")},
    )
    if only is not None:
        frequencies = frequencies.where(F.col("word").isin(*only, OUTCOME, CONTROL))
    return frequencies.groupBy(*by, "word").agg(
        F.sum("occurrences").alias("occurrences"),
        *summarize("rel_freq"),
        F.expr("sum(rel_freq * _y) as sum_xy"),
        F.expr("sum(rel_freq * _c) as sum_xc"),
    )


def filter_top_word_sums(sums: DataFrame, k: int) -> DataFrame:
    """Filter ungrouped sums to the corpus totals and the `k` most frequent words."""
    return sums.orderBy(_is_word(), F.desc("occurrences"), "word").limit(k + 2)


def frequent_words(sums: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent words across all groups, breaking ties by word in ascending order."""
    counts = (
        sums.where(_is_word())
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return counts.orderBy(F.desc("occurrences"), "word").limit(k).select("word")


def corpus_totals(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_docs, the outcome and control means, and their centred sums syy, scc and scy for each group."""

    def value_for_word(word: str, value: Column) -> Column:
        return F.max(F.when(F.col("word") == word, value))

    mean = F.col("total") / F.col("n")
    return (
        sums.where(~_is_word())
        .groupBy(*by)
        .agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n_docs"),
            value_for_word(OUTCOME, mean).alias("mean_y"),
            value_for_word(CONTROL, mean).alias("mean_c"),
            value_for_word(OUTCOME, _sum_squared_deviations()).alias("syy"),
            value_for_word(CONTROL, _sum_squared_deviations()).alias("scc"),
            (
                value_for_word(CONTROL, F.col("sum_xy"))
                - value_for_word(CONTROL, F.col("total"))
                * value_for_word(OUTCOME, mean)
            ).alias("scy"),
        )
    )


def word_correlations(
    sums: DataFrame, by: Sequence[str] = (), vocab: DataFrame | None = None
) -> DataFrame:
    """Compute per-group correlations from materialized `word_sums`, including documents that lack the word.

    Columns: by, word, occurrences, n (documents), n_with (documents containing the word), mean_x, the centred
    sums sxx, sxy and sxc, and the correlations r_xy, r_xc and r_cy, which are null for a constant variable.
    """
    word_rows = (
        sums.where(_is_word())
        if vocab is None
        else lookup_join(sums, vocab, ["word"], "left_semi")
    )
    centred = lookup_join(word_rows, corpus_totals(sums, by), by).withColumns(
        {
            "sxx": _sxx(),
            "sxy": _sxy(),
            "sxc": F.expr("sum_xc - total * mean_c"),
        }
    )
    return centred.select(
        *by,
        "word",
        "occurrences",
        F.col("n_docs").alias("n"),
        F.col("n").alias("n_with"),
        F.expr("total / n_docs as mean_x"),
        "sxx",
        "sxy",
        "sxc",
        pearson_from_sums("sxy", "sxx", "syy").alias("r_xy"),
        pearson_from_sums("sxc", "sxx", "scc").alias("r_xc"),
        pearson_from_sums("scy", "scc", "syy").alias("r_cy"),
    )


def within_group_sums(
    docs: DataFrame, outcome: str, key: str, words: Sequence[str], n_cells: int
) -> DataFrame:
    """Compute group-mean-centred sums for `words`, totalled across groups. Columns: word, sxx, sxy, syy.

    `n_cells` is the number of (document, word) pairs for `words`. There are nearly as many (group, word) sums,
    so those are neither shuffled nor stored. Instead, documents are repartitioned by `key` into partitions of
    bounded size and aggregated locally. Only skewed groups too large for one task are pre-aggregated map-side.
    """
    n_partitions = max(
        tasks_for(docs.sparkSession, n_cells), math.ceil(n_cells / TASK_CELLS)
    )
    docs = docs.select(key, outcome, "tokens")
    group_sizes, metrics = materialize_with_metrics(
        docs.groupBy(key).agg(F.count("*").alias("_size")), n_docs=F.sum("_size")
    )
    skewed_keys = materialize(
        group_sizes.where(
            F.col("_size") > (metrics["n_docs"] or 0) / n_partitions
        ).select(key)
    )
    non_skewed_docs = lookup_join(docs, skewed_keys, [key], "left_anti").repartition(
        n_partitions, key
    )

    def group_outcome_stat(expr: str) -> Column:
        return F.max(F.when(F.col("word") == OUTCOME, F.expr(expr))).over(
            Window.partitionBy(key)
        )

    def compute_centred_sums(df: DataFrame) -> DataFrame:
        sums = word_sums(df, outcome, by=[key], only=words)
        sums = sums.withColumns(
            {
                "n_docs": group_outcome_stat("n"),
                "mean_y": group_outcome_stat("total / n"),
            }
        )
        return sums.select("word", _sxx().alias("sxx"), _sxy().alias("sxy"))

    group_sums = compute_centred_sums(non_skewed_docs).union(
        compute_centred_sums(lookup_join(docs, skewed_keys, [key], "left_semi"))
    )
    totals = materialize(
        group_sums.groupBy("word").agg(
            F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy")
        )
    )
    return with_totals(
        totals.where(_is_word()),
        totals.where(F.col("word") == OUTCOME).agg(F.sum("sxx").alias("syy")),
    )


def _sxx() -> Column:
    return _sum_squared_deviations() + F.expr(
        "total * total / n * ((n_docs - n) / n_docs)"
    )


def _sxy() -> Column:
    return F.expr("sum_xy - total * mean_y")


def _is_word() -> Column:
    return ~F.col("word").isin(OUTCOME, CONTROL)


def _sum_squared_deviations() -> Column:
    return F.expr("if(low = high, 0d, scatter)")
