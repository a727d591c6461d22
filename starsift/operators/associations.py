"""Find the words associated with high and low values of an outcome, such as a rating.

`docs` are documents from `corpus`, and `sums` is a table from `word_sums`. A word's `beta` is the standardized
coefficient of its relative frequency; without a control, it equals the correlation with the outcome.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.functions.hashing import DEFAULT_SEED, in_hash_sample
from starsift.functions.numeric import zero_if_negligible, round_for_comparison
from starsift.functions.statistics import (
    fit_controlled_regression,
    pearson_from_sums,
    fit_simple_regression,
    student_t_p_value,
)
from starsift.functions.text import token_bigrams
from starsift.operators.joins import lookup_join, with_totals
from starsift.operators.moments import merge_moments
from starsift.operators.ranking import top_k
from starsift.operators.regression import false_discovery_rates, significance
from starsift.operators.relational import Keys, key_table, require_fields
from starsift.operators.text import (
    VOCABULARY_SIZE,
    term_frequencies,
    tokenize,
    cross_join_vocabulary,
    collect_vocabulary,
)
from starsift.operators.word_sums import (
    corpus_totals,
    frequent_words,
    filter_top_word_sums,
    within_group_sums,
    word_correlations,
    word_sums,
)
from starsift.workspace import materialize

LIST_LENGTH = 20

# Valid timestamp range (years 1 to 9999), in Unix epoch seconds.
_CALENDAR = (-62_135_596_800, 253_402_300_799)


def corpus(
    df: DataFrame, text: str, outcome: str, control: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize rows that have an outcome, a control and at least one token. Returns keep, outcome, control, tokens."""
    return tokenize(require_fields(df, [outcome, control, text], keep), text)


def word_associations(
    df: DataFrame,
    text: str,
    outcome: str,
    control: str,
    n_words: int = VOCABULARY_SIZE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build four ranked word lists from raw text. Returns model, direction, rank, word, beta, t and p_bonferroni."""
    sums = filter_top_word_sums(
        word_sums(corpus(df, text, outcome, control), outcome, control), n_words
    )
    return top_associations(word_tests(sums, n_words), k)


def word_tests(sums: DataFrame, n_tests: int = VOCABULARY_SIZE) -> DataFrame:
    """Fit a `plain` and a `controlled` model for each word of a `word_sums` table.

    Returns word, model, dof, beta, t, t_textbook, p and p_bonferroni. The Bonferroni correction always uses
    `n_tests`, even if the corpus has fewer words.
    """
    models = F.create_map(
        F.lit("plain"),
        _plain_fit_column(),
        F.lit("controlled"),
        _controlled_fit_column(),
    )
    fits = word_correlations(materialize(sums)).select(
        "word", F.explode(models).alias("model", "fit")
    )
    return significance(fits.select("word", "model", "fit.*"), n_tests=n_tests)


def top_associations(tests: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top `k` results of `word_tests` per model and direction, ranked by |beta| and then |t|."""
    ranked = _top_k_per_direction(
        tests, ["model"], k, ties=[round_for_comparison(F.abs("t")).desc_nulls_last()]
    )
    return ranked.select(
        "model", "direction", "rank", "word", "beta", "t", "p_bonferroni"
    )


def word_betas(sums: DataFrame, vocab: DataFrame) -> DataFrame:
    """Compute the plain and controlled coefficients of every word in `vocab`, including words missing from `sums`.

    Returns word, occurrences, n, n_with, beta_plain and beta_controlled.
    """
    observed = word_correlations(sums, vocab=vocab).select(
        "word",
        "occurrences",
        "n_with",
        _plain_fit_column()["beta"].alias("beta_plain"),
        _controlled_fit_column()["beta"].alias("beta_controlled"),
    )
    all_words = (
        vocab.select("word")
        .join(observed, "word", "left")
        .fillna(0, ["occurrences", "n_with"])
    )
    return with_totals(
        all_words, corpus_totals(sums).select(F.col("n_docs").alias("n"))
    ).select("word", "occurrences", "n", "n_with", "beta_plain", "beta_controlled")


def vocabulary_changes(
    old_sums: DataFrame, new_sums: DataFrame, n_words: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compare two `word_sums` tables. Returns word, change (entered, left, kept), old_n, new_n, old_beta, new_beta."""
    old_vocab = frequent_words(old_sums, n_words).withColumn("was", F.lit(True))
    new_vocab = frequent_words(new_sums, n_words).withColumn("now", F.lit(True))
    change = (
        F.when(F.col("was").isNull(), "entered")
        .when(F.col("now").isNull(), "left")
        .otherwise("kept")
    )
    vocab = materialize(
        old_vocab.join(new_vocab, "word", "full").select("word", change.alias("change"))
    )

    def get_word_stats(sums: DataFrame, prefix: str) -> DataFrame:
        return word_betas(sums, vocab).selectExpr(
            "word", f"occurrences as {prefix}_n", f"beta_plain as {prefix}_beta"
        )

    joined = vocab.join(get_word_stats(old_sums, "old"), "word").join(
        get_word_stats(new_sums, "new"), "word"
    )
    return joined.select("word", "change", "old_n", "new_n", "old_beta", "new_beta")


def yearly_drift(
    docs: DataFrame, outcome: str, time: str, n_words: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each frequent word's beta per UTC year of `time` (epoch seconds). Returns word, year, n, beta, change."""
    day = F.floor(F.when(F.col(time).between(*_CALENDAR), F.col(time)) / 86_400).cast(
        "int"
    )
    sums = materialize(
        word_sums(
            docs.withColumn("year", F.year(F.date_from_unix_date(day))),
            outcome,
            by=["year"],
        )
    )
    vocab = materialize(frequent_words(sums, n_words))
    dated = sums.where(F.col("year").isNotNull())
    betas = word_correlations(dated, ["year"], vocab).select(
        "word", "year", _plain_fit_column()["beta"].alias("beta")
    )
    years = corpus_totals(dated, ["year"]).select("year", F.col("n_docs").alias("n"))
    previous_beta = F.max("beta").over(
        Window.partitionBy("word").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        cross_join_vocabulary(years, vocab)
        .join(betas, ["word", "year"], "left")
        .withColumn("change", zero_if_negligible(F.col("beta") - previous_beta))
    )


def associations_per_key(
    docs: DataFrame,
    outcome: str,
    key: str,
    targets: Keys,
    n_words: int = VOCABULARY_SIZE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank word associations within each target key's documents. Returns key, direction, rank, word, beta and n.

    The vocabulary is built from all documents; non-target documents are grouped under a null key to be counted.
    """
    target_keys = key_table(docs, key, targets).withColumn("_target", F.col(key))
    labelled = lookup_join(docs, target_keys, [key], "left").withColumn(
        key, F.col("_target")
    )
    sums = materialize(word_sums(labelled, outcome, by=[key]))
    fits = word_correlations(
        sums.where(F.col(key).isNotNull()), [key], frequent_words(sums, n_words)
    )
    ranked = _top_k_per_direction(
        fits.withColumn("beta", _plain_fit_column()["beta"]), [key], k
    )
    return ranked.select(key, "direction", "rank", "word", "beta", "n")


def phrase_associations(
    docs: DataFrame,
    outcome: str,
    n_phrases: int = VOCABULARY_SIZE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank frequent bigrams by association strength. Returns direction, rank, phrase, occurrences and beta."""
    ranked = strongest_words(
        filter_top_word_sums(
            word_sums(docs, outcome, terms=token_bigrams("tokens")), n_phrases
        ),
        k,
    )
    return ranked.select(
        "direction", "rank", F.col("word").alias("phrase"), "occurrences", "beta"
    )


def strongest_words(sums: DataFrame, k: int) -> DataFrame:
    """Return the `word_correlations` of the top `k` words per direction, with rank and beta."""
    return _top_k_per_direction(
        word_correlations(materialize(sums)).withColumn("beta", F.col("r_xy")), [], k
    )


def within_group_associations(
    docs: DataFrame, outcome: str, key: str, n_words: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each frequent word's beta before and after removing group means. Returns word, beta_pooled, beta_within.

    The within-group beta vanishes for words that only identify a highly rated group, but not for sentiment words.
    Documents with a null key count only toward the vocabulary.
    """
    has_key = F.col(key).isNotNull()
    sums = materialize(
        word_sums(docs.withColumn("_keyed", has_key), outcome, by=["_keyed"])
    )
    vocab = materialize(frequent_words(sums, n_words))
    pooled = word_correlations(sums.where("_keyed"), vocab=vocab).select(
        "word", zero_if_negligible("r_xy").alias("beta_pooled")
    )

    n_cells = (
        lookup_join(sums.where("_keyed"), vocab, ["word"], "left_semi")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )
    centred = within_group_sums(
        docs.where(has_key), outcome, key, collect_vocabulary(vocab), n_cells
    )
    within = centred.select(
        "word",
        zero_if_negligible(pearson_from_sums("sxy", "sxx", "syy")).alias("beta_within"),
    )
    return vocab.join(pooled, "word", "left").join(within, "word", "left")


def sampled_associations(
    docs: DataFrame,
    outcome: str,
    key: str,
    fraction: float = 0.02,
    seed: int = DEFAULT_SEED,
    n_words: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute each frequent word's beta on the full corpus and on a hash sample of keys.

    Returns word, n_sample, beta_full and beta_sample.
    """
    flagged = docs.withColumn(
        "_sampled", in_hash_sample(key, fraction, seed).eqNullSafe(True)
    )
    sums = materialize(word_sums(flagged, outcome, by=["_sampled"]))
    sampled, unsampled = (
        sums.where(F.col("_sampled") == flag).drop("_sampled") for flag in (True, False)
    )
    full_sums = materialize(
        filter_top_word_sums(merge_moments(sampled, unsampled, ["word"]), n_words)
    )
    vocab = materialize(frequent_words(full_sums, n_words))
    return (
        word_betas(full_sums, vocab)
        .selectExpr("word", "beta_plain as beta_full")
        .join(word_betas(sampled, vocab), "word")
        .selectExpr("word", "n as n_sample", "beta_full", "beta_plain as beta_sample")
    )


def word_discoveries(docs: DataFrame, outcome: str, fdr: float = 0.05) -> DataFrame:
    """Run a two-sided test on every token at false discovery rate `fdr`. Returns word, beta, p, q and discovered."""
    correlations = word_correlations(materialize(word_sums(docs, outcome)))
    fits = correlations.withColumn("fit", once(_plain_fit_column())).select(
        "word", "fit.*"
    )
    tests = fits.where(F.col("t").isNotNull()).select(
        "word", "beta", student_t_p_value("t", "dof", sides=2).alias("p")
    )
    return false_discovery_rates(tests, "word").withColumn(
        "discovered", F.col("q") <= fdr
    )


def lexicon_scores(docs: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Score documents using a table of word and weight. `key` must be unique. Returns key, n_known and score."""
    return (
        lookup_join(term_frequencies(docs, [key]), weights, ["word"], "left")
        .groupBy(key)
        .agg(
            F.count("weight").alias("n_known"),
            F.expr("coalesce(sum(weight * rel_freq), 0d) as score"),
        )
        .withColumn("score", zero_if_negligible("score"))
    )


def _plain_fit_column() -> Column:
    return fit_simple_regression(F.col("n"), F.col("r_xy"))


def _controlled_fit_column() -> Column:
    return fit_controlled_regression(
        F.col("n"), F.col("r_xy"), F.col("r_xc"), F.col("r_cy")
    )


def _top_k_per_direction(
    fits: DataFrame, by: Sequence[str], k: int, ties: Sequence[Column] = ()
) -> DataFrame:
    abs_beta = round_for_comparison(F.abs("beta"))
    direction = F.when(F.col("beta") > 0, "positive").otherwise("negative")
    nonzero_fits = fits.where(abs_beta > 0).withColumn("direction", direction)
    return top_k(
        nonzero_fits, [abs_beta.desc(), *ties, "word"], k, by=[*by, "direction"]
    )
