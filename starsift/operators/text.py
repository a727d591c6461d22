"""Word, letter and token counts for a corpus. Only the counts are shuffled, never the text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import has_token, tokens, words
from starsift.operators.joins import lookup_join, with_totals
from starsift.operators.ranking import top_k
from starsift.workspace import materialize

VOCABULARY_SIZE = 1000

# Letters in descending order of frequency in English.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Count lowercased, whitespace-delimited words. Columns: word, n. `df` may be a streaming DataFrame."""
    return (
        df.select(F.explode(words(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def letter_stats(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Summarize how often each letter from a to z occurs per non-null text.

    Always returns 26 rows: letter, count_sum, count_sq_sum, n, mean and stddev, the last two rounded to 3 decimals.
    """
    # Append a null text so that every letter gets a row even for empty input. It does not affect the counts.
    texts = df.select(F.lower(text_col).alias("text")).union(
        df.sparkSession.sql("select string(null)")
    )
    sums = (
        texts.select(F.inline(_letter_counts()))
        .groupBy("letter")
        .agg(
            F.expr("coalesce(sum(times), 0) as count_sum"),
            F.expr("coalesce(sum(times * times), 0) as count_sq_sum"),
            F.expr("count(times) as n"),
        )
    )
    n, total, sum_squares = (
        F.col(name).cast("decimal(38, 0)")
        for name in ("n", "count_sum", "count_sq_sum")
    )
    return sums.withColumns(
        {
            "mean": F.round(F.try_divide("count_sum", "n"), 3),
            "stddev": F.round(
                F.try_divide(F.sqrt(n * sum_squares - total * total), "n"), 3
            ),
        }
    )


def _letter_counts() -> Column:
    """Build (letter, times) structs for the `text` column, counting each letter by the bytes lost on removing it.

    Letters are removed cumulatively, most frequent first, so the 26 passes cost only about six full scans of a text.
    """
    letters = f"split('{_LETTERS_BY_FREQUENCY}', '')"
    initial_state = "(replace(text, ' ') as rest, cast(array() as array<int>) as sizes)"
    merge_expr = "(replace(done.rest, letter) as rest, array_append(done.sizes, octet_length(done.rest)) as sizes)"
    bytes_removed = "bigint(done.sizes[place] - coalesce(get(done.sizes, place + 1), octet_length(done.rest)))"
    finish_expr = f"transform({letters}, (letter, place) -> named_struct('letter', letter, 'times', {bytes_removed}))"
    return F.expr(
        f"aggregate({letters}, {initial_state}, (done, letter) -> {merge_expr}, done -> {finish_expr})"
    )


def tokenize(df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text column with a `tokens` column, dropping rows that have no tokens."""
    return (
        df.where(has_token(text_col))
        .withColumn("tokens", tokens(text_col))
        .drop(text_col)
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Count each token across tokenized documents. Columns: word, n (occurrences), n_docs (document frequency)."""
    return (
        term_frequencies(docs)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("n"), F.count("*").alias("n_docs"))
    )


def top_vocabulary(docs: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the `k` most frequent tokens. Columns: rank, word, n, coverage (cumulative fraction of all tokens)."""
    counts = materialize(
        docs.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    top_words = with_totals(
        top_k(counts, [F.desc("n"), "word"], k), counts.agg(F.sum("n").alias("n_all"))
    )
    coverage = F.sum("n").over(Window.orderBy("rank")) / F.col("n_all")
    return top_words.select("rank", "word", "n", coverage.alias("coverage"))


def term_frequencies(
    docs: DataFrame,
    keep_cols: Sequence[str] = (),
    terms: Column | None = None,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per document and distinct token, without a shuffle: `keep_cols`, word, occurrences, rel_freq.

    `rel_freq` is occurrences divided by the document's number of *distinct* tokens, so "go go go" scores 3.
    `terms` is an array column to count instead of the tokens, such as phrases. Each entry in `extras` adds
    one row per document, with its key as `word` and its value as `rel_freq`.
    """
    extras = extras or {}
    sorted_terms = F.sort_array("tokens" if terms is None else terms)
    if extras:
        sorted_terms = F.concat(sorted_terms, F.lit(list(extras)))
    # Run-length encode the sorted terms: equal terms are adjacent, so run boundaries give their counts.
    run_boundaries = F.expr(
        "filter(sequence(0, size(_terms)), i -> not get(_terms, i) <=> get(_terms, i - 1))"
    )
    n_distinct = (
        F.size("_edges") - 1 - len(extras)
        if terms is None
        else F.size(F.array_distinct("tokens"))
    )
    runs = (
        docs.withColumn("_terms", sorted_terms)
        .withColumn("_edges", run_boundaries)
        .withColumn("_n_distinct", n_distinct)
        .selectExpr("*", "posexplode(slice(_edges, 2, size(_edges))) as (_run, _end)")
        .selectExpr(
            "*",
            "_terms[_end - 1] as word",
            "cast(_end - _edges[_run] as long) as occurrences",
        )
    )
    rel_freq = F.col("occurrences") / F.col("_n_distinct")
    for name, value in extras.items():
        rel_freq = F.when(F.col("word") == name, value).otherwise(rel_freq)
    return runs.select(*keep_cols, "word", "occurrences", rel_freq.alias("rel_freq"))


def relative_frequency(
    docs: DataFrame, vocab: DataFrame, dense: bool = False
) -> DataFrame:
    """Compute `term_frequencies` for the words in `vocab`, keeping the documents' other columns.

    Absent words have no row unless `dense` is set, which gives every document one row per vocabulary
    word. Dense output is for export only; no statistic in this library needs the zeros.
    """
    keep_cols = [name for name in docs.columns if name != "tokens"]
    if not dense:
        return lookup_join(
            term_frequencies(docs, keep_cols),
            vocab.select("word"),
            ["word"],
            "left_semi",
        )
    doc_words = cross_join_vocabulary(
        docs.withColumn("_n_distinct", F.size(F.array_distinct("tokens"))), vocab
    )
    occurrences = F.expr(
        "cast(size(tokens) - size(array_remove(tokens, word)) as long)"
    )
    return doc_words.withColumn("occurrences", occurrences).select(
        *keep_cols,
        "word",
        "occurrences",
        (F.col("occurrences") / F.col("_n_distinct")).alias("rel_freq"),
    )


def cross_join_vocabulary(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Repeat each row for every `word` of a top-k vocabulary."""
    return df.withColumn(
        "word", F.explode(F.lit(collect_vocabulary(vocab)).cast("array<string>"))
    )


def collect_vocabulary(vocab: DataFrame, limit: int = 100_000) -> list[str]:
    """Collect a top-k vocabulary to the driver in code point order. Raise ValueError if it exceeds `limit` words."""
    vocab_words = [row.word for row in vocab.select("word").limit(limit + 1).collect()]
    if len(vocab_words) > limit:
        raise ValueError(f"this needs a vocabulary of at most {limit} words")
    return sorted(vocab_words)
