"""Queries that run the corpus operators on a warehouse directory with production settings.

The directory contains `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) and `pages`
(page_id, url, html), each stored as `<name>.parquet`. Large values such as token lists are returned as SHA-256
digests so that two runs can be compared row by row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import as_column
from starsift.llm.bpe import round_trip
from starsift.llm.decontamination import find_contamination
from starsift.llm.jaccard import jaccard_components
from starsift.llm.licenses import scan_licenses
from starsift.llm.masked_lm import score_corpus
from starsift.llm.minhash import minhash_duplicates
from starsift.llm.page_labels import label_pages
from starsift.llm.pii import find_pii, fit_pii_tagger
from starsift.llm.pii_examples import generate_labelled_passages
from starsift.llm.rows import text_digest
from starsift.llm.sharding import minimax_shards, text_size
from starsift.llm.tagger import Tagger
from starsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starsift.llm.urls import SiteRule, filter_urls, mine_url_rules, url_host
from starsift.llm.vocabulary import Vocabulary
from starsift.sources.tables import load_table
from starsift.workspace import materialize_as_table

SHARDS = 16
VOCABULARY_FILE = "word_bpe_49k.json"
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def near_duplicate_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Columns: doc_id, n_shingles, component_id (the smallest id in the connected component), component_size.
    """
    return jaccard_components(_load_documents(spark, warehouse))


def minhash_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Use MinHash to cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85.

    Columns: doc_id, n_shingles, component_id, kept (true for the smallest id in each component), component_size.
    """
    return minhash_duplicates(
        _load_documents(spark, warehouse), threshold=0.85, width=3
    )


def personal_data_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect PII spans in each document.

    Columns: doc_id; n_email, n_ip, n_card and n_phone (counts of standard-format matches); base_sha256 (digest of
    those spans as comma-separated `kind:start:end`); spans (the same list plus the spans found by the tagger).
    """
    docs = _load_documents(spark, warehouse)

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = (
        F.expr(
            f"bigint(size(filter(pii.standard, span -> span.kind = '{kind}'))) as n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    return find_pii(docs, corpus_tagger(docs)).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("pii.standard"), 256).alias("base_sha256"),
        format_spans("pii.spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation.

    Columns: doc_id, held_out, score, predicted (1 if score >= 0.5), log_ratio.
    """
    docs = _load_documents(spark, warehouse)
    scored = score_toxicity(docs, toxicity_model(docs, warehouse))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def document_licenses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect license text in each document.

    Columns: doc_id, n_licenses, licenses (sorted, comma-separated SPDX ids), containment (maximum over the
    matches), first_word (minimum over the matches). The last two are null if nothing matches.
    """
    return scan_licenses(_load_documents(spark, warehouse)).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
        F.array_min("matches.first_word").alias("first_word"),
    )


def pseudo_likelihoods(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus, to detect outliers.

    Columns: doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity.
    """
    return score_corpus(_load_documents(spark, warehouse)).drop("text")


def url_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify each page's URL for an English corpus using `SITE_RULES`, falling back to mined rules.

    Rules are mined from content-based page labels. 20% of the hosts are held out so that the rules can be
    evaluated on unseen sites.

    Columns: page_id; label and reason (derived from the page content); held_out; host, path, rule and verdict;
    mined_tokens and mined_confidence (from the best matching mined rule).
    """
    labelled = label_pages(
        read_table(spark, warehouse, "pages").select("page_id", "url", "html")
    )
    pages = materialize_as_table(
        labelled.drop("html").withColumn("held_out", _is_held_out(url_host("url")))
    )
    classified = filter_urls(
        pages.withColumnRenamed("verdict", "label"),
        mine_url_rules(pages.where("not held_out")),
        SITE_RULES,
    )
    return classified.withColumn(
        "mined_tokens", F.array_join("mined_tokens", " ")
    ).drop("url")


def token_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode and then decode each document with the word vocabulary.

    Columns: doc_id, n_tokens, ids_sha256 (digest of the space-separated token ids), decoded_sha256.
    """
    return round_trip(_load_documents(spark, warehouse), word_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (digest of the comma-separated item ids, sorted
    as strings), contaminated.
    """
    contamination = find_contamination(
        _load_documents(spark, warehouse), read_table(spark, warehouse, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping identical texts in the same shard.

    Columns: doc_id, size, text_crc32, law (the balancing metric, always `bytes`), shard, slot, and
    grown_shard (always null, because adding a shard would move every boundary).
    """
    doc_sizes = load_table(spark, warehouse, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    sharded = minimax_shards(
        doc_sizes, SHARDS, group="digest", size="size", order="doc_id"
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def toxicity_model(docs: DataFrame, warehouse: str) -> ToxicityModel:
    """Fit a toxicity model on the training split of the warehouse's labels."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, warehouse, "labels").where(~_is_held_out())
    )


def corpus_tagger(docs: DataFrame) -> Tagger:
    """Fit a PII tagger on labelled passages generated from these documents."""
    return fit_pii_tagger(generate_labelled_passages(docs))


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the uncased vocabulary with end-of-word markers from `folder`, defaulting to `$TOKENIZER_DIR`."""
    return Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a warehouse table with all of its stored columns."""
    return spark.read.parquet(f"{warehouse}/{name}.parquet")


def _load_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    return load_table(spark, warehouse, "documents", spread=True)


def _is_held_out(key: Column | str = "doc_id") -> Column:
    return (F.crc32(as_column(key).cast("string")) % 5).eqNullSafe(0)
