import hashlib
import os
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries, queries_sql
from tests.llm.test_pii import plain_spans
from tests.support import assert_rows_equal


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def join_documents(result, warehouse):
    docs = pd.read_parquet(f"{warehouse}/documents.parquet")
    joined = result.toPandas().merge(docs, on="doc_id", validate="one_to_one")
    assert len(joined) == len(docs)
    return joined


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "minhash_components", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, warehouse, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"create view {table} as from '{warehouse}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    actual = getattr(queries, name)(spark, warehouse).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def test_toxicity_is_accurate_on_held_out_labels(spark, warehouse):
    large_warehouse = os.path.join(os.path.dirname(warehouse), "sf0.1")
    scored = join_documents(
        queries.toxicity_scores(spark, large_warehouse), large_warehouse
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_warehouse}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_pii_spans_are_detected_and_clean_texts_have_none(spark, warehouse):
    result = join_documents(queries.personal_data_spans(spark, warehouse), warehouse)
    assert (result.n_email > 0).tolist() == result.text.str.contains(
        r"[a-z0-9]@\w+\.\w", case=False
    ).tolist()
    assert (result.spans[~result.text.str.contains(r"[0-9@]")] == "").all()
    has_secret = result.text.str.contains(r'(?i)token = "[0-9a-f]{16}')
    assert (
        result.spans.str.contains("secret").tolist() == has_secret.tolist()
        and has_secret.any()
    )
    assert (result.spans.map(sha256) == result.base_sha256)[~has_secret].mean() > 0.99
    for row in result.itertuples():
        spans = plain_spans(row.text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )


def test_license_notices_are_identified(spark, warehouse):
    result = join_documents(queries.document_licenses(spark, warehouse), warehouse)
    for spdx_id, notice in [
        ("MIT", "MIT License"),
        ("GPL-3.0", "License, version 3"),
        ("CC-BY-NC-4.0", "BY-NC 4.0"),
    ]:
        assert (
            result.licenses.str.contains(spdx_id).tolist()
            == result.text.str.contains(notice).tolist()
        )


def test_low_quality_documents_have_more_extreme_perplexity(spark, warehouse):
    scored = join_documents(queries.pseudo_likelihoods(spark, warehouse), warehouse)
    scored = scored.merge(pd.read_parquet(f"{warehouse}/labels.parquet"))
    deviation = (
        (scored.groupby("lang").pseudo_perplexity.rank(pct=True) - 0.5)
        .abs()
        .groupby(scored.quality)
        .mean()
    )
    assert (scored.pseudo_log_likelihood < 0).all() and deviation[0] > deviation[1]


def test_site_rules_take_precedence_and_mined_rules_generalize_to_unseen_hosts(
    spark, warehouse
):
    large_warehouse = os.path.join(os.path.dirname(warehouse), "sf0.1")
    pages = queries.url_verdicts(spark, large_warehouse).toPandas()
    pages = pages.merge(
        pd.read_parquet(f"{large_warehouse}/pages.parquet"), how="outer"
    )
    rules = {
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
        "net/": "block",
    }
    for page in pages.itertuples():
        host, slash, path = (
            (page.url or "")
            .partition("://")[2]
            .split("#")[0]
            .split("?")[0]
            .partition("/")
        )
        matching_rules = (
            rule
            for rule in rules
            if f".{rule}" in f".{host}/{path[: len(rule.partition('/')[2])]}"
        )
        rule = next(matching_rules, None)
        assert (page.host, page.path, page.rule) == (host, slash + path, rule)
        assert page.verdict == rules.get(rule, page.verdict) and page.held_out == (
            zlib.crc32(host.encode()) % 5 == 0
        )
    held_out = pages[pages.held_out & pages.rule.isna()]
    is_blocked = held_out.verdict == "block"
    should_block = held_out.label == "block"
    assert (is_blocked & should_block).sum() > 0.9 * max(
        is_blocked.sum(), should_block.sum(), 20
    )


def test_token_digests_match_tokenizers_library(spark, warehouse):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    for row in join_documents(
        queries.token_round_trip(spark, warehouse), warehouse
    ).itertuples():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(
            reference.decode(ids, skip_special_tokens=False)
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids),
            *digests,
        )


def test_shards_are_balanced_and_colocate_duplicates(spark, warehouse):
    sharded = join_documents(queries.document_shards(spark, warehouse), warehouse)
    assert sharded["size"].tolist() == [len(text.encode()) + 1 for text in sharded.text]
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
    assert sharded.groupby("text").shard.nunique().max() == 1
    sizes = sharded.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 16
        and sizes.max() <= sizes.mean() + sharded.groupby("text")["size"].sum().max()
    )
