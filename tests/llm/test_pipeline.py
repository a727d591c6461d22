from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from starsift.llm.bpe import decode
from starsift.llm.queries import word_vocabulary
from starsift.workspace import materialize_as_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_near_duplicate,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.llm.test_toxicity import labelled_text
from tests.support import assert_rows_equal


def write_warehouse(spark, warehouse_dir, docs, labels, items):
    tables = {
        "documents": add_conflicting_columns(
            table(spark, docs).withColumn("n_chars", F.length("text").cast("long"))
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), warehouse_dir / f"{name}.parquet")
    return str(warehouse_dir)


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    question = generate_words(-1, 15)
    article = generate_words(5000, 20_000)
    injected_docs = {
        500: labelled_text(4000),
        501: article,
        502: make_near_duplicate(article, 0, 50),
        503: generate_words(5001, 80) + question,
        504: ["write", "to", "made.up@example.org"],
    }
    docs = [
        (doc_id, " ".join(words))
        for doc_id, words in (
            {n: labelled_text(n) for n in range(2, 202)} | injected_docs
        ).items()
    ]
    docs += [
        (505, None),
        (506, ""),
        (None, "no id"),
        (507, "sent twice"),
        (507, "sent twice"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2, 202)]
    warehouse = write_warehouse(
        spark, tmp_path, docs, labels, [(1, " ".join(question))]
    )

    df = spark.read.parquet(f"{warehouse}/documents.parquet")
    schema = df.schema
    remaining_ids = [doc_id for doc_id, _ in docs]
    removed_by_stage = [[*range(4, 202, 4), 500], [502, 507], [503], [], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=True
    ):
        assert df.schema == schema
        df = materialize_as_table(stage(spark, df, warehouse))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert Counter(row.doc_id for row in df.select("doc_id").collect()) == Counter(
            remaining_ids
        ), name

    assert_conflicting_columns_preserved(df)
    masked = decode(df.where("doc_id = 504"), word_vocabulary()).first()
    assert (masked.decoded, masked.n_tokens) == (
        "write</w> to</w> [</w> email</w> ]</w>",
        5,
    )
    assert masked.n_chars == len("write to [EMAIL]")


def test_empty_warehouse_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_warehouse(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_existing_count_columns_with_incompatible_types(spark):
    rows = [
        (1, None, "many", "few"),
        (2, "to made.up@example.org", "many", "few"),
        (3, "x" * 300, None, None),
    ]
    docs = table(
        spark, rows, "doc_id long, text string, n_chars string, n_tokens string"
    )
    masked = materialize_as_table(corpus_pipeline.mask_personal_data(spark, docs, ""))
    encoded = corpus_pipeline.encode_tokens(spark, masked.where("doc_id < 3"), "")
    assert_rows_equal(
        encoded.select("doc_id", "n_chars", "n_tokens"),
        [(1, "many", 0), (2, "many", 4)],
    )
    byte_typed = corpus_pipeline.mask_personal_data(
        spark, docs.withColumn("n_chars", F.lit(-1).cast("byte")), ""
    )
    assert_rows_equal(
        byte_typed.select("doc_id", "n_chars"),
        [(1, -1), (2, len("to [EMAIL]")), (3, -1)],
    )
