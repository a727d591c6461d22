"""Preprocess raw documents into token ids for language model training.

Each stage takes the session, the previous stage's output, and the warehouse directory. Its result is
checkpointed as Parquet under `spark.checkpoint.dir` and read back, so losing an executor only requires
recomputing the current stage.

Every stage handles null, empty and very long texts, null ids and extra columns. A text with no words is
never treated as a duplicate or as contaminated. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starsift.llm.bpe import encode
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.jaccard import drop_near_duplicates
from starsift.llm.pii import redact_pii
from starsift.llm.queries import (
    corpus_tagger,
    read_table,
    toxicity_model,
    word_vocabulary,
)
from starsift.llm.toxicity import drop_toxic
from starsift.session import start_session
from starsift.workspace import materialize_as_table

# Executors allocate these buffers off-heap. With vectored reads, each I/O thread retains a buffer as large
# as an entire chunk of the text column.
BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def _apply_buffer_settings(spark: SparkSession) -> None:
    """Limit Parquet read buffers and Arrow batches to a few MB, without overriding existing session settings."""
    for name, value in BUFFER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the `labels` table."""
    _apply_buffer_settings(spark)
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id per group. Identical rows are kept once."""
    _apply_buffer_settings(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    _apply_buffer_settings(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as `[EMAIL]`.

    An integral `n_chars` column is updated to the new length, unless the text is null or the length overflows
    the column's type. An `n_chars` column of any other type is left unchanged.
    """
    _apply_buffer_settings(spark)
    masked = redact_pii(docs, corpus_tagger(docs))
    n_chars_type = (
        docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    )
    if not isinstance(n_chars_type, IntegralType):
        return masked
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").try_cast(n_chars_type), "n_chars")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token `ids` and their count, `n_tokens`. Decode with `starsift.llm.bpe.decode`.

    Existing columns with those names are overwritten. A null text produces no tokens.
    """
    _apply_buffer_settings(spark)
    return encode(docs, word_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a warehouse directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "warehouse",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.warehouse).write.parquet(
        arguments.output
    )
