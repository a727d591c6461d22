from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.llm.fingerprints import fingerprint, estimate_jaccard, with_fingerprints
from starsift.llm.words import text_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.llm.test_jaccard import shingle_set
from tests.support import assert_rows_equal


def splitmix64(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_fingerprint(text, bins, bits):
    """Compute a fingerprint with unvectorized binning, densification and bit packing."""
    shingles = pa.array(
        [b" ".join(words).decode() for words in shingle_set(text)] or [""]
    )
    hashes_by_bin = {}
    for shingle_hash in text_shingles(shingles, 5).values.tolist():
        hashes_by_bin.setdefault((shingle_hash >> 32) * bins >> 32, []).append(
            shingle_hash
        )
    packed = 0
    for bin_index in range(bins if hashes_by_bin else 0):
        probes = (
            splitmix64(attempt * bins + bin_index) % bins if attempt else bin_index
            for attempt in count()
        )
        min_hash = min(
            hashes_by_bin[next(probe for probe in probes if probe in hashes_by_bin)]
        )
        packed = (
            packed << bits
            | splitmix64((min_hash + splitmix64(bin_index)) % 2**64) % 2**bits
        )
    return f"{packed:0{bins * bits // 4}x}"


@pytest.mark.parametrize("bins, bits", [(256, 4), (96, 1), (12, 8)])
def test_fingerprints_match_reference_implementation(spark, bins, bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(n_words, n_words))
            for n_words in (4, 5, 6, 30, 300, 5000)
        ),
    ]
    result = with_fingerprints(documents(spark, texts), bins=bins, bits=bits).select(
        "doc_id", "fingerprint"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, reference_fingerprint(text, bins, bits))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shingles", [6, 3000])
def test_estimate_jaccard_is_unbiased_with_and_without_empty_bins(
    spark, bits, shingles
):
    texts = [generate_words(seed, shingles * 4 // 3 + 4) for seed in range(60)]
    pairs = [
        (" ".join(words[: shingles + 4]), " ".join(words[-shingles - 4 :]))
        for words in texts
    ]
    fingerprints = table(spark, pairs, "a string, b string").select(
        *(fingerprint(column, bits=bits).alias(column) for column in "ab")
    )
    estimates = np.array(
        fingerprints.select(estimate_jaccard("a", "b", bits)).collect()
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.025) and estimates.std() < 0.08


def test_estimate_jaccard_counts_differing_bins(spark):
    rows = [
        ("0123abcd", "0123abcd"),
        ("0123abcd", "8123abcc"),
        ("00000000", "ffffffff"),
        (None, "00000000"),
    ]
    result = (
        spark.createDataFrame(rows, "a string, b string")
        .select(estimate_jaccard("a", "b"))
        .collect()
    )
    assert [row[0] for row in result] == [
        1.0,
        pytest.approx((6 / 8 - 1 / 16) / (15 / 16)),
        0.0,
        None,
    ]


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    long_text = generate_words(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:20_000] + generate_words(1, 20_000),
    ]
    docs = add_conflicting_columns(documents(spark, texts * 2)).withColumn(
        "fingerprint", F.lit(0)
    )
    result = with_fingerprints(docs)
    fingerprints = [row.fingerprint for row in result.orderBy("doc_id").collect()]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :] and {
        len(fp) for fp in fingerprints
    } == {256}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2] == "0" * 256
        and fingerprints[3] == fingerprints[4]
    )
    assert len(set(fingerprints)) == len(texts) - 3
    assert_conflicting_columns_preserved(result)


def test_empty_table_and_invalid_parameters(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        fingerprint("text", bits=3)
