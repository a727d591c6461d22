import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm.arrays import Ragged, sizes_to_offsets
from starsift.llm.bpe import compile_lexicon, decode, encode, round_trip
from starsift.llm.lexicon import Lexicon
from starsift.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"abeinrst'’.,!-09 \t\n\x00\x1c\x85\u00a0\u200b\u2003\ufeffİıẞΣσǅﬁ²½Ⅻ中한\u0301\u0323\u1100\u1161😀",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "aaaa",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def vocabulary_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_adversarial_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(generate_words(0, 20_000)),
        "".join(generate_words(1, 3000)),
        "=" * 1001,
    ]


@pytest.mark.parametrize(
    "name, max_words",
    [("word_bpe_49k.json", 500), ("word_bpe_49k.json", 0), ("byte_bpe_50k.json", 500)],
)
def test_encode_and_decode_match_tokenizers_library(spark, name, max_words):
    vocabulary = Vocabulary.load(vocabulary_path(name))
    reference = Tokenizer.from_file(vocabulary_path(name))
    texts = make_adversarial_texts()
    docs = documents(spark, texts)
    encoded_df = encode(docs, vocabulary, compile_lexicon(docs, vocabulary, max_words))
    rows = decode(encoded_df.selectExpr("*", "ids as kept"), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.kept, row.decoded) == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
        ), texts[row.doc_id]
        assert not vocabulary.decodes_bytes or row.decoded == (texts[row.doc_id] or "")


def test_lexicon_shares_suffixes_and_round_trips_through_file(tmp_path):
    entries = {
        b"talking": [1, 9],
        b"walking": [2, 9],
        b"talked": [1, 8],
        b"walked": [2, 8],
        b"talk": [1],
        b"walk": [2],
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries.items()).to_bytes())
    lexicon = Lexicon.memory_map(str(tmp_path / "lexicon"))
    assert len(lexicon.targets) == len("tw" + "alk" + "ing" + "ed") + 2

    words = [*entries, b"tal", b"talks", b"x", b"walkingg"]
    found_mask, ids = lexicon.look_up(
        Ragged(
            np.frombuffer(b"".join(words), np.uint8),
            sizes_to_offsets([len(word) for word in words]),
        )
    )
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_arrow().to_pylist() == list(entries.values())


def test_encode_and_decode_handle_edge_cases_and_preserve_columns(spark):
    vocabulary = Vocabulary.load(vocabulary_path())
    docs = add_conflicting_columns(table(spark, [(None, "a b")] * 2)).selectExpr(
        "*", "'old' as ids", "'old' as decoded"
    )
    decoded_df = decode(encode(docs, vocabulary), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == ["a</w> b</w>"] * 2
    assert_conflicting_columns_preserved(decoded_df)

    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(ids_df, vocabulary).collect()] == [
        "",
        "",
        '! "',
    ]
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    vocabulary = Vocabulary.load(vocabulary_path())
    rows = [(None, "a b"), (None, "a b"), (1, None), (2, "")]
    docs = add_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'old' as ids", "'old' as decoded"
    )
    result = round_trip(docs, vocabulary)
    assert (
        sorted((len(row.ids), row.decoded) for row in result.collect())
        == [(0, "")] * 2 + [(2, "a</w> b</w>")] * 2
    )
    assert_conflicting_columns_preserved(result)
    assert round_trip(documents(spark, []), vocabulary).collect() == []
