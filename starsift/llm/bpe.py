"""Byte-pair encoding (BPE) and decoding of a corpus, using a precompiled lexicon of frequent words.

Spark computes word counts over the whole corpus. The most frequent words and their token IDs are compiled
into a minimal finite-state transducer, which each executor fetches once and memory-maps. Encoding looks
words up in the transducer and falls back to BPE merges on a miss. Both paths produce the same token IDs,
so the lexicon only affects performance.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm.arrays import Ragged, sizes_to_offsets
from starsift.llm.batches import map_chunks
from starsift.llm.bounded import collect_most_frequent
from starsift.llm.lexicon import Lexicon
from starsift.llm.rows import ROW, pack, unpack
from starsift.llm.vocabulary import BYTE_CHARACTERS, SHORT_WORD_BYTES, Vocabulary
from starsift.sources.files import Location
from starsift.workspace import get_shared_folder, temporary_table


def compile_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = 100_000,
    text: str = "text",
) -> str:
    """Write a transducer of the `max_words` most frequent words to the shared folder and return its path.

    Null and empty texts contribute no words. An empty corpus produces an empty lexicon.
    """

    def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            unique_words, word_indices = _distinct_words(vocabulary, chunk.column(0))
            yield unique_words, np.bincount(
                word_indices.values, minlength=len(unique_words)
            )

    partial_counts = map_chunks(docs.select(text), count_words, "word string, n long")
    short_word_counts = partial_counts.where(F.octet_length("word") <= SHORT_WORD_BYTES)
    with temporary_table(
        short_word_counts.groupBy("word").agg(F.sum("n").alias("n"))
    ) as counts:
        words = collect_most_frequent(counts, max_words)["word"].to_pylist()
    ids = vocabulary.merge(_utf8_bytes(pa.array(words, pa.string())))
    entries = dict(zip(map(str.encode, words), ids.to_arrow().to_pylist()))
    entries |= {
        token.encode(): [token_id] for token, token_id in vocabulary.special.items()
    }

    lexicon_file = (
        Location(docs.sparkSession, get_shared_folder(docs.sparkSession))
        / f"lexicon-{uuid.uuid4().hex}.bin"
    )
    lexicon_file.create(Lexicon.compile(entries.items()).to_bytes())
    return str(lexicon_file)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with token `ids`, matching `tokenizers` with `add_special_tokens=False`.

    `lexicon` is a path returned by `compile_lexicon` for the same vocabulary; if omitted, one is compiled
    from `docs`. Special tokens in the text map to their IDs. Texts are not truncated, and null or empty
    texts produce an empty array. All rows (including duplicates) and other columns are preserved, except
    that an existing `ids` column is overwritten. Empty input returns an empty DataFrame.
    """
    encoder = _make_encoder(docs, vocabulary, lexicon, text)
    return _replace_column(docs, text, lambda texts: [encoder(texts)], "ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Replace the token ID column with `decoded` text, matching `tokenizers` with `skip_special_tokens=False`.

    A vocabulary with a byte decoder restores the original text; otherwise tokens are joined with spaces.
    Null and unknown IDs are skipped, and a null array decodes to an empty string. All rows and other columns
    are preserved, except that an existing `decoded` column is overwritten.
    """
    decoder = _make_decoder(vocabulary)
    return _replace_column(
        encoded, ids, lambda id_lists: [decoder(id_lists)], "decoded string"
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Encode and decode in one Python worker instead of two, replacing the text column with `ids` and `decoded`.

    Texts are not truncated. Null or empty texts produce no IDs and an empty string. All rows (including duplicates)
    and other columns are preserved, except that existing `ids` and `decoded` columns are overwritten. Empty input
    returns an empty DataFrame.
    """
    encoder = _make_encoder(docs, vocabulary, lexicon, text)
    decoder = _make_decoder(vocabulary)
    return _replace_column(
        docs,
        text,
        lambda texts: [ids := encoder(texts), decoder(ids)],
        "ids array<int>, decoded string",
    )


def _make_encoder(
    docs: DataFrame, vocabulary: Vocabulary, lexicon: str | None, text: str
) -> Callable[[pa.Array], pa.Array]:
    lexicon = lexicon or compile_lexicon(docs, vocabulary, text=text)
    docs.sparkSession.sparkContext.addFile(lexicon)

    def encode_texts(texts: pa.Array) -> pa.Array:
        transducer = Lexicon.memory_map(SparkFiles.get(basename(lexicon)))
        unique_words, word_indices = _distinct_words(vocabulary, texts)
        ids = _encode_words(vocabulary, transducer, _utf8_bytes(unique_words)).take(
            word_indices.values
        )
        return Ragged(ids.values, ids.offsets[word_indices.offsets]).to_arrow()

    return encode_texts


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], list[str]]:
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
    separator = b"" if vocabulary.decodes_bytes else b" "
    token_bytes = pa.array(
        (
            token.encode()
            if separator or token in vocabulary.special
            else bytes(map(char_to_byte.get, token))
        )
        for token in vocabulary.tokens
    )

    def decode_ids(id_lists: pa.Array) -> list[str]:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged(
            id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(lengths)
        )
        ids = ids.where((ids.values >= 0) & (ids.values < len(token_bytes)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)),
            separator,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    return decode_ids


def _replace_column(
    df: DataFrame, column: str, kernel: Callable[[pa.Array], Sequence], result_ddl: str
) -> DataFrame:
    """Replace `column` with the kernel's output, streamed from Python in chunks because it is larger than the input."""
    packed_df = pack(df, source=F.col(column)).withColumn(
        ROW, F.col(ROW).withField(column, F.lit(False))
    )
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*result_schema, packed_df.schema[ROW]])
    mapped_df = map_chunks(
        packed_df,
        lambda chunks: ([*kernel(chunk["source"]), chunk[ROW]] for chunk in chunks),
        schema,
    )
    return unpack(mapped_df, result_schema.names).drop(
        *{column} - {*result_schema.names}
    )


def _distinct_words(vocabulary: Vocabulary, texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode the words in `texts`, returning the distinct words and each text's indices into them."""
    words = pa.array(
        (vocabulary.words(text) for text in texts.fill_null("").to_pylist()),
        pa.list_(pa.string()),
    )
    dict_array = words.flatten().dictionary_encode()
    return dict_array.dictionary, Ragged(
        dict_array.indices.to_numpy(), words.offsets.to_numpy()
    )


def _encode_words(vocabulary: Vocabulary, transducer: Lexicon, words: Ragged) -> Ragged:
    in_lexicon, lexicon_ids = transducer.look_up(words)
    fallback_ids = vocabulary.merge(words.take(np.flatnonzero(~in_lexicon)))
    combined_ids = Ragged(
        np.concatenate([lexicon_ids.values, fallback_ids.values.astype(np.int32)]),
        sizes_to_offsets(np.concatenate([lexicon_ids.sizes, fallback_ids.sizes])),
    )
    return combined_ids.take(
        np.where(
            in_lexicon, np.cumsum(in_lexicon), in_lexicon.sum() + np.cumsum(~in_lexicon)
        )
        - 1
    )


def _utf8_bytes(words: pa.Array) -> Ragged:
    """Return a zero-copy view of each word's UTF-8 bytes."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        words.offset : words.offset + len(words) + 1
    ].astype(np.int64)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )
