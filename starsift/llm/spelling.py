"""Map misspellings in a corpus to their canonical forms using an inverted index of variable-length grams.

Two words are *neighbors* if their edit distance is 1: one inserted, deleted or substituted code point. To find them:

1. Decompose each word into variable-length grams using a frequency-pruned dictionary (see `grams`).
2. An edit at a given position affects only a bounded range of the word's grams. A word that differs only
   at that position shares all the other grams, so it appears in each of their posting lists.
3. Add the word to the posting list of the rarest unaffected gram. The task that owns this list intersects it
   with the other lists without reading them: words that appear in all of them have the same sum of gram
   hashes, so a single sort is enough. A list too large for one task is partitioned by that sum.
4. Verify the few remaining candidate pairs character by character.

Pairs never leave a task, which emits only a count and the best neighbor for each word.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import Ragged, splitmix64, concat_ranges
from starsift.llm.batches import map_chunks
from starsift.llm.grams import GramDictionary, Grams, Letters, build_gram_dictionary
from starsift.llm.rows import pack, unpack
from starsift.operators.joins import lookup_join, tasks_for
from starsift.workspace import materialize_as_table, temporary_table

# Word characters: ASCII letters and the upper range of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
SLICE_PROBES = 500_000
MAX_LIST_WORDS = 10_000

_LIST_BITS = 40
_RANK_BITS = _LIST_BITS + 6
_NO_GRAM = np.uint64((1 << _RANK_BITS) - 1)
_TALLY = "word string, n long, n_near long, form string, form_n long"


def explode_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    text: str = "text",
) -> DataFrame:
    """Explode the text into one row per `word`: a maximal run of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts produce no rows. The text column is dropped, an existing `word` column is replaced,
    and all other columns are preserved.
    """
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = pack(docs, runs=tokens).withColumn("word", F.explode("runs"))
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return unpack(words.withColumn("word", lowercased), ["word"]).drop(
        *{text} - {"word"}
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    word: str = "word",
    **gram_settings: int,
) -> DataFrame:
    """Find spelling variants among word occurrences. Return one row per word: word, form, root, n, n_near, form_n.

    Only words with at least `min_length` code points and `min_count` occurrences are included. `n` is the occurrence
    count and `n_near` is the number of neighbors at edit distance 1. `form` is the most frequent neighbor, with ties
    broken by code point order, provided it occurs at least `dominance` times as often as the word. Otherwise `form`
    and its count `form_n` are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, as are other columns. Words may have any length and any characters. Empty
    input returns an empty result. `gram_settings` are passed to `build_gram_dictionary` and only affect performance.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    words = occurrences.select(F.col(word).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.col("n") >= min_count) & (F.length("word") >= max(min_length, 1))
    with temporary_table(counts.where(is_eligible)) as vocabulary:
        partial_stats = _find_similar_words(
            vocabulary, build_gram_dictionary(vocabulary, **gram_settings), dominance
        )
        best_form = F.min(
            F.when(F.isnotnull("form"), F.struct(-F.col("form_n"), "form", "form_n"))
        )
        word_stats = materialize_as_table(
            partial_stats.unionByName(
                vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
            )
            .groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), best_form.alias("best"))
            .select("word", "best.form", "n", "n_near", "best.form_n")
        )
    return _with_roots(word_stats).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_similar_words(
    vocabulary: DataFrame, dictionary: GramDictionary, dominance: int
) -> DataFrame:
    """Compute partial aggregates per word and index slice: the neighbor count and the best form."""
    n_probes = vocabulary.agg(F.sum(2 * F.length("word") + 1)).first()[0] or 0
    n_tasks = tasks_for(vocabulary.sparkSession, n_probes)
    n_slices = max(4 * n_tasks, n_probes // SLICE_PROBES)

    def build_postings(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            letters = Letters.of(chunk["word"], dictionary.longest - 1)
            grams = dictionary.decompose(letters)
            word_idx, list_ids, probes = map(
                np.concatenate,
                zip(*(_build_edit_probes(letters, grams, gap) for gap in (0, 1))),
            )
            posting_keys = word_idx * n_slices + (list_ids % n_slices).view(np.int64)
            order = np.argsort(posting_keys)
            starts = np.flatnonzero(np.diff(posting_keys[order], prepend=-1))
            rows, slice_ids = np.divmod(posting_keys[order[starts]], n_slices)
            yield *chunk.take(rows).columns, slice_ids, Ragged(
                probes[order], np.append(starts, len(order))
            ).to_arrow()

    postings = map_chunks(
        vocabulary,
        build_postings,
        "word string, n long, slice long, probes array<long>",
    )
    postings_by_slice = postings.repartition(n_tasks, "slice").groupBy("slice")
    return postings_by_slice.applyInArrow(
        lambda table: _match_probes(table, dominance), _TALLY
    )


def _build_edit_probes(
    letters: Letters, grams: Grams, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, posting list id and probe for each character edit, or for each insertion if `gap` is 1.

    A probe packs the hash sum of the unaffected grams into its high 32 bits, and the edit position and `gap` into
    its low 32 bits. Grams are keyed by their position in the longer word of a pair and by that word's length.
    """
    padding = letters.firsts[0]
    starts = letters.firsts - padding
    stops = letters.firsts + letters.lengths
    gram_word_idx = np.repeat(np.arange(len(starts)), stops - starts)
    position_keys = (
        ((letters.lengths[gram_word_idx] + gap) << 32)
        + np.arange(len(gram_word_idx))
        - starts[gram_word_idx]
    )
    hashes_before, hashes_after = (
        splitmix64(grams.hashes + splitmix64(position_keys + shift))
        for shift in (0, gap)
    )

    # The affected grams range from the first one that ends past the edit to the last one that starts at it.
    word_idx = np.repeat(np.arange(len(starts)), letters.lengths + gap)
    edit_pos = concat_ranges(0, letters.lengths + gap)
    start = starts[word_idx]
    stop = stops[word_idx]
    edit_offset = letters.firsts[word_idx] + edit_pos
    first_affected = np.searchsorted(grams.ends, edit_offset, side="right")
    first_after = edit_offset + 1 - gap

    # The edit may expose the gram immediately after it, so include that gram even if it is not maximal.
    suffix_start = np.minimum(first_after + 1, stop)
    sums_before, sums_after = (
        np.insert(np.cumsum(hashes * grams.is_maximal), 0, 0)
        for hashes in (hashes_before, hashes_after)
    )
    signature = (
        sums_before[first_affected]
        - sums_before[start]
        + sums_after[stop]
        - sums_after[suffix_start]
    )
    signature = splitmix64(
        signature + hashes_after[suffix_start - 1] * (first_after < stop)
    )

    freq_bucket = np.frexp(grams.frequencies)[1].astype(np.uint64) << _LIST_BITS
    ranks = [
        np.where(grams.is_maximal, freq_bucket | hashes >> (64 - _LIST_BITS), _NO_GRAM)
        for hashes in (hashes_before, hashes_after)
    ]
    prefix_min = _running_minima(ranks[0], gram_word_idx[-1] - gram_word_idx)[
        first_affected - 1
    ]
    suffix_min = _running_minima(ranks[1][::-1], gram_word_idx[::-1])[::-1].take(
        suffix_start, mode="clip"
    )
    rarest = np.minimum(
        np.where(first_affected > start, prefix_min, _NO_GRAM),
        np.where(suffix_start < stop, suffix_min, _NO_GRAM),
    )
    n_splits = (np.uint64(1) << (rarest >> _LIST_BITS)) // MAX_LIST_WORDS + 1
    return (
        word_idx,
        splitmix64(splitmix64(rarest) + signature % n_splits),
        (signature >> 33 << 32).view(np.int64) + 2 * edit_pos + gap,
    )


def _running_minima(ranks: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the cumulative minimum of `ranks` within each group. `group_ids` must be in descending order."""
    return (
        np.minimum.accumulate(group_ids.astype(np.uint64) << _RANK_BITS | ranks)
        & _NO_GRAM
    )


def _match_probes(postings: pa.Table, dominance: int) -> pa.Table:
    """Match probes that share all unaffected grams, verify the candidate pairs, and aggregate neighbors per word."""
    postings = postings.sort_by([("n", "descending"), ("word", "ascending")])
    letters = Letters.of(postings["word"], 1)
    word_probes = Ragged.of(postings["probes"])
    order = np.argsort(word_probes.values)
    probes = word_probes.values[order]
    word_idx = word_probes.rows[order]
    group_end = np.searchsorted(probes, probes | 1, side="right")

    n_near = np.zeros(len(postings), np.int64)
    best_neighbor = np.full(len(postings), len(postings))
    active = np.flatnonzero(probes & 1 == 0)
    offset = 1
    while len(active := active[active + offset < group_end[active]]):
        edit_pos, gap = np.divmod(probes[active + offset] & 0xFFFFFFFF, 2)
        pairs = _verified(
            letters, word_idx[active], word_idx[active + offset], edit_pos, gap
        )
        for source, neighbor in (pairs, pairs[::-1]):
            np.add.at(n_near, source, 1)
            np.minimum.at(best_neighbor, source, neighbor)
        offset += 1

    words, forms = (
        postings.select(["word", "n"]).take(rows)
        for rows in (np.flatnonzero(n_near), best_neighbor[n_near > 0])
    )
    is_dominant = pc.greater_equal(forms["n"], pc.multiply(words["n"], dominance))
    result_cols = [
        *words.columns,
        n_near[n_near > 0],
        *(pc.if_else(is_dominant, column, None) for column in forms.columns),
    ]
    return pa.table(result_cols, ["word", "n", "n_near", "form", "form_n"])


def _verified(
    letters: Letters,
    longer: np.ndarray,
    other: np.ndarray,
    place: np.ndarray,
    gap: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that first differ at `place` and match after a substitution there (an insertion if `gap` is 1).

    A repeated letter can be inserted at several positions. Using only the first difference avoids double counting.
    """
    codes, starts, lengths = letters
    candidates = np.flatnonzero(lengths[longer] == lengths[other] + gap)
    candidates = candidates[
        codes[(starts[longer] + place)[candidates]]
        != codes[(starts[other] + place)[candidates]]
    ]
    pair_idx = np.repeat(candidates, lengths[longer[candidates]] - 1)
    pos = concat_ranges(0, lengths[longer[candidates]] - 1)
    is_suffix = pos >= place[pair_idx]
    is_mismatch = (
        codes[starts[longer][pair_idx] + pos + is_suffix]
        != codes[starts[other][pair_idx] + pos + (is_suffix > gap[pair_idx])]
    )
    matches = candidates[
        np.bincount(pair_idx[is_mismatch], minlength=len(longer))[candidates] == 0
    ]
    return longer[matches], other[matches]


def _with_roots(words: DataFrame) -> DataFrame:
    """Add `root` by pointer doubling. Each form is many times more frequent than its variant, so chains are short."""
    roots = words.where("form is null").withColumn("root", F.col("word"))
    variants = words.where("form is not null")
    variants = variants.withColumn("root", F.col("form"))
    while True:
        pointers = variants.selectExpr("word as root", "root as further")
        joined = materialize_as_table(lookup_join(variants, pointers, ["root"], "left"))
        variants = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        if joined.where("further is not null").isEmpty():
            return roots.unionByName(variants)
