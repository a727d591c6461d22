"""Detect benchmark contamination in a corpus using a set containment join with prefix filtering.

Each sliding window of a benchmark item is a set of positional shingles. A document span that meets the
containment threshold must include one of the window's rarest shingles (its prefix), so only prefix
shingles are joined. Each match determines the window's start position. Length and position filters drop
candidates that do not fit in the document, and the rest are verified against the actual words.

Full documents are never shuffled. A fixed-size Bloom filter selects candidate positions, and only those
positions and their surrounding words enter the join. There is no limit on benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.llm.arrays import Ragged
from starsift.llm.batches import map_chunks, apply_text_kernel
from starsift.llm.bloom import build_bloom_filter, may_contain, split_by_bloom_filter
from starsift.llm.rows import ROW, pack, text_digest, unpack
from starsift.llm.words import LETTERS_AND_DIGITS, shingle_hashes, split_words
from starsift.operators.joins import GROUP_SIZE, fanout_join, group_size, lookup_join
from starsift.workspace import materialize, materialize_as_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated for each input row.

    `benchmark` must have item_id and text columns. A window is `window` consecutive words of an item, or
    the entire item if it is shorter. It matches a document span of the same length when at least a
    `containment` fraction of its three-word shingles appear at the same positions; 1 requires an exact
    match. `n_hit` counts the words covered by any match, and `spans` lists them as zero-based, half-open
    ranges of word indices.

    Null texts in either input have no words. Duplicate items count once. Items with a null ID still match
    but are omitted from `item_ids`. Document IDs may be null or duplicated, and other columns are ignored.
    If the benchmark is empty, no document is flagged.
    """
    scanned, findings = _scan_for_contamination(
        docs.select(F.col(id), F.col(text)), benchmark, window, containment
    )
    return lookup_join(scanned.drop("probes"), findings, ["digest"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    _, findings = _scan_for_contamination(
        docs.select(F.lit(0), F.col(text)), benchmark, window, containment
    )
    findings = materialize(findings.select("digest", "n_hit", GROUP_SIZE))
    clean, candidates = split_by_bloom_filter(
        pack(docs, digest=text_digest(text)),
        materialize(findings.where("n_hit > 0")),
        ["digest"],
    )
    false_positives = lookup_join(candidates, findings, ["digest"], "left").where(
        "n_hit is null"
    )
    return unpack(clean.select(ROW).union(false_positives.select(ROW)))


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and the contamination findings for each text digest.

    Clean texts with duplicates also get a findings row, with null match columns, so joins can detect all skewed keys.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "the window must have a word, and the containment be in (0, 1]"
        )
    docs = docs.toDF("doc_id", "text")
    shingles = materialize(_window_shingles(benchmark, window, containment))
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        SHINGLE_WORDS
    ]

    frequencies = _corpus_frequencies(
        docs, build_bloom_filter(shingles, F.col("shingle")), widths
    )
    rank_window = Window.partitionBy("item_id", "words").orderBy(
        F.asc_nulls_first("frequency"), "place"
    )
    ranked = lookup_join(shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    # Drop prefix shingles that are absent from the corpus, since they cannot match.
    prefixes = materialize(
        ranked.where("rank <= n_shingles - needed + 1 and frequency > 0").drop(
            "rank", "frequency"
        )
    )

    scan_col = _extract_probes(
        "text", build_bloom_filter(prefixes, F.col("shingle")), widths, window
    )
    scanned = docs.select(
        "doc_id", text_digest("text").alias("digest"), scan_col.alias("scan")
    )
    scanned = materialize_as_table(scanned.select("doc_id", "digest", "scan.*"))
    unique_texts = (
        scanned.where("size(probes) > 0").drop("doc_id").dropDuplicates(["digest"])
    )
    candidates = fanout_join(
        unique_texts.selectExpr("digest", "n_words", "inline(probes)"),
        prefixes,
        "shingle",
    )
    digest_counts = scanned.groupBy("digest").agg(group_size())
    findings = digest_counts.join(
        _summarize_matches(_verify_candidates(candidates)), "digest", "left"
    )
    return scanned, findings.where(f"n_hit > 0 or {GROUP_SIZE} > 1")


def _window_shingles(
    benchmark: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return one row per shingle of each window: item_id, words, width, n_shingles, needed, place and shingle."""
    width = min(SHINGLE_WORDS, window)
    threshold = Fraction(containment).limit_denominator(1_000_000)

    def hash_items(texts: pa.Array) -> list[pa.Array]:
        shingles = shingle_hashes(
            split_words(texts, LETTERS_AND_DIGITS).hashes(), width
        )
        return [
            pc.ascii_lower(texts),
            shingles.holding(shingles.values.view(np.int64)).to_arrow(),
        ]

    items = benchmark.select(
        "item_id",
        apply_text_kernel(
            "text", hash_items, "text string, shingles array<long>"
        ).alias("item"),
    )
    items = items.select(
        "item_id", "item.shingles", _extract_words("item.text").alias("words")
    ).where("size(shingles) > 0")
    windows = items.withColumn(
        "first",
        F.expr(f"explode(sequence(1, greatest(size(words) - {window - 1}, 1)))"),
    )
    windows = windows.selectExpr(
        "item_id",
        f"slice(words, first, {window}) as words",
        f"slice(shingles, first, {window - width + 1}) as hashes",
    )
    return windows.distinct().selectExpr(
        "item_id",
        "words",
        f"least(size(words), {width}) as width",
        "size(hashes) as n_shingles",
        f"(size(hashes) * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator} as needed",
        "posexplode(hashes) as (place, shingle)",
    )


def _corpus_frequencies(
    docs: DataFrame, bloom: Broadcast, widths: Sequence[int]
) -> DataFrame:
    """Count corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            _, shingles = _filter_shingles(
                split_words(chunk["text"], LETTERS_AND_DIGITS).hashes(),
                bloom.value,
                widths,
            )
            yield np.unique(shingles, return_counts=True)

    partial_counts = map_chunks(
        docs.select("text"), count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _extract_probes(
    text: str, bloom: Broadcast, widths: Sequence[int], window: int
) -> Column:
    """Return n_words and the shingles that pass the Bloom filter, each with enough context to verify a window."""

    def build_probes(texts: pa.Array) -> list:
        words = split_words(texts, LETTERS_AND_DIGITS)
        positions, shingles = _filter_shingles(words.hashes(), bloom.value, widths)
        row_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        row_starts = words.offsets[row_indices]
        context_starts = np.maximum(positions - window + 1, row_starts)
        context_ends = np.minimum(positions + window, words.offsets[row_indices + 1])
        byte_ranges = zip(
            words.starts[context_starts].tolist(), words.ends[context_ends - 1].tolist()
        )
        context = pa.array(
            [
                words.data[start:end].decode(errors="replace")
                for start, end in byte_ranges
            ],
            pa.string(),
        )
        probes = pa.StructArray.from_arrays(
            [shingles, positions - row_starts, context_starts - row_starts, context],
            ["shingle", "position", "context_start", "context"],
        )
        return [
            np.diff(words.offsets),
            pa.ListArray.from_arrays(np.searchsorted(positions, words.offsets), probes),
        ]

    probe_type = (
        "struct<shingle: long, position: int, context_start: int, context: string>"
    )
    return apply_text_kernel(
        text, build_probes, f"n_words long, probes array<{probe_type}>"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document and whose words meet the containment threshold."""
    in_bounds = candidates.withColumn("start", F.expr("position - place")).where(
        "size(words) <= n_words and start between 0 and n_words - size(words)"
    )
    span_words = F.slice(
        _extract_words("context"), F.expr("start - context_start + 1"), F.size("words")
    )
    match_count_sql = "size(filter(sequence(1, n_shingles), at -> slice(stretch, at, width) = slice(words, at, width)))"
    return in_bounds.withColumn("stretch", once(span_words)).where(
        f"{match_count_sql} >= needed"
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches by digest into n_hit, spans and item_ids."""
    hit_words = matches.selectExpr(
        "digest", "item_id", "explode(sequence(start, start + size(words) - 1)) as word"
    )
    hits_by_digest = hit_words.groupBy("digest").agg(
        F.sort_array(F.collect_set("word")).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    span_starts_sql = "filter(hits, (word, at) -> not get(hits, at - 1) <=> word - 1)"
    span_ends_sql = "filter(hits, (word, at) -> not get(hits, at + 1) <=> word + 1)"
    spans_sql = f"zip_with({span_starts_sql}, {span_ends_sql}, (first, last) -> named_struct('start', first, 'end', last + 1))"
    return hits_by_digest.selectExpr(
        "digest", "size(hits) as n_hit", f"{spans_sql} as spans", "item_ids"
    )


def _filter_shingles(
    words: Ragged, bloom: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles of all `widths` that pass the Bloom filter, in text order."""
    hits_by_width = []
    for width in widths:
        shingles, offsets = shingle_hashes(words, width)
        hit_indices = np.flatnonzero(may_contain(bloom, shingles))
        row_indices = np.searchsorted(offsets, hit_indices, side="right") - 1
        hits_by_width.append(
            [
                hit_indices - offsets[row_indices] + words.offsets[row_indices],
                shingles[hit_indices].view(np.int64),
            ]
        )
    positions, hashes = np.concatenate(hits_by_width, axis=1)
    order = np.argsort(positions)
    return positions[order], hashes[order]


def _extract_words(lowercase_col: str) -> Column:
    return F.regexp_extract_all(lowercase_col, F.lit(WORD), 0)
