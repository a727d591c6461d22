"""Detect license text anywhere in a document using only DataFrame functions.

MinHash LSH bands are computed over sliding windows of each text's two-word shingles. The bands of all
template windows form a small index. A band collision gives a candidate template and start position,
which is verified by counting the template's shingles at that position. All of this runs in the stage
that scans the texts; only verified matches are shuffled.

Words are lowercased runs of letters and digits, so case, punctuation and line breaks are ignored.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.llm.license_templates import TEMPLATES, Template

ROWS_PER_BAND = 3
MAX_WIDE_BANDS = 11
MAX_INDEX_WORDS = 50_000

# Verification pads both sides by this fraction of the template length, to allow for inserted words.
_SLACK = 0.25
_WORD = r"[\p{L}\p{N}]+"


class WindowConfig(NamedTuple):
    """Sliding window of `width` shingles that advances by `stride`."""

    width: int
    stride: int


WIDE = WindowConfig(8, 4)
NARROW = WindowConfig(2, 1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.999,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return doc_id, sorted `licenses` and `matches` (first_word, license, containment) for each input row.

    A template matches a span of about its length that contains at least the fraction `containment` of its
    distinct shingles, and all shingles of its essential phrases, so an unknown version is not mistaken for a
    known one. Such a span is retrieved with probability at least `recall` if words were replaced, and always if
    none were. Each template reports its best match. Among overlapping matches, only the one with the highest
    containment is kept, with ties going to the longest.

    Null and empty texts have no license. Rows with the same id, including null, are treated as parts of one
    document and get the same result. Other columns are ignored. Templates are indexed in batches of up to
    `MAX_INDEX_WORDS` words, with one scan per batch. A template needs at least three words, and an essential
    phrase at least two. Empty input returns an empty result.
    """
    if not (0.5 < containment <= 1 and 0 < recall < 1 and templates):
        raise ValueError(
            "there must be a template, a containment in (0.5, 1] and a recall in (0, 1)"
        )
    texts = _with_shingles(
        docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    )
    matches = reduce(
        DataFrame.union,
        (
            _find_template_matches(texts, block, containment, recall)
            for block in _batch_templates(templates)
        ),
    )

    best_match = F.max(
        F.struct(
            "containment",
            "length",
            (-F.col("first_word")).alias("earliness"),
            "first_word",
        )
    )
    per_template = matches.groupBy("doc_id", "license", "template").agg(
        best_match.alias("best")
    )
    per_document = per_template.groupBy("doc_id").agg(
        F.collect_list(F.struct("best.*", "license")).alias("found")
    )
    overlaps_better_match = (
        "exists(found, other -> other > one"
        " and least(one.first_word + one.length, other.first_word + other.length)"
        " - greatest(one.first_word, other.first_word) > one.length / 2)"
    )
    match_struct = "named_struct('first_word', one.first_word, 'license', one.license, 'containment', one.containment)"
    resolved_matches = per_document.selectExpr(
        "doc_id as matched",
        f"sort_array(transform(filter(found, one -> not {overlaps_better_match}), one -> {match_struct})) as matches",
    )
    result = docs.select(F.col(id).alias("doc_id")).join(
        resolved_matches, F.expr("doc_id <=> matched"), "left"
    )
    result = result.withColumn("matches", F.coalesce("matches", F.array()))
    return result.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def required_lsh_bands(
    shingles: int, window_config: WindowConfig, containment: float, recall: float
) -> float:
    """Return the number of LSH bands needed to reach `recall` for a template with the given shingle count.

    A match fully covers some disjoint windows of the text, and the best of them lacks at most the average
    number of missing shingles. That bounds its Jaccard similarity J to a template window, and b bands of r
    rows then collide with probability 1 - (1 - J^r)^b. Returns infinity if no number of bands is enough.
    """
    covered_windows = (shingles - window_config.stride + 1) // window_config.width
    max_missing = (
        math.floor(shingles * (1 - containment) + 1e-9) // covered_windows
        if covered_windows > 0
        else window_config.width
    )
    if max_missing >= window_config.width:
        return math.inf
    similarity = (window_config.width - max_missing) / (
        window_config.width + max_missing
    )
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-(similarity**ROWS_PER_BAND)))
        if max_missing
        else 1
    )


def _batch_templates(
    templates: Sequence[Template],
) -> Iterator[list[tuple[int, Template]]]:
    """Yield batches of (template_id, template) whose index is small enough to broadcast."""
    block, total_words = [], 0
    for template_id, template in enumerate(templates):
        word_count = _count_words(template.text)
        if any(_count_words(phrase) < 2 for phrase in template.essential):
            raise ValueError(
                f"an essential phrase of {template.license} has fewer than two words"
            )
        if not 3 <= word_count <= MAX_INDEX_WORDS:
            raise ValueError(
                f"a template of {template.license} has {word_count} words, not 3 to {MAX_INDEX_WORDS}"
            )
        if total_words + word_count > MAX_INDEX_WORDS:
            yield block
            block, total_words = [], 0
        block.append((template_id, template))
        total_words += word_count
    yield block


def _find_template_matches(
    texts: DataFrame,
    block: list[tuple[int, Template]],
    containment: float,
    recall: float,
) -> DataFrame:
    """Return doc_id, template, license, first_word, length and containment for each verified LSH collision."""
    templates, band_counts = _build_template_table(
        texts.sparkSession, block, containment, recall
    )
    template_windows = templates.withColumn(
        "start", F.expr("explode(sequence(0, size(shingles) - width))")
    )
    # Adjacent windows often share a band, and one of them is enough to align the template.
    position_bucket = F.expr("start div width")
    index = (
        _with_lsh_bands(template_windows)
        .groupBy("band", "template", position_bucket)
        .agg(F.min("start").alias("place"))
    )
    template_shingles = templates.selectExpr(
        "template", "license", "essential", "shingles as wording"
    )
    template_shingles = template_shingles.withColumns(
        {"length": F.size("wording") + 1, "wanted": F.array_distinct("wording")}
    )

    window_structs = ", ".join(
        f"struct({width}, {stride}, sequence(1, {count}))"
        for (width, stride), count in band_counts.items()
    )
    starts = "if(size(shingles) < width, array(), sequence(0, size(shingles) - width, stride))"
    windows = texts.selectExpr(
        "doc_id",
        "shingles",
        f"inline(array({window_structs})) as (width, stride, bands)",
    )
    windows = _with_lsh_bands(windows.withColumn("start", F.explode(F.expr(starts))))
    collisions = windows.join(
        F.broadcast(index.select("band", "template", "place")), "band"
    )
    collisions = collisions.join(F.broadcast(template_shingles), "template")

    slack = f"(int(length * {_SLACK}) + width)"
    span_start = f"greatest(start - place - {slack}, 0)"
    span = f"slice(shingles, {span_start} + 1, length + 2 * {slack})"
    intersections = collisions.withColumn(
        "held", once(F.expr(f"array_intersect(wanted, {span})"))
    )
    verified = intersections.withColumn(
        "containment", F.expr("size(held) / size(wanted)")
    )
    verified = verified.where(F.col("containment") >= containment).where(
        "size(array_except(essential, held)) = 0"
    )
    first_word = f"{span_start} + array_position({span}, held[0]) - array_position(wording, held[0])"
    return verified.selectExpr(
        "doc_id",
        "template",
        "license",
        f"int(greatest({first_word}, 0)) as first_word",
        "length",
        "containment",
    )


def _build_template_table(
    spark: SparkSession,
    block: list[tuple[int, Template]],
    containment: float,
    recall: float,
) -> tuple[DataFrame, dict[WindowConfig, int]]:
    """Return the templates with their shingles and window settings, and the band count per window config in use.

    Wide windows are fewer and more selective, so they are used unless the template is too short.
    """
    window_configs, band_counts = {}, {}
    for template_id, template in block:
        num_shingles = _count_words(template.text) - 1
        required_bands = {
            config: required_lsh_bands(num_shingles, config, containment, recall)
            for config in (WIDE, NARROW)
        }
        window_configs[template_id] = config = (
            WIDE if required_bands[WIDE] <= MAX_WIDE_BANDS else NARROW
        )
        band_counts[config] = max(band_counts.get(config, 1), required_bands[config])
    rows = [
        {
            "template": template_id,
            **template._asdict(),
            "width": window_configs[template_id].width,
            "bands": band_counts[window_configs[template_id]],
        }
        for template_id, template in block
    ]
    fields = "template int, license string, text string, essential array<string>, width int, bands int"
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    table = spark.range(1, numPartitions=1).select(F.inline(literal))
    essential = F.flatten(
        F.transform(F.transform("essential", _extract_words), _hash_bigrams)
    )
    return (
        _with_shingles(
            table.withColumns(
                {"bands": F.expr("sequence(1, bands)"), "essential": essential}
            )
        ),
        band_counts,
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, the hashes of its word bigrams."""
    return (
        df.withColumn("words", _extract_words("text"))
        .withColumn("shingles", _hash_bigrams(F.col("words")))
        .drop("text", "words")
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _hash_bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, prev_index: F.xxhash64(words[prev_index], word),
    )


def _with_lsh_bands(windows: DataFrame) -> DataFrame:
    """Explode each window's `bands` into rows, with `band` set to a hash of that band's MinHash values.

    Each shingle is hashed once per band, and the band's rows order the shingles by different bits of that hash.
    """
    shingle_cols = {
        f"member_{offset}": F.expr(f"get(shingles, start + least({offset}, width - 1))")
        for offset in range(WIDE.width)
    }
    exploded = windows.withColumns(shingle_cols).withColumn(
        "band_no", F.explode("bands")
    )
    hashed = exploded.withColumns(
        {
            name: F.xxhash64(F.col(name).bitwiseXOR(F.col("band_no")))
            for name in shingle_cols
        }
    )
    shifts = (row * (64 // ROWS_PER_BAND) for row in range(ROWS_PER_BAND))
    minhashes = (
        F.least(*(F.shiftleft(name, shift) for name in shingle_cols))
        for shift in shifts
    )
    return hashed.withColumn("band", F.xxhash64("width", *minhashes)).drop(
        "band_no", *shingle_cols
    )


def _count_words(text: str) -> int:
    return len(re.findall(r"[^\W_]+", text))
