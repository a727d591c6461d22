"""PII detection and redaction with a character-level BiLSTM-CRF.

The tagger processes every character of every text. It detects values that fixed patterns miss: national phone
formats, obfuscated email addresses, IPv6 addresses, 15-digit and dotted card numbers, social security
numbers, and secrets such as access tokens. Values in a standard format are always reported as well, regardless
of the tagger's predictions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import apply_text_kernel
from starsift.llm.pii_examples import SPANS_SCHEMA
from starsift.llm.pii_patterns import (
    KINDS,
    Span,
    extend_secret_span,
    is_valid,
    standard_spans,
)
from starsift.llm.tagger import Tagger, encode, tag_spans, train

TRAINING_WINDOW = 72
_PIECE_CHARS = 2000


def fit_pii_tagger(
    labelled: DataFrame, max_examples: int = 10_000, steps: int = 500, seed: int = 0
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (kind, start, end), such as those from `generate_labelled_passages`.

    Long texts are split into 2,000-character examples, and at most `max_examples` are sampled by hash.
    Null texts, null spans and unknown kinds contribute no labels. With no examples, the tagger detects nothing.
    """
    segments = labelled.where("text != ''").selectExpr(
        "text",
        "spans",
        f"explode(sequence(0, length(text) - 1, {_PIECE_CHARS})) as origin",
    )
    segments = segments.selectExpr(
        f"substr(text, origin + 1, {_PIECE_CHARS}) as text",
        f"filter(spans, span -> span.end > origin and span.start < origin + {_PIECE_CHARS}) as spans",
        "origin",
    )
    sample = (
        segments.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )

    symbols = encode(
        "".join(row["text"] + "\n" for row in sample) + "\n" * TRAINING_WINDOW
    )
    tags, offset = np.zeros(len(symbols), np.int8), 0
    for row in sample:
        row_tags = tags[offset : offset + len(row["text"])]
        for span in row["spans"] or []:
            if span["kind"] in KINDS:
                row_tags[
                    max(span["start"] - row["origin"], 0) : span["end"] - row["origin"]
                ] = 1 + KINDS.index(span["kind"])
        offset += len(row_tags) + 1
    windows = (
        np.lib.stride_tricks.sliding_window_view(sequence, TRAINING_WINDOW)
        for sequence in (symbols, tags)
    )
    tagger = train(
        *windows, n_tags=1 + len(KINDS), steps=steps if tags.any() else 0, seed=seed
    )
    if not tags.any():
        tagger.bias[0] = 1000
    return tagger


def find_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add `pii`, a struct of two arrays of (kind, start, end): `standard` (pattern matches) and `spans` (all matches).

    Offsets are in code points, and the end is exclusive. Spans are sorted by kind, in `KINDS` order, then by start.
    A predicted span is included if it contains a valid value and overlaps no standard span.

    Each text is processed independently and in full, and a null text has no spans. All rows are preserved,
    including duplicates, and an existing `pii` column is overwritten. Empty input produces empty output.
    """

    def detect(texts: pa.Array) -> Sequence:
        return _detect_spans(tagger, texts.fill_null("").to_pylist())

    return docs.withColumn(
        "pii",
        apply_text_kernel(
            text, detect, f"standard {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
        ),
    )


def redact_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each span that `find_pii` detects with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Nulls and all other data are unchanged.
    """

    def redact(texts: pa.Array) -> Sequence:
        strings = texts.fill_null("").to_pylist()
        return [
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in zip(strings, _detect_spans(tagger, strings)[1])
            ]
        ]

    return docs.withColumn(
        text,
        F.coalesce(
            apply_text_kernel(text, redact, "changed string")["changed"], F.col(text)
        ),
    )


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> tuple[list[list[Span]], list[list[Span]]]:
    standard = [standard_spans(text) for text in texts]
    all_spans = []
    for text, pattern_spans, predicted_spans in zip(
        texts, standard, tag_spans(tagger, texts)
    ):
        covered = bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        candidates = []
        for tag, start, end in predicted_spans:
            if not candidates or candidates[-1].end <= start:
                candidates.append(
                    extend_secret_span(text, Span(KINDS[tag - 1], start, end))
                )
        non_overlapping = (
            span for span in candidates if not any(covered[span.start : span.end])
        )
        valid = [
            span
            for span in non_overlapping
            if is_valid(text, span) and _is_complete_span(text, span)
        ]
        all_spans.append(
            sorted(
                pattern_spans + valid,
                key=lambda span: (KINDS.index(span.kind), span.start),
            )
        )
    return standard, all_spans


def _is_complete_span(text: str, span: Span) -> bool:
    """Return True unless the span starts or ends in the middle of a run of digits."""
    return not any(
        text[boundary - 1 : boundary + 1].isdigit()
        for boundary in (span.start, span.end)
        if 0 < boundary < len(text)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
