"""Build small Parquet warehouses for tests. All reviews, payments and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LINE_COLUMNS = {"line_id": pa.int64(), "batch_no": pa.int32(), "line": pa.string()}
_TABLE_SCHEMAS = {
    "reviews": {
        "review_id": pa.int64(),
        "batch_no": pa.int32(),
        "asin": pa.string(),
        "reviewer_id": pa.string(),
        "overall": pa.float64(),
        "verified": pa.bool_(),
        "unix_review_time": pa.int64(),
        "review_text": pa.string(),
    },
    "review_lines": _LINE_COLUMNS,
    "targets": {"asin": pa.string()},
    "transaction_log": {
        "txn_id": pa.int64(),
        "batch_no": pa.int32(),
        "ts": pa.timestamp("us"),
        "user_id": pa.string(),
        "amount": pa.float64(),
    },
    "transaction_lines": _LINE_COLUMNS,
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labelled_sets": {"label": pa.string(), "elements": pa.list_(pa.string())},
    "dense_rows": {
        "i": pa.int64(),
        "label": pa.string(),
        "cells": pa.list_(pa.float64()),
    },
    "matrix_entries": {
        "label": pa.string(),
        "i": pa.int64(),
        "j": pa.int64(),
        "v": pa.float64(),
    },
    "vector_entries": {
        "pair_id": pa.int64(),
        "side": pa.int32(),
        "idx": pa.int64(),
        "v": pa.float64(),
    },
}

_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
_EDGE_CASE_TEXTS = [
    *[None, "", " \t\n", ":) ()"],
    *["naïve o'clock don’t", "İstanbul K", "a b c\x1fd\x85e", "😀 #Wow @Me!"],
]
_EDGE_CASE_JSON_VALUES = [7, "7", 7.5, True, [4], {"asin": "p1"}]
_EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-3-1 1:2:3",
    "2024-03-10 02:30:00",
    "2024-03-01T10:00:00",
    "",
]
_DUPLICATE_REVIEW = (9999, 2, "p0", "u0", 5.0, True, 1_650_000_000, "Great!")
_PRODUCTS = [
    "p0",
    "P0",
    "p0 ",
    "",
    "é",
    "\uffee",
    "😀",
    *(f"p{number}" for number in range(1, 12)),
]


def write_empty_warehouse(warehouse_dir: Path) -> str:
    return write_warehouse(warehouse_dir, {name: [] for name in _TABLE_SCHEMAS})


def write_edge_case_warehouse(warehouse_dir: Path) -> str:
    """Write tables with nulls, non-finite numbers, ties, near-duplicate IDs and skew (a third of rows on one key)."""
    rng = random.Random(7)
    reviews = [
        (review_id, rng.randint(1, 6), *_random_review(rng))
        for review_id in range(2400)
    ]
    payments = [
        (txn_id, rng.randint(1, 4), *_random_payment(rng)) for txn_id in range(4000)
    ]
    tables = {
        "reviews": reviews + rng.sample(reviews, 50) + [_DUPLICATE_REVIEW] * 1200,
        "review_lines": [
            (i, rng.randint(1, 4), _random_review_line(rng)) for i in range(1800)
        ]
        + [(5000, 9, "")],
        "targets": [
            (asin,)
            for asin in [
                "p0",
                "p0",
                "P0",
                "",
                "😀",
                "p3",
                "p3 ",
                "rare",
                "unknown",
                None,
            ]
        ],
        "transaction_log": payments
        + rng.sample(payments, 300)
        + [(9999, 5, None, None, None)],
        "transaction_lines": [
            (i, rng.randint(1, 3), _random_payment_line(rng)) for i in range(4000)
        ]
        + [(5000, 9, "x")],
        "documents": [(doc_id, _text(rng, 3)) for doc_id in range(200)],
        "labelled_sets": [_random_labelled_list(rng) for _ in range(60)]
        + [("empty", []), ("void", None), ("apart", ["x"])],
        "dense_rows": [
            (i, label, _random_cells(rng, label))
            for i in range(80)
            for label in "ABa"
            if rng.random() < 0.9
        ],
        "matrix_entries": [
            (rng.choice("AABBa"), _random_index(rng), _random_index(rng), _number(rng))
            for _ in range(600)
        ],
        "vector_entries": [
            (
                _random_index(rng),
                rng.choice([0, 0, 1, -3]),
                rng.randint(0, 5),
                _number(rng),
            )
            for _ in range(400)
        ],
    }
    return write_warehouse(warehouse_dir, tables)


def write_warehouse(warehouse_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(_TABLE_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), warehouse_dir / f"{name}.parquet"
        )
    return str(warehouse_dir)


def _maybe_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _number(rng: random.Random) -> float | None:
    return _maybe_edge_case(rng, rng.randint(-8, 8) / 4, [*_INVALID_NUMBERS, -0.0], 0.1)


def _random_index(rng: random.Random) -> int:
    return _maybe_edge_case(rng, rng.randint(-3, 60), [2**40], 1 / 3)


def _random_cells(rng: random.Random, label: str) -> list:
    return [
        0.1,
        *(
            _number(rng)
            for _ in range(rng.randint(2, 4) if label == "A" else rng.randint(0, 2))
        ),
    ]


def _random_labelled_list(rng: random.Random) -> tuple:
    edge_cases = [None, "", " ", "0", "é", "e\u0301", "E1"]
    elements = [
        _maybe_edge_case(rng, f"e{rng.randint(0, 150)}", edge_cases, 0.2)
        for _ in range(rng.randint(0, 9))
    ]
    return rng.choice(["R", "R", "R", "S", "T", "r", "", None]), elements


def _text(rng: random.Random, rating: int) -> str | None:
    sentiment_terms = (
        ["Great", "good", "not bad"]
        if rating + rng.gauss(0, 1) > 3
        else ["BAD", "poor", "not good"]
    )
    words = rng.choices(
        [
            *sentiment_terms,
            "the",
            "it's",
            "well-made",
            "3.5",
            ",",
            "!",
            "#deal",
            "@shop",
        ],
        k=rng.randint(1, 9),
    )
    return _maybe_edge_case(
        rng,
        " ".join([*words, f"w{int(rng.paretovariate(0.7))}"]),
        _EDGE_CASE_TEXTS,
        0.1,
    )


def _random_review(rng: random.Random) -> tuple:
    product_idx = rng.randrange(len(_PRODUCTS))
    user_idx = _maybe_edge_case(rng, rng.randrange(130), [0], 0.1)
    rating = min(
        5,
        max(
            1,
            round(
                3 + (1.3 if (product_idx + user_idx) % 2 else -1.3) + rng.gauss(0, 1)
            ),
        ),
    )
    timestamp = 1_620_000_000 + rng.randrange(30) * 30 * 86_400
    return (
        _maybe_edge_case(
            rng,
            _PRODUCTS[product_idx],
            [None, "rare", f"once{user_idx}", f"few{user_idx % 5}"],
        ),
        _maybe_edge_case(rng, f"u{user_idx}", [None, "", "U1"]),
        _maybe_edge_case(rng, float(rating), [*_INVALID_NUMBERS, 2.5, -1.0]),
        _maybe_edge_case(rng, rng.random() < rating / 6, [None]),
        _maybe_edge_case(rng, timestamp, [None, -1, 0, 2**62, -(2**62), 1_640_995_200]),
        _text(rng, rating),
    )


def _random_review_line(rng: random.Random) -> str:
    keys = ["asin", "reviewerID", "overall", "verified", "unixReviewTime", "reviewText"]
    values = (
        None if isinstance(value, float) and not math.isfinite(value) else value
        for value in _random_review(rng)
    )
    record = {
        key: _maybe_edge_case(rng, value, _EDGE_CASE_JSON_VALUES, 0.02)
        for key, value in zip(keys, values)
    }
    shuffled = {
        key: record[key] for key in rng.sample(keys, _maybe_edge_case(rng, 6, [5]))
    }
    line = json.dumps(shuffled, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        "",
        "  ",
        "null",
        "[]",
        f"[{line}]",
        line[:-3],
        f"{line} x",
        line * 2,
        f" {line}\t",
    ]
    return _maybe_edge_case(rng, line, edge_cases, 0.05)


def _random_payment(rng: random.Random) -> tuple:
    timestamp = datetime(2024, 3, 1) + timedelta(minutes=rng.randrange(20_000))
    user_id = _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, str(rng.randrange(1500)), [None, "", " 7", "007"]),
        ["hot"],
        1 / 3,
    )
    amount = _maybe_edge_case(
        rng,
        rng.choice([0.1, round(rng.lognormvariate(3, 1), 2)]),
        [*_INVALID_NUMBERS, 0.0, -5.5],
    )
    return _maybe_edge_case(rng, timestamp, [None]), user_id, amount


def _random_payment_line(rng: random.Random) -> str:
    timestamp, user_id, amount = _random_payment(rng)
    timestamp = _maybe_edge_case(rng, timestamp, _EDGE_CASE_TIMESTAMPS)
    amount = _maybe_edge_case(
        rng,
        amount,
        ["12d", "0x1p3", "1e999", "$5", '"5"', " +1.5e1\t", ".5", "5.", "", "٥"],
        0.05,
    )
    line = ",".join(
        ["1", str(timestamp), user_id or "", *["memo"] * rng.randint(0, 2), str(amount)]
    )
    return _maybe_edge_case(
        rng, line, ["", "1,2,3", "record,time,user,amount", f"  {line} ", f"{line},"]
    )
