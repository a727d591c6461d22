"""Training data generation for an unlabelled corpus, by injecting synthetic PII into its own passages."""

import random
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import map_chunks
from starsift.llm.bounded import is_bottom_k_candidate
from starsift.llm.pii_patterns import KINDS, Span, luhn_sum, standard_spans

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Value templates. "#" is a digit, "%" a number up to 255, "&" a hexadecimal group and "~" a word.
# "*" is meant to be a digit among three random letters or digits, but is currently emitted literally.
PII_FORMATS = {
    "email": [
        "~@~.com",
        "~.~@~.~.org",
        "~.##@~#.~.~",
        "~_~#@~-~.net",
        "~+~@~.co.uk",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~[at]~.~",
    ],
    "ip": ["%.%.%.%", "%.%.%.%", "2001:&:&:&:&:&:&:&", "2001:&:&::&:&"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
    ],
    "ssn": ["###-##-####"],
    "secret": ["&&&&&&&&", "&&&&&&&&&&", "&&&&&&&&&&", "******", "********"],
}
# The (prefix, suffix) pairs that surround a secret.
SECRET_CONTEXTS = [
    ('token = "', '"'),
    ('API_KEY="', '"'),
    ("secret = '", "'"),
    ('"access_token": "', '"'),
    ("api_key=", ""),
    ("password: ", ""),
    ("Bearer ", ""),
]
# Templates for values that resemble the formats above but are not PII.
HARD_NEGATIVE_FORMATS = [
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "####-##-## ##:##:##",
    "#.#.",
    "#.##.#",
    "#.",
    "##",
    "####",
    "######",
    "##########",
    "#,###,###.##",
    "$##.##",
    "####-####",
    "(####)",
    "[#]",
    "@~",
    "~@",
    "~.com",
    "~.~",
    "https://~.~.com/~/####",
    "~_~#",
    '~ = "~"',
    "&",
    "(~)",
    "[~]",
    "~-~",
    "~: ~",
    "+##",
    "#.######",
]

_PASSAGE_CHARS = 400


def generate_labelled_passages(
    docs: DataFrame,
    num_passages: int = 1000,
    num_examples: int = 4000,
    text: str = "text",
) -> DataFrame:
    """Generate about `num_examples` rows of text and spans for `fit_pii_tagger`.

    A hash of the text selects `num_passages` documents and an offset in each. The words at that offset provide
    the context, so the tagger learns what ordinary text in this corpus looks like. Existing PII in a standard
    format is removed first. Null and empty texts are skipped.
    """
    hashed = docs.select(
        F.col(text).alias("text"), F.xxhash64(text).alias("seed")
    ).where("text != ''")
    num_distinct = hashed.agg(F.approx_count_distinct("seed")).first()[0]
    start_expr = f"int(pmod(seed, greatest(length(text) - {_PASSAGE_CHARS}, 1))) + 1"
    candidates = hashed.where(
        is_bottom_k_candidate(F.col("seed"), num_passages, num_distinct)
    )
    sample = candidates.selectExpr(
        f"substr(text, {start_expr}, {_PASSAGE_CHARS}) as text", "seed"
    ).distinct()
    sample = sample.orderBy("seed").limit(num_passages)
    repeats = -(-num_examples // num_passages)

    def generate_examples(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            rows = [
                generate_labelled_example(
                    _extract_non_pii_words(row["text"]),
                    random.Random(row["seed"] * repeats + repeat),
                )
                for row in chunk.to_pylist()
                for repeat in range(repeats)
            ]
            yield [text for text, _ in rows], [spans for _, spans in rows]

    return map_chunks(sample, generate_examples, f"text string, spans {SPANS_SCHEMA}")


def generate_labelled_example(
    words: Sequence[str], rng: random.Random, num_values: int = 4
) -> tuple[str, list[Span]]:
    """Interleave runs of `words` with synthetic PII and hard negatives, and return the text and its PII spans."""
    text, spans = "", []
    for _ in range(num_values):
        start = rng.randrange(len(words))
        text += " ".join(words[start : start + rng.randint(1, 7)]) + rng.choice(
            [" "] * 6 + ["\n", ": ", " <", ". "]
        )
        kind = rng.choice([*KINDS, "email", "phone", None, None, None, None, None])
        value = _generate_synthetic_value(
            rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
        )
        if kind == "card":
            digits = "".join(filter(str.isdigit, value))
            value = value[:-1] + str(-luhn_sum(digits[:-1] + "0") % 10)
        prefix, suffix = rng.choice(SECRET_CONTEXTS) if kind == "secret" else ("", "")
        text += prefix + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += suffix + rng.choice(
            [" "] * 5
            + ["\n", ", ", ". ", ".\n", "> ", "\n" * 20, "!! ", "%%% ", "### "]
        )
    return text, spans


def _extract_non_pii_words(passage: str) -> list[str]:
    for span in standard_spans(passage):
        passage = (
            passage[: span.start] + " " * (span.end - span.start) + passage[span.end :]
        )
    return passage.split() or ["text"]


def _generate_synthetic_value(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        match char:
            case "#":
                return rng.choice(string.digits)
            case "%":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "&":
                return f"{rng.randrange(1 << 16):x}"
            case "~":
                word = "".join(
                    rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))
                )
                return word.title() if rng.random() < 0.1 else word
        return char

    return "".join(map(expand_placeholder, template))
