"""Content-based labelling of fetched pages, used to mine rules that avoid fetching similar pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.rows import pack, unpack

# Keywords that indicate gambling, adult, drug and piracy pages.
SPAM_WORDS = (
    "bets",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "warez",
    "xxx",
)

_MARKUP = r"(?s)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_LANGUAGE = r"""<html\b[^<>]*\slang\s*=\s*["']?([a-z]+)"""
_OPT_OUT = r"<meta\b(?=[^<>]*\brobots\b)[^<>]*\b(?:noindex|noai)\b"


def label_pages(
    pages: DataFrame,
    languages: Sequence[str] = ("en",),
    spam_words: Sequence[str] = SPAM_WORDS,
    html: str = "html",
) -> DataFrame:
    """Add `verdict` (allow or block) and the first matching block `reason`. The URL is not used.

    The reasons are `opted_out`, if a robots meta tag opts out; `spam`, if the visible text contains one of the
    lower-case `spam_words`; and `language`, if the declared language is not in `languages`. Null and blank pages
    give no signal about their URL and get a null verdict. Pages are never truncated. All rows are preserved,
    including duplicates, and existing columns with those two names are overwritten. Empty input produces empty output.
    """
    page = F.col("page")
    words = F.regexp_extract_all(
        F.regexp_replace(page, _MARKUP, " "), F.lit(r"\p{L}+"), 0
    )
    reason = (
        F.when(page.rlike(_OPT_OUT), "opted_out")
        .when(
            F.arrays_overlap(words, F.lit(list(spam_words)).cast("array<string>")),
            "spam",
        )
        .when(~F.regexp_extract(page, _LANGUAGE, 1).isin("", *languages), "language")
    )
    verdict = F.when(F.isnotnull("reason"), "block").when(page.rlike(r"\S"), "allow")
    labelled = (
        pack(pages, page=F.lower(html))
        .withColumn("reason", reason)
        .withColumn("verdict", verdict)
    )
    return unpack(labelled, ["verdict", "reason"])
