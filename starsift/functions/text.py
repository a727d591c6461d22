"""Tokenization expressions for whitespace-delimited words and regex-based review tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review token: a punctuation mark, or a word with an optional leading # or @ and a short
# apostrophe suffix such as 't or 've.
TOKEN_PATTERN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""

# Body of the whitespace character class: Unicode separators and the control characters Python splits on.
WHITE_SPACE = r"\p{Z}\t-\r\x1C-\x1F\x85"

_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def words(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, leaving punctuation attached."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[^{WHITE_SPACE}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Extract lowercase review tokens in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def has_token(text: Column | str) -> Column:
    """Return whether the text contains a review token. Stops at the first match."""
    return F.lower(text).rlike(TOKEN_PATTERN)


def token_bigrams(token_list: Column | str) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_bigrams = F.greatest(F.size(token_list) - 1, F.lit(0))
    return F.zip_with(
        F.slice(token_list, 1, n_bigrams),
        F.slice(token_list, 2, n_bigrams),
        lambda first, second: F.concat_ws(" ", first, second),
    )


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike `trim`, which removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE_CHARACTERS))
