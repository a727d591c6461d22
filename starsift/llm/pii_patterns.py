"""Regex patterns and validation rules for each kind of PII."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds don't affect the results. They stop the search from retrying at every character of a long run.
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SECRET = re.compile(r"[A-Za-z0-9_+/-]{16,}")
_SECRET_NAME = re.compile(
    r"""(?i)(?:(?:token|key|secret|password|passwd)["']?\s*[:=]\s*["']?|bearer )\Z"""
)
_NAME_CHARS = 40


class Span(NamedTuple):
    """A half-open range of code points, [start, end), labelled with its PII kind."""

    kind: str
    start: int
    end: int


def standard_spans(text: str) -> list[Span]:
    """Find valid PII in standard formats: the leftmost non-overlapping matches per kind, ordered by kind and start."""
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if _DIGIT.search(text):
        spans += [
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ipv4(match[0])
        ]
        spans += [
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0], 16)
        ]
        spans += [
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def is_valid(text: str, span: Span) -> bool:
    """Validate a span in any format with checks a shape-based tagger lacks: digit counts, checksums and key names."""
    kind = span.kind
    value = text[span.start : span.end]
    n_digits = len(_extract_digits(value))
    match kind:
        case "email":
            return bool(
                re.search(
                    r"(?i)\w(?:@| ?[(\[]at[)\]] ?)[\w-]+(?:\.| ?[(\[]dot[)\]] ?)\w",
                    value,
                )
            )
        case "ip":
            return _is_ipv6(value) or bool(_IP.fullmatch(value)) and _is_ipv4(value)
        case "card":
            return _is_number(value) and _is_card(value, 15)
        case "phone":
            return (
                _is_number(value)
                and 10 <= n_digits <= 15
                and n_digits < len(value)
                and not _IP.search(value)
            )
        case "secret":
            has_key_name = _SECRET_NAME.search(
                text, max(span.start - _NAME_CHARS, 0), span.start
            )
            return bool(
                has_key_name and _SECRET.fullmatch(value)
            ) and 0 < n_digits < len(value)
        case _:
            return _is_number(value) and n_digits == 9 and len(value) == 11


def extend_secret_span(text: str, span: Span) -> Span:
    """Extend a secret's span to the end of its token. Secrets have no fixed format and must be redacted in full."""
    match = _SECRET.match(text, span.start) if span.kind == "secret" else None
    return span._replace(end=match.end()) if match else span


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end):
        yield match
        end = match.end()


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _is_number(value: str) -> bool:
    return not value.strip("0123456789 ()+./-")


def _is_card(value: str, min_digits: int) -> bool:
    digits = _extract_digits(value)
    return min_digits <= len(digits) <= 19 and luhn_sum(digits) == 0


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return value.count(":") > 2 and ipaddress.ip_address(value).version == 6
    except ValueError:
        return False
