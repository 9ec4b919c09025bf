"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` to ``end`` (exclusive) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 8 <= sum(map(str.isdigit, match[0])) <= 15


# Maps each PII type to its prefilter characters (a match needs at least one), pattern and validator.
# The first two patterns also consume incomplete matches, as rescanning them takes quadratic time.
DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        _is_email,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": ("0123456789", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}


def find_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span(), f"<{kind.upper()}>")
        for kind, (prefilter_chars, pattern, is_valid) in DETECTORS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def entity(text: str, span: Span) -> str:
    """Return a canonical entity key for the span, ignoring case and digit grouping."""
    value = text[span.start : span.end].lower()
    if span.kind in ("card", "phone"):
        value = "".join(filter(str.isdigit, value))
    return f"{span.kind}:{value}"
