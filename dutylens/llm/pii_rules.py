"""Rule-based detection of PII in standard formats, using regexes and validation checks."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))

# Group 1 captures the standard format of each kind. The second alternative, where present, consumes
# a run in which no match can start, which keeps the search linear-time.
_PATTERNS = (
    re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
)
# Matches a run of characters that can appear in an IP address, card number or phone number.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]*")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_AT_PATTERN = re.compile(r"@|[(\[]at[)\]]", re.IGNORECASE)
_DOT_PATTERN = re.compile(r"\.[\w-]|[(\[]dot[)\]]", re.IGNORECASE)


class Span(NamedTuple):
    """A PII span covering code points ``[start, end)``. ``kind`` is an index into :data:`PII_KINDS`."""

    start: int
    kind: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return the valid ones, sorted by start and kind."""
    matches = (
        [(EMAIL, match) for match in _PATTERNS[EMAIL].finditer(text) if match[1]]
        if "@" in text
        else []
    )
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind in (IP, CARD, PHONE):
            matches += [
                (kind, match)
                for match in _PATTERNS[kind].finditer(text, *numeric_run.span())
                if match[1]
            ]
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(kind, match[1])
    )


def is_valid(kind: int, value: str) -> bool:
    """Return whether ``value`` is plausible for the given PII kind, regardless of formatting."""
    if kind == EMAIL:
        return bool(
            (at_match := _AT_PATTERN.search(value, 1))
            and _DOT_PATTERN.search(value, at_match.end())
        )
    digit_groups = _DIGITS_PATTERN.findall(value)
    if kind == IP:
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    digits = "".join(digit_groups)
    if kind == CARD:
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum: double every second digit from the right, then add up all resulting digits."""
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
