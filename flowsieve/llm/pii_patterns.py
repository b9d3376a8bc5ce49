"""Regex detection of PII in standard formats, with range, length and checksum validation."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span with offsets in code points, end exclusive."""

    kind: str
    start: int
    end: int


# Luhn lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid number."""
    return sum(map(int, digits[::-2])) + sum(
        LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2]
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


class PatternRule(NamedTuple):
    """A regex ``pattern`` validated by ``check``, applied only to texts containing ``needs``."""

    needs: str
    pattern: re.Pattern
    check: Callable[[str], bool]


# To avoid rescanning a long alphanumeric run from every position, the email pattern also consumes
# runs that are not part of an address, and the IP pattern matches only from the start of a
# number.
RULES = {
    "email": PatternRule(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": PatternRule(
        ".", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address
    ),
    "card": PatternRule("", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    "phone": PatternRule(
        "+",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping invalid ones without retry."""
    return [
        Span(kind, *match.span())
        for kind, rule in RULES.items()
        if rule.needs in text
        for match in rule.pattern.finditer(text)
        if rule.check(match[0])
    ]
