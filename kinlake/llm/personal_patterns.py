"""Regex detection of fixed-format personal data: emails, IPv4 addresses, card and international phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped, and its
substrings are not retried. All searches run in linear time on any input.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A detected span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches in a text, sorted by kind in ``PATTERN_KINDS`` order and then by start."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the ``@``; searching from the left is quadratic in word length."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    number = match.replace(" ", "").replace("-", "")
    return 16 <= len(number) <= 19 and passes_luhn(number)


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(match.count, digits)) <= 15
