"""Detect standard PII formats with regex patterns and validators. All run in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# Every IP address, card number and phone number is contained in a single match of this pattern.
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def passes_luhn(digits: str) -> bool:
    return luhn_sum(digits) % 10 == 0


def is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return bool(_IP.fullmatch(text)) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding outwards from each ``@``, since a left-to-right search is quadratic on long words."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not retried."""
    runs = [
        run.span()
        for run in _NUMERIC_RUN.finditer(text)
        if run.end() - run.start() >= 7
    ]
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in (
            ("ip", _IP, is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for run in runs
        for match in pattern.finditer(text, *run)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]
