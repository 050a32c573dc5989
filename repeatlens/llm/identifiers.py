"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each identifier kind. A match that fails validation is dropped, and its
substrings are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors a match to the start of a digit run, which avoids rescanning long runs in quadratic time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in ``text``, ordered by ``IDENTIFIER_KINDS`` and then by start offset.

    Spans of different kinds may overlap.
    """
    spans = list(_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def normalise_entity(text: str, span: Span) -> str:
    """Return a span's canonical ``kind:value`` key: digits only for cards and phones, lowercase otherwise."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def _emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain first, then scanning backwards for the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(written: str) -> str:
    return _NOT_DIGITS.sub("", written)


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(written)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(written: str) -> bool:
    return 8 <= len(_extract_digits(written)) <= 15
