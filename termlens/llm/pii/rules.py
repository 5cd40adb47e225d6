"""Rule-based detection of standard PII formats. Every pattern runs in linear time."""

import re
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

DIGIT_PATTERN = re.compile("[0-9]")

# Match only at the start of a run of local-part characters or at the end of the previous match.
# Trying every position would take quadratic time.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_PATTERN = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        """Return the sort key: start offset, index of the kind in `PII_KINDS`, then end offset."""
        return self.start, PII_KINDS.index(self.kind), self.end


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return "".join(DIGIT_PATTERN.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length represents a number no greater than 255."""
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not retried."""
    spans = (
        [Span("email", *match.span()) for match in _EMAIL_PATTERN.finditer(text)]
        if "@" in text
        else []
    )
    if DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _is_ip(value: str) -> bool:
    return all(map(is_octet, value.split(".")))


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15
