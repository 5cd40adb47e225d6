"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator

import regex

from termlens.llm.pii.rules import DIGIT_PATTERN, PII_KINDS, Span, is_octet, passes_luhn

# Context keywords that indicate each kind of PII or a non-PII number, in four languages.
CUES = {
    "email": (
        "email",
        "mail",
        "contact",
        "write",
        "reach",
        "courriel",
        "correo",
        "kontakt",
    ),
    "ip": ("ip", "ipv6", "host", "client", "address", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "tél",
        "teléfono",
        "móvil",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "ref",
    "tracking",
    "total",
    "rechnung",
)
UNITS = ("usd", "eur", "euros", "dollars", "bytes", "km", "kg", "people", "times")
COMMON_TLDS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
    "ru",
)

_CONTEXT_CHARS = 32
_MAX_GROUPS = 7
_DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16)}

_AT = r"(?: ?[\[(]at[\])] ?| at | @ |@)"
_DOT = r"(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)"
_EMAIL = regex.compile(
    rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}"
)
_EMAIL_MARKERS = ("@", "dot", "DOT", "at]", "AT]", "at)", "AT)", ".]", ".)")
_AT_OR_DOT = re.compile(f"(?i){_AT}|{_DOT}")
_IPV4 = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:[\[(]\.[\])]|\.)[0-9]{1,3}){3}(?![0-9])")
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_DIGIT_GROUP_PATTERN = re.compile(r"(?<!\w)(?:\(\+?[0-9]{1,5}\)|\+?[0-9]{1,19}(?!\w))")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/", " ", " - ", " / ")
_DIGIT_RUN_PATTERN = re.compile("[0-9]+")
_WORD_PATTERN = re.compile(r"\w+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d([-./])\d\d?\1\d\d?(?!\d)|\d\d?([-./])\d\d?\2(?:19|20)\d\d(?!\d)"
)
_NUMBER_BEFORE_PATTERN = re.compile(r"[0-9][)\]]?[ ./,:-]?\Z")
_NUMBER_AFTER_PATTERN = re.compile(r"[ ./,:-]?[(\[]?[0-9]")


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Spans can overlap, as each contiguous subsequence of digit groups is considered."""
    if any(marker in text for marker in _EMAIL_MARKERS):
        matches = _EMAIL.finditer(text, overlapped=True)
        yield from (
            Span("email", *m.span())
            for m in matches
            if any(marker in m[0] for marker in _EMAIL_MARKERS)
        )
    if DIGIT_PATTERN.search(text):
        for pattern in (_IPV4, _IPV6) if ":" in text else (_IPV4,):
            yield from (Span("ip", *match.span()) for match in pattern.finditer(text))
        yield from _find_digit_spans(text)


def _find_digit_spans(text: str) -> Iterator[Span]:
    window, window_end = deque(maxlen=_MAX_GROUPS), 0
    for group in _DIGIT_GROUP_PATTERN.finditer(text):
        if text[window_end : group.start()] not in _GROUP_SEPARATORS:
            window.clear()
        window.appendleft((group.start(), len(group[0].strip("(+)"))))
        window_end, num_digits = group.end(), 0
        for start, length in window:
            num_digits += length
            yield from (
                Span(kind, start, window_end)
                for kind, counts in _DIGIT_COUNTS.items()
                if num_digits in counts
            )


def extract_features(text: str, span: Span) -> list[int]:
    """Return a span's feature vector of small integers: one-hot kind, format features, then context features."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *_extract_format_features(span.kind, value),
        *_extract_context_features(span.kind, before, after),
    ]


def _extract_format_features(kind: str, value: str) -> list[int]:
    groups = _DIGIT_RUN_PATTERN.findall(value) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    return [
        len(value),
        len(digits),
        len(groups),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        int(digits[:1] or 0),
        _is_well_formed(kind, value, groups),
        *[value.count(char) for char in (" ", "-", ".", "/", ":", "+", "@")],
        value.count("(") + value.count("["),
        " at " in value.lower(),
        " dot " in value.lower(),
        bool(_DATE_PATTERN.match(value)),
    ]


def _is_well_formed(kind: str, value: str, groups: list[str]) -> bool:
    if kind == "email":
        return _AT_OR_DOT.split(value)[-1].lower() in COMMON_TLDS
    if kind == "card":
        return passes_luhn("".join(groups))
    if kind == "phone":
        return [len(group) for group in groups[-3:]] == [3, 3, 4]
    if ":" not in value:
        return all(map(is_octet, groups))
    try:
        return int(ipaddress.IPv6Address(value)) >> 124 > 0
    except ValueError:
        return False


def _extract_context_features(kind: str, before: str, after: str) -> list[int]:
    previous_words = _WORD_PATTERN.findall(before.lower())[-3:]
    next_word = _WORD_PATTERN.findall(after.lower())[:1]
    return [
        any(word in CUES[kind] for word in previous_words),
        any(word in NON_PII_CUES for word in previous_words),
        any(word in UNITS for word in next_word)
        or before.rstrip().endswith(("$", "€", "£")),
        bool(_NUMBER_BEFORE_PATTERN.search(before)),
        bool(_NUMBER_AFTER_PATTERN.match(after)),
        bool(_AT_OR_DOT.match(after)) and not after.startswith((".", " at ")),
    ]
