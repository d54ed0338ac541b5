"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of zero-based code point offsets in a text."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """Detects one kind of identifier: leftmost ``pattern`` matches that pass ``valid``."""

    kind: str
    pattern: str
    valid: Callable[[str], bool]

    def find(self, text: str) -> list[Span]:
        """Return the spans of valid matches in order. Invalid matches are not rescanned."""
        matches = re.finditer(self.pattern, text)
        return [
            Span(self.kind, *match.span()) for match in matches if self.valid(match[0])
        ]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# The email and IP patterns deliberately consume prefixes of incomplete addresses, which then fail
# validation. Otherwise the regex engine would retry from each character, taking quadratic time.
DETECTORS = (
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    Detector("ip", r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
)

# Common card and phone number formats, which are recognizable even next to other numbers.
_EMBEDDED_DETECTORS = (
    Detector(
        "embedded",
        r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}\b",
        _is_card_number,
    ),
    Detector("embedded", r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}\b", bool),
)

# Matches a substring of every identifier that the detectors above can find.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|(?:[0-9][ -]?){12}|\+[0-9]"


def may_contain_identifiers(texts: pa.Array) -> np.ndarray:
    """Return the indices of the rows that match the prefilter and need a full scan."""
    return np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, sorted by start offset and then by ``DETECTORS`` order.

    Card or phone numbers that ``DETECTORS`` miss because of adjacent digits are reported with kind
    ``embedded``.
    """
    spans = [span for detector in DETECTORS for span in detector.find(text)]
    span_mask = build_span_mask(spans, len(text))
    embedded_spans = (
        span for detector in _EMBEDDED_DETECTORS for span in detector.find(text)
    )
    spans += [
        span for span in embedded_spans if not span_mask[span.start : span.end].all()
    ]
    return sorted(spans, key=lambda span: span.start)


def build_span_mask(spans: list[Span], length: int) -> np.ndarray:
    """Return a boolean mask of the code points covered by any span."""
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask


def normalize_entity(text: str, span: Span) -> str:
    """Return an identifier's canonical form: lowercase for email and IP, otherwise digits only."""
    raw_value = text[span.start : span.end]
    return (
        raw_value.lower()
        if span.kind in ("email", "ip")
        else _extract_digits(raw_value)
    )
