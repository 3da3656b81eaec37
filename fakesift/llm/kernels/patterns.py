"""Detect PII with regexes and validators: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

import numpy as np

# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` has a valid Luhn checksum."""
    weighted_digits = (
        digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)
    ).encode()
    return (sum(weighted_digits) - ord("0") * len(weighted_digits)) % 10 == 0


def rows_passing_luhn(digits: np.ndarray) -> np.ndarray:
    """Vectorized :func:`passes_luhn` over the rows of a digit matrix. Shorter numbers must be left-padded with 0."""
    doubled = 2 * digits[:, -2::-2]
    return (
        digits[:, ::-2].sum(axis=1) + (doubled // 10 + doubled % 10).sum(axis=1)
    ) % 10 == 0


def is_ip_address(dotted: str) -> bool:
    """Return whether every octet of a dotted quad is at most 255."""
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (number.lstrip("0") for number in dotted.split("."))
    )


def _is_card(number: str) -> bool:
    return 16 <= len(digits := extract_digits(number)) <= 19 and passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 8 <= len(extract_digits(number)) <= 15


# Maps each PII kind to (required character, regex, validator). Where present, the second regex alternative consumes
# a run in which no match can start, so the engine does not retry from each of its characters.
_RULES = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (".", r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", is_ip_address),
    "card": ("", r"([0-9](?:[ -]?[0-9])++)", _is_card),
    "phone": ("+", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each leftmost match that passes validation. Different kinds may overlap."""
    if not re.search(r"[0-9@]", text):
        return
    for kind, (required_char, pattern, is_valid) in _RULES.items():
        if required_char in text:
            matches = re.finditer(pattern, text)
            yield from (
                (kind, *match.span())
                for match in matches
                if match[1] and is_valid(match[1])
            )
