"""Rules for extracting fixed-format PII, identifier-like tokens and their context patterns."""

import re
from bisect import bisect_right
from collections.abc import Iterator

from tourmart.llm.spans import merge_ranges

# Listed in tie-breaking order for spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")

# Text that does not match contains neither fixed-format PII nor candidate tokens.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET_RE = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")

_TOKEN_RE = re.compile(r"\w[\w.@/+-]{4,}\w")
_CONTEXT_TOKEN_RE = re.compile(r"\w+|[^\w\s]+")
_CONTEXT_CHARACTERS = 48
_PREFILTER_RE = re.compile(PREFILTER_PATTERN)


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each email, IPv4 address, card number and phone number.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and its substrings are not retried. Spans of different kinds may overlap.
    """
    spans = [("email", *span) for span in _find_email_spans(text)]
    numeric_rules = (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def candidates(
    text: str, base_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield spans of tokens outside ``base_spans`` that have 6+ characters and a digit or ``@``."""
    covered = merge_ranges(span[1:] for span in base_spans)
    ends = [end for _, end in covered]
    for match in _TOKEN_RE.finditer(text):
        if _PREFILTER_RE.search(match[0]):
            next_index = bisect_right(ends, match.start())
            if next_index == len(covered) or covered[next_index][0] >= match.end():
                yield match.span()


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span within its line, such as ``account : _``.

    Patterns are lowercased, use ``#`` for numbers, and contain at least one word.
    """
    before = _tokenize_context(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0])
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return sorted(
        {
            " ".join([*left, "_", *right])
            for left, right in contexts
            if any(map(str.isalpha, left + right))
        }
    )


def _tokenize_context(text: str) -> list[str]:
    return [
        "#" if _PREFILTER_RE.search(token) else token
        for token in _CONTEXT_TOKEN_RE.findall(text.lower())
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outward from each ``@`` to guarantee linear time."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        local_part = _EMAIL_LOCAL_PART_RE.match(text[cursor : domain.start()][::-1])
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        cursor = domain.end() if local_part else domain.start()


def _is_ip(match: str) -> bool:
    return all(map(_OCTET_RE.fullmatch, match.split(".")))


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
