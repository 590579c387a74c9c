"""Mentions of personal data with a checkable format, and of other words that look like identifiers."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from litrank.llm.batches import map_texts
from litrank.llm.spans import SPAN_FIELDS

SEED_KINDS = ("email", "ip", "card", "phone")

CONTEXT_WORDS = 2
MIN_IDENTIFIER_CHARS = 6

# PII patterns. Each is written so that a search runs in time linear in the text length.
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"@?\w+(?:[.@/+-]\w+)*")

# Separators between the digit groups of one number: spaces, parentheses, dashes, slashes or a four-letter bank code.
_DIGIT_GROUP_SEPARATOR = re.compile(
    r"[\x20\u00a0\u2009\u202f()/-]{1,3}(?:[A-Z]{4}[\x20\u00a0\u2009\u202f])?"
)

_WORD_LIST_TYPE = pa.list_(pa.string())
_MENTION_TYPE = pa.struct(
    [
        *SPAN_FIELDS,
        ("value", pa.string()),
        ("before", _WORD_LIST_TYPE),
        ("after", _WORD_LIST_TYPE),
    ]
)


def extract_mentions(text: Column | str) -> Column:
    """Extract an array of (kind, start, end, value, before, after), with context words ordered nearest first.

    `kind` is one of `SEED_KINDS`, or null for any other long word containing a digit or an at sign, and for any
    long run of adjacent words that each contain a digit.
    """
    return map_texts(
        text,
        lambda texts: [_mentions(raw.decode()) for raw in texts],
        pa.list_(_MENTION_TYPE),
    )


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each pattern, excluding those that fail validation."""
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [
        *(("email", start, end) for start, end in _find_emails(text)),
        *(
            (kind, *match.span())
            for kind, regex, is_valid in detectors
            for match in regex.finditer(text)
            if is_valid(match[0])
        ),
    ]


def _mentions(text: str) -> list[tuple]:
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    words = list(_WORD.finditer(text))
    starts = [word.start() for word in words]
    ends = [word.end() for word in words]

    def find_word_range(start: int, end: int) -> range:
        return range(bisect_right(ends, start), bisect_left(starts, end))

    def build_mention(kind: str | None, start: int, end: int) -> tuple:
        indices = find_word_range(start, end)
        sides = (
            words[max(indices.start - CONTEXT_WORDS, 0) : indices.start][::-1],
            words[indices.stop : indices.stop + CONTEXT_WORDS],
        )
        context = (
            [_DIGIT.sub("0", word[0].lower()) for word in side] for side in sides
        )
        return kind, start, end, text[start:end].lower(), *context

    seeds = find_seed_spans(text)
    seed_indices = {i for _, start, end in seeds for i in find_word_range(start, end)}
    identifier_indices = {
        i
        for match in _DIGIT_OR_AT_SIGN.finditer(text)
        for i in find_word_range(*match.span())
    }
    candidate_words = [words[i] for i in sorted(identifier_indices - seed_indices)]
    candidates = sorted(
        {
            *(word.span() for word in candidate_words),
            *_find_digit_runs(text, candidate_words),
        }
    )
    unclassified = (
        (None, start, end)
        for start, end in candidates
        if end - start >= MIN_IDENTIFIER_CHARS
    )
    return [build_mention(*span) for span in (*seeds, *unclassified)]


def _find_digit_runs(text: str, words: list[re.Match]) -> list[tuple[int, int]]:
    """Return the spans of maximal runs of adjacent words containing a digit, such as a grouped account number."""
    runs = []
    for start, end in (word.span() for word in words if _DIGIT.search(word[0])):
        extends_run = runs and _DIGIT_GROUP_SEPARATOR.fullmatch(
            text, runs[-1][1], start
        )
        runs.append((runs.pop()[0] if extends_run else start, end))
    return runs


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain first and then scanning backwards for its local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        local_part = _MAILBOX.match(text[min_start : domain.start()][::-1])
        min_start = domain.end() if local_part else domain.start() + 1
        if local_part:
            yield domain.start() - local_part.end(), domain.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether a number has 14 to 19 digits and passes the Luhn checksum."""
    digits = _DIGIT.findall(match)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15
