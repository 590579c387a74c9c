"""Detects keys, tokens and passwords using a single automaton for all rules.

One reverse pass over the bytes finds the match start offsets of every rule, at a cost independent of
the number of rules. Only the matched bytes are rescanned, to find the end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litrank.llm.automaton import compile_match_automaton, compile_start_automaton
from litrank.llm.batches import map_texts
from litrank.llm.spans import SPAN_FIELDS

# Delimits the texts in a batch. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class Rule(NamedTuple):
    """Matches `lead` followed by `secret`. Matches whose secret is shorter than `min_length` bytes are dropped."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.secret})"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]+-----END [A-Z ]+-----)?",
    ),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_length=30,
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("bearer", r"[A-Za-z0-9._~+/-]+=*", min_length=20, lead=r"Bearer\x20+"),
    Rule(
        "url_password",
        r"[A-Za-z0-9._~%!$&*+=-]+@",
        min_length=4,
        lead=r"://[A-Za-z0-9._~%+-]+:",
    ),
)


class Scanner:
    """Holds the automata for a set of rules, compiled once and serialized to executors as arrays."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        self.finder = compile_start_automaton(
            [rule.pattern for rule in rules], barrier=_SEPARATOR[0]
        )
        if self.finder.accepts[0]:
            raise ValueError("a rule matches the empty text")
        self._wholes = [compile_match_automaton(rule.pattern) for rule in rules]
        self._leads = [compile_match_automaton(rule.lead) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return the matched (kind, start, end) spans for each text."""
        reversed_bytes = np.frombuffer(_SEPARATOR.join(texts), np.uint8)[::-1]
        rule_masks = self.finder.accepts.take(self.finder.run(reversed_bytes))[::-1]
        starts = np.flatnonzero(rule_masks != 0)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return [
            (
                self._spans(text, match_starts - offset, rule_masks[match_starts])
                if len(match_starts)
                else []
            )
            for text, offset, match_starts in zip(
                texts, offsets, np.split(starts, starts.searchsorted(offsets[1:]))
            )
        ]

    def _spans(
        self, text: bytes, starts: np.ndarray, rule_masks: np.ndarray
    ) -> list[tuple[str, int, int]]:
        matches = sorted(
            (start, rule_index, end)
            for rule_index in range(len(self.rules))
            for start, end in self._matches(
                rule_index, text, starts[rule_masks >> rule_index & 1 == 1]
            )
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        return [
            (
                self.rules[rule_index].kind,
                start - continuation_offsets.searchsorted(start),
                end - continuation_offsets.searchsorted(end),
            )
            for start, rule_index, end in matches
        ]

    def _matches(
        self, rule_index: int, text: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        end = 0
        for start in starts.tolist():
            if start >= end:
                end = self._wholes[rule_index].longest_match(text, start)
                if (
                    end - self._leads[rule_index].longest_match(text, start)
                    >= self.rules[rule_index].min_length
                ):
                    yield start, end


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add `secrets`, an array of matched spans sorted by start and then rule.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those that are too short.
    Matches from different rules may overlap. Null or empty text yields no spans. Each row's result
    depends only on its own text.
    """
    scanner = _get_scanner(tuple(rules))
    return docs.withColumn(
        "secrets", map_texts(text_col, scanner.scan, pa.list_(pa.struct(SPAN_FIELDS)))
    )


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
