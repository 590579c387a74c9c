"""Tests for the secret scanner's automaton against Python's regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from litrank.llm.automaton import compile_match_automaton, compile_start_automaton
from litrank.llm.jobs import scan_secrets
from litrank.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    Scanner,
    find_secrets,
)
from litrank.llm.spans import redact
from tests.llm.rows import collect_by_id, create_documents_df

RULES = BASE_RULES + FORMAT_RULES


@pytest.fixture(scope="module")
def scanner():
    return Scanner(RULES)


def plain_spans(text):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret})", text, re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    )
    return [(RULES[rule_index].kind, start, end) for start, rule_index, end in matches]


def test_single_pass_scan_matches_per_rule_regexes(scanner):
    rng = random.Random(1)
    fragments = (
        "token|ToKeN=|passwd:|api_key|apikey|secret|=|:| |'|\"|AKIA|ABCDEFGH01|0123456789ab|f|é|😀|\n|.|to\u212aen|"
        "eyJabcdefghij|.eyJ|ghp_|xoxb-|Bearer |://me:|@|-----BEGIN PRIVATE KEY-----|-----END KEY-----"
    ).split("|")
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(1500)
    ]
    expected = [*map(plain_spans, texts)]
    assert {kind for spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }
    assert scanner.scan([text.encode() for text in texts]) == expected


def test_discarded_match_still_suppresses_overlapping_matches(scanner):
    assert scanner.scan([b"token=token: abcdefgh", b"token= token=abcdefgh"]) == [
        [],
        [("assign", 0, 21)],
    ]


def test_match_can_span_lanes_but_not_texts(scanner):
    padded_secret = b"secret" + b" " * 5000 + b"= " + b"0f" * 5000
    assert scanner.scan([padded_secret, b"0f" * 6, b"0f" * 6]) == [
        [("assign", 0, 15_008), ("hex", 5008, 15_008)],
        [],
        [],
    ]
    assert Scanner([Rule("quoted", "<[^>]+>")]).scan(
        [b"<a", b"b>", "é<é>".encode()]
    ) == [[], [], [("quoted", 1, 4)]]


@pytest.mark.parametrize(
    "pattern, n_states",
    [("(a|b)*abb", 5), ("a*|a+|(aa)*", 2), ("ab|cb", 4), ("a{2,4}", 6)],
)
def test_automaton_is_minimal(pattern, n_states):
    assert len(compile_match_automaton(pattern).transitions) == n_states


def test_run_is_correct_when_lane_states_never_converge():
    automaton = compile_start_automaton(["(aa)+b"], barrier=0)
    accepted = automaton.accepts[
        automaton.run(np.frombuffer(b"b" + b"a" * 2000, np.uint8))
    ]
    assert accepted.tolist() == [0] + [0, 1] * 1000


@pytest.mark.parametrize("pattern", [r"\bkey", r"\d+", "a*"])
def test_rejects_unsupported_rule_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("bad", pattern)])


def test_secrets_can_be_redacted(spark):
    scanned_df = find_secrets(
        create_documents_df(
            spark, [f"é token={'ab' * 12}, AKIA{'Z' * 16}!", "clean", None]
        )
    )
    redacted_df = scanned_df.withColumn("text", redact("text", "secrets"))
    assert collect_by_id(redacted_df, "text") == [
        "é [assign], [access]!",
        "clean",
        None,
    ]


def test_job_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    create_documents_df(spark, [f"Bearer {'ab' * 12}", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_id(
        scan_secrets(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ) == [
        (0, 0, 1, hashlib.sha256(b"hex:7:31").hexdigest(), "bearer:0:31,hex:7:31"),
        (0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
