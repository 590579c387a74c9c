"""The formats against plain expressions, and what the patterns discover. All personal data is made up."""

import hashlib
import random
import re

import pytest

from litrank.llm.entities import find_seed_spans
from litrank.llm.jobs import scan_personal_data
from litrank.llm.personal_data import find_personal_data
from tests.llm.rows import collect_by_id, create_documents_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def test_seed_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        "0",
        "25",
        "256",
        "4111",
        "0000",
        " ",
        "-",
        "+",
        "+1",
        "(",
        "é",
        "٣",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in FORMATS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert find_seed_spans(text) == expected, text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(FORMATS)


def test_long_character_runs_do_not_take_quadratic_time():
    assert find_seed_spans(
        f"{'a' * 300_000} {'7' * 300_000} {'0' * 5000}1.2.3.4 @"
    ) == [("ip", 600_002, 605_009)]


def contact_notes():
    """Return texts for bootstrapping context patterns.

    `reach me` is learned from seeds, and `my alias` from the handles that `reach me` discovers.
    Most values after `order` are not seeds.
    """
    texts = [f"reach me user{i}@example.org" for i in range(600)]
    texts += [f"Reach me: @handle{i}" for i in range(30)]
    texts += [f"my alias @handle{i}" for i in range(30)]
    texts += [f"my alias user{i}@example.org" for i in range(30)]
    texts += [f"order 10.0.0.{i}" for i in range(20)] + [
        f"order N{i:06d}" for i in range(40)
    ]
    texts += ["rarely said user1@example.org"] * 100
    return [
        *texts,
        "seen as @handle7 today",
        "my alias AB-123456",
        "order N999999",
        "rarely said XY-654321",
    ]


@pytest.mark.parametrize("n_passes, second_hand", [(1, []), (3, ["AB-123456"])])
def test_trusted_patterns_discover_identifiers_iteratively(
    spark, n_passes, second_hand
):
    rows = collect_by_id(
        find_personal_data(
            create_documents_df(spark, contact_notes()), n_passes=n_passes
        ),
        "text",
        "personal_data",
    )
    span_texts = [
        [text[span.start : span.end] for span in spans] for text, spans in rows[-4:]
    ]
    assert span_texts == [["@handle7"], second_hand, [], []]
    (seed_span,), (discovered_span,) = rows[0][1], rows[-4][1]
    assert (seed_span.kind, seed_span.confidence, discovered_span.kind) == (
        "email",
        1,
        "identifier",
    )
    assert 0.75 <= discovered_span.confidence < 1


def test_discovers_space_separated_identifiers_as_single_spans(spark):
    # The phone and account numbers are synthetic test data.
    cases = {
        "reach me 555 010 0123 today": ["555 010 0123"],
        "seen as 555 010 0123": ["555 010 0123"],
        "reach me (555) 010 0124": ["555) 010 0124"],
        "reach me XX00 BANK 1234 5678 90, or not": ["XX00 BANK 1234 5678 90"],
        "reach me AB-123456": ["AB-123456"],
        "seen as 7 AB-123456 8": ["AB-123456"],
        "reach me 10.0.0.1 24 7": ["10.0.0.1"],
        "reach me 555\n010 0125": [],
        "order 555 010 0126": [],
    }
    texts = [*(f"reach me user{i}@example.org" for i in range(100)), *cases]
    rows = collect_by_id(
        find_personal_data(create_documents_df(spark, texts)), "text", "personal_data"
    )
    assert {
        text: [text[span.start : span.end] for span in spans]
        for text, spans in rows[100:]
    } == cases


def test_job_orders_spans_by_start_and_kind(spark, tmp_path):
    texts = ["é +1 (555) 010-0199, 1.2.3.4@example.org, 4111 1111 1111 1111", None]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "phone:2:19,email:21:40,ip:21:28,card:42:61"
    report_df = scan_personal_data(spark, str(tmp_path))
    assert collect_by_id(
        report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    ) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
