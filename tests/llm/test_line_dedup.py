"""Tests for the edit distance and the similarity join against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import col, levenshtein

from litrank.llm import edit_join
from litrank.llm.edit_distance import (
    banded_levenshtein,
    may_be_within_distance,
    parity_sketch,
)
from litrank.llm.line_dedup import drop_repeated_lines
from tests.expected import create_df
from tests.llm.rows import collect_by_id, create_documents_df, random_text


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return True
    return max_edits > 0 and any(
        is_within_edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def mutate_text(text, rng, n_edits, alphabet="abé😀 "):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_dedup(texts, max_edits, min_chars):
    seen, results = set(), []
    for text in texts:
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            is_long = len(line) >= min_chars
            if not is_long and not line.encode().strip():
                kept_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif is_long and any(
                len(other) >= min_chars
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        results.append(("\n".join(kept_lines), n_exact, n_near))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_and_sketch_agree_with_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = (
        "".join(
            rng.choices("abé😀"[: rng.randint(1, 4)], k=rng.choice([0, 1, 3, 8, 90]))
        )
        for _ in range(3000)
    )
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(text, mutate_text(text, rng, rng.randint(0, 8))) for text in texts],
    )
    a, b = col("a"), col("b")
    sketch_filter = may_be_within_distance(
        parity_sketch(a), parity_sketch(b), max_edits
    )
    for exact, banded, is_candidate in pairs_df.select(
        levenshtein(a, b), banded_levenshtein(a, b, max_edits), sketch_filter
    ).collect():
        assert banded == min(exact, max_edits + 1) and (
            is_candidate or exact > max_edits
        )


@pytest.mark.parametrize(
    "max_edits, bucket_limit", [(0, 1024), (2, 1024), (3, 1024), (1, 3), (2, 12)]
)
def test_line_dedup_matches_brute_force_reference(spark, max_edits, bucket_limit):
    rng = random.Random(1)
    base_lines = [
        random_text(seed, size) for seed, size in enumerate([1, 2, 2, 4, 12])
    ] + ["a" * 9, "ab" * 6, ""]
    texts = [
        "\n".join(
            mutate_text(rng.choice(base_lines), rng, rng.randint(0, 5))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(200)
    ]
    deduped_df = drop_repeated_lines(
        create_documents_df(spark, texts),
        max_edits,
        min_chars=6,
        bucket_limit=bucket_limit,
    )
    assert collect_by_id(
        deduped_df, "text", "n_exact_repeats", "n_near_repeats"
    ) == reference_dedup(texts, max_edits, 6)


def test_drops_short_lines_only_on_exact_match_and_keeps_paragraph_breaks(spark):
    texts = ["Read more\n\n \nx\nx", "Read more\n\n \nRead more!", "x\nRead more!"]
    deduped_df = drop_repeated_lines(create_documents_df(spark, texts))
    assert collect_by_id(deduped_df, "text", "n_exact_repeats", "n_near_repeats") == [
        ("Read more\n\n \nx", 1, 0),
        ("\n \nRead more!", 1, 0),
        ("", 2, 0),
    ]


def test_templated_lines_do_not_cause_candidate_pair_explosion(spark, monkeypatch):
    original_confirm = edit_join._confirm
    candidate_counts = []

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(edit_join, "_confirm", confirm_spy)
    rng = random.Random(2)
    texts = [
        f"This page was made by our servers under the number {rng.getrandbits(64):016x}"
        for _ in range(3000)
    ]
    texts += [text[:-9] + "!" + text[-8:] for text in texts[:2000:100]]

    deduped_df = drop_repeated_lines(
        create_documents_df(spark, texts), bucket_limit=100
    )

    assert collect_by_id(deduped_df, "n_near_repeats") == [0] * 3000 + [1] * 20
    assert sum(candidate_counts) < 5 * len(texts)
