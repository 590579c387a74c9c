"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import duckdb
import pytest

from litrank.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from litrank.llm.jobs import find_benchmark_passages
from litrank.llm.statements import BENCHMARK_PASSAGES
from litrank.operators.joins import BROADCAST_BYTES
from tests.expected import create_df, sort_rows, collect_sorted
from tests.llm.rows import collect_by_id, create_documents_df


def create_benchmark_df(spark, texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_search(text, items, width):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(plain_words, items)):
        ngram_size = min(width, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 2000])
def test_find_contamination_matches_reference_search(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "É", "é", "1"]) + rng.choice([" ", ",\n", "_"])
            for _ in range(n_words)
        )

    items = [generate_text(size) for size in (0, 2, 3, 3, 4, 9, 30, 40)]
    texts = [generate_text(rng.randint(0, 40)) for _ in range(200)]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    expected = [reference_search(text, items, 4) for text in texts]
    assert (
        collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "(Keep: One, two\nTHREE four!) é one two three",
        "one two three",
        "one two, é three",
        None,
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, ["one two three four"]),
        3,
    )
    assert collect_by_id(result_df, "hit_spans") == [[(1, 5), (6, 9)], [(0, 3)], [], []]
    assert collect_by_id(remove_contaminated_spans(result_df), "text") == [
        "(Keep: !) é ",
        "",
        *texts[2:],
    ]
    assert collect_by_id(drop_contaminated(result_df), "text") == texts[2:]


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert collect_sorted(find_benchmark_passages(spark, sample_dir)) == sort_rows(
        connection.sql(BENCHMARK_PASSAGES).fetchall()
    )
