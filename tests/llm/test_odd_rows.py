"""Edge-case tests for every operator: nulls, empty and very long texts, duplicate rows, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from litrank.llm.bpe import decode_ids, encode_texts
from litrank.llm.decontamination import find_contamination
from litrank.llm.html_text import extract_articles
from litrank.llm.language import fit_language_model, identify_languages
from litrank.llm.line_dedup import drop_repeated_lines
from litrank.llm.near_duplicates import group_near_duplicates
from litrank.llm.personal_data import find_personal_data
from litrank.llm.quality import apply_cutoffs, calibrate_cutoffs, add_quality_metrics
from litrank.llm.secret_scan import find_secrets
from litrank.llm.sharding import assign_shards
from litrank.llm.vocabulary import Vocabulary
from tests.expected import create_df
from tests.llm.rows import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

SCHEMA = "name string, doc_id long, text string, lang string"

# The email address and password are synthetic test data.
SENSITIVE_TEXT = "write to ann@example.org with password=opensesame"
LONG_TEXT = f"{random_text(1, 60_000)}\n{SENSITIVE_TEXT}"

ROWS = [
    ("null", 1, None, "xa"),
    ("empty", 2, "", None),
    ("blank", 3, " \n\t", "xa"),
    ("repeated", 4, SENSITIVE_TEXT, "xa"),
    ("repeated", 4, SENSITIVE_TEXT, "xa"),
    ("copy", 5, SENSITIVE_TEXT, None),
    ("no id", None, random_text(2, 60), "xa"),
    ("long", 6, LONG_TEXT, "xa"),
]


def judge(docs):
    metrics_df = add_quality_metrics(docs)
    labels_df = create_df(
        docs.sparkSession,
        "doc_id long, quality int",
        [(6, 1), (6, 0), (None, 1), (4, None)],
    )
    return apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, with_clashing_columns(labels_df))
    )


def decontaminate(docs):
    benchmark_items = [
        (1, "With password!"),
        (1, "With password!"),
        (None, "write to"),
        (2, None),
        (3, ""),
    ]
    return find_contamination(
        docs,
        with_clashing_columns(
            create_df(docs.sparkSession, "item_id long, text string", benchmark_items)
        ),
    )


def round_trip(docs):
    vocabulary = Vocabulary.load()
    return decode_ids(encode_texts(docs, vocabulary), vocabulary)


def span_text_extractor(spans_col):
    return lambda row: [row.text[span.start : span.end] for span in row[spans_col]]


# Each entry is (operator, result extractor, expected values for: null, empty, blank, repeated, copy, no id, long).
OPERATORS = {
    "quality": (
        judge,
        lambda row: (row.n_words, row.kept),
        [*[(0, False)] * 3, (5, False), (5, False), (60, True), (60_005, True)],
    ),
    "sharding": (
        lambda docs: assign_shards(docs, 1),
        lambda row: (row.shard, row.slot < 8),
        [(0, True)] * 7,
    ),
    "near duplicates": (
        group_near_duplicates,
        lambda row: (row.component_id, row.kept),
        [
            (1, True),
            (2, True),
            (3, True),
            (4, True),
            (4, False),
            (None, True),
            (6, True),
        ],
    ),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs, n_steps=2)),
        lambda row: (row.lang_pred, row.score),
        [*[("und", 0)] * 3, *[("xa", 1)] * 4],
    ),
    "secrets": (
        find_secrets,
        span_text_extractor("secrets"),
        [[], [], [], *[["password=opensesame"]] * 2, [], ["password=opensesame"]],
    ),
    "personal data": (
        find_personal_data,
        span_text_extractor("personal_data"),
        [[], [], [], *[["ann@example.org"]] * 2, [], ["ann@example.org"]],
    ),
    "tokens": (round_trip, lambda row: row.decoded == (row.text or ""), [True] * 7),
    "lines": (
        drop_repeated_lines,
        lambda row: (row.text, row.n_lines),
        [
            (None, 0),
            ("", 1),
            (" \n\t", 2),
            (SENSITIVE_TEXT, 1),
            ("", 1),
            (random_text(2, 60), 1),
            (random_text(1, 60_000), 2),
        ],
    ),
    "articles": (
        lambda docs: extract_articles(docs, html_col="text"),
        lambda row: row.text,
        [
            "",
            "",
            "",
            SENSITIVE_TEXT,
            SENSITIVE_TEXT,
            random_text(2, 60),
            LONG_TEXT.replace("\n", " "),
        ],
    ),
    "benchmark": (
        decontaminate,
        lambda row: (row.n_hit, row.item_ids),
        [*[(0, [])] * 3, (4, [1]), (4, [1]), (0, []), (4, [1])],
    ),
}


@pytest.fixture(scope="module")
def running(spark):
    """Submit all cases to a thread pool and yield their futures, because a single small job leaves most cores idle."""

    def run_operator(operator, rows):
        return operator(with_clashing_columns(create_df(spark, SCHEMA, rows))).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, len(rows)): pool.submit(run_operator, operator, rows)
            for rows in (ROWS, [])
            for name, (operator, *_) in OPERATORS.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_return_expected_results(running, name):
    _, extract_result, expected_values = OPERATORS[name]
    expected = dict(
        zip(dict.fromkeys(row[0] for row in ROWS), expected_values, strict=True)
    )
    rows = running[name, len(ROWS)].result()
    assert sorted(row.name for row in rows) == sorted(row[0] for row in ROWS)
    assert [row.name for row in rows if extract_result(row) != expected[row.name]] == []
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(running, name):
    assert running[name, 0].result() == []
