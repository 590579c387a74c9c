"""Tests that run the pipeline stages in order on synthetic documents, with a targeted case for each stage."""

import pytest

import corpus_pipeline
from litrank.sources.scratch import materialize
from tests.expected import create_df
from tests.llm.rows import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"

FOOTER = "thin another wherein onthe inan"
LEAKED_PASSAGE = random_text(500, 15)

CLEAN_DOCS = {
    doc_id: (random_text(doc_id, 60, lang), lang)
    for doc_id, lang in enumerate(["xa", "xb"] * 10)
}
EDGE_CASE_DOCS = {
    100: (None, "xa"),
    101: ("12345 !!!", "xa"),
    102: (f"{random_text(102, 60)}\n{FOOTER}", None),
    103: (f"{FOOTER}!\n{random_text(103, 60)}", "xa"),
    104: CLEAN_DOCS[0],
    105: (f"{CLEAN_DOCS[2][0]} another one", "xa"),
    106: (f"{random_text(106, 30)} {LEAKED_PASSAGE} {random_text(107, 30)}", "xa"),
    107: (random_text(108, 20_000), "xa"),
    None: (random_text(109, 60), "xa"),
}


def write_inputs(spark, input_dir, docs):
    rows = [
        (doc_id, text, lang, None, text and len(text), "mine", "mine")
        for doc_id, (text, lang) in docs
    ]
    with_clashing_columns(create_df(spark, SCHEMA, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, LEAKED_PASSAGE)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    input_dir = write_inputs(
        spark,
        tmp_path,
        [*CLEAN_DOCS.items(), *EDGE_CASE_DOCS.items(), (1, CLEAN_DOCS[1])],
    )
    docs_df = original_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    remaining_ids = {*CLEAN_DOCS, *EDGE_CASE_DOCS}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {104}, {105}, {106}]
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        remaining_ids -= dropped_ids
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == original_df.dtypes
            and {row.doc_id for row in rows} == remaining_ids
        ), name
        assert_clashing_columns_preserved(rows)

    expected_texts = {
        doc_id: text for doc_id, (text, _) in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
    } | {103: random_text(103, 60)}
    assert all(
        (row.text, row.n_chars)
        == (expected_texts[row.doc_id], len(expected_texts[row.doc_id]))
        for row in rows
    )
    assert {(row.score, row.kept) for row in rows} == {("mine", "mine")}
    token_rows = corpus_pipeline.tokenize(spark, docs_df, input_dir).collect()
    assert len(token_rows) == len(remaining_ids) + 1 and all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in token_rows
    )


def test_duplicate_document_with_short_line_is_dropped_entirely(spark):
    text = f"{random_text(1, 30)}\n\nThe end.\n{random_text(2, 30)}"
    docs_df = create_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(doc_id, text, len(text)) for doc_id in range(2)],
    )
    assert corpus_pipeline.remove_repeated_lines(spark, docs_df, "").collect() == [
        (0, text, len(text))
    ]


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    texts = ["no label to learn from", "12345 !!!", "", None]
    docs_df = create_df(
        spark,
        "doc_id long, text string, lang string",
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
    )
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").collect() == [
        (0, texts[0], None)
    ]


@pytest.mark.parametrize(
    "docs",
    [[], [(1, ("12345 !!!", None)), (2, (None, "xa"))]],
    ids=["empty", "no letters"],
)
def test_run_without_usable_documents_returns_no_rows(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, docs)).isEmpty()
