"""Keyword counts for a batch are exact and are computed without exploding texts into one row per word."""

import random
from collections import Counter

import pytest

from litrank.operators.keywords import Keywords
from litrank.operators.scoring import count_profile_lemmas
from tests.expected import create_df, sort_rows, collect_sorted, settings

FORMS_SCHEMA = "lemma string, term string"
FORMS = [("mouse", "mouse"), ("mouse", "mice"), ("heart", "heart")]


def assert_counts_match_reference(spark, forms):
    rng = random.Random(7)
    texts = {
        pmid: rng.choices(["mouse", "mice", "heart", "lung"], k=pmid % 5)
        for pmid in range(150)
    }
    article_rows = [
        (pmid, pmid % 2, " ".join(words), len(words), 1 + pmid % 3)
        for pmid, words in texts.items()
    ]
    articles = create_df(
        spark, "pmid long, year int, words string, dl int, copies int", article_rows
    )
    link_rows = [
        ("PubTator", symbol, pmid)
        for pmid in texts
        for symbol in ("HOT", f"G{pmid // 7}")
    ]
    expected = Counter()
    for source, symbol, pmid in link_rows:
        for lemma, term in forms:
            expected[pmid % 2, source, symbol, lemma] += texts[pmid].count(term) * (
                1 + pmid % 3
            )
    links = create_df(spark, "source string, symbol string, pmid long", link_rows)
    forms = create_df(spark, FORMS_SCHEMA, forms)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        counts = count_profile_lemmas(
            links, articles, Keywords(forms.select("lemma"), forms), ["year"]
        )

    assert collect_sorted(counts) == sort_rows(
        (*key, tf) for key, tf in expected.items() if tf
    )


@pytest.mark.parametrize("forms", [FORMS, []])
def test_counts_profiles_across_batches_and_partitions_without_exploding_words(
    spark, monkeypatch, forms
):
    monkeypatch.delattr(Keywords, "count_lemmas")
    assert_counts_match_reference(spark, forms)


def test_term_with_two_lemmas_counts_toward_both(spark):
    assert_counts_match_reference(spark, [*FORMS, ("rodent", "mice")])
