"""Tests that approximate results match exact values within their stated error bounds."""

import numpy as np
import pytest
from litrank.operators import similarity
from litrank.plans import estimates
from tests.expected import (
    create_df,
    build_mined_vectors,
    collect_sorted,
    run_reference_sql,
)


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_article_counts_are_within_five_percent(spark, folder):
    exact = dict(
        run_reference_sql(folder, "all_links")
        .aggregate("gene_id, count(DISTINCT pmid)")
        .fetchall()
    )
    assert dict(
        collect_sorted(estimates.approx_gene_article_counts(spark, folder))
    ) == pytest.approx(exact, rel=0.05)


def test_index_size_is_within_five_percent(spark, folder):
    sizes = collect_sorted(estimates.approx_index_size(spark, folder))
    assert [source for source, *_ in sizes] == ["EntrezGene", "PubTator"]
    for source, *estimated in sizes:
        exact = (
            run_reference_sql(folder, "build_index")
            .filter(f"source = '{source}'")
            .aggregate("count(DISTINCT term), count(*)")
        )
        assert tuple(estimated) == pytest.approx(exact.fetchall()[0], rel=0.05)


@pytest.mark.parametrize(
    "inputs, block", [("sample", None), ("sample", (200, 10_000)), ("odd", (10, 3))]
)
def test_similar_pairs_have_high_recall_and_exact_cosines(
    spark, request, monkeypatch, inputs, block
):
    if block:
        monkeypatch.setattr(similarity, "PROFILES_PER_BLOCK", block[0])
        monkeypatch.setattr(similarity, "ENTRIES_PER_BLOCK", block[1])
    symbols, vectors = build_mined_vectors(request.getfixturevalue(f"{inputs}_dir"))
    cosines = np.triu(vectors @ vectors.T, 1)
    exact = {
        (symbols[a], symbols[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.4999)
    }

    actual = collect_sorted(
        estimates.approx_similar_genes(
            spark, None, request.getfixturevalue(f"{inputs}_corpus")
        )
    )

    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.97 * len(exact) > 0
    assert all(
        cosine == pytest.approx(exact[a, b], abs=1e-5) for a, b, cosine in actual
    )


def test_finds_similar_pairs_with_unequal_weights(spark):
    entries = [("A", "x", 7), ("A", "y", 2), ("B", "x", 2), ("B", "y", 7)]
    rows = [
        ("PubTator", f"{gene}{pair}", f"{term}{pair}", tf)
        for pair in range(300)
        for gene, term, tf in entries
    ]
    postings = create_df(
        spark, "source string, symbol string, term string, tf long", rows
    )
    assert similarity.find_similar_pairs(postings, 0.5, 0.92).count() >= 0.97 * 300


def test_empty_input_yields_no_similar_genes(spark, empty_dir):
    assert estimates.approx_similar_genes(spark, empty_dir).isEmpty()
