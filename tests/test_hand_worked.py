"""Tests for the ranking explanation and evaluation jobs against hand-computed values.

For a single keyword, the score is 1000 * tf / (tf + k1 * (1 - b + b * dl / avgdl)). For `heart`:

    source   avgdl  gene  tf  dl  k1 1.2, b 0.75     k1 1, b 0  k1 1, b 1
    mined    4      A     1   1   1 / 1.525 = 655.7  500        800
    mined    4      B     2   5   2 / 3.425 = 583.9  666        615
    curated  5.5    A     2   5   2 / 3.118 = 641.4  666        687
"""

import pytest

from litrank import build_corpus
from litrank.plans.evaluation import (
    evaluate_rankings,
    source_rank_agreement,
    tune_score_parameters,
)
from tests.expected import collect_sorted
from tests.tables import make_literature_tables, requests, table, write_tables

# The relevant genes are B (grade 2) and C (grade 1), so the ideal DCG is 2 + 1 / log2(3). C never matches.
NDCG_WITH_B_FIRST = pytest.approx(2 / 2.63093, abs=1e-5)
NDCG_WITH_B_SECOND = pytest.approx(1.26186 / 2.63093, abs=1e-5)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    tables = make_literature_tables(
        {1: "heart", 2: "heart heart x y z", 3: "liver v w x y z"},
        {"A": [1], "B": [2], "C": [3]},
    )
    tables["gene_info"] += table("gene_id description", ("1", "second name"))
    input_dir = write_tables(
        tmp_path_factory.mktemp("inputs"),
        **tables,
        curated_links=table("gene_id pubmed_id", ("1", "2"), ("3", "3")),
        search_requests=requests(
            ("heart", None, None), ("heart liver", "A", "PubTator")
        ),
        relevance_labels=table(
            "request_id symbol grade", (1, "B", 2), (1, "C", 1), (1, "A", 0)
        ),
    )
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    build_corpus(spark, input_dir, corpus_dir, profile_texts=False)
    return input_dir, corpus_dir


def test_source_agreement_reports_overlap_and_score_difference(spark, folders):
    assert collect_sorted(
        source_rank_agreement(spark, *folders).filter("request_id = 1")
    ) == [(1, 1, 2, 1, 1, 14)]


def test_evaluation_metrics_with_relevant_gene_ranked_second(spark, folders):
    assert collect_sorted(evaluate_rankings(spark, *folders)) == [
        (1, 2, NDCG_WITH_B_SECOND, 0.5)
    ]


def test_disabling_length_normalization_ranks_relevant_gene_first(spark, folders):
    # With b = 0, A and B tie at 666, and A's lower-scoring second hit reduces its mean score.
    assert collect_sorted(
        tune_score_parameters(spark, *folders, k1_values=[1], b_values=[1, 0])
    ) == [
        (1, 1, 1, 1, NDCG_WITH_B_SECOND, False),
        (2, 1, 0, 1, NDCG_WITH_B_FIRST, True),
    ]
