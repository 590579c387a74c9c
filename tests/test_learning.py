"""Tests for model accuracy on held-out rows and for label leakage from those rows into training."""

import random
from collections import defaultdict

import numpy as np
import pytest

from litrank import open_corpus
from litrank.learning.features import build_link_features
from litrank.plans import learning
from litrank.sources.inputs import InputFolder
from litrank.sources.store import TableStore
from tests.expected import build_mined_vectors, collect_sorted, run_reference_sql
from tests.tables import make_literature_tables, make_dirty_tables, write_tables


def compute_roc_auc(predictions, label_col):
    positives = predictions.probability[predictions[label_col]].to_numpy()
    negatives = predictions.probability[~predictions[label_col]].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_family_prediction_accuracy_is_well_above_chance(
    spark, sample_dir, sample_corpus, tmp_path
):
    predictions = learning.predict_gene_family(
        spark, sample_dir, sample_corpus, str(tmp_path)
    ).toPandas()
    assert sorted(predictions.symbol) == sorted(
        run_reference_sql(sample_dir, "build_index")
        .select("symbol")
        .distinct()
        .df()
        .symbol
    )
    assert set(predictions.predicted_family) <= set(
        predictions.family[~predictions.held_out].dropna()
    )
    labeled_holdout = predictions[predictions.held_out].dropna()
    assert (labeled_holdout.family == labeled_holdout.predicted_family).mean() >= 0.5
    train_postings = (
        predictions[~predictions.held_out]
        .dropna()
        .merge(run_reference_sql(sample_dir, "build_index").df())
    )
    n_entries = len(train_postings[["family", "term"]].drop_duplicates())
    assert (
        TableStore(spark, str(tmp_path)).read("family_centroids").count() == n_entries
    )


def tables_with_altered_holdout_labels():
    """Return the dirty tables with different labels for request 5 and for the genes with ID 5."""
    tables = make_dirty_tables()
    for label in tables["relevance_labels"]:
        if label["request_id"] == 5:
            label["grade"] = 0
    for gene in tables["gene_dictionary"]:
        if gene["entrez_id"] == "5":
            gene["gene_family"] = "Another"
    return tables


@pytest.mark.parametrize(
    "name, label",
    [
        ("learn_gene_reranker", "relevant"),
        ("learn_link_confidence", "confirmed"),
        ("predict_gene_family", "family"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_dir, tmp_path, name, label
):
    tables = tables_with_altered_holdout_labels()
    if label == "confirmed":
        tables["curated_links"] = [
            link for link in tables["curated_links"] if link["pubmed_id"] != "105"
        ]
    job = getattr(learning, name)
    original = job(spark, odd_dir)
    altered = job(spark, write_tables(tmp_path, **tables))

    assert collect_sorted(original.select(label)) != collect_sorted(
        altered.select(label)
    )
    for before, after in zip(
        collect_sorted(original.drop(label)),
        collect_sorted(altered.drop(label)),
        strict=True,
    ):
        assert None not in before and after == pytest.approx(before)


def test_clusters_are_more_cohesive_than_round_robin_baseline(
    spark, sample_dir, sample_corpus
):
    symbols, vectors = build_mined_vectors(sample_dir)

    def cohesion(labels):
        return sum(
            np.linalg.norm(vectors[labels == label].sum(axis=0)) for label in range(20)
        ) / len(labels)

    assignments = (
        learning.cluster_gene_profiles(spark, None, sample_corpus)
        .orderBy("symbol")
        .toPandas()
    )
    assert list(assignments.symbol) == symbols
    assert assignments.cluster_id.between(0, 19).all()
    assert assignments.cluster_id.value_counts().max() <= len(assignments) / 2
    assert cohesion(assignments.cluster_id.to_numpy()) >= 1.25 * cohesion(
        np.arange(len(assignments)) % 20
    )


def test_profiles_without_informative_terms_are_assigned_a_cluster(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        **make_literature_tables(
            {1: "gene", 2: "gene heart"}, {"A": [1], "B": [1], "C": [2]}
        ),
    )
    cluster_ids = dict(collect_sorted(learning.cluster_gene_profiles(spark, input_dir)))
    assert cluster_ids["A"] == cluster_ids["B"] != cluster_ids["C"]


def test_related_keywords_recover_synthetic_topics(spark, tmp_path):
    rng = random.Random(3)
    noise_words = [f"noise{number}" for number in range(300)]

    def make_text(topic):
        words = [
            f"topic{topic}word{number}{rng.choice(['', 's'])}"
            for number in rng.sample(range(6), 4)
        ]
        words += ["everywhere", *rng.sample(noise_words, 10)]
        return " ".join(rng.sample(words, len(words)))

    texts = {
        **{pmid: make_text(pmid % 20) for pmid in range(600)},
        600: None,
        601: "of the",
    }
    related = defaultdict(list)
    for row in learning.learn_related_keywords(
        spark, write_tables(tmp_path, **make_literature_tables(texts, {}))
    ).collect():
        related[row.lemma].append(row.related)

    topic_words = [
        f"topic{topic}word{number}" for topic in range(20) for number in range(6)
    ]
    same_topic = [
        other.startswith(word[:-1]) for word in topic_words for other in related[word]
    ]
    assert len(same_topic) == 5 * len(topic_words) and np.mean(same_topic) >= 0.95
    assert not any("everywhere" in related[word] for word in topic_words)


def test_related_keywords_use_every_occurrence_and_keep_common_words(spark, tmp_path):
    def make_text(pmid):
        filler = " ".join(f"filler{pmid}x{i}" for i in range(30))
        return f"therapy {filler} therapy dose" if pmid % 2 else filler

    input_dir = write_tables(
        tmp_path,
        **make_literature_tables({pmid: make_text(pmid) for pmid in range(12)}, {}),
    )
    related = learning.learn_related_keywords(spark, input_dir).select(
        "lemma", "related", "n_articles"
    )
    assert collect_sorted(related) == [("dose", "therapy", 6), ("therapy", "dose", 6)]


def test_link_features_count_only_full_symbol_matches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        **make_literature_tables(
            {1: "HLA-A, hla a and HLA"}, {"HLA-A": [1], "HLA-B": [1], "HLA": [1]}
        ),
    )
    features = build_link_features(
        open_corpus(spark, input_dir),
        InputFolder(spark, input_dir).table("mined_annotations"),
    )
    assert collect_sorted(
        features.selectExpr("gene_id", "round(expm1(features.n_in_text))")
    ) == [(1, 2), (2, 0), (3, 3)]


@pytest.mark.parametrize(
    "name",
    [
        "rerank_genes",
        "learn_link_confidence",
        "predict_gene_family",
        "cluster_gene_profiles",
        "learn_related_keywords",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert getattr(learning, name)(spark, empty_dir).isEmpty()
