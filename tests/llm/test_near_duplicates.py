"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import duckdb
import pytest

from litrank.llm import chosen_path
from litrank.llm.chosen_path import Forest
from litrank.llm.components import find_connected_components
from litrank.llm.jobs import find_near_duplicates
from litrank.llm.near_duplicates import group_near_duplicates
from litrank.llm.statements import NEAR_DUPLICATE_COMPONENTS
from litrank.sources.scratch import materialize
from tests.expected import create_df, sort_rows, collect_sorted
from tests.llm.rows import collect_by_id, create_documents_df, random_text, random_words


def reference_components(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (len(shingles[doc_id]), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


def replace_random_words(words, rng, n_edits):
    replacements = {
        rng.randrange(len(words)): f"edit{rng.random()}" for _ in range(n_edits)
    }
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def mixed_texts():
    """Return a shuffled mix of edited copies, a chain of overlapping texts, texts sharing a long passage, and short texts."""
    rng = random.Random(1)
    base_words = random_words(1, 150)
    chain_words = random_words(2, 400)
    texts = [
        replace_random_words(base_words, rng, rng.randint(0, 6)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(3, 80)} {random_text(100 + i, rng.randint(8, 60))}"
        for i in range(80)
    ]
    texts += [
        "One two",
        "one\tTWO",
        "one two three",
        "École",
        "école",
        "a\u00a0b",
        "a b",
        "",
        " ",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("node_limit, last_depth", [(1024, 30), (8, 6)])
def test_components_match_brute_force_reference(
    spark, monkeypatch, node_limit, last_depth
):
    monkeypatch.setattr(chosen_path, "LAST_DEPTH", last_depth)
    texts = mixed_texts()
    grouped_df = group_near_duplicates(
        create_documents_df(spark, texts), Forest(node_limit=node_limit)
    )
    assert collect_by_id(
        grouped_df, "n_shingles", "component_id", "kept"
    ) == reference_components(texts)


def test_links_pairs_at_similarity_threshold_but_not_just_below(spark):
    texts = []
    for seed in range(400):
        words = random_words(seed, 104)
        texts += " ".join(words), " ".join(words[: 79 - seed % 2])
    kept_flags = collect_by_id(
        group_near_duplicates(create_documents_df(spark, texts)), "kept"
    )
    assert kept_flags == [True, False, True, True] * 200


def test_links_pairs_in_nodes_oversized_by_shared_passage(spark, monkeypatch):
    # Shallow trees and a tiny node limit let a dozen texts simulate a large group.
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 3)
    monkeypatch.setattr(chosen_path, "LAST_DEPTH", 12)
    texts = [
        " ".join(
            [
                *random_words(passage_id, 64),
                *(f"own{passage_id}.{i}.{j}" for j in range(n_unique_words)),
            ]
        )
        for passage_id in range(60)
        for i, n_unique_words in enumerate([10, 10, *[11] * 10])
    ]
    kept_flags = collect_by_id(
        group_near_duplicates(create_documents_df(spark, texts), Forest(node_limit=1)),
        "kept",
    )
    assert kept_flags == [True, False, *[True] * 10] * 60


def test_large_group_and_near_misses_do_not_cause_pair_explosion(spark, monkeypatch):
    original_map_cells = chosen_path._map_cells
    row_counts = []

    def map_cells_spy(members_df, *args):
        result_df = materialize(original_map_cells(members_df, *args))
        row_counts.append((members_df.count(), result_df.count()))
        return result_df

    monkeypatch.setattr(chosen_path, "_map_cells", map_cells_spy)
    base_words = random_words(1, 104)
    near_duplicates = [" ".join([*base_words, f"end{i}"]) for i in range(1000)]
    near_misses = [
        " ".join([*base_words[:89], *(f"own{i}.{j}" for j in range(15))])
        for i in range(100)
    ]

    grouped_df = group_near_duplicates(
        create_documents_df(
            spark, near_duplicates + near_misses + [random_text(2, 30)] * 1000
        ),
        Forest(node_limit=200),
    )

    assert collect_by_id(grouped_df, "component_id") == [
        *[0] * 1000,
        *range(1000, 1100),
        *[1100] * 1000,
    ]
    assert all(n_results <= 2 * n_members for n_members, n_results in row_counts)


def test_connected_components_resolve_chains_in_any_id_order(spark):
    shuffled_ids = random.Random(3).sample(range(100, 160), 60)
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(range(40)), *pairwise(shuffled_ids), (1, 0)]
    ]
    expected = [
        *((doc_id, 0) for doc_id in range(1, 40)),
        *((doc_id, 100) for doc_id in range(101, 160)),
    ]
    assert collect_sorted(
        find_connected_components(create_df(spark, "high long, low long", edges))
    ) == sort_rows(expected)


def test_higher_recall_requires_more_trees():
    assert (
        Forest(similarity=1).n_trees
        == 1
        < Forest(recall=0.9).n_trees
        < Forest().n_trees
    )


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = sort_rows(connection.sql(NEAR_DUPLICATE_COMPONENTS).fetchall())
    assert collect_sorted(find_near_duplicates(spark, sample_dir)) == expected
