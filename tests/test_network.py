"""Tests for the graph operators against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from litrank.operators import graph, joins
from litrank.operators.graph import (
    Cocitation,
    symmetrize_edges,
    find_cocited_pairs,
    connected_components,
    multi_source_bfs,
)
from litrank.operators.pairs import pairs_sharing
from litrank.plans.network import propagate_gene_scores
from tests.expected import create_df, sort_rows, collect_sorted

MENTIONS_SCHEMA = "symbol string, pmid long"
PAIRS_SCHEMA = "symbol_a string, symbol_b string"


def random_mentions():
    """Generate mentions with a hub gene, genes with identical article sets, two screening studies and many small articles."""
    rng = random.Random(1)
    genes = [f"G{number}" for number in range(40)]
    mentions = {
        (gene, pmid)
        for pmid in range(90)
        for gene in rng.sample(genes, rng.randint(1, 4))
    }
    mentions |= {("HUB", pmid) for pmid in range(0, 90, 3)}
    mentions |= {(gene, pmid) for pmid in (100, 101) for gene in rng.sample(genes, 25)}
    return mentions | {
        (f"{gene}-copy{n}", pmid)
        for gene, pmid in mentions
        if gene in ("G1", "G2")
        for n in range(3)
    }


@pytest.mark.parametrize("salted", [False, True])
def test_cocited_pairs_match_brute_force(spark, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "CELL_SIDE", 3)
    mentions = random_mentions() | {("LONE", 200), ("LONE-copy", 200)}
    pmids_by_gene = defaultdict(set)
    for gene, pmid in mentions:
        pmids_by_gene[gene].add(pmid)
    expected = [
        (
            a,
            b,
            len(pmids_by_gene[a] & pmids_by_gene[b]),
            len(pmids_by_gene[a] | pmids_by_gene[b]),
        )
        for a, b in combinations(sorted(pmids_by_gene), 2)
        if len(pmids_by_gene[a] & pmids_by_gene[b]) >= 2
    ]
    mentions_df = create_df(spark, MENTIONS_SCHEMA, mentions)
    assert collect_sorted(find_cocited_pairs(mentions_df)) == sort_rows(expected)
    assert collect_sorted(find_cocited_pairs(mentions_df, 4)) == sort_rows(
        pair for pair in expected if 4 * pair[2] >= pair[3]
    )

    frontier = {"HUB", "G1"}
    visited = {"HUB", "G1", "G3"}
    directed_edges = [edge for a, b, *_ in expected for edge in ((a, b), (b, a))]
    expected_edges = [
        (a, b) for a, b in directed_edges if a in frontier and b not in visited
    ]
    actual_edges = Cocitation(mentions_df).neighbours(
        *(
            create_df(spark, "symbol string", zip(genes))
            for genes in (frontier, visited)
        )
    )
    assert collect_sorted(actual_edges) == sort_rows(expected_edges)


@pytest.fixture
def proposed(monkeypatch):
    """Capture the DataFrames of candidate pairs that pass the prefix filter."""
    candidate_dfs = []

    def pairs_sharing_spy(members, key):
        candidate_dfs.append(pairs_sharing(members, key))
        return candidate_dfs[-1]

    monkeypatch.setattr(graph, "pairs_sharing", pairs_sharing_spy)
    return candidate_dfs


def test_two_screening_studies_yield_no_candidates_below_module_threshold(
    spark, proposed
):
    screening_mentions = [
        (f"G{gene}", pmid)
        for gene in range(2000)
        for pmid in (1, 2, *range(100 * gene + 10, 100 * gene + 50))
    ]
    cocited_mentions = [(gene, pmid) for gene in ("G1", "G2") for pmid in (3, 4, 5)]
    assert collect_sorted(
        find_cocited_pairs(
            create_df(spark, MENTIONS_SCHEMA, screening_mentions + cocited_mentions), 20
        )
    ) == [("G1", "G2", 5, 85)]
    assert sum(df.count() for df in proposed) == 1


def test_single_screening_study_yields_no_candidate_pairs(spark, proposed):
    screening_mentions = [
        (f"G{number}", pmid) for number in range(2000) for pmid in (1, 10 + number)
    ]
    pairs = find_cocited_pairs(
        create_df(spark, MENTIONS_SCHEMA, [*screening_mentions, ("G1", 2), ("G2", 2)])
    )

    assert collect_sorted(pairs) == [("G1", "G2", 2, 4)]
    assert sum(df.count() for df in proposed) == 1


def test_connected_components_handle_long_chains(spark):
    groups = [
        [f"A{number:03d}" for number in range(200)],
        ["B1", "B2"],
        [f"C{number}" for number in range(30)],
    ]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((groups[2][0], spoke) for spoke in groups[2][1:]),
    ]
    components = defaultdict(set)
    for symbol, component_id in collect_sorted(
        connected_components(symmetrize_edges(create_df(spark, PAIRS_SCHEMA, edges)))
    ):
        components[component_id].add(symbol)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, groups))


def test_bfs_picks_nearest_seed_and_breaks_ties_by_rank(spark):
    chain = [f"N{number:02d}" for number in range(13)]
    edges = symmetrize_edges(
        create_df(spark, PAIRS_SCHEMA, [*pairwise(chain), ("X", "Y")])
    )
    seeds = create_df(
        spark, "symbol string, gn long", [(chain[0], 2), (chain[-1], 1), ("ALONE", 3)]
    )
    expected = [
        (symbol, min(i, 12 - i), 2 if i < 6 else 1) for i, symbol in enumerate(chain)
    ]
    actual = multi_source_bfs(lambda frontier, visited: edges, seeds)
    assert collect_sorted(actual.select("symbol", "hops", "gn")) == [
        ("ALONE", 0, 3),
        *expected,
    ]


def test_score_propagation_is_empty_without_keyword_matches(spark, odd_corpus):
    assert propagate_gene_scores(spark, None, odd_corpus, keywords="zzqj").isEmpty()


def test_prunes_candidates_that_cannot_reach_overlap_threshold(spark):
    shared_pmids = {"A": range(12), "B": range(1), "C": range(12)}
    exclusive_pmids = {
        symbol: range(1000 * number, 1000 * number + 100)
        for number, symbol in enumerate(shared_pmids, 1)
    }
    mentions = [
        (symbol, pmid)
        for symbol in shared_pmids
        for pmid in (*shared_pmids[symbol], *exclusive_pmids[symbol])
    ]
    cocitation = Cocitation(
        create_df(spark, "symbol string, pmid long", mentions), one_shared_in=20
    )
    candidates = create_df(
        spark,
        "symbol_a string, symbol_b string, n_shared long",
        [("A", "B", 1), ("A", "C", 7)],
    )
    assert collect_sorted(
        cocitation.within_reach(candidates).select("symbol_a", "symbol_b")
    ) == [("A", "C")]
    assert collect_sorted(cocitation.pairs()) == [("A", "C", 12, 212)]
