"""Graph algorithms over genes and their shared articles.

`mentions` is a table of distinct (symbol, pmid) rows. Iterative algorithms materialize each pass to the
shared scratch directory, which truncates the lineage and limits recomputation after an executor loss
to one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from litrank.operators.joins import broadcast_if_small, fits_broadcast, salted_join
from litrank.operators.numbering import number_rows
from litrank.operators.pairs import pairs_sharing
from litrank.sources.scratch import materialize, materialize_all

STEPS_PER_PASS = 4


class Cocitation:
    """Find gene pairs with at least two shared articles and, if set, Jaccard similarity >= 1 / `one_shared_in`.

    A screening study mentions thousands of genes, and nearly all of those pairs share little else, so this
    uses a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). For a gene that
    needs k shared articles, the k - 1 articles with the most genes form its suffix and the rest its prefix.
    Candidates are generated from prefixes only, since any qualifying pair shares a prefix article. A pair's
    remaining shared articles all lie in the suffix that starts first in the global order, so a few lookups
    make the counts exact. Candidates that would miss the threshold even if that whole suffix matched, which
    covers most chance co-occurrences, are pruned before the lookup.
    """

    def __init__(self, mentions: DataFrame, one_shared_in: int | None = None):
        self._mentions = mentions
        self._one_shared_in = one_shared_in
        gene_counts = mentions.groupBy("pmid").agg(
            struct(F.count("*").alias("n_genes"), "pmid").alias("crowd")
        )
        article_counts = mentions.groupBy("symbol").agg(
            F.count("*").alias("n_articles")
        )
        ranked = number_rows(
            mentions.join(gene_counts, "pmid"), ["symbol"], [desc("crowd")], "place"
        )
        min_overlap = (
            greatest(ceil(col("n_articles") / one_shared_in), lit(2))
            if one_shared_in
            else 2
        )
        flagged = materialize(
            ranked.join(article_counts, "symbol").withColumn(
                "is_held", col("place") < min_overlap
            )
        )
        self._held = flagged.filter("is_held")
        self._offered = flagged.filter(
            ~col("is_held") & (col("crowd.n_genes") > 1)
        ).select("symbol", "pmid")
        suffix_aggs = F.min("crowd").alias("first_held"), F.count("*").alias("n_held")
        self._genes = broadcast_if_small(
            materialize(self._held.groupBy("symbol", "n_articles").agg(*suffix_aggs))
        )

    def pairs(self) -> DataFrame:
        """Return (symbol_a, symbol_b, n_shared, n_either) for all qualifying pairs, with symbol_a < symbol_b."""
        return self._confirm(pairs_sharing(self._offered, "pmid"))

    def neighbours(self, frontier: DataFrame, visited: DataFrame) -> DataFrame:
        """Return (symbol, neighbour) edges from `frontier` to genes not in `visited`, generating no other pairs."""
        frontier_prefixes, unvisited_prefixes = materialize_all(
            self._offered.join(frontier, "symbol", "left_semi").toDF(
                "symbol_a", "pmid"
            ),
            self._offered.join(visited, "symbol", "left_anti").toDF("symbol_b", "pmid"),
        )
        matches = salted_join(
            unvisited_prefixes,
            frontier_prefixes,
            ["pmid"],
            spread_by=["symbol_b", "pmid"],
        )
        pairs = self._confirm(
            matches.groupBy("symbol_a", "symbol_b").agg(F.count("*").alias("n_shared"))
        )
        return pairs.select(
            col("symbol_a").alias("symbol"), col("symbol_b").alias("neighbour")
        )

    def within_reach(self, pairs: DataFrame) -> DataFrame:
        """Those (symbol_a, symbol_b, n_shared) among offered articles that their `holder`'s other articles may tie."""
        for side in "ab":
            pairs = pairs.join(
                self._genes.toDF(*(f"{name}_{side}" for name in self._genes.columns)),
                f"symbol_{side}",
            )
        sizes = col("n_articles_a"), col("n_articles_b")
        a_suffix_first = col("first_held_a") < col("first_held_b")
        symbols = when(a_suffix_first, array("symbol_a", "symbol_b")).otherwise(
            array("symbol_b", "symbol_a")
        )
        suffix_size = when(a_suffix_first, col("n_held_a")).otherwise(col("n_held_b"))
        max_overlap = least(col("n_shared") + suffix_size, *sizes)
        return pairs.filter(
            self._is_enough(max_overlap, sum(sizes) - max_overlap)
        ).withColumns(
            {"n_both": sum(sizes), "holder": symbols[0], "symbol": symbols[1]}
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Add suffix matches to the prefix counts in (symbol_a, symbol_b, n_shared) and keep the qualifying pairs."""
        lookups = self.within_reach(pairs).join(
            self._held.select(col("symbol").alias("holder"), "pmid"), "holder"
        )
        joined = lookups.join(
            self._mentions.withColumn("is_shared", lit(True)),
            ["symbol", "pmid"],
            "left",
        )
        overlaps = joined.groupBy("symbol_a", "symbol_b", "n_both").agg(
            (F.max("n_shared") + F.count("is_shared")).alias("n_shared")
        )
        pair_counts = overlaps.withColumn(
            "n_either", col("n_both") - col("n_shared")
        ).drop("n_both")
        return pair_counts.filter(self._is_enough(col("n_shared"), col("n_either")))

    def _is_enough(self, n_shared: Column, n_either: Column) -> Column:
        return (n_shared >= 2) & (
            self._one_shared_in * n_shared >= n_either if self._one_shared_in else True
        )


def find_cocited_pairs(
    mentions: DataFrame, one_shared_in: int | None = None
) -> DataFrame:
    """Return (symbol_a, symbol_b, n_shared, n_either) for all pairs found by `Cocitation`."""
    return Cocitation(mentions, one_shared_in).pairs()


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Return a (symbol, neighbour) edge in each direction for every (symbol_a, symbol_b) pair."""
    directions = stack(lit(2), "symbol_a", "symbol_b", "symbol_b", "symbol_a")
    return pairs.select(directions.alias("symbol", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (symbol, leader) for edges from `symmetrize_edges`, where `leader` labels the connected component.

    Uses randomized contraction: each pass merges every gene into the minimum of itself and its neighbours
    under a new pseudo-random order. This shrinks even a long chain by a constant factor (Bögeholz et al.,
    "In-database Connected Component Analysis", 2020), and needs only aggregations that are robust to skew
    from high-degree vertices.
    """
    edges = materialize(edges)
    contractions = []
    while not edges.isEmpty():
        min_key = F.min(
            least(
                _random_sort_key("symbol", len(contractions)),
                _random_sort_key("neighbour", len(contractions)),
            )
        )
        labels = materialize(
            edges.groupBy("symbol").agg(min_key["gene"].alias("leader"))
        )
        labeled_edges = edges.join(labels, "symbol").join(
            labels.toDF("neighbour", "other"), "neighbour"
        )
        cross_edges = (
            labeled_edges.filter(col("leader") != col("other"))
            .select("leader", "other")
            .distinct()
        )
        edges = materialize(cross_edges.toDF("symbol", "neighbour"))
        contractions.append(labels)

    labels = contractions.pop() if contractions else edges.toDF("symbol", "leader")
    for previous_labels in reversed(contractions):
        joined = previous_labels.join(labels.toDF("leader", "last"), "leader", "left")
        labels = joined.select("symbol", coalesce("last", "leader").alias("leader"))
    return labels


def multi_source_bfs(
    get_neighbours: Callable[[DataFrame, DataFrame], DataFrame], seeds: DataFrame
) -> DataFrame:
    """Return (symbol, hops, gn) for the genes reachable from any (symbol, gn) in `seeds`.

    Runs a breadth-first search from all seeds at once, breaking distance ties by the lowest `gn`. Each hop
    calls `get_neighbours`, such as `Cocitation.neighbours`, to fetch only the edges it needs.
    """
    visited = frontier = materialize(seeds.select("symbol", "gn", lit(0).alias("hops")))
    for hops in count(1):
        edges = get_neighbours(frontier, visited)
        candidates = (
            frontier.join(edges, "symbol")
            .groupBy(col("neighbour").alias("symbol"))
            .agg(F.min("gn").alias("gn"))
        )
        frontier = materialize(
            candidates.join(visited, "symbol", "left_anti").withColumn(
                "hops", lit(hops)
            )
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % STEPS_PER_PASS == 0:
            visited = materialize(visited)


def random_walk_with_restart(
    mentions: DataFrame, priors: DataFrame, restart: float, tolerance: float
) -> DataFrame:
    """Return (symbol, prior, score), where score = restart * prior + (1 - restart) * propagate(score).

    Each propagation step splits a gene's value evenly among its articles, then each article's among its genes.
    Walking the bipartite graph keeps the cost linear in the number of mentions and generates no gene pairs.
    If the genes are small enough to broadcast, all steps in a pass reuse one shuffle of the mentions.
    `priors` must contain every gene in `mentions`.
    """
    genes = materialize(
        priors.join(
            mentions.groupBy("symbol").agg(F.count("*").alias("n_articles")), "symbol"
        )
    )
    can_broadcast = fits_broadcast(genes)
    mentions_by_pmid = mentions.repartition("pmid")

    def scale_priors(weight: float) -> DataFrame:
        return genes.select(
            "symbol", "n_articles", (weight * col("prior")).alias("value")
        )

    def propagate(values: DataFrame) -> DataFrame:
        shares = values.select(
            "symbol", (col("value") / col("n_articles")).alias("share")
        )
        contributions = mentions_by_pmid.join(
            broadcast(shares) if can_broadcast else shares, "symbol"
        )
        return contributions.select(
            "symbol", avg("share").over(Window.partitionBy("pmid")).alias("value")
        )

    *weights, last_weight = _step_weights(restart, tolerance)
    values = scale_priors(last_weight)
    for n_steps, weight in enumerate(reversed(weights), 1):
        combined = scale_priors(weight).unionByName(
            propagate(values), allowMissingColumns=True
        )
        values = combined.groupBy("symbol").agg(
            F.max("n_articles").alias("n_articles"), F.sum("value").alias("value")
        )
        if n_steps % STEPS_PER_PASS == 0:
            values = materialize(values)
    score = greatest("value", restart * col("prior"))
    return genes.join(values, "symbol").select("symbol", "prior", score.alias("score"))


def _random_sort_key(gene_col: str, seed: int) -> Column:
    """Build a struct that sorts genes in a seeded pseudo-random order."""
    return struct(
        xxhash64(lit(seed), gene_col).alias("order"), col(gene_col).alias("gene")
    )


def _step_weights(restart: float, tolerance: float) -> list[float]:
    """Compute the weight of the prior after 0, 1, 2, ... propagation steps.

    The exact weights are the power series coefficients of restart / (1 - (1 - restart) * x). The transition
    matrix has eigenvalues between 0 and 1, where a Chebyshev approximation reaches the same accuracy in well
    under half the steps.
    """
    if not 0.25 <= restart < 1:
        raise ValueError("restart must be at least 0.25, for a stable fit, and below 1")
    convergence_rate = (1 - math.sqrt(restart)) / (1 + math.sqrt(restart))
    n_steps = math.ceil(math.log(tolerance, convergence_rate))
    approximation = Chebyshev.interpolate(
        lambda x: restart / (1 - (1 - restart) * x), n_steps, domain=[0, 1]
    )
    weights = approximation.convert(kind=Polynomial).coef
    return (weights / weights.sum()).tolist()
