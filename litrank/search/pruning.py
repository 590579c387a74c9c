"""Top-k gene retrieval for a batch of searches, pruning matches that can't reach the top k.

This implements MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995)
with joins. The top postings of each lemma give every search a lower bound (`bar`) on its k-th best
score. The bound is split into per-keyword thresholds (`quota`), so that a profile can only reach it by
meeting at least one of them. The task that holds a search's postings checks the thresholds and emits
only the genes that meet one, with their full scores. The results are exact, not approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, zeroifnull

from litrank.functions.bm25 import MAX_SCORE
from litrank.operators.joins import broadcast_if_small
from litrank.operators.numbering import top_n_per_group
from litrank.operators.scoring import bm25_term_score
from litrank.search.batch import RequestBatch
from litrank.sources.scratch import materialize

KEYWORD_KEY = ["search_id", "source", "lemma"]


def get_top_genes(batch: RequestBatch, limit: int) -> DataFrame:
    """Return (search_id, place, symbol, rank) for each search's top genes, ranked by score and then symbol."""
    stats = batch.gene_stats(score_open=lambda: find_candidate_genes(batch, limit))
    return _top_genes_per_search(stats, limit).select(
        "search_id", "place", "symbol", col("max_rank").alias("rank")
    )


def find_candidate_genes(batch: RequestBatch, limit: int) -> DataFrame:
    """Return the `add_gene_score_stats` rows of genes that meet a keyword threshold, for searches with no gene list."""
    avg_lengths = broadcast_if_small(
        batch.open_weights.select("source", "lemma", "avgdl").distinct()
    )
    saturation = batch.bm25.saturation(col("tf"), col("dl"), col("avgdl"))
    query_postings = batch.rankable_postings.join(
        avg_lengths, ["source", "lemma"]
    ).withColumn("saturation", saturation)
    thresholds = _compute_keyword_thresholds(
        batch, query_postings.drop("avgdl"), limit
    ).select(*KEYWORD_KEY, "quota")
    return batch.rank_all_genes(
        materialize(batch.open_weights.join(thresholds, KEYWORD_KEY, "left"))
    ).drop("gn")


def _compute_keyword_thresholds(
    batch: RequestBatch, postings: DataFrame, limit: int
) -> DataFrame:
    """Return the weights and thresholds (`quota`) of the keywords whose threshold is reachable.

    The most common keywords are allotted their maximum possible contribution to the score bound, which
    makes them non-essential in MaxScore terms, so they are filtered out.
    """
    top_postings = top_n_per_group(
        postings, ["source", "lemma"], [desc("saturation"), "symbol"], limit
    )
    matches = materialize(top_postings.join(batch.open_weights, ["source", "lemma"]))
    partial_scores = _top_genes_per_search(batch.sum_matches(matches), limit)
    lower_bounds = partial_scores.filter(col("place") == limit).select(
        "search_id", col("max_rank").alias("bar")
    )

    # Add 2 to keep the upper bound strict: ordering by saturation can lose the last digit of precision.
    upper_bound = (F.max(bm25_term_score(batch.bm25)) + 2).alias("peak")
    upper_bounds = matches.groupBy(*KEYWORD_KEY, "weight", "ceiling").agg(upper_bound)
    weight_window = Window.partitionBy("search_id", "source").orderBy("weight", "lemma")
    min_raw_score = floor(zeroifnull("bar") * col("ceiling") / MAX_SCORE)
    threshold = min_raw_score - (F.sum("peak").over(weight_window) - col("peak"))
    return (
        upper_bounds.join(lower_bounds, "search_id", "left")
        .withColumn("quota", threshold)
        .filter(col("quota") < col("peak"))
    )


def _top_genes_per_search(stats: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(stats, ["search_id"], [desc("max_rank"), "symbol"], limit)
