"""Jobs on the gene co-citation graph, built from the links of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from litrank.corpus import Corpus, open_corpus
from litrank.model import EXAMPLE_KEYWORDS, FIRST_PAGE_SIZE
from litrank.operators.graph import (
    Cocitation,
    symmetrize_edges,
    find_cocited_pairs,
    connected_components,
    multi_source_bfs,
    random_walk_with_restart,
)
from litrank.search.single import get_numbered_genes
from litrank.session import empty_table
from litrank.sources.scratch import materialize


def gene_cocitation(
    spark: SparkSession, input_dir: str | None, corpus_dir: str | None = None
) -> DataFrame:
    """Return (symbol_a, symbol_b, n_shared, n_either, jaccard) for gene pairs that share at least two articles."""
    pairs = find_cocited_pairs(_mentions(open_corpus(spark, input_dir, corpus_dir)))
    return pairs.withColumn("jaccard", col("n_shared") / col("n_either"))


def gene_modules(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    one_shared_in: int = 20,
) -> DataFrame:
    """Group genes into modules, the connected components of the thresholded co-citation graph.

    Two co-cited genes are connected if they share at least 1 / `one_shared_in` of their articles. Returns
    (symbol, module, module_size) for every gene with articles; a module is labelled with its minimum symbol.
    """
    mentions = _mentions(open_corpus(spark, input_dir, corpus_dir))
    edges = find_cocited_pairs(mentions, one_shared_in)
    genes = (
        mentions.select("symbol")
        .distinct()
        .join(connected_components(symmetrize_edges(edges)), "symbol", "left")
    )
    members = materialize(genes.withColumn("leader", coalesce("leader", "symbol")))
    modules = members.groupBy("leader").agg(
        F.min("symbol").alias("module"), count("*").alias("module_size")
    )
    return members.join(modules, "leader").drop("leader")


def gene_distance_to_hits(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
    n_starts: int = FIRST_PAGE_SIZE,
) -> DataFrame:
    """Compute each gene's shortest-path distance to a search's top hits in the co-citation graph.

    Returns (symbol, hops, nearest) for every gene with articles, with nulls if no hit is reachable.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    ranked = get_numbered_genes(corpus, corpus.keywords(keywords))
    seeds = materialize(ranked.filter(col("gn") <= n_starts).select("symbol", "gn"))
    mentions = _mentions(corpus)
    distances = multi_source_bfs(Cocitation(mentions).neighbours, seeds).join(
        seeds.toDF("nearest", "gn"), "gn"
    )
    return (
        mentions.select("symbol")
        .distinct()
        .join(distances, "symbol", "left")
        .select("symbol", "hops", "nearest")
    )


def propagate_gene_scores(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
    restart: float = 0.5,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Propagate search scores over the gene-article graph to boost genes co-cited with strong matches.

    Returns (symbol, prior, score) for every gene with articles, or no rows if nothing matches. A
    matched gene's prior is its score plus one, normalized so that the priors, like the scores, sum to 1.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    ranked = get_numbered_genes(corpus, corpus.keywords(keywords))
    mentions = _mentions(corpus)
    genes = mentions.select("symbol").distinct().join(ranked, "symbol", "left")
    weights = materialize(
        genes.select("symbol", zeroifnull(col("max_rank") + 1).alias("weight"))
    )
    total_weight = weights.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return empty_table(spark, "symbol string, prior double, score double")
    priors = weights.select("symbol", (col("weight") / total_weight).alias("prior"))
    return random_walk_with_restart(mentions, priors, restart, tolerance)


def _mentions(corpus: Corpus) -> DataFrame:
    return materialize(corpus.cited_links().select("symbol", "pmid").distinct())
