"""Approximate jobs that trade a small, documented error for far less shuffling, mainly for load planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)

from litrank.corpus import open_corpus
from litrank.model import MINED
from litrank.operators.cleaning import extract_curated_pairs, extract_mined_pairs
from litrank.operators.indexing import (
    compute_document_lengths,
    join_linked_words,
    sum_profile_lengths,
    split_words,
)
from litrank.operators.joins import fill_missing_sources
from litrank.operators.similarity import find_similar_pairs
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import CURATED_LINKS, MINED_ANNOTATIONS
from litrank.sources.scratch import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%, and is nearly exact at low cardinality.
SKETCH_BITS = 14

# With 2^18 registers the standard error is 0.2%, a fifth of the allowed error margin.
FINE_SKETCH_BITS = 18
FINE_SKETCH_MARGIN = 0.01

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_gene_article_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct article count of each linked gene, to detect oversized profiles before a load.

    Returns (gene_id, n_articles) for all species. Sketches are built directly from the raw feeds, so
    only one small sketch per gene and task is shuffled, rather than the links themselves.
    """
    curated, mined = InputFolder(spark, input_dir).deliveries(
        [CURATED_LINKS, MINED_ANNOTATIONS]
    )
    pairs = extract_curated_pairs(curated.rows).unionByName(
        extract_mined_pairs(mined.rows)
    )
    return pairs.groupBy("gene_id").agg(
        _approx_count_distinct(col("pmid")).alias("n_articles")
    )


def approx_index_size(
    spark: SparkSession, input_dir: str | None, corpus_dir: str | None = None
) -> DataFrame:
    """Estimate each source's vocabulary size and posting count without shuffling any postings.

    Returns (source, n_distinct_terms, n_postings).
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    linked_words = join_linked_words(corpus.gene_links(), corpus.article_words())
    index_sizes = (
        linked_words.select("source", "symbol", explode(split_words()).alias("term"))
        .groupBy("source")
        .agg(
            _approx_count_distinct(col("term")).alias("n_distinct_terms"),
            _approx_count_distinct(xxhash64("symbol", "term")).alias("n_postings"),
        )
    )
    return fill_missing_sources(index_sizes)


def approx_length_quantiles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate the distribution of article and profile lengths, which drives length normalisation and skew.

    Returns (population, percentile, n_terms) for 'articles' and for each source's profiles, excluding
    those with no terms.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    article_words = corpus.article_words(only=[])
    profile_lengths = sum_profile_lengths(corpus.gene_links(), article_words).select(
        col("source").alias("population"), "dl"
    )
    article_lengths = compute_document_lengths(article_words, ["pmid"]).select(
        lit("articles").alias("population"), "dl"
    )
    lengths = profile_lengths.unionByName(article_lengths).filter(col("dl") > 0)
    quantiles = percentile_approx(
        "dl", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    distributions = lengths.groupBy("population").agg(
        lit(list(percentiles)).alias("percentile"), quantiles.alias("n_terms")
    )
    return distributions.select(
        "population", inline(arrays_zip("percentile", "n_terms"))
    )


def approx_stop_word_candidates(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    min_share: float = 0.05,
) -> DataFrame:
    """Return (term, article_share) for terms frequent enough to be stop word candidates.

    A single-record article contributes each term once, so exact counts with map-side aggregation cover
    nearly all of the text. Only articles with multiple tied records need a HyperLogLog sketch, and
    a term is reported if it could reach `min_share` within that sketch's error margin.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    articles = corpus.article_words()
    pmid_flags = materialize(
        articles.filter(col("dl") > 0)
        .groupBy("pmid")
        .agg((count("*") > 1).alias("is_tied"))
    )
    duplicate_pmids = pmid_flags.filter("is_tied")

    def count_articles_per_term(join_type: str, count_expr: Column) -> DataFrame:
        article_terms = articles.join(duplicate_pmids, "pmid", join_type).select(
            "pmid", explode(array_distinct(split_words())).alias("term")
        )
        return article_terms.groupBy("term").agg(count_expr)

    exact_counts = count_articles_per_term("left_anti", count("*").alias("counted"))
    approx_counts = count_articles_per_term(
        "left_semi",
        _approx_count_distinct(col("pmid"), FINE_SKETCH_BITS).alias("sketched"),
    )
    n_articles = lit(pmid_flags.count())
    article_share = least(
        try_divide(col("counted") + col("sketched"), n_articles), lit(1.0)
    )
    error_margin = try_divide(FINE_SKETCH_MARGIN * col("sketched"), n_articles)
    frequent_terms = (
        exact_counts.join(approx_counts, "term", "full")
        .fillna(0)
        .filter(article_share + error_margin >= min_share)
    )
    return frequent_terms.select("term", article_share.alias("article_share"))


def approx_similar_genes(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    source: str = MINED,
    min_cosine: float = 0.5,
    recall: float = 0.92,
) -> DataFrame:
    """Return (symbol_a, symbol_b, cosine) for pairs of genes with similar literature.

    The TF-IDF cosine similarities are exact. `recall` is the probability of finding a pair exactly at
    `min_cosine` with worst-case weights; most pairs are found with much higher probability.
    """
    postings = materialize(open_corpus(spark, input_dir, corpus_dir).postings([source]))
    return find_similar_pairs(postings, min_cosine, recall)


def _approx_count_distinct(column: Column, precision_bits: int = SKETCH_BITS) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, precision_bits))
