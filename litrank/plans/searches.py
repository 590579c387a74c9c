"""Jobs that run a single search. The default keywords are examples that callers should override."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from litrank.corpus import open_corpus
from litrank.learning.widening import QueryExpansion, format_search_terms
from litrank.model import CURATED, EXAMPLE_KEYWORDS, PROFILE_KEY, RESULT_COLUMNS
from litrank.operators.changes import get_latest_changes
from litrank.operators.indexing import tokenize_documents, explode_terms
from litrank.operators.joins import explode_literals, replace_by_key
from litrank.operators.keywords import Keywords
from litrank.operators.numbering import number_rows, top_n_per_group
from litrank.operators.profiles import link_genes, exclude_bulk_articles
from litrank.operators.ranking import (
    get_best_source_rows,
    order_results,
    rank_scored_genes,
)
from litrank.operators.scoring import LemmaIndex, freetext_search
from litrank.search.single import get_numbered_genes, prioritize, build_ranked_results
from litrank.session import run_concurrently, empty_table
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import TABLE_SCHEMAS
from litrank.sources.scratch import materialize

# A typical user-pasted gene list: mixed case and line endings, duplicates, a comma and an unknown symbol.
EXAMPLE_PANEL = (
    " kanj4\r\nGURBRAJ12\n\nZUJ1\nzuj1\nTOPLIQ2, VREW9\nPINW9\t\nKEQ8\nNOSUCH1"
)


def rank_genes(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
    genes: str | None = None,
    source_type: str | None = None,
    widen: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank genes by how well their literature matches free-text keywords. This is the main search.

    Returns (gn, geneName, sourcetype, nbkid, title, rank) ordered by `gn`; see `prioritize`. With `widen`,
    query expansion is applied as in `rank_genes_widened`.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    if not widen:
        return prioritize(corpus, keywords, genes, source_type)
    expansion = QueryExpansion.stored(corpus, model_dir)
    return prioritize(
        corpus,
        expansion.keywords(expansion.lemmas(corpus, keywords)),
        genes,
        source_type,
    )


def rank_genes_widened(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "regulate seizures",
    model_dir: str | None = None,
) -> DataFrame:
    """Rank genes with the query expanded to verb forms and related terms, and compare with the base query.

    Uses the lexicon from `derive_word_forms` and the thesaurus from `learn_related_keywords` in `model_dir`,
    building them first if they are missing. The hand-curated lexicon is not used. Returns the columns of
    `rank_genes`, plus `plain_rank` (the score for only the keywords and their regular plurals, if they
    match) and `searched` (the forms of each query term, joined by `|`).
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    base_query = Keywords.of_text(
        keywords,
        empty_table(spark, TABLE_SCHEMAS["word_forms"]),
        corpus.rules.stop_words,
    )
    expansion = QueryExpansion.stored(corpus, model_dir)
    lemmas = expansion.lemmas(corpus, keywords)
    expanded_query = expansion.keywords(lemmas)
    results, base_index = run_concurrently(
        spark,
        lambda: prioritize(corpus, expanded_query),
        lambda: corpus.lemma_index(base_query),
    )
    base_scores = freetext_search(base_index, base_query).toDF(
        "sourcetype", "geneName", "plain_rank"
    )
    search_terms = (
        lit(format_search_terms(lemmas, expanded_query))
        .cast("array<string>")
        .alias("searched")
    )
    comparison = results.join(base_scores, ["sourcetype", "geneName"], "left")
    return order_results(comparison.select(*RESULT_COLUMNS, "plain_rank", search_terms))


def rank_genes_one_source(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "Heart failure therapies",
    source_type: str = CURATED,
) -> DataFrame:
    """Rank genes using a single evidence source. The other source's links aren't read."""
    return rank_genes(spark, input_dir, corpus_dir, keywords, source_type=source_type)


def rank_gene_panel(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "therapy of heart and kidney tumours",
    genes: str = EXAMPLE_PANEL,
) -> DataFrame:
    """Rank only the genes in a user-supplied list. Scores still use statistics from the whole corpus."""
    return rank_genes(spark, input_dir, corpus_dir, keywords, genes)


def score_profiles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "Tumours of the kidney, kidneys and naïve mice zzqj",
) -> DataFrame:
    """Score every profile that contains any form of any keyword. Returns (source, symbol, rank)."""
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    return freetext_search(corpus.lemma_index(query), query)


def rank_articles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "seizures, brain tumour",
) -> DataFrame:
    """Rank all matching articles, whether or not they are linked to a gene.

    Returns (pmid, rank, position), with positions assigned by descending score and then by pmid.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    articles = corpus.article_words(only=query.literal_terms).withColumn(
        "collection", lit("all")
    )
    index = LemmaIndex.of_documents(articles, query, "pmid", {"collection": ["all"]})
    scores = freetext_search(index, query).drop("collection")
    return number_rows(scores, [], [desc("rank"), "pmid"], "position")


def evidence_articles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = "heart failure",
    limit: int = 3,
) -> DataFrame:
    """Return the top supporting articles for each ranked gene, from the source that determined its rank.

    Returns (symbol, source, place, pmid, n_lemmas, n_matches). Articles are ordered by the number of
    distinct keywords matched, then total occurrences, then pmid, all descending.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    ranked_keys = get_best_source_rows(get_numbered_genes(corpus, query)).select(
        *PROFILE_KEY
    )
    lemma_counts = query.count_lemmas(
        explode_terms(corpus.article_words(only=query.literal_terms), ["pmid"]),
        ["pmid"],
    )
    matches = lemma_counts.groupBy("pmid").agg(
        count("*").cast("int").alias("n_lemmas"), F.sum("tf").alias("n_matches")
    )
    candidates = (
        corpus.gene_links()
        .drop("gene_id")
        .join(matches, "pmid")
        .join(ranked_keys, PROFILE_KEY, "left_semi")
    )
    sort_order = [desc("n_lemmas"), desc("n_matches"), desc("pmid")]
    top_articles = top_n_per_group(
        candidates.distinct(), PROFILE_KEY, sort_order, limit
    )
    return top_articles.select(
        "symbol", "source", "place", "pmid", "n_lemmas", "n_matches"
    )


def rank_genes_as_of_year(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
    years: Sequence[int] = (2010, 2015, 2020),
) -> DataFrame:
    """Rank genes on the literature published up to each given year, to show when a candidate emerged.

    Returns `as_of_year` and the columns of `rank_genes`. Corpus statistics are computed per year, and
    articles without a year are excluded. The articles are scanned once for all years.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    years = sorted(set(years))
    gene_links, articles = run_concurrently(
        spark,
        corpus.gene_links,
        lambda: corpus.article_words("year", only=query.literal_terms),
    )
    articles_as_of = explode_literals(articles, "as_of_year", years).filter(
        col("year") <= col("as_of_year")
    )
    index = LemmaIndex.of_profiles(gene_links, articles_as_of, query, as_of_year=years)
    return build_ranked_results(
        freetext_search(index, query), corpus.descriptions, ["as_of_year"]
    )


def rank_without_bulk_articles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
    max_genes: int = 25,
) -> DataFrame:
    """Rank genes excluding screening studies, whose text would count equally toward hundreds of genes.

    If a source links an article to more than `max_genes` genes of any species, all of that source's
    links to the article are dropped.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    gene_links, articles = run_concurrently(
        spark,
        lambda: materialize(
            link_genes(corpus.genes, exclude_bulk_articles(corpus.links(), max_genes))
        ),
        lambda: corpus.article_words(only=query.literal_terms),
    )
    index = LemmaIndex.of_profiles(gene_links, articles, query)
    return build_ranked_results(freetext_search(index, query), corpus.descriptions)


def ranking_shift_after_changes(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    keywords: str = EXAMPLE_KEYWORDS,
) -> DataFrame:
    """Compare a ranking before and after applying `profile_changes` to the index, without storing anything.

    Returns (symbol, gn_before, rank_before, gn_after, rank_after), with nulls where a gene is absent.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    query = corpus.keywords(keywords)
    changes = get_latest_changes(InputFolder(spark, input_dir).table("profile_changes"))
    changed_docs = tokenize_documents(
        changes, corpus.rules.stop_words, query.literal_terms
    )
    old_index, delta_index, _ = run_concurrently(
        spark,
        lambda: corpus.lemma_index(query),
        lambda: LemmaIndex.of_documents(materialize(changed_docs), query, "symbol"),
        lambda: corpus.descriptions,
    )
    changed_keys = delta_index.lengths.select(*PROFILE_KEY)
    new_index = LemmaIndex(
        replace_by_key(old_index.postings, changed_keys, delta_index.postings),
        replace_by_key(old_index.lengths, changed_keys, delta_index.lengths),
    )

    def compute_ranking(index: LemmaIndex, suffix: str) -> DataFrame:
        genes = rank_scored_genes(freetext_search(index, query), corpus.descriptions)
        return genes.select(
            "symbol",
            col("gn").alias(f"gn_{suffix}"),
            col("max_rank").alias(f"rank_{suffix}"),
        )

    return compute_ranking(old_index, "before").join(
        compute_ranking(new_index, "after"), "symbol", "full"
    )
