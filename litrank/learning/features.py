"""Feature engineering for the two classifiers. Neither feature set includes its target label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    avg,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    getbit,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    when,
)

from litrank.corpus import Corpus
from litrank.functions.bm25 import MAX_SCORE
from litrank.functions.ids import split_id_list
from litrank.functions.text import split_pipe_delimited, terms
from litrank.learning.classifier import assemble_features
from litrank.model import SOURCES
from litrank.operators.cleaning import extract_mined_pairs
from litrank.operators.joins import broadcast_if_small, explode_literals
from litrank.search import RequestBatch
from litrank.sources.scratch import materialize, materialize_all

# Mining tool names are hashed into this many bit flags.
N_TOOL_FLAGS = 16


def build_relevance_features(batch: RequestBatch, pairs: DataFrame) -> DataFrame:
    """Apply `build_gene_features` to distinct (request_id, symbol) pairs, including those with no keyword match."""
    request_pairs = pairs.join(batch.requests, "request_id")
    stats = batch.score_candidates(
        request_pairs.select("search_id", "symbol").distinct()
    )
    return build_gene_features(
        batch, request_pairs.join(stats, ["search_id", "symbol"], "left"), pairs.columns
    )


def build_gene_features(
    batch: RequestBatch, stats: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return (*keep_cols, features) from the output of `add_gene_score_stats`.

    The features include the gene's score and document length in each source.
    """
    n_lemmas = batch.keywords.lemmas.groupBy("search_id").agg(
        count("*").alias("n_lemmas")
    )
    doc_lengths = batch.index.lengths.groupBy("symbol").agg(
        *(
            F.max(when(col("source") == source, col("dl"))).alias(f"{source}_dl")
            for source in SOURCES
        )
    )
    n_lemmas, doc_lengths = map(
        broadcast_if_small, materialize_all(n_lemmas, doc_lengths)
    )
    feature_inputs = stats.join(n_lemmas, "search_id", "left").join(
        doc_lengths, "symbol", "left"
    )

    best_score = col("max_rank") / MAX_SCORE
    features = {
        "best_score": best_score,
        "best_score_root": sqrt(best_score),
        "n_lemmas": log1p("n_lemmas"),
    }
    for source in SOURCES:
        features[f"{source}_score"] = col(source) / MAX_SCORE
        features[f"{source}_matches"] = col(source).isNotNull()
        features[f"{source}_length"] = log1p(f"{source}_dl")
    return feature_inputs.select(*keep_cols, assemble_features(features))


def build_link_features(corpus: Corpus, annotations: DataFrame) -> DataFrame:
    """Return (gene_id, pmid, features) for the mined links between dictionary genes and current articles.

    The features include the tools that found the gene, its number of mention variants, the number of
    genes in the article, and how often the gene's symbol occurs in the article's title and text.
    """
    all_links = materialize(_aggregate_annotations(annotations))
    links = all_links.join(corpus.genes, "gene_id", "left_semi")
    genes_per_article = all_links.groupBy("pmid").agg(count("*").alias("n_genes"))
    articles_per_gene = links.groupBy("gene_id").agg(count("*").alias("n_articles"))
    articles = corpus.articles("title", "text")
    article_sizes = articles.groupBy("pmid").agg(
        count("*").alias("n_records"), avg(length("text")).alias("n_chars")
    )
    feature_inputs = (
        links.join(materialize(articles_per_gene), "gene_id")
        .join(genes_per_article, "pmid")
        .join(article_sizes, "pmid")
        .join(
            _count_symbol_mentions(corpus, links, articles), ["gene_id", "pmid"], "left"
        )
    )
    count_cols = [
        "n_annotations",
        "n_wordings",
        "n_listed",
        "n_genes",
        "n_articles",
        "n_chars",
    ]
    features = {
        **{name: log1p(name) for name in count_cols},
        **{f"tool_{flag}": getbit("tools", lit(flag)) for flag in range(N_TOOL_FLAGS)},
        "n_tools": col("n_tools"),
        "is_in_text": col("in_text") > 0,
        "is_in_title": col("in_title") > 0,
        "n_in_text": log1p(col("in_text") / col("n_records")),
    }
    return feature_inputs.select("gene_id", "pmid", assemble_features(features))


def _aggregate_annotations(annotations: DataFrame) -> DataFrame:
    def add_flag(flags: Column, tool: Column) -> Column:
        return flags.bitwiseOR(
            call_function("shiftleft", lit(1), pmod(F.hash(tool), lit(N_TOOL_FLAGS)))
        )

    enriched = annotations.withColumns(
        {
            "tools": aggregate(split_pipe_delimited("resource"), lit(0), add_flag),
            "n_tools": array_size(split_pipe_delimited("resource")),
            "n_wordings": array_size(split_pipe_delimited("mentions")),
            "n_listed": array_size(split_id_list("concept_id")),
        }
    )
    return (
        extract_mined_pairs(enriched, "tools", "n_tools", "n_wordings", "n_listed")
        .groupBy("gene_id", "pmid")
        .agg(
            count("*").alias("n_annotations"),
            bit_or("tools").alias("tools"),
            F.max("n_tools").alias("n_tools"),
            F.max("n_wordings").alias("n_wordings"),
            F.min("n_listed").alias("n_listed"),
        )
    )


def _count_symbol_mentions(
    corpus: Corpus, links: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return (gene_id, pmid, in_text, in_title), counting phrase matches of the gene's tokenized symbol."""
    symbol_tokens = terms("symbol", stop_words=())
    symbols = materialize(
        corpus.genes.select("gene_id", array_join(symbol_tokens, " ").alias("term"))
    )
    ngram_sizes = symbols.agg(collect_set(size(split("term", " ")))).first()[0] or [1]
    sections = articles.select(
        "pmid", posexplode(array("text", "title")).alias("part", "text")
    )
    tokenized = sections.select(
        "pmid",
        (col("part") == 1).alias("is_title"),
        terms("text", stop_words=()).alias("words"),
    )
    spans = explode_literals(
        tokenized.withColumn("at", explode(sequence(lit(0), size("words")))),
        "width",
        ngram_sizes,
    )
    ngram = array_join(F.slice("words", col("at") + 1, "width"), " ").alias("term")
    ngrams = spans.filter(col("at") + col("width") <= size("words")).select(
        "pmid", "is_title", ngram
    )
    counts = (
        ngrams.join(symbols, "term", "left_semi")
        .groupBy("pmid", "term")
        .agg(
            count_if(~col("is_title")).alias("in_text"),
            count_if("is_title").alias("in_title"),
        )
    )
    mentions = links.join(symbols, "gene_id").join(counts, ["pmid", "term"])
    return mentions.groupBy("gene_id", "pmid").agg(
        F.max("in_text").alias("in_text"), F.max("in_title").alias("in_title")
    )
