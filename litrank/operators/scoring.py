"""Free-text search: compute a BM25 score from 0 to 1000 for every document that contains any keyword."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from litrank.functions.bm25 import Bm25, keyword_weight, scaled_score
from litrank.model import PROFILE_KEY, SOURCES
from litrank.operators.indexing import (
    count_by_profile,
    compute_document_lengths,
    explode_terms,
    count_lemmas_by_profile,
    sum_profile_lengths,
)
from litrank.operators.joins import explode_literals
from litrank.operators.keywords import Keywords
from litrank.session import run_concurrently
from litrank.sources.scratch import materialize, materialize_all

CollectionValues = Mapping[str, Sequence]

BY_SOURCE: CollectionValues = {"source": SOURCES}


@dataclass(frozen=True)
class LemmaIndex:
    """The subset of an inverted index needed to score a set of keywords.

    Attributes:
        postings: (*collections, document, lemma, tf), with `tf` summed over all forms of a lemma.
        lengths: (*collections, document, dl) for all documents, whether or not they match.
        collections: the columns that identify a collection (a set of documents with its own
            statistics), each mapped to the values to search.
        document: the column that identifies a document within its collection.
        known_sizes: the precomputed result of `sizes`, if available.
    """

    postings: DataFrame
    lengths: DataFrame
    collections: CollectionValues = field(default_factory=lambda: BY_SOURCE)
    document: str = "symbol"
    known_sizes: DataFrame | None = None

    @classmethod
    def of_profiles(
        cls,
        gene_links: DataFrame,
        articles: DataFrame,
        keywords: Keywords,
        **split_by: Sequence,
    ) -> LemmaIndex:
        """Build an index of gene profiles from gene links and articles tokenized by `tokenize_documents`.

        `split_by` maps article columns to their values, to split each source into further collections.
        """
        tables = run_concurrently(
            articles.sparkSession,
            lambda: count_profile_lemmas(
                gene_links, articles, keywords, list(split_by)
            ),
            lambda: materialize(
                sum_profile_lengths(gene_links, articles, list(split_by)).drop(
                    "n_articles"
                )
            ),
        )
        return cls(*tables, {**split_by, **BY_SOURCE})

    @classmethod
    def of_documents(
        cls,
        documents: DataFrame,
        keywords: Keywords,
        document_col: str,
        collections: CollectionValues = BY_SOURCE,
    ) -> LemmaIndex:
        """Build an index from `tokenize_documents` rows that already have collection and document columns."""
        key_cols = [*collections, document_col]
        postings = keywords.count_lemmas(explode_terms(documents, key_cols), key_cols)
        lengths = compute_document_lengths(documents, key_cols).drop("n_articles")
        return cls(*materialize_all(postings, lengths), collections, document_col)

    @property
    def document_key(self) -> list[str]:
        return [*self.collections, self.document]

    @property
    def lemma_key(self) -> list[str]:
        return ["lemma", *self.collections]

    def with_lengths(self, df: DataFrame) -> DataFrame:
        """Add the document length `dl` by joining on the document key."""
        return df.join(self.lengths, self.document_key)

    def frequencies(self) -> DataFrame:
        """Return (lemma, *collections, df), where `df` is the number of documents containing the lemma."""
        return self.postings.groupBy(*self.lemma_key).agg(count("*").alias("df"))

    def sizes(self) -> DataFrame:
        """Return (*collections, n_documents, avgdl) for each collection, excluding documents with no terms."""
        if self.known_sizes is not None:
            return self.known_sizes
        searched_lengths = self.lengths.filter(col("dl") > 0)
        for col_name, values in self.collections.items():
            searched_lengths = searched_lengths.filter(col(col_name).isin(list(values)))
        by_collection = searched_lengths.groupBy(*self.collections)
        return by_collection.agg(
            count("*").alias("n_documents"), (F.sum("dl") / count("*")).alias("avgdl")
        )


def count_profile_lemmas(
    gene_links: DataFrame,
    articles: DataFrame,
    keywords: Keywords,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Materialize (*group_cols, source, symbol, lemma, tf) for the keywords, from `tokenize_documents` articles.

    Small keyword sets are pre-aggregated per article, so an article's records are merged before joining its links.
    """
    key_cols = [*group_cols, *PROFILE_KEY]
    if keywords.literal_terms is None:
        if keywords.lookup is not None:
            return count_lemmas_by_profile(
                gene_links, articles, keywords.lookup, group_cols
            )
        return materialize(
            count_by_profile(gene_links, articles, keywords.count_lemmas, group_cols)
        )
    article_counts = keywords.count_lemmas(
        explode_terms(articles, [*group_cols, "pmid"]), [*group_cols, "pmid"]
    )
    return materialize(
        article_counts.join(gene_links, "pmid")
        .groupBy(*key_cols, "lemma")
        .agg(F.sum("tf").alias("tf"))
    )


def add_keyword_weights(
    index: LemmaIndex,
    doc_frequencies: DataFrame,
    query_lemmas: DataFrame,
    search_cols: Sequence[str] = (),
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Add `df`, `avgdl`, `weight` and `ceiling` to (*search_cols, *collections, lemma, qtf).

    `ceiling` is the upper bound on the search's summed term scores. It includes lemmas missing from a
    collection; otherwise a source without a keyword would outscore one that has it.
    """
    with_frequencies = query_lemmas.join(
        doc_frequencies, index.lemma_key, "left"
    ).fillna({"df": 0})
    weighted = with_frequencies.join(
        broadcast(index.sizes()), list(index.collections)
    ).withColumn("weight", keyword_weight(col("n_documents"), col("df"), col("qtf")))
    max_score = F.sum(bm25.best_share(col("weight"))).over(
        Window.partitionBy(*search_cols, *index.collections)
    )
    return weighted.withColumn("ceiling", max_score).drop("n_documents")


def bm25_term_score(bm25: Bm25 = Bm25()) -> Column:
    """Return the BM25 term score of a posting joined to its `dl` and its `add_keyword_weights` row."""
    return bm25.share(col("weight"), col("tf"), col("dl"), col("avgdl"))


def score_genes(
    matches: DataFrame, search_cols: Sequence[str], bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return (*search_cols, symbol) and one score column per source, from the rows `bm25_term_score` expects.

    Both of a gene's profiles are summed in a single aggregation, which dominates the cost of a large batch.
    """

    def source_score(source: str) -> Column:
        term_score, max_score = (
            when(col("source") == source, col(col_name))
            for col_name in ("share", "ceiling")
        )
        return scaled_score(F.sum(term_score), F.max(max_score)).alias(source)

    return (
        matches.withColumn("share", bm25_term_score(bm25))
        .groupBy(*search_cols, "symbol")
        .agg(*map(source_score, SOURCES))
    )


def freetext_search(
    index: LemmaIndex, keywords: Keywords, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return (*collections, document, rank) for the documents that match the keywords of a single search."""
    query_lemmas = keywords.lemmas
    for col_name, values in index.collections.items():
        query_lemmas = explode_literals(query_lemmas, col_name, values)
    weights = add_keyword_weights(index, index.frequencies(), query_lemmas, bm25=bm25)
    matches = index.postings.join(
        broadcast(weights) if keywords.are_few else weights, index.lemma_key
    )
    score = scaled_score(F.sum(bm25_term_score(bm25)), F.max("ceiling"))
    return (
        index.with_lengths(matches)
        .groupBy(*index.document_key)
        .agg(score.alias("rank"))
    )
