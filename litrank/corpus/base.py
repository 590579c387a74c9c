"""The storage-independent corpus interface used by search and analysis jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from litrank.model import PROFILE_KEY, SOURCES, TextRules
from litrank.operators.joins import salted_join
from litrank.operators.keywords import Keywords
from litrank.operators.profiles import link_genes
from litrank.operators.scoring import LemmaIndex
from litrank.session import run_concurrently
from litrank.sources.scratch import materialize


class Corpus(ABC):
    """Base class for accessing genes, gene-article links and tokenized articles."""

    def __init__(self, spark: SparkSession, rules: TextRules):
        self.spark = spark
        self.rules = rules
        self._gene_links: dict[tuple, DataFrame] = {}
        self._words: dict[tuple, DataFrame] = {}

    @property
    @abstractmethod
    def genes(self) -> DataFrame:
        """The gene dictionary as (symbol, gene_id)."""

    @property
    @abstractmethod
    def gene_info(self) -> DataFrame:
        """Gene metadata for all species as (gene_id, description)."""

    @property
    @abstractmethod
    def descriptions(self) -> DataFrame:
        """A materialized table of (symbol, nbkid, title) for the genes that a search can return."""

    @property
    @abstractmethod
    def lexicon(self) -> DataFrame:
        """The (term, lemma) mapping for words that don't follow the regular plural rule."""

    @abstractmethod
    def links(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Return distinct (source, gene_id, pmid), including links to unknown genes or articles."""

    @abstractmethod
    def articles(self, *columns: str) -> DataFrame:
        """Return (record_id, pmid, version, *columns) for the latest article versions; see `validate_citations`."""

    @abstractmethod
    def postings(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Return the full inverted index as (source, symbol, term, tf)."""

    @abstractmethod
    def profile_lengths(self) -> DataFrame:
        """Return (source, symbol, n_articles, dl) for every profile, including empty ones."""

    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """Return the distinct (source, term) pairs in the index."""

    @abstractmethod
    def lemma_postings(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> DataFrame:
        """Return (source, symbol, lemma, tf) for the given keywords, with word forms aggregated by lemma."""

    @abstractmethod
    def lemma_index(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> LemmaIndex:
        """Return the subset of the index needed to score the given keywords."""

    def prepare_index(self) -> None:
        """Precompute the keyword-independent inputs of `lemma_index` for large keyword sets. No-op if stored."""

    def keywords(self, text: str | None) -> Keywords:
        """Tokenize a search query and expand its word forms using this corpus's stop words and lexicon."""
        return Keywords.of_text(text, self.lexicon, self.rules.stop_words)

    def gene_links(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Return (source, symbol, gene_id, pmid) for links whose gene is in the dictionary."""
        cache_key = tuple(sources)
        if cache_key not in self._gene_links:
            self._gene_links[cache_key] = materialize(
                link_genes(self.genes, self.links(sources))
            )
        return self._gene_links[cache_key]

    def gene_articles(self) -> DataFrame:
        """Join gene links to their latest article records, returning (source, symbol, gene_id, pmid, record_id)."""
        gene_links, articles = run_concurrently(
            self.spark, self.gene_links, self.articles
        )
        joined = salted_join(
            articles.select("pmid", "record_id"),
            gene_links,
            ["pmid"],
            spread_by=["record_id"],
        )
        return joined.select(*PROFILE_KEY, "gene_id", "pmid", "record_id")

    def cited_links(self) -> DataFrame:
        """Return each `gene_links` row whose article exists, once even if records tie for the latest version."""
        gene_links, articles = run_concurrently(
            self.spark, self.gene_links, self.articles
        )
        return gene_links.join(articles.select("pmid").distinct(), "pmid", "left_semi")

    def article_words(
        self, *columns: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return `articles` tokenized by `tokenize_documents`, memoized so that repeated reads don't retokenize."""
        cache_key = (columns, None if only is None else tuple(only))
        if cache_key not in self._words:
            self._words[cache_key] = self._cut_articles(columns, only)
        return self._words[cache_key]

    def links_and_words(
        self, sources: Sequence[str] = SOURCES, only: Sequence[str] | None = None
    ) -> list[DataFrame]:
        """Compute `gene_links` and `article_words` concurrently."""
        return run_concurrently(
            self.spark,
            lambda: self.gene_links(sources),
            lambda: self.article_words(only=only),
        )

    @abstractmethod
    def _cut_articles(
        self, columns: Sequence[str], only: Sequence[str] | None
    ) -> DataFrame:
        """Compute the tokenized articles for `article_words`."""
