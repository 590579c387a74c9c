"""A corpus derived lazily from the input files, computing only what a job needs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from litrank.corpus.base import Corpus
from litrank.model import CURATED, MINED, SOURCES, TextRules
from litrank.operators.articles import (
    ARTICLE_KEY,
    extract_articles,
    get_latest_article_versions,
)
from litrank.operators.cleaning import (
    clean_curated_links,
    clean_gene_dictionary,
    clean_gene_info,
    explode_mined_links,
)
from litrank.operators.indexing import (
    build_postings,
    compute_all_profile_lengths,
    tokenize_documents,
    explode_terms,
)
from litrank.operators.joins import union_all
from litrank.operators.keywords import Keywords
from litrank.operators.ranking import describe_genes
from litrank.operators.scoring import LemmaIndex, count_profile_lemmas
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import (
    CURATED_LINKS,
    GENE_DICTIONARY,
    GENE_INFO,
    MINED_ANNOTATIONS,
)
from litrank.sources.scratch import materialize

# Maps each link source to its input feed and cleaning function.
LINK_FEEDS = {
    CURATED: (CURATED_LINKS, clean_curated_links),
    MINED: (MINED_ANNOTATIONS, explode_mined_links),
}


class DerivedCorpus(Corpus):
    """A corpus for ad hoc queries. A search counts only its own keywords instead of building the full index."""

    def __init__(self, inputs: InputFolder, rules: TextRules = TextRules()):
        super().__init__(inputs.spark, rules)
        self.inputs = inputs
        self._articles: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def genes(self) -> DataFrame:
        return clean_gene_dictionary(self.inputs.delivery(GENE_DICTIONARY).rows)

    @cached_property
    def gene_info(self) -> DataFrame:
        return clean_gene_info(self.inputs.delivery(GENE_INFO).rows)

    @cached_property
    def descriptions(self) -> DataFrame:
        return materialize(describe_genes(self.genes, self.gene_info))

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.inputs.word_forms()

    def links(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        feeds = (LINK_FEEDS[source] for source in sources)
        return union_all(
            clean(self.inputs.delivery(feed).rows) for feed, clean in feeds
        )

    def articles(self, *columns: str) -> DataFrame:
        if columns not in self._articles:
            self._articles[columns] = get_latest_article_versions(
                materialize(self._versions(columns))
            )
        return self._articles[columns]

    def postings(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        return build_postings(*self.links_and_words(sources))

    def profile_lengths(self) -> DataFrame:
        return compute_all_profile_lengths(self.genes, *self.links_and_words(only=[]))

    def vocabulary(self) -> DataFrame:
        gene_links, articles = self.links_and_words()
        linked_articles = articles.join(
            gene_links.select("source", "pmid").distinct(), "pmid"
        )
        return explode_terms(linked_articles, ["source"]).drop("tf").distinct()

    def lemma_postings(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> DataFrame:
        return count_profile_lemmas(
            *self.links_and_words(sources, keywords.literal_terms), keywords
        )

    def lemma_index(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> LemmaIndex:
        return LemmaIndex.of_profiles(
            *self.links_and_words(sources, keywords.literal_terms), keywords
        )

    def prepare_index(self) -> None:
        self.links_and_words()

    def _cut_articles(
        self, columns: Sequence[str], only: Sequence[str] | None
    ) -> DataFrame:
        versions = tokenize_documents(
            self._versions(["text", *columns]), self.rules.stop_words, only
        )
        articles = get_latest_article_versions(materialize(versions))
        # Memoize the article keys so that a later `articles()` call doesn't parse the XML again.
        self._articles.setdefault((), articles.select(*ARTICLE_KEY))
        return articles

    def _versions(self, columns: Sequence[str]) -> DataFrame:
        return extract_articles(
            self.inputs.citation_records(), columns, self.rules.full_titles
        )
