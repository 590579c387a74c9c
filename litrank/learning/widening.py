"""Query expansion: extend keywords with their derived word forms and learned related words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from litrank.corpus import Corpus
from litrank.functions.text import expand_regular_forms, singularize, terms
from litrank.learning.thesaurus import find_related_lemmas
from litrank.learning.word_forms import derive_lexicon, extend_lexicon
from litrank.operators.indexing import explode_terms
from litrank.operators.keywords import Keywords, create_search_df, with_lemma
from litrank.operators.numbering import top_n_per_group
from litrank.sources.scratch import materialize
from litrank.sources.store import TableStore

DERIVED_LEXICON_TABLE = "derived_word_forms"
THESAURUS_TABLE = "thesaurus"


def write_derived_lexicon(store: TableStore, corpus: Corpus) -> DataFrame:
    """Derive (term, lemma) for every word in the corpus's articles and write it to the store."""
    return store.replace(
        DERIVED_LEXICON_TABLE,
        derive_lexicon(explode_terms(corpus.article_words(), []).drop("tf").distinct()),
    )


@dataclass(frozen=True)
class QueryExpansion:
    """Expands keywords using a derived lexicon and a thesaurus, adding up to `n_related` words per keyword."""

    lexicon: DataFrame
    thesaurus: DataFrame
    n_related: int = 2

    @classmethod
    def stored(cls, corpus: Corpus, model_dir: str | None = None) -> QueryExpansion:
        """Load the tables from a model directory, first building and saving any missing ones from the corpus."""
        store = TableStore(corpus.spark, model_dir)
        if not store.has(DERIVED_LEXICON_TABLE):
            write_derived_lexicon(store, corpus)
            store.commit()
        if not store.has(THESAURUS_TABLE):
            store.replace(
                THESAURUS_TABLE,
                find_related_lemmas(
                    corpus.article_words(), store.read(DERIVED_LEXICON_TABLE)
                ),
            )
            store.commit()
        return cls(store.read(DERIVED_LEXICON_TABLE), store.read(THESAURUS_TABLE))

    def lemmas(self, corpus: Corpus, text: str | None) -> DataFrame:
        """Return (lemma, order), ranking the keywords in query order ahead of their related words."""
        exploded_terms = posexplode(terms("keywords", corpus.rules.stop_words)).alias(
            "at", "term"
        )
        query_terms = create_search_df(corpus.spark, text).select(exploded_terms)
        # Append the forms an unexpanded search would match, in case the lexicon maps one to a different lemma.
        regular_forms = query_terms.select(
            col("at") + len(text),
            explode(expand_regular_forms(singularize(col("term")))),
        )
        lemmatized = with_lemma(query_terms, extend_lexicon(self.lexicon, query_terms))
        lemmatized = lemmatized.unionByName(
            regular_forms.toDF("at", "term").join(self.lexicon, "term")
        )
        query_lemmas = materialize(
            lemmatized.groupBy("lemma").agg(F.min("at").alias("at"))
        )
        confirmed = self._confirmed(corpus, materialize(self._suggested(query_lemmas)))
        related = top_n_per_group(
            confirmed, ["lemma"], [desc("strength"), "related"], self.n_related
        )
        expanded = query_lemmas.withColumn("place", lit(0)).union(
            related.select("related", "at", "place")
        )
        return materialize(
            expanded.groupBy("lemma").agg(F.min(struct("place", "at")).alias("order"))
        )

    def keywords(self, lemmas: DataFrame) -> Keywords:
        """Build `Keywords` matching all derived forms of the given distinct lemmas, each with a `qtf` of 1."""
        return Keywords.of_lemmas(
            lemmas.select("lemma", lit(1).alias("qtf")), self.lexicon
        )

    def _suggested(self, query_lemmas: DataFrame) -> DataFrame:
        """Return expansion candidates as (lemma, at, related, strength).

        Thesaurus entries are lemmatized again because they may have been built with a different lexicon.
        """
        entries = with_lemma(
            self.thesaurus.withColumnRenamed("lemma", "term"), self.lexicon
        ).join(query_lemmas, "lemma")
        related_terms = entries.select(
            col("lemma").alias("keyword"),
            "at",
            col("related").alias("term"),
            "strength",
        )
        new_lemmas = with_lemma(related_terms, self.lexicon).join(
            query_lemmas.select("lemma"), "lemma", "left_anti"
        )
        max_strengths = new_lemmas.groupBy("keyword", "at", "lemma").agg(
            F.max("strength")
        )
        return max_strengths.toDF("lemma", "at", "related", "strength")

    def _confirmed(self, corpus: Corpus, candidates: DataFrame) -> DataFrame:
        """Keep candidates that occur in a larger share of the keyword's articles than of this corpus overall."""
        keywords = self.keywords(
            candidates.select(
                explode(array("lemma", "related")).alias("lemma")
            ).distinct()
        )
        articles = corpus.article_words(only=keywords.literal_terms)
        n_articles = articles.filter(col("dl") > 0).select("pmid").distinct().count()
        postings = materialize(
            keywords.count_lemmas(explode_terms(articles, ["pmid"]), ["pmid"]).select(
                "pmid", "lemma"
            )
        )
        doc_freqs = postings.groupBy("lemma").count()
        cooccurrences = candidates.join(postings, "lemma").join(
            postings.toDF("pmid", "related"), ["pmid", "related"]
        )
        pair_counts = cooccurrences.groupBy(*candidates.columns).agg(
            count("*").alias("n_both")
        )
        pair_stats = pair_counts.join(doc_freqs, "lemma").join(
            doc_freqs.toDF("related", "n_related"), "related"
        )
        return pair_stats.filter(
            col("n_both") / col("count") > col("n_related") / n_articles
        )


def format_search_terms(lemmas: DataFrame, keywords: Keywords) -> list[str]:
    """Return the `|`-joined forms of each lemma from `QueryExpansion.lemmas`, in order.

    The result is safe to collect because its size scales with the number of keywords.
    """
    forms = keywords.forms.join(lemmas, "lemma").groupBy("order", "lemma")
    items = forms.agg(array_join(sort_array(collect_set("term")), "|").alias("item"))
    return [row.item for row in items.orderBy("order").collect()]
