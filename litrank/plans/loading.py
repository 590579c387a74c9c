"""Jobs that load inputs into a stored corpus.

Every job is atomic and idempotent: it publishes its tables in a single final commit, so an interrupted
job leaves the corpus unchanged and a rerun produces the same tables. With `strict`, a non-numeric id
fails the job instead of sending its row to the `feed_quarantine` table.

Loading a single input into an existing corpus updates its index and profile texts in the same commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from litrank.corpus import StoredCorpus
from litrank.corpus.loading import (
    build_and_write_index,
    build_and_write_profiles,
    parse_and_split_citations,
    write_articles,
    write_descriptions,
    write_gene_info,
    write_genes,
    write_links,
    write_corpus,
)
from litrank.corpus.updates import (
    rebuild_article_dependents,
    remove_superseded_articles,
    replacing_feeds,
)
from litrank.functions.text import STOP_WORDS
from litrank.model import CURATED, MINED, TextRules
from litrank.operators.articles import ARTICLE_KEY, get_latest_article_versions
from litrank.sources.inputs import InputFolder
from litrank.sources.store import TableStore, committing


def build_corpus(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    strict: bool = False,
    full_titles: bool = False,
    stop_words: Sequence[str] = STOP_WORDS,
    profile_texts: bool = True,
) -> DataFrame:
    """Load the feeds and citations into a complete, searchable corpus, overwriting any existing one.

    Searches don't read the profile texts, by far the largest table; `profile_texts=False` skips it.
    Returns (table_name, source, n_rows) for the stored tables.
    """
    inputs = InputFolder(spark, input_dir)
    rules = TextRules(tuple(stop_words), full_titles)
    with committing(spark, corpus_dir) as store:
        write_corpus(
            store, inputs, inputs.citation_records(), rules, strict, profile_texts
        )
    return StoredCorpus(store).table_sizes()


def load_gene_dictionary(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the gene nomenclature feed as distinct (symbol, gene_id)."""
    with committing(spark, corpus_dir) as store, replacing_feeds(store):
        return write_genes(store, InputFolder(spark, input_dir), strict)


def load_gene_info(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the gene descriptions of all species as distinct (gene_id, description)."""
    with committing(spark, corpus_dir) as store:
        gene_info = write_gene_info(store, InputFolder(spark, input_dir), strict)
        write_descriptions(store)
    return gene_info


def load_curated_links(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the curated links as distinct (source, gene_id, pmid). Existing mined links are preserved."""
    with committing(spark, corpus_dir) as store, replacing_feeds(store):
        return write_links(store, InputFolder(spark, input_dir), CURATED, strict)


def load_mined_links(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the text-mined annotations as distinct (source, gene_id, pmid). Existing curated links are preserved."""
    with committing(spark, corpus_dir) as store, replacing_feeds(store):
        return write_links(store, InputFolder(spark, input_dir), MINED, strict)


def load_word_forms(
    spark: SparkSession, input_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Load the lexicon as (term, lemma). It applies to subsequent searches without an index rebuild."""
    with committing(spark, corpus_dir) as store:
        return store.replace(
            "word_forms", InputFolder(spark, input_dir).table("word_forms")
        )


def load_citations(
    spark: SparkSession, input_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Load every version of every citation into the article table, and quarantine the rejected records.

    Returns (record_id, id, pmid, version, title, abstract_xml).
    """
    with committing(spark, corpus_dir) as store:
        articles = write_articles(
            store, _load_valid_citations(store, input_dir), has_superseded=True
        )
        rebuild_article_dependents(store)
    return articles.select(
        "record_id", "id", "pmid", "version", "title", "abstract_xml"
    )


def keep_latest_articles(
    spark: SparkSession, input_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Remove superseded versions from the article table, loading it first if it is missing.

    Returns (record_id, pmid, version, title, abstract_xml). All rows tied at the highest version are kept.
    """
    with committing(spark, corpus_dir) as store:
        if store.has("articles"):
            remove_superseded_articles(store)
        else:
            write_articles(
                store,
                get_latest_article_versions(_load_valid_citations(store, input_dir)),
                has_superseded=False,
            )
    return store.read("articles").select(*ARTICLE_KEY, "title", "abstract_xml")


def build_profiles(
    spark: SparkSession, input_dir: str | None, corpus_dir: str | None = None
) -> DataFrame:
    """Concatenate and store each gene's titles and abstracts per source, in chunks of 1,000 articles.

    Without an input directory, the stored corpus tables are used. Returns (source, symbol, piece,
    n_articles, text).
    """
    with committing(spark, corpus_dir) as store:
        return build_and_write_profiles(store, input_dir)


def build_index(
    spark: SparkSession, input_dir: str | None, corpus_dir: str | None = None
) -> DataFrame:
    """Build and store the inverted index of the gene profiles, with document lengths and per-source statistics.

    Without an input directory, the stored corpus tables are used. Returns the postings as (source,
    symbol, term, tf).
    """
    with committing(spark, corpus_dir) as store:
        return build_and_write_index(store, input_dir)


def _load_valid_citations(store: TableStore, input_dir: str) -> DataFrame:
    records = InputFolder(store.spark, input_dir).citation_records()
    articles, rejected = parse_and_split_citations(records, StoredCorpus(store).rules)
    store.replace("citation_quarantine", rejected)
    return articles
