"""Load steps that write the tables of a stored corpus. The calling job is responsible for committing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from litrank.corpus.base import Corpus
from litrank.corpus.derived import LINK_FEEDS, DerivedCorpus
from litrank.corpus.stored import (
    BUCKETS_PROPERTY,
    RULES_PROPERTY,
    SUPERSEDED_PROPERTY,
    StoredCorpus,
    detached_property_key,
)
from litrank.functions.text import term_bucket
from litrank.model import CURATED, MINED, TextRules
from litrank.operators.articles import (
    ARTICLE_KEY,
    assign_article_key,
    validate_citations,
    get_latest_article_versions,
)
from litrank.operators.cleaning import (
    clean_gene_dictionary,
    clean_gene_info,
    find_feed_errors,
)
from litrank.operators.indexing import (
    build_postings,
    compute_all_profile_lengths,
    tokenize_documents,
    explode_terms,
    compute_source_statistics,
)
from litrank.operators.profiles import build_profiles
from litrank.operators.ranking import describe_genes
from litrank.session import run_concurrently, session_setting, get_shuffle_partitions
from litrank.sources.citations import scan_valid_files, with_unreadable_files
from litrank.sources.feeds import RawFeed
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import GENE_DICTIONARY, GENE_INFO
from litrank.sources.scratch import (
    COMPRESSION_OPTIONS,
    LARGE_ROW_OPTIONS,
    materialize,
    working_space,
)
from litrank.sources.store import DEFAULT_PARTITION, TableStore

ARTICLE_CONTENT_COLUMNS = ("title", "abstract_xml", "year")
QUARANTINE_COLUMNS = ("file_name", "reason", "xml")

# The index is bucketed by term when more tasks than this write it.
MAX_UNBUCKETED_FILES = 256
FILES_PER_BUCKET = 8

# Limit the input per task: each task sorts one row per token, at least 10x the articles' compressed size.
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARTICLE_BYTES_PER_TASK = 16 << 20


class BadInputError(ValueError):
    """Raised when a strict load finds a non-numeric id or a line with the wrong number of fields."""


def write_corpus(
    store: TableStore,
    inputs: InputFolder,
    records: DataFrame,
    rules: TextRules,
    strict: bool,
    profile_texts: bool,
) -> None:
    """Overwrite the entire store with a corpus built from the given feeds and citation records."""
    store.start_over()
    with working_space(store.spark):
        # Use a new InputFolder: it caches its feeds' scratch tables, which are deleted when this block exits.
        scoped_inputs = InputFolder(store.spark, inputs.path)
        citations, gene_links = run_concurrently(
            store.spark,
            lambda: _parse_and_tokenize_citations(
                records, rules, keep_text=profile_texts
            ),
            lambda: _write_feeds(store, scoped_inputs, strict),
        )
        versions, rejected = split_citations(citations)
        genes = store.read("genes")
        articles = get_latest_article_versions(versions)
        steps = [
            lambda: write_index(store, genes, gene_links, articles, rules),
            lambda: write_articles(store, articles, has_superseded=False),
            lambda: store_article_index(store, articles),
            lambda: write_descriptions(store),
            lambda: store.replace("citation_quarantine", rejected),
        ]
        if profile_texts:
            steps.append(lambda: write_profiles(store, genes, gene_links, articles))
        with session_setting(
            store.spark, MAX_PARTITION_BYTES_KEY, str(ARTICLE_BYTES_PER_TASK)
        ):
            run_concurrently(store.spark, *steps)


def quarantine_invalid_rows(
    store: TableStore, raw_feed: RawFeed, strict: bool, table: str = "feed_quarantine"
) -> None:
    """Write a feed's invalid rows to the quarantine table. If `strict`, raise on any error except a missing id."""
    errors = store.replace(table, find_feed_errors(raw_feed), raw_feed.feed.name)
    first_error = errors.filter(col("reason") != "missing").first() if strict else None
    if first_error:
        raise BadInputError(
            f"{raw_feed.feed.name}: {first_error.reason} in the line {first_error.line!r}"
        )


def write_genes(
    store: TableStore, inputs: InputFolder, strict: bool = False
) -> DataFrame:
    """Overwrite the `genes` table."""
    raw_feed = inputs.delivery(GENE_DICTIONARY)
    return _write_feed(
        store, "genes", clean_gene_dictionary(raw_feed.rows), raw_feed, strict
    )


def write_gene_info(
    store: TableStore, inputs: InputFolder, strict: bool = False
) -> DataFrame:
    """Overwrite the `gene_info` table."""
    raw_feed = inputs.delivery(GENE_INFO)
    return _write_feed(
        store, "gene_info", clean_gene_info(raw_feed.rows), raw_feed, strict
    )


def write_descriptions(store: TableStore) -> None:
    """Rebuild `descriptions` after `genes` or `gene_info` changes. It lets searches avoid scanning other species."""
    if store.has("genes") and store.has("gene_info"):
        store.replace(
            "descriptions", describe_genes(store.read("genes"), store.read("gene_info"))
        )


def write_links(
    store: TableStore, inputs: InputFolder, source: str, strict: bool = False
) -> DataFrame:
    """Overwrite one source's partition of the `links` table, leaving the other source unchanged."""
    feed, clean = LINK_FEEDS[source]
    raw_feed = inputs.delivery(feed)
    return _write_feed(
        store, "links", clean(raw_feed.rows), raw_feed, strict, part=source
    )


def parse_citations(
    records: DataFrame, rules: TextRules, also: Sequence[str] = ()
) -> DataFrame:
    """Run `validate_citations` with the article table's columns. Only rejected records keep their raw XML."""
    content_columns = [*ARTICLE_CONTENT_COLUMNS, *also]
    validated = validate_citations(
        records.select("record_id", "file_name", "xml"),
        content_columns,
        rules.full_titles,
    )
    return assign_article_key(validated).withColumn(
        "xml", when(col("reason").isNotNull(), col("xml"))
    )


def split_citations(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `parse_citations` output into valid articles (all versions) and rejects with `QUARANTINE_COLUMNS`."""
    is_valid = col("reason").isNull()
    return parsed.filter(is_valid).drop(*QUARANTINE_COLUMNS), parsed.filter(
        ~is_valid
    ).select("record_id", *QUARANTINE_COLUMNS)


def parse_and_split_citations(
    records: DataFrame, rules: TextRules
) -> tuple[DataFrame, DataFrame]:
    """Parse the records once and split them into valid articles and rejected records."""
    return split_citations(
        materialize(parse_citations(records, rules), COMPRESSION_OPTIONS)
    )


def parse_and_split_citation_files(
    spark: SparkSession, folder: str, rules: TextRules, gzipped: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Like `parse_and_split_citations`, but read a folder's valid `*.xml` files and include each article's `text`.

    Each unreadable file is reported as a single rejected record without XML.
    """
    records, unreadable_files = scan_valid_files(spark, folder, gzipped)
    articles, rejected = split_citations(
        materialize(parse_citations(records, rules, also=["text"]))
    )
    return articles, with_unreadable_files(rejected, unreadable_files)


def write_articles(
    store: TableStore, articles: DataFrame, has_superseded: bool
) -> DataFrame:
    """Overwrite the `articles` table with articles from `parse_and_split_citations`."""
    store.properties[SUPERSEDED_PROPERTY] = has_superseded
    return store.replace(
        "articles", articles.select(*ARTICLE_KEY, "id", *ARTICLE_CONTENT_COLUMNS)
    )


def write_profiles(
    store: TableStore, genes: DataFrame, gene_links: DataFrame, articles: DataFrame
) -> DataFrame:
    """Overwrite the `profiles` table. Earlier profile changes are dropped unless they are active in the index."""
    store.forget("revised_pieces", "revised_profiles")
    if not store.has("indexed_changes"):
        store.forget("changed_profiles")
    return store.replace(
        "profiles",
        build_profiles(genes, gene_links, articles),
        options=LARGE_ROW_OPTIONS,
    )


def write_index(
    store: TableStore,
    genes: DataFrame,
    gene_links: DataFrame,
    articles: DataFrame,
    rules: TextRules,
) -> DataFrame:
    """Overwrite `postings`, `profile_lengths` and `corpus_stats` from articles tokenized by `tokenize_documents`.

    All profile changes are dropped from both the index and the profile texts.
    """
    store.forget(
        "posting_deltas", "changed_postings", "indexed_changes", "changed_profiles"
    )
    store.properties[RULES_PROPERTY] = asdict(rules)
    stored_postings, _ = run_concurrently(
        store.spark,
        lambda: write_postings(store, build_postings(gene_links, articles)),
        lambda: write_length_stats(
            store, compute_all_profile_lengths(genes, gene_links, articles)
        ),
    )
    return stored_postings


def write_postings(store: TableStore, postings: DataFrame) -> DataFrame:
    """Overwrite the `postings` table and return the stored result.

    A search opens every file that may contain its terms. When there would be many files, an extra shuffle
    partitions the postings by a hash bucket of the term, so that searches can use partition pruning.
    """
    n_partitions = get_shuffle_partitions(store.spark)
    n_buckets = (
        n_partitions // FILES_PER_BUCKET
        if n_partitions > MAX_UNBUCKETED_FILES
        else None
    )
    store.properties[BUCKETS_PROPERTY] = n_buckets
    if not n_buckets:
        return store.replace("postings", sort_postings_by_term(postings))
    n_files = n_buckets * FILES_PER_BUCKET
    bucketed = postings.repartitionById(n_files, term_bucket(n_files)).withColumn(
        "bucket", term_bucket(n_buckets)
    )
    sorted_postings = bucketed.sortWithinPartitions("bucket", "term", "source")
    return store.replace("postings", sorted_postings, partition_by=["bucket"]).drop(
        "bucket"
    )


def build_article_index(articles: DataFrame) -> dict[str, DataFrame]:
    """Build the tables that let later jobs skip XML parsing: tokens per record, and occurrences sorted by term."""
    return {
        "article_words": articles.select(*ARTICLE_KEY, "year", "words", "dl"),
        "article_terms": explode_terms(articles, ARTICLE_KEY)
        .drop("tf")
        .sortWithinPartitions("term"),
    }


def store_article_index(store: TableStore, articles: DataFrame) -> None:
    """Overwrite the `build_article_index` tables, given the store's articles tokenized by `tokenize_documents`."""
    run_concurrently(
        store.spark,
        *(
            partial(store.replace, name, df)
            for name, df in build_article_index(articles).items()
        ),
    )


def build_and_write_profiles(store: TableStore, input_dir: str | None) -> DataFrame:
    """Run `write_profiles` on the data in `input_dir` if given, otherwise on the store's own tables."""
    corpus = _resolve_source_corpus(store, "profiles", input_dir)
    gene_links, articles = run_concurrently(
        store.spark, corpus.gene_links, lambda: corpus.articles("text")
    )
    return write_profiles(store, corpus.genes, gene_links, articles)


def build_and_write_index(store: TableStore, input_dir: str | None) -> DataFrame:
    """Run `write_index` on the data in `input_dir` if given, otherwise on the store's own tables."""
    corpus = _resolve_source_corpus(store, "postings", input_dir)
    if not input_dir and not store.has("article_words"):
        store_article_index(store, corpus.article_words("year"))
    return write_index(store, corpus.genes, *corpus.links_and_words(), corpus.rules)


def write_length_stats(store: TableStore, lengths: DataFrame) -> None:
    """Overwrite `profile_lengths` and recompute `corpus_stats` to keep the two consistent."""
    store.replace(
        "corpus_stats",
        compute_source_statistics(store.replace("profile_lengths", lengths)),
    )


def sort_postings_by_term(postings: DataFrame) -> DataFrame:
    """Sort each partition by term so that Parquet min/max statistics let searches skip most of each file."""
    return postings.sortWithinPartitions("term", "source")


def _resolve_source_corpus(
    store: TableStore, table: str, input_dir: str | None
) -> Corpus:
    """Return the corpus to build `table` from, and record in the store whether it comes from external inputs."""
    store.properties[detached_property_key(table)] = bool(input_dir)
    stored_corpus = StoredCorpus(store)
    return (
        DerivedCorpus(InputFolder(store.spark, input_dir), stored_corpus.rules)
        if input_dir
        else stored_corpus
    )


def _parse_and_tokenize_citations(
    records: DataFrame, rules: TextRules, keep_text: bool
) -> DataFrame:
    """Materialize `parse_citations` and `tokenize_documents` in one pass so that a build reads the XML only once."""
    parsed = parse_citations(records, rules, also=["text"])
    if keep_text:
        parsed = parsed.withColumn("whole_text", col("text"))
    return materialize(
        tokenize_documents(parsed, rules.stop_words).withColumnRenamed(
            "whole_text", "text"
        ),
        COMPRESSION_OPTIONS,
    )


def _write_feeds(store: TableStore, inputs: InputFolder, strict: bool) -> DataFrame:
    """Write the four feeds and the lexicon, and return the links whose gene is in the dictionary."""
    run_concurrently(
        store.spark,
        lambda: write_genes(store, inputs, strict),
        lambda: write_gene_info(store, inputs, strict),
        lambda: write_links(store, inputs, CURATED, strict),
        lambda: write_links(store, inputs, MINED, strict),
        lambda: store.replace("word_forms", inputs.word_forms()),
    )
    return StoredCorpus(store).gene_links()


def _write_feed(
    store: TableStore,
    name: str,
    cleaned: DataFrame,
    raw_feed: RawFeed,
    strict: bool,
    part: str = DEFAULT_PARTITION,
) -> DataFrame:
    stored, _ = run_concurrently(
        store.spark,
        lambda: store.replace(name, cleaned, part),
        lambda: quarantine_invalid_rows(store, raw_feed, strict),
    )
    return stored
