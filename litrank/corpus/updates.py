"""Incremental update steps for a stored corpus. The calling job or stream is responsible for committing.

Each step is idempotent and keeps the profile texts and the index in sync. The large tables are
append-only, so write cost scales with the size of the update; `compact` rewrites them on
demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from litrank.corpus.loading import (
    build_article_index,
    build_and_write_index,
    build_and_write_profiles,
    sort_postings_by_term,
    store_article_index,
    write_articles,
    write_descriptions,
    write_length_stats,
    write_postings,
)
from litrank.corpus.stored import REVISION_PROPERTY, SUPERSEDED_PROPERTY, StoredCorpus
from litrank.model import PROFILE_KEY
from litrank.operators.articles import (
    ARTICLE_KEY,
    flatten_abstracts,
    get_latest_article_versions,
)
from litrank.operators.changes import (
    filter_newer_changes,
    get_latest_changes,
    resolve_versions,
    sum_counts,
)
from litrank.operators.indexing import (
    build_postings,
    tokenize_documents,
    sum_profile_lengths,
    count_terms,
)
from litrank.operators.joins import (
    broadcast_if_small,
    build_key_table,
    semi_join,
    replace_by_key,
)
from litrank.operators.profiles import (
    build_empty_chunks,
    link_genes,
    build_profile_keys,
    build_profile_chunks,
    find_unchanged_prefixes,
)
from litrank.session import run_concurrently
from litrank.sources.scratch import (
    COMPRESSION_OPTIONS,
    LARGE_ROW_OPTIONS,
    materialize,
    materialize_all,
    working_space,
)
from litrank.sources.store import TableStore


def apply_profile_changes(store: TableStore, changes: DataFrame) -> None:
    """Apply profile upserts and deletes to the texts and the index. The highest `seq` per profile wins.

    If the store has neither, an index is created. An index-only store retains the changed texts for a later build.
    """
    if (
        store.has("postings")
        or store.has("changed_postings")
        or not store.has("profiles")
    ):
        _index_profile_changes(store, changes)
    if store.has("postings") or store.has("profiles"):
        store.append("changed_profiles", get_latest_changes(changes))
        if store.is_fragmented("changed_profiles"):
            _compact_changed_profiles(store)


def reindex(store: TableStore, input_dir: str | None) -> None:
    """Rebuild the index with `build_and_write_index`, then reapply the stored profile changes."""
    changes = store.read("changed_profiles") if store.has("changed_profiles") else None
    build_and_write_index(store, input_dir)
    if changes is not None:
        apply_profile_changes(store, changes)


def rebuild_article_dependents(store: TableStore) -> None:
    """Rebuild the tables derived from the articles after a full refresh of the article table."""
    dependents = StoredCorpus(store).followers()
    store.forget("article_words", "article_terms")
    if "postings" in dependents:
        reindex(store, None)
    if "profiles" in dependents:
        build_and_write_profiles(store, None)


@contextmanager
def replacing_feeds(store: TableStore) -> Iterator[None]:
    """Update the derived tables after the enclosed block replaces genes, descriptions or links.

    Only changed links are processed, so the cost of a new release scales with the size of its diff.
    """
    old_corpus = StoredCorpus(store)
    snapshot = (
        (old_corpus.genes, link_genes(old_corpus.genes, old_corpus.links()))
        if old_corpus.followers()
        else None
    )
    yield
    write_descriptions(store)
    if snapshot:
        corpus, (old_genes, old_links) = StoredCorpus(store), snapshot
        new_links = link_genes(corpus.genes, corpus.links())
        link_deltas, key_deltas = materialize_all(
            _compute_signed_diff(old_links, new_links),
            _compute_signed_diff(
                build_profile_keys(old_genes), build_profile_keys(corpus.genes)
            ),
        )
        _apply_profile_delta(
            corpus,
            link_deltas,
            _tokenize_linked_articles(corpus, link_deltas),
            key_deltas,
        )


def find_new_articles(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming records by pmid, version and `text`, and return those not already stored."""
    dedup_key = ["pmid", "version", "text"]
    existing = flatten_abstracts(
        semi_join(store.read("articles"), build_key_table(incoming, "pmid", "version"))
    )
    new_ids = (
        incoming.groupBy(*dedup_key)
        .agg(F.min("record_id").alias("record_id"))
        .join(existing, dedup_key, "left_anti")
    )
    return materialize(incoming.join(new_ids, "record_id", "left_semi").drop("text"))


def merge_articles(
    store: TableStore, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the incoming records that become current to the article table. Return (added, superseded)."""
    if store.has("articles"):
        added, superseded = resolve_versions(store.read("articles"), incoming)
    else:
        added = get_latest_article_versions(incoming)
        superseded = incoming.limit(0)
    store.properties[SUPERSEDED_PROPERTY] = True
    return store.add_batch("articles", added), superseded


def propagate_article_changes(
    store: TableStore, added: DataFrame, superseded: DataFrame
) -> DataFrame | None:
    """Update the index and profiles after `merge_articles`. Return the `tf` deltas, or None if there is no index."""
    corpus = StoredCorpus(store)
    if not corpus.require_followers():
        return None
    retractions = _words(corpus, superseded).withColumn("copies", lit(-1))
    words = materialize(
        _words(corpus, added).unionByName(retractions), COMPRESSION_OPTIONS
    )
    if store.has("article_words"):
        for name, df in build_article_index(words.filter(col("copies") > 0)).items():
            store.add_batch(name, df)
    links = semi_join(corpus.links(), build_key_table(words, "pmid"))
    return _apply_profile_delta(
        corpus, materialize(link_genes(corpus.genes, links)), words
    )


def merge_links(store: TableStore, source: str, links: DataFrame) -> DataFrame:
    """Insert and return the links not already stored. `links` must hold the distinct links of one source."""
    link_key = ["pmid", "gene_id"]
    existing = semi_join(store.read("links", source), links.select(*link_key))
    return store.add_batch(
        "links",
        links.join(existing, link_key, "left_anti").select(*links.columns),
        source,
    )


def propagate_new_links(store: TableStore, added: DataFrame) -> None:
    """Update the index and profiles after `merge_links`."""
    corpus = StoredCorpus(store)
    if corpus.require_followers():
        gene_links = materialize(link_genes(corpus.genes, added))
        _apply_profile_delta(
            corpus, gene_links, _tokenize_linked_articles(corpus, gene_links)
        )


def quarantine_citations(store: TableStore, rejected: DataFrame) -> None:
    """Append rejected records to `citation_quarantine`, skipping those already quarantined."""
    if store.has("citation_quarantine"):
        rejected = rejected.join(
            store.read("citation_quarantine"), "record_id", "left_anti"
        )
    store.add_batch("citation_quarantine", rejected)


def remove_superseded_articles(store: TableStore) -> None:
    """Rewrite the article table and the article index, keeping only current rows."""
    corpus = StoredCorpus(store)
    if store.has("article_words"):
        store_article_index(store, corpus.article_words("year"))
    write_articles(store, corpus.article_table(), has_superseded=False)


def compact(store: TableStore) -> None:
    """Merge all updates into the base tables, and each table into one directory. Query results are unchanged.

    The latest change for each replaced or deleted profile is retained so that it overrides late-arriving ones.
    """
    corpus = StoredCorpus(store)

    def compact_articles() -> None:
        if store.properties.get(SUPERSEDED_PROPERTY):
            remove_superseded_articles(store)

    def compact_postings() -> None:
        if store.has("postings") and (
            store.has("posting_deltas") or store.has("indexed_changes")
        ):
            write_postings(store, corpus.article_postings())
            store.forget("posting_deltas")
        if store.has("changed_postings"):
            _compact_changed_postings(store)

    def compact_profiles() -> None:
        if store.has("revised_pieces"):
            store.replace(
                "profiles", corpus.article_profiles(), options=LARGE_ROW_OPTIONS
            )
            store.forget("revised_pieces", "revised_profiles")
        if store.has("changed_profiles"):
            _compact_changed_profiles(store)

    with working_space(store.spark):
        run_concurrently(
            store.spark, compact_articles, compact_postings, compact_profiles
        )
    store.merge_batches()


def _index_profile_changes(store: TableStore, changes: DataFrame) -> None:
    new_changes = get_latest_changes(changes)
    if store.has("indexed_changes"):
        new_changes = filter_newer_changes(new_changes, store.read("indexed_changes"))
    new_changes = materialize(
        tokenize_documents(new_changes, StoredCorpus(store).rules.stop_words)
    )

    def upsert(name: str, updates: DataFrame) -> DataFrame:
        return (
            replace_by_key(store.read(name), new_changes.select(*PROFILE_KEY), updates)
            if store.has(name)
            else updates
        )

    zero_article_count = lit(0).cast("long").alias("n_articles")
    lengths = new_changes.dropna(subset="dl").select(
        *PROFILE_KEY, zero_article_count, col("dl").cast("long")
    )
    postings = count_terms(new_changes, [*PROFILE_KEY, "seq"])
    run_concurrently(
        store.spark,
        lambda: store.append("changed_postings", sort_postings_by_term(postings)),
        lambda: store.replace(
            "indexed_changes",
            upsert("indexed_changes", new_changes.select(*PROFILE_KEY, "seq")),
        ),
        lambda: write_length_stats(store, upsert("profile_lengths", lengths)),
    )
    if store.is_fragmented("changed_postings"):
        _compact_changed_postings(store)


def _compute_signed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two deduplicated tables, with `sign` 1 for added rows and -1 for removed."""
    signed = old.withColumn("sign", lit(-1)).unionByName(new.withColumn("sign", lit(1)))
    return sum_counts(signed, old.columns).filter(col("sign") != 0)


def _words(corpus: StoredCorpus, articles: DataFrame) -> DataFrame:
    return tokenize_documents(
        flatten_abstracts(articles).select(*ARTICLE_KEY, "year", "text"),
        corpus.rules.stop_words,
    )


def _tokenize_linked_articles(corpus: StoredCorpus, gene_links: DataFrame) -> DataFrame:
    return materialize(
        _words(corpus, corpus.article_table(gene_links)), COMPRESSION_OPTIONS
    )


def _apply_profile_delta(
    corpus: StoredCorpus,
    gene_links: DataFrame,
    words: DataFrame,
    key_deltas: DataFrame | None = None,
) -> DataFrame | None:
    """Add linked articles to profiles, or retract them where `copies` or the link's `sign` is negative.

    `key_deltas` holds the added and removed profile keys with their `sign`. Return the `tf` deltas, or None
    if there is no index.
    """
    dependents = corpus.followers()
    with working_space(corpus.spark):
        deltas, _ = run_concurrently(
            corpus.spark,
            lambda: (
                _apply_index_delta(corpus, gene_links, words, key_deltas)
                if "postings" in dependents
                else None
            ),
            lambda: (
                _rewrite_profile_texts(corpus, gene_links, words, key_deltas)
                if "profiles" in dependents
                else None
            ),
        )
    return deltas


def _apply_index_delta(
    corpus: StoredCorpus,
    gene_links: DataFrame,
    words: DataFrame,
    key_deltas: DataFrame | None,
) -> DataFrame:
    """Write posting deltas and updated lengths, skipping replaced profiles, which no longer derive from articles."""
    store = corpus.store
    active_links = corpus.without_changed_profiles(gene_links)
    postings = build_postings(active_links, words).filter(col("tf") != 0)
    lengths = sum_counts(
        corpus.profile_lengths().unionByName(sum_profile_lengths(active_links, words)),
        PROFILE_KEY,
    )
    if key_deltas is not None:
        signed_lengths = lengths.join(
            corpus.without_changed_profiles(key_deltas), PROFILE_KEY, "full"
        ).fillna(0)
        lengths = signed_lengths.filter(col("sign") >= 0).drop("sign")
    deltas, _ = run_concurrently(
        store.spark,
        lambda: store.add_batch("posting_deltas", sort_postings_by_term(postings)),
        lambda: write_length_stats(store, lengths),
    )
    return deltas


def _rewrite_profile_texts(
    corpus: StoredCorpus,
    gene_links: DataFrame,
    words: DataFrame,
    key_deltas: DataFrame | None,
) -> None:
    """Rewrite the chunks of each affected profile, starting at the first chunk that an article change shifts."""
    store = corpus.store
    changes = gene_links.join(words, "pmid", "left_semi").select(*PROFILE_KEY, "pmid")
    if key_deltas is not None:
        changes = changes.unionByName(
            key_deltas.select(*PROFILE_KEY, lit(0).alias("pmid"))
        )
    affected_profiles = materialize(
        changes.groupBy(*PROFILE_KEY).agg(F.min("pmid").alias("changed_pmid"))
    )
    if affected_profiles.isEmpty():
        return

    genes = materialize(corpus.genes.join(affected_profiles, "symbol"))
    links = materialize(corpus.links().join(genes, ["source", "gene_id"]))
    articles = corpus.article_table(links)
    prefixes = materialize(
        find_unchanged_prefixes(
            links.filter(col("pmid") < col("changed_pmid")), articles
        )
    )
    rewrite_offsets = materialize(
        affected_profiles.join(prefixes, PROFILE_KEY, "left").fillna(0)
    )

    suffix_links = links.join(
        rewrite_offsets.select(*PROFILE_KEY, "next_pmid", "n_earlier"), PROFILE_KEY
    )
    suffix_links = suffix_links.filter(col("pmid") >= col("next_pmid"))
    texts = materialize(
        flatten_abstracts(corpus.article_table(suffix_links)).select("pmid", "text"),
        COMPRESSION_OPTIONS,
    )
    remaining_keys = genes.select(*PROFILE_KEY).distinct()
    chunks = build_profile_chunks(suffix_links, texts).unionByName(
        build_empty_chunks(remaining_keys, suffix_links, texts)
    )

    store.properties[REVISION_PROPERTY] = revision = (
        store.properties.get(REVISION_PROPERTY, 0) + 1
    )
    revision_markers = rewrite_offsets.select(
        *PROFILE_KEY, "n_kept", lit(revision).alias("revision")
    )
    store.add_batch("revised_profiles", revision_markers)
    new_chunks = chunks.join(broadcast_if_small(revision_markers), PROFILE_KEY).filter(
        col("piece") > col("n_kept")
    )
    store.add_batch(
        "revised_pieces", new_chunks.drop("n_kept"), options=LARGE_ROW_OPTIONS
    )


def _compact_changed_postings(store: TableStore) -> None:
    store.replace(
        "changed_postings",
        sort_postings_by_term(StoredCorpus(store).changed_postings()),
    )


def _compact_changed_profiles(store: TableStore) -> None:
    store.replace(
        "changed_profiles", get_latest_changes(store.read("changed_profiles"))
    )
