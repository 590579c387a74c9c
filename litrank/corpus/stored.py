"""A persisted corpus that is built once and read many times.

Updates don't rewrite the articles or the postings. They write small incremental tables, which the methods
here merge with the base tables on read:

- `articles` and `article_words` may contain superseded versions after an update;
- `posting_deltas` contains the signed deltas to `postings` from new citations and links;
- `revised_pieces` contains the profile chunks rebuilt by those updates. `revised_profiles` records how many
  leading chunks each revision kept, and masks the older chunks after them;
- `changed_postings` contains the terms of replaced profiles. `indexed_changes` records the active change
  for each profile, and masks that profile's rows in `postings`;
- `changed_profiles` contains the replacements and deletions to apply to `profiles`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
)

from litrank.corpus.base import Corpus
from litrank.functions.text import term_bucket
from litrank.model import POSTING_KEY, PROFILE_KEY, SOURCES, TextRules
from litrank.operators.articles import (
    ARTICLE_KEY,
    flatten_abstracts,
    get_latest_article_versions,
)
from litrank.operators.changes import (
    apply_deltas,
    compute_tf_changes,
    get_latest_changes,
)
from litrank.operators.indexing import tokenize_documents
from litrank.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    fill_missing_sources,
    build_key_table,
    semi_join,
    replace_by_key,
    union_all,
)
from litrank.operators.keywords import Keywords
from litrank.operators.scoring import LemmaIndex
from litrank.session import empty_table
from litrank.sources.layouts import TABLE_SCHEMAS
from litrank.sources.scratch import materialize
from litrank.sources.store import TableStore

RULES_PROPERTY = "text_rules"
SUPERSEDED_PROPERTY = "has_superseded_articles"
REVISION_PROPERTY = "profile_revision"
BUCKETS_PROPERTY = "n_term_buckets"

# Maps each table derived from genes, links and articles to the job that builds it.
BUILD_JOB_BY_TABLE = {"postings": "build_index", "profiles": "build_profiles"}

RowFilter = Callable[[DataFrame], DataFrame]


def detached_property_key(table: str) -> str:
    """Return the property key that marks a table as built directly from an input folder."""
    return f"{table}_built_from_inputs"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredCorpus(Corpus):
    """A corpus for repeated searches. A search reads the postings of its keywords without scanning articles."""

    def __init__(self, store: TableStore):
        saved_rules = store.properties.get(RULES_PROPERTY)
        rules = (
            TextRules(tuple(saved_rules["stop_words"]), saved_rules["full_titles"])
            if saved_rules
            else TextRules()
        )
        super().__init__(store.spark, rules)
        self.store = store

    @property
    def genes(self) -> DataFrame:
        return self.store.read("genes")

    @property
    def gene_info(self) -> DataFrame:
        return self.store.read("gene_info")

    @property
    def descriptions(self) -> DataFrame:
        return self.store.read("descriptions")

    @property
    def lexicon(self) -> DataFrame:
        if self.store.has("word_forms"):
            return self.store.read("word_forms")
        return empty_table(self.spark, TABLE_SCHEMAS["word_forms"])

    def links(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        return self.store.read("links").filter(col("source").isin(*sources))

    def followers(self) -> list[str]:
        """Return the `BUILD_JOB_BY_TABLE` tables built from this corpus's own, which allow incremental updates."""
        return [
            name
            for name in BUILD_JOB_BY_TABLE
            if self.store.has(name)
            and not self.store.properties.get(detached_property_key(name))
        ]

    def require_followers(self) -> list[str]:
        """Return `followers`, raising if any existing derived table cannot be updated incrementally."""
        for name, job in BUILD_JOB_BY_TABLE.items():
            if self.store.has(name) and name not in self.followers():
                raise ValueError(
                    f"{name} wasn't built from this corpus's tables; run {job} without an input folder"
                )
        return self.followers()

    def article_table(self, pmids: DataFrame | None = None) -> DataFrame:
        """Return the latest versions of the stored articles with all columns, optionally filtered to `pmids`."""
        versions = self.store.read("articles")
        if pmids is not None:
            versions = semi_join(versions, build_key_table(pmids, "pmid"))
        return self._current(versions)

    def articles(self, *columns: str) -> DataFrame:
        return flatten_abstracts(self.article_table()).select(*ARTICLE_KEY, *columns)

    def article_profiles(self) -> DataFrame:
        """Return (source, symbol, piece, n_articles, text) as built from articles, before profile replacements."""
        base_profiles = self.store.read("profiles")
        if not self.store.has("revised_pieces"):
            return base_profiles
        chunks = base_profiles.withColumn("revision", lit(0)).unionByName(
            self.store.read("revised_pieces")
        )
        revisions = broadcast_if_small(self.store.read("revised_profiles"))
        superseded_conditions = [
            revisions["revision"] > chunks["revision"],
            revisions["n_kept"] < chunks["piece"],
        ]
        key_conditions = [revisions[name] == chunks[name] for name in PROFILE_KEY]
        return chunks.join(
            revisions, key_conditions + superseded_conditions, "left_anti"
        ).drop("revision")

    def revised_since(self, snapshot: StoredCorpus) -> DataFrame:
        """Return the (source, symbol) of profiles whose chunks were rewritten since an uncompacted `snapshot`."""
        if not self.store.has("revised_profiles"):
            return empty_table(self.spark, "source string, symbol string")
        is_newer = col("revision") > snapshot.store.properties.get(REVISION_PROPERTY, 0)
        return self.store.read("revised_profiles").filter(is_newer).select(*PROFILE_KEY)

    def profiles(self) -> DataFrame:
        """Return (source, symbol, piece, n_articles, text, seq). A replaced profile is one chunk with `seq` set."""
        base_profiles = self.article_profiles().withColumn(
            "seq", lit(None).cast("long")
        )
        if not self.store.has("changed_profiles"):
            return base_profiles
        changes = get_latest_changes(self.store.read("changed_profiles"))
        replacements = changes.dropna(subset="text").withColumns(
            {"piece": lit(1), "n_articles": lit(0)}
        )
        return replace_by_key(
            base_profiles,
            broadcast_if_small(changes.select(*PROFILE_KEY)),
            replacements,
        )

    def changed_postings(self) -> DataFrame:
        """Return (source, symbol, term, tf, seq) for the active profile changes."""
        changes = broadcast_if_small(self.store.read("indexed_changes"))
        active_postings = self.store.read("changed_postings").join(
            changes, [*PROFILE_KEY, "seq"], "left_semi"
        )
        return active_postings.select(*POSTING_KEY, "tf", "seq")

    def article_postings(
        self, row_filter: RowFilter = _identity, terms: DataFrame | None = None
    ) -> DataFrame:
        """Return (source, symbol, term, tf) for the profiles that have not been replaced or deleted.

        `row_filter` selects the required keys from each stored table before the deltas are applied. If it
        keeps only certain terms, pass them as `terms` to prune the other buckets.
        """
        postings = row_filter(self._built_postings(terms))
        if self.store.has("posting_deltas"):
            postings = apply_deltas(
                postings,
                row_filter(self.store.read("posting_deltas")),
                all_terms=terms is None,
            )
        return self.without_changed_profiles(postings)

    def postings_changed_by(self, deltas: DataFrame) -> DataFrame:
        """Run `compute_tf_changes` for the latest batch of `posting_deltas`.

        Postings are prefiltered by the batch's keys if those are small enough to broadcast, otherwise by its terms.
        """
        delta_keys = deltas.select(*POSTING_KEY)
        postings_and_deltas = self._built_postings(None).unionByName(
            self.store.read("posting_deltas")
        )
        filter_keys = (
            delta_keys
            if fits_broadcast(delta_keys)
            else build_key_table(deltas, "term")
        )
        return compute_tf_changes(semi_join(postings_and_deltas, filter_keys), deltas)

    def without_changed_profiles(self, rows: DataFrame) -> DataFrame:
        """Drop the rows of profiles that an indexed change has replaced or deleted."""
        if not self.store.has("indexed_changes"):
            return rows
        return rows.join(
            broadcast_if_small(self.store.read("indexed_changes")),
            PROFILE_KEY,
            "left_anti",
        )

    def all_postings(
        self, row_filter: RowFilter = _identity, terms: DataFrame | None = None
    ) -> DataFrame:
        """Return `postings`, including rows that a profile change added under a source that isn't searched."""
        if not self.store.has("changed_postings"):
            return self.article_postings(row_filter, terms)
        changed = row_filter(self.changed_postings().drop("seq"))
        return (
            self.article_postings(row_filter, terms).unionByName(changed)
            if self.store.has("postings")
            else changed
        )

    def postings(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        return self.all_postings().filter(col("source").isin(*sources))

    def profile_lengths(self) -> DataFrame:
        return self.store.read("profile_lengths")

    def vocabulary(self) -> DataFrame:
        return self.postings().select("source", "term").distinct()

    def lemma_postings(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> DataFrame:
        def filter_by_keywords(postings: DataFrame) -> DataFrame:
            filtered = postings.filter(
                keywords.scan_filter & col("source").isin(*sources)
            )
            if (
                self.store.has("posting_deltas")
                and keywords.literal_terms is None
                and keywords.are_few
            ):
                return filtered.join(broadcast(keywords.forms), "term", "left_semi")
            return filtered

        return keywords.count_lemmas(
            self.all_postings(filter_by_keywords, keywords.forms), PROFILE_KEY
        )

    def lemma_index(
        self, keywords: Keywords, sources: Sequence[str] = SOURCES
    ) -> LemmaIndex:
        source_filter = col("source").isin(*sources)
        lengths = self.profile_lengths().filter(source_filter).drop("n_articles")
        statistics = self.store.read("corpus_stats").filter(
            source_filter & (col("n_profiles") > 0)
        )
        sizes = statistics.select(
            "source", col("n_profiles").alias("n_documents"), "avgdl"
        )
        return LemmaIndex(
            materialize(self.lemma_postings(keywords, sources)),
            lengths,
            known_sizes=sizes,
        )

    def table_sizes(self) -> DataFrame:
        """Return (table_name, source, n_rows) for the main stored tables. Tables without a source use 'all'."""
        readers = {
            "genes": lambda: self.genes,
            "gene_info": lambda: self.gene_info,
            "articles": self.article_table,
            "links": self.links,
            "profiles": self.profiles,
            "postings": self.postings,
            "profile_lengths": self.profile_lengths,
            "corpus_stats": lambda: self.store.read("corpus_stats"),
        }
        row_counts = (
            self._sizes(name, read())
            for name, read in readers.items()
            if self.store.has(name)
        )
        return union_all(
            [
                empty_table(
                    self.spark, "table_name string, source string, n_rows long"
                ),
                *row_counts,
            ]
        )

    def _built_postings(self, terms: DataFrame | None) -> DataFrame:
        postings = self.store.read("postings")
        n_buckets = self.store.properties.get(BUCKETS_PROPERTY)
        if n_buckets and terms is not None:
            buckets = terms.select(term_bucket(n_buckets)).distinct().collect()
            postings = postings.filter(
                col("bucket").isin([bucket for (bucket,) in buckets])
            )
        return postings.drop("bucket")

    def _cut_articles(
        self, columns: Sequence[str], only: Sequence[str] | None
    ) -> DataFrame:
        """Read the tokens stored by the index build, if any. Terms in `only` are looked up without reading text."""
        if not self.store.has("article_words"):
            return materialize(
                tokenize_documents(
                    self.articles("text", *columns), self.rules.stop_words, only
                )
            )
        articles = self._current(self.store.read("article_words"))
        if only is not None:
            terms_by_article = (
                self.store.read("article_terms")
                .filter(col("term").isin(list(only)))
                .groupBy(*ARTICLE_KEY)
            )
            words = terms_by_article.agg(
                array_join(sort_array(collect_list("term")), " ").alias("words")
            )
            articles = (
                articles.drop("words")
                .join(words, list(ARTICLE_KEY), "left")
                .fillna({"words": ""})
            )
        return articles.select(
            *ARTICLE_KEY, *columns, "words", "dl", lit(1).alias("copies")
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        return (
            get_latest_article_versions(versions)
            if self.store.properties.get(SUPERSEDED_PROPERTY)
            else versions
        )

    def _sizes(self, name: str, rows: DataFrame) -> DataFrame:
        if "source" in rows.columns:
            counts = fill_missing_sources(rows.groupBy("source").count())
        else:
            counts = rows.groupBy().count().withColumn("source", lit("all"))
        return counts.select(
            lit(name).alias("table_name"), "source", col("count").alias("n_rows")
        )
