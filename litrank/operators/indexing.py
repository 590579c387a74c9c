"""Build the inverted index of gene profiles.

Every article's text ends in a space, so a profile's term counts are the sums of its articles'
counts. Each article is tokenized once, and a profile's full text never has to be assembled.

`by` lists article columns that group the articles into separately indexed collections. A link with
a `sign` of -1 subtracts its article from the counts, as does an article with negative `copies`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    nullif,
    pmod,
    spark_partition_id,
    split,
    try_divide,
)

from litrank.functions.text import STOP_WORDS, terms
from litrank.model import POSTING_KEY, PROFILE_KEY
from litrank.operators.joins import (
    broadcast_if_small,
    find_skewed_articles,
    fill_missing_sources,
    join_by_article,
)
from litrank.operators.profiles import build_profile_keys
from litrank.operators.word_counts import count_lemmas_in_runs
from litrank.session import compute_task_count
from litrank.sources.scratch import materialize

# A word count task holds up to one entry per word, so limiting the words per task bounds its memory use.
WORDS_PER_TASK = 1_500_000


def tokenize_documents(
    documents: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
    vocabulary: Sequence[str] | None = None,
) -> DataFrame:
    """Replace `text` with `words`, `dl` (document length in terms) and `copies` (the row's multiplicity).

    `words` is a space-delimited string of terms, which is several times smaller to shuffle than an array.
    If `vocabulary` is given, `words` keeps only those terms, while `dl` still counts all of them.
    """
    tokenized = documents.withColumn("words", terms("text", stop_words)).drop("text")
    tokens = (
        col("words")
        if vocabulary is None
        else F.filter("words", lambda term: term.isin(list(vocabulary)))
    )
    return tokenized.withColumns(
        {"words": array_join(tokens, " "), "dl": array_size("words"), "copies": lit(1)}
    )


def split_words(words: Column | str = "words") -> Column:
    """Split the `words` string from `tokenize_documents` into an array of terms, or null if it is empty."""
    return split(nullif(words, lit("")), " ")


def explode_terms(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode tokenized documents into one (*keys, term, tf) row per occurrence, for the caller to aggregate."""
    return documents.select(
        *keys, explode(split_words()).alias("term"), col("copies").alias("tf")
    )


def count_terms(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (*keys, term, tf) for tokenized documents, summing over rows with the same keys."""
    return _sum_terms(explode_terms(documents, keys), keys)


def count_terms_by_article(articles: DataFrame) -> DataFrame:
    """Count terms per pmid, after repartitioning the articles into a task count based on their total words.

    Only the counts of skewed articles, whose records span multiple partitions, are shuffled.
    """
    n_tasks = compute_task_count(
        articles.sparkSession, articles.agg(F.sum("dl")).first()[0], WORDS_PER_TASK
    )
    skewed_pmids = broadcast_if_small(materialize(find_skewed_articles(articles)))
    unskewed = articles.join(skewed_pmids, "pmid", "left_anti").repartition(
        n_tasks, "pmid"
    )
    skewed = articles.join(skewed_pmids, "pmid", "left_semi").repartition(
        n_tasks, "record_id"
    )
    return count_terms(unskewed, ["pmid"]).unionByName(count_terms(skewed, ["pmid"]))


def join_linked_words(
    gene_links: DataFrame, articles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (*by, source, symbol, pmid, words, copies) per link, merging duplicates of skewed articles first."""
    return _join_words_to_links(_with_sign(gene_links), articles, by).drop("offset")


def partition_words_by_profile(
    gene_links: DataFrame, articles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like `join_linked_words`, but co-locate each profile's rows so counts are aggregated before the shuffle.

    The narrow link rows are range-partitioned evenly, and each article's words are then sent to the partitions
    of its links. A small profile stays in one partition, while a hot one spans several. Records of skewed
    articles are distributed across all partitions. Adds `task`, the partition id, and `is_whole`, which is
    true if that partition holds all rows of the profile.
    """
    n_words = articles.agg(avg("dl") * gene_links.count()).first()[0]
    n_tasks = compute_task_count(articles.sparkSession, n_words, WORDS_PER_TASK)
    range_partitioned = _with_sign(gene_links).repartitionByRange(
        n_tasks, "symbol", "source", "pmid"
    )
    links = materialize(range_partitioned.withColumn("range", spark_partition_id()))
    flagged = links.join(
        broadcast_if_small(_find_unsplit_profiles(links, articles)), PROFILE_KEY, "left"
    )
    linked = _join_words_to_links(flagged.fillna({"is_whole": False}), articles, by)
    with_task_id = linked.withColumn(
        "task", pmod(col("range") + col("offset"), lit(n_tasks)).cast("int")
    )
    repartitioned = with_task_id.drop("range", "offset").repartitionById(
        n_tasks, "task"
    )
    return repartitioned.sortWithinPartitions("symbol", "source", *by)


def count_by_profile(
    gene_links: DataFrame,
    articles: DataFrame,
    count_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per (*by, source, symbol) with `count_fn`, which sums `explode_terms` rows by the given keys.

    Profiles contained in a single partition are aggregated locally. Only split profiles' counts are shuffled.
    """
    linked = partition_words_by_profile(gene_links, articles, by)
    key = [*by, *PROFILE_KEY]
    local_counts = count_fn(
        explode_terms(linked.filter("is_whole"), ["task", *key]), ["task", *key]
    ).drop("task")
    return local_counts.unionByName(
        count_fn(explode_terms(linked.filter(~col("is_whole")), key), key)
    )


def count_lemmas_by_profile(
    gene_links: DataFrame,
    articles: DataFrame,
    forms: Broadcast[pa.Table],
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize (*by, source, symbol, lemma, tf) for the words in `forms`, re-aggregating only split profiles."""
    key = [*by, *PROFILE_KEY]
    counts = materialize(
        count_lemmas_in_runs(
            partition_words_by_profile(gene_links, articles, by),
            [*key, "is_whole"],
            forms,
        )
    )
    merged = (
        counts.filter(~col("is_whole"))
        .groupBy(*key, "lemma")
        .agg(F.sum("tf").alias("tf"))
    )
    return counts.filter("is_whole").drop("is_whole").unionByName(materialize(merged))


def build_postings(gene_links: DataFrame, articles: DataFrame) -> DataFrame:
    """Build (source, symbol, term, tf) postings from tokenized articles."""
    return count_by_profile(gene_links, articles, _sum_terms)


def compute_document_lengths(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (*keys, n_articles, dl): the number of tokenized documents and their total terms for each key."""
    return documents.groupBy(*keys).agg(
        F.sum("copies").alias("n_articles"),
        F.sum(col("copies") * col("dl")).alias("dl"),
    )


def sum_profile_lengths(
    gene_links: DataFrame, articles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (*by, source, symbol, n_articles, dl) for the profiles that have articles."""
    linked = _with_sign(gene_links).join(
        compute_document_lengths(articles, [*by, "pmid"]), "pmid"
    )
    sums = (F.sum(col(name) * col("sign")).alias(name) for name in ("n_articles", "dl"))
    return linked.groupBy(*by, *PROFILE_KEY).agg(*sums)


def compute_all_profile_lengths(
    genes: DataFrame, gene_links: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return `sum_profile_lengths` for every symbol in both sources, with zeros for profiles without articles."""
    return (
        build_profile_keys(genes)
        .join(sum_profile_lengths(gene_links, articles), PROFILE_KEY, "left")
        .fillna(0)
    )


def compute_source_statistics(lengths: DataFrame) -> DataFrame:
    """Return (source, n_profiles, n_terms, avgdl) for both sources, computed over non-empty profiles."""
    totals = (
        lengths.filter(col("dl") > 0)
        .groupBy("source")
        .agg(count("*").alias("n_profiles"), F.sum("dl").alias("n_terms"))
    )
    return fill_missing_sources(totals).withColumn(
        "avgdl", try_divide("n_terms", "n_profiles")
    )


def add_tfidf_weights(postings: DataFrame) -> DataFrame:
    """Add `weight` = tf * ln(N / df), with N and df computed per source. `postings` is read three times."""
    profile_counts = postings.groupBy("source").agg(
        count_distinct("symbol").alias("n_profiles")
    )
    doc_frequencies = postings.groupBy("source", "term").agg(count("*").alias("df"))
    idf = doc_frequencies.join(profile_counts, "source").select(
        "source", "term", log(col("n_profiles") / col("df")).alias("idf")
    )
    with_idf = postings.join(materialize(idf), ["term", "source"])
    return with_idf.select(*POSTING_KEY, "tf", (col("tf") * col("idf")).alias("weight"))


def _sum_terms(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*keys, "term").agg(F.sum("tf").alias("tf"))


def _find_unsplit_profiles(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Materialize (source, symbol, is_whole) for profiles in a single `range` partition with no skewed articles."""
    flagged = links.join(
        find_skewed_articles(articles).withColumn("is_crowded", lit(True)),
        "pmid",
        "left",
    )
    is_unsplit = (F.min("range") == F.max("range")) & (count("is_crowded") == 0)
    return materialize(
        flagged.groupBy(*PROFILE_KEY)
        .agg(is_unsplit.alias("is_whole"))
        .filter("is_whole")
    )


def _join_words_to_links(
    signed_links: DataFrame, articles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join article words to links, adding an `offset` that salts skewed articles' records and is otherwise 0."""
    content_cols = [*by, "pmid", "words"]

    def merge_duplicates(records: DataFrame) -> DataFrame:
        merged = records.groupBy(*content_cols).agg(F.sum("copies").alias("copies"))
        return merged.withColumn("offset", F.hash("words").cast("long"))

    non_empty = articles.filter(col("words") != "").select(
        *content_cols, "copies", lit(0).alias("offset")
    )
    linked = join_by_article(
        non_empty, signed_links, counted=articles, merge=merge_duplicates
    )
    return linked.withColumn("copies", col("copies") * col("sign")).drop("sign")


def _with_sign(gene_links: DataFrame) -> DataFrame:
    return gene_links.select(
        *PROFILE_KEY,
        "pmid",
        "sign" if "sign" in gene_links.columns else lit(1).alias("sign"),
    )
