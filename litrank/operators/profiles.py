"""Build gene profiles: the concatenated text of each gene's linked articles, per link source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from litrank.model import PROFILE_KEY, SOURCES
from litrank.operators.joins import (
    broadcast_if_small,
    explode_literals,
    join_by_article,
)
from litrank.operators.numbering import number_rows
from litrank.session import compute_task_count
from litrank.sources.scratch import COMPRESSION_OPTIONS, materialize

ARTICLES_PER_CHUNK = 1000
TEXT_BYTES_PER_TASK = 64 << 20


def link_genes(genes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (source, symbol, gene_id, pmid) for links whose gene is in the gene dictionary."""
    return links.join(genes, "gene_id").select(*PROFILE_KEY, "gene_id", "pmid")


def exclude_bulk_articles(links: DataFrame, max_genes: int) -> DataFrame:
    """Drop the links of articles that are linked to more than `max_genes` genes in that source."""
    bulk_articles = materialize(
        links.groupBy("pmid", "source").count().filter(col("count") > max_genes)
    )
    return links.join(bulk_articles, ["pmid", "source"], "left_anti")


def build_profile_keys(genes: DataFrame) -> DataFrame:
    """Return (source, symbol) for all profiles. Every symbol has one per source, even if it is empty."""
    return explode_literals(
        genes.select("symbol").distinct(), "source", SOURCES
    ).select(*PROFILE_KEY)


def build_profile_chunks(
    gene_links: DataFrame, articles: DataFrame, piece_size: int | None = None
) -> DataFrame:
    """Return (source, symbol, piece, n_articles, text) for the profiles that have articles.

    A profile concatenates its article texts, ordered by pmid and then text. Its size is unbounded, so it
    is split into chunks of `piece_size` articles. Only narrow rows are numbered; the text is then shuffled
    once, to its chunk. If the links have an `n_earlier` column, numbering resumes after that many articles.
    """
    texts = _with_text_ordinal(articles.select("pmid", "text"))
    n_earlier = (
        "n_earlier" if "n_earlier" in gene_links.columns else lit(0).alias("n_earlier")
    )
    entries = join_by_article(
        texts.select("pmid", "ordinal"),
        gene_links.select(*PROFILE_KEY, "pmid", n_earlier),
    )
    numbered = number_rows(entries, PROFILE_KEY, ["pmid", "ordinal"], "position")
    chunk_number = ceil(
        (col("n_earlier") + col("position")) / (piece_size or ARTICLES_PER_CHUNK)
    ).cast("int")
    estimated_bytes = articles.agg(
        avg(octet_length("text")) * numbered.count()
    ).first()[0]
    sorted_texts = sort_array(collect_list(struct("position", "text")))
    return (
        numbered.join(texts, ["pmid", "ordinal"])
        .select(*PROFILE_KEY, chunk_number.alias("piece"), "position", "text")
        .repartition(
            compute_task_count(
                articles.sparkSession, estimated_bytes, TEXT_BYTES_PER_TASK
            ),
            "symbol",
            "piece",
        )
        .groupBy(*PROFILE_KEY, "piece")
        .agg(
            count("*").cast("int").alias("n_articles"),
            array_join(sorted_texts["text"], "").alias("text"),
        )
    )


def build_empty_chunks(
    profile_keys: DataFrame, gene_links: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return one empty chunk for each profile in `profile_keys` that has no articles."""
    non_empty_keys = (
        gene_links.join(articles.select("pmid").distinct(), "pmid", "left_semi")
        .select(*PROFILE_KEY)
        .distinct()
    )
    empty_chunk_cols = {"piece": lit(1), "n_articles": lit(0), "text": lit("")}
    return profile_keys.join(non_empty_keys, PROFILE_KEY, "left_anti").withColumns(
        empty_chunk_cols
    )


def build_profiles(
    genes: DataFrame,
    gene_links: DataFrame,
    articles: DataFrame,
    piece_size: int | None = None,
) -> DataFrame:
    """Return the `build_profile_chunks` output plus one empty chunk per symbol and source without articles."""
    empty_chunks = build_empty_chunks(build_profile_keys(genes), gene_links, articles)
    return build_profile_chunks(gene_links, articles, piece_size).unionByName(
        empty_chunks
    )


def find_unchanged_prefixes(earlier_links: DataFrame, articles: DataFrame) -> DataFrame:
    """Find where to resume an incremental rebuild of each profile, given the links before its first change.

    Returns (source, symbol, n_kept, next_pmid, n_earlier): the number of chunks retained, the pmid of the next
    chunk's first record, and the number of articles with a lower pmid. Profiles that retain no chunk are omitted.
    """
    entries = join_by_article(
        articles.select("pmid", "record_id"), earlier_links.select(*PROFILE_KEY, "pmid")
    )
    n_kept_chunks = floor((count("*") - 1) / ARTICLES_PER_CHUNK).alias("n_kept")
    multi_chunk_profiles = materialize(
        entries.groupBy(*PROFILE_KEY).agg(n_kept_chunks).filter(col("n_kept") > 0)
    )
    numbered = number_rows(
        entries.join(multi_chunk_profiles, PROFILE_KEY),
        PROFILE_KEY,
        ["pmid"],
        "position",
    )
    pmid_ranges = numbered.groupBy(
        *PROFILE_KEY, "n_kept", col("pmid").alias("next_pmid")
    ).agg((F.min("position") - 1).alias("n_earlier"), F.max("position").alias("last"))
    n_kept_articles = col("n_kept") * ARTICLES_PER_CHUNK
    return pmid_ranges.filter(
        (col("n_earlier") <= n_kept_articles) & (col("last") > n_kept_articles)
    ).drop("last")


def _with_text_ordinal(texts: DataFrame) -> DataFrame:
    """Add an `ordinal` that orders the texts within each pmid. Only pmids with multiple texts are shuffled to sort them."""
    duplicate_pmids = broadcast_if_small(
        materialize(
            texts.groupBy("pmid").count().filter(col("count") > 1).select("pmid")
        )
    )
    range_partitioned = texts.join(
        duplicate_pmids, "pmid", "left_semi"
    ).repartitionByRange("pmid", "text")
    multi_text_rows = range_partitioned.sortWithinPartitions("pmid", "text").withColumn(
        "ordinal", monotonically_increasing_id()
    )
    single_text_rows = texts.join(duplicate_pmids, "pmid", "left_anti").withColumn(
        "ordinal", lit(0).cast("long")
    )
    return single_text_rows.unionByName(
        materialize(multi_text_rows, COMPRESSION_OPTIONS)
    )
