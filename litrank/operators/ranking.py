"""Turn scored profiles into a ranked list of genes.

A hit is a scored profile joined to each id of its symbol and each description of that id. That
join fans out both of a gene's profiles equally, so it changes neither their maximum nor their mean
score. Genes are therefore aggregated and ranked first, and descriptions are joined last.

`search_cols` lists the columns that identify a search; it is empty for a single search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from litrank.functions.bm25 import integer_divide
from litrank.functions.text import list_entries
from litrank.model import RESULT_COLUMNS, SOURCES
from litrank.operators.numbering import number_by_score
from litrank.sources.outputs import JSON_OPTIONS
from litrank.sources.scratch import materialize

RESULT_ORDER = ("gn", "sourcetype", "nbkid", "title")


def select_sources(source_type: str | None) -> tuple[str, ...]:
    """Return the source whose label exactly matches `source_type`, or both sources otherwise."""
    return (source_type,) if source_type in SOURCES else SOURCES


def requested_sources(source_type: Column) -> Column:
    """Return the sources selected by each request; the column equivalent of `select_sources`."""
    return when(source_type.isin(*SOURCES), array(source_type)).otherwise(
        lit(list(SOURCES))
    )


def explode_gene_lists(requests: DataFrame) -> DataFrame:
    """Explode each request's `genes` into distinct (request_id, symbol) rows, preserving the original spelling."""
    return requests.select(
        "request_id", explode(list_entries("genes")).alias("symbol")
    ).distinct()


def normalize_gene_list(raw_list: Column | str) -> Column:
    """Lowercase, deduplicate and sort a raw gene list. Searches ignore case, duplicates and order."""
    return sort_array(
        array_distinct(transform(list_entries(raw_list), lambda entry: lower(entry)))
    )


def filter_by_gene_list(df: DataFrame, genes: str | Sequence[str] | None) -> DataFrame:
    """Keep rows whose `symbol` is in `genes`, ignoring case. A list with no entries keeps all rows."""
    if not genes:
        return df
    raw_list = genes if isinstance(genes, str) else "\n".join(genes)
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    entries = single_row_df.select(
        explode(normalize_gene_list(lit(raw_list))).alias("entry")
    )
    if entries.isEmpty():
        return df
    return df.join(entries, lower("symbol") == col("entry"), "left_semi")


def describe_genes(genes: DataFrame, gene_info: DataFrame) -> DataFrame:
    """Return (symbol, nbkid, title) for each gene id and description. Genes without a description cannot be hits."""
    gene_id_str = col("gene_id").cast("string").alias("nbkid")
    return genes.join(gene_info, "gene_id").select(
        "symbol", gene_id_str, col("description").alias("title")
    )


def pivot_scores_by_source(
    scores: DataFrame, search_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot (*search_cols, source, symbol, rank) to one row per gene, with a score column named after each source."""
    score_cols = (
        F.max(when(col("source") == source, col("rank"))).alias(source)
        for source in SOURCES
    )
    return scores.groupBy(*search_cols, "symbol").agg(*score_cols)


def n_matching_sources() -> Column:
    """Count the sources with a non-null score in a `pivot_scores_by_source` row."""
    return sum(col(source).isNotNull().cast("int") for source in SOURCES)


def add_gene_score_stats(gene_scores: DataFrame) -> DataFrame:
    """Add `max_rank` and `avg_rank` (the truncated mean over matching sources) to `pivot_scores_by_source` rows."""
    mean_score = integer_divide(
        sum(zeroifnull(source) for source in SOURCES), n_matching_sources()
    )
    return gene_scores.withColumns(
        {"max_rank": greatest(*SOURCES), "avg_rank": mean_score.cast("int")}
    )


def number_genes(gene_stats: DataFrame, search_cols: Sequence[str] = ()) -> DataFrame:
    """Add the result position `gn` for one or a few searches, partitioning each search by score."""
    return number_by_score(
        materialize(gene_stats), search_cols, "max_rank", _tie_breakers(), "gn"
    )


def number_genes_per_search(
    gene_stats: DataFrame, search_cols: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Add the result position `gn` for many searches. Each window has at most one narrow row per dictionary gene."""
    position = row_number().over(
        Window.partitionBy(*search_cols).orderBy(desc("max_rank"), *_tie_breakers())
    )
    ranked_genes = gene_stats.withColumn("gn", position)
    if limit is not None:
        ranked_genes = ranked_genes.filter(col("gn") <= limit)
    return ranked_genes.withColumn("gn", col("gn").cast("long"))


def explode_sources(gene_stats: DataFrame) -> DataFrame:
    """Explode each gene into one row per matching source, adding `source` and `rank`."""
    source_scores = array(
        *(
            struct(lit(source).alias("source"), col(source).alias("rank"))
            for source in SOURCES
        )
    )
    return gene_stats.select("*", inline(source_scores)).filter(col("rank").isNotNull())


def get_best_source_rows(gene_stats: DataFrame) -> DataFrame:
    """Return the `explode_sources` rows with each gene's highest score, including ties."""
    return explode_sources(gene_stats).filter(col("rank") == col("max_rank"))


def join_hit_descriptions(
    source_scores: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Join `explode_sources` rows to `describe_genes` rows and rename columns to the search result schema."""
    return source_scores.join(descriptions, "symbol").withColumnsRenamed(
        {"symbol": "geneName", "source": "sourcetype"}
    )


def build_result_rows(
    ranked_genes: DataFrame, descriptions: DataFrame, search_cols: Sequence[str] = ()
) -> DataFrame:
    """Build search results from ranked genes: each gene's top-scoring hits, which all share its `gn`."""
    return join_hit_descriptions(
        get_best_source_rows(ranked_genes), descriptions
    ).select(*search_cols, *RESULT_COLUMNS)


def rank_scored_genes(
    scores: DataFrame, descriptions: DataFrame, search_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the genes in (*search_cols, source, symbol, rank) that have a description."""
    eligible_scores = scores.join(descriptions, "symbol", "left_semi")
    return number_genes(
        add_gene_score_stats(pivot_scores_by_source(eligible_scores, search_cols)),
        search_cols,
    )


def order_results(results: DataFrame, search_cols: Sequence[str] = ()) -> DataFrame:
    """Sort results by position, breaking ties within a gene by source, id and description."""
    return results.orderBy(*search_cols, *RESULT_ORDER)


def collect_responses(results: DataFrame, search_cols: Sequence[str] = ()) -> DataFrame:
    """Return (*search_cols, n_results, response), collecting each search's results into a sorted array.

    A response must be a single value. Its size is bounded by the gene dictionary, not the number of articles.
    """
    sorted_results = sort_array(collect_list(struct(*RESULT_COLUMNS)))
    return results.groupBy(*search_cols).agg(
        count("*").alias("n_results"), sorted_results.alias("response")
    )


def results_to_json(results: DataFrame, search_cols: Sequence[str] = ()) -> DataFrame:
    """Serialize each response from `collect_responses` to JSON. A single search with no results gives `[]`."""
    return collect_responses(results, search_cols).withColumn(
        "response", to_json("response", JSON_OPTIONS)
    )


def _tie_breakers() -> list[Column]:
    return [desc("avg_rank"), asc("symbol")]
