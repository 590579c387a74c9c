"""Clean raw string-typed feeds into genes, descriptions and links.

Ids are parsed before deduplication, so '7', ' 7' and '07' are the same id. Rows with an invalid id
are dropped here and reported by `find_feed_errors`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    transform,
    trim,
    when,
)

from litrank.functions.ids import split_id_list, parse_id
from litrank.functions.text import empty_to_null
from litrank.model import CURATED, MINED
from litrank.sources.feeds import FIELD_SEPARATOR, RawFeed
from litrank.sources.layouts import Feed


def clean_gene_dictionary(raw: DataFrame) -> DataFrame:
    """Return distinct (symbol, gene_id) rows. The mapping between symbols and ids is many-to-many."""
    genes = raw.select("symbol", parse_id("entrez_id").alias("gene_id"))
    return genes.dropna().distinct()


def extract_gene_descriptions(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (*extra_cols, gene_id, description) for every row with a valid id, including duplicates."""
    df = raw.select(
        *extra_cols,
        parse_id("gene_id").alias("gene_id"),
        empty_to_null("description").alias("description"),
    )
    return df.dropna(subset="gene_id")


def clean_gene_info(raw: DataFrame) -> DataFrame:
    """Return distinct (gene_id, description) rows for all species. Null counts as a distinct description."""
    return extract_gene_descriptions(raw).distinct()


def extract_curated_pairs(raw: DataFrame) -> DataFrame:
    """Return (gene_id, pmid) for every curated row with valid ids, including duplicates."""
    return raw.select(
        parse_id("gene_id").alias("gene_id"), parse_id("pubmed_id").alias("pmid")
    ).dropna()


def extract_mined_pairs(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each annotation's gene list into valid (*extra_cols, gene_id, pmid) rows, including duplicates."""
    exploded = raw.select(
        *extra_cols, "pmid", explode(split_id_list("concept_id")).alias("gene_id")
    )
    pairs = exploded.select(
        *extra_cols,
        parse_id("gene_id").alias("gene_id"),
        parse_id("pmid").alias("pmid"),
    )
    return pairs.dropna(subset=["gene_id", "pmid"])


def clean_curated_links(raw: DataFrame) -> DataFrame:
    """Return distinct (source, gene_id, pmid) from the curated feed, without checking referential integrity."""
    return _build_links(extract_curated_pairs(raw), CURATED)


def explode_mined_links(raw: DataFrame) -> DataFrame:
    """Return distinct (source, gene_id, pmid) from the mined feed, without checking referential integrity."""
    return _build_links(extract_mined_pairs(raw), MINED)


def find_feed_errors(raw_feed: RawFeed) -> DataFrame:
    """Report the data rejected by a load as (feed, file_name, line_no, field, bad_value, reason, line).

    There is one row per invalid id, with reason 'missing' or 'not_a_number', and one per line with
    the wrong number of fields.
    """
    id_errors = find_id_errors(raw_feed.rows, raw_feed.feed)
    return (
        id_errors
        if raw_feed.lines is None
        else id_errors.unionByName(find_field_count_errors(raw_feed.lines))
    )


def find_id_errors(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the `find_feed_errors` rows for invalid ids. Each field and list item is validated separately."""
    id_arrays = {field: array(coalesce(field, lit(""))) for field in feed.id_fields}
    id_arrays.update({field: split_id_list(field) for field in feed.id_list_fields})
    errors = concat(*(_invalid_ids(field, items) for field, items in id_arrays.items()))
    return df.select("*", inline(errors)).select(
        lit(feed.name).alias("feed"),
        "file_name",
        "line_no",
        "field",
        "bad_value",
        when(col("bad_value") == "", "missing")
        .otherwise("not_a_number")
        .alias("reason"),
        array_join(array(*feed.fields), FIELD_SEPARATOR, "").alias("line"),
    )


def find_field_count_errors(split_lines: DataFrame) -> DataFrame:
    """Return the `find_feed_errors` rows for lines with too few or too many fields."""
    return split_lines.filter(col("status") == "wrong_width").select(
        "feed",
        "file_name",
        "line_no",
        lit(None).cast("string").alias("field"),
        lit(None).cast("string").alias("bad_value"),
        col("status").alias("reason"),
        "line",
    )


def _build_links(pairs: DataFrame, source: str) -> DataFrame:
    return pairs.distinct().select(lit(source).alias("source"), "gene_id", "pmid")


def _invalid_ids(field: str, items: Column) -> Column:
    invalid = F.filter(items, lambda item: parse_id(item).isNull())
    return transform(
        invalid,
        lambda item: struct(lit(field).alias("field"), trim(item).alias("bad_value")),
    )
