"""Parse citation records into current article versions and their searchable text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_substr,
    transform,
    uuid,
    when,
)

from litrank.functions.citation_xml import (
    ARTICLE_TAG,
    BOOK_TAG,
    DELETION_TAG,
    flatten_abstract,
    extract_record_fields,
)
from litrank.functions.ids import parse_id, parse_version
from litrank.operators.joins import broadcast_if_small
from litrank.session import limit_arrow_batch_size
from litrank.sources.scratch import materialize

ARTICLE_KEY = ("record_id", "pmid", "version")


def validate_citations(
    records: DataFrame, columns: Sequence[str] = (), full_titles: bool = False
) -> DataFrame:
    """Parse records and add `pmid`, `version`, the requested `columns`, and a rejection `reason`.

    `columns` may include title, full_title, abstract, abstract_xml, text and year. `title` is the first
    text segment outside inline tags, or the whole title if `full_titles` is set. `reason` is null for a
    valid article. `records` may be a streaming DataFrame.
    """
    title_field = "full_title" if full_titles else "title"
    derived_columns = {
        "title": ([title_field], col(title_field)),
        "text": ([title_field, "abstract"], article_text(title_field, "abstract")),
        "year": (
            ["date_text"],
            regexp_substr("date_text", lit("[0-9]{4}")).cast("int"),
        ),
    }
    column_specs = {
        name: derived_columns.get(name, ([name], col(name))) for name in columns
    }
    required_fields = sorted(
        {field for fields, _ in column_specs.values() for field in fields}
    )
    parsed = _with_parsed_fields(
        records, ["root", "has_citation", "pmid_text", "version_text", *required_fields]
    )

    root = col("root")
    pmid = parse_id("pmid_text")
    version = parse_version("version_text")
    reason = (
        when(root.isNull(), "malformed")
        .when(root == DELETION_TAG, "deletion")
        .when(root == BOOK_TAG, "book")
        .when((root != ARTICLE_TAG) | ~col("has_citation"), "other")
        .when(pmid.isNull(), "bad_pmid")
        .when(version.isNull(), "bad_version")
    )
    return parsed.select(
        *records.columns,
        reason.alias("reason"),
        pmid.alias("pmid"),
        version.alias("version"),
        *(column.alias(name) for name, (_, column) in column_specs.items()),
    )


def extract_articles(
    records: DataFrame, columns: Sequence[str] = (), full_titles: bool = False
) -> DataFrame:
    """Return (record_id, pmid, version, *columns) for all versions of the valid article records."""
    validated = validate_citations(
        records.select("record_id", "xml"), columns, full_titles
    )
    return validated.filter(col("reason").isNull()).select(*ARTICLE_KEY, *columns)


def assign_article_key(articles: DataFrame) -> DataFrame:
    """Add a random UUID as the surrogate key `id`. It is nondeterministic, so write the rows before using it."""
    return articles.withColumn("id", uuid())


def get_latest_article_versions(articles: DataFrame) -> DataFrame:
    """Return the rows with the highest version for each pmid, including ties.

    Only pmids with multiple versions are joined. If that set is small enough to broadcast, the articles
    are not shuffled. Otherwise the join key is `pmid` alone, so a later join to the links needs no further
    shuffle. `articles` is read twice.
    """
    versions = articles.groupBy("pmid").agg(
        F.min("version").alias("oldest"), F.max("version").alias("newest")
    )
    revised = versions.filter(col("oldest") < col("newest")).select(
        col("pmid").alias("revised"), "newest"
    )
    is_superseded = (col("pmid") == col("revised")) & (col("version") < col("newest"))
    return articles.join(
        broadcast_if_small(materialize(revised)), is_superseded, "left_anti"
    )


def flatten_abstracts(articles: DataFrame) -> DataFrame:
    """Add `abstract` and `text` to stored articles, derived from their `title` and `abstract_xml`."""
    flattened = limit_arrow_batch_size(articles).withColumn(
        "abstract", flatten_abstract("abstract_xml")
    )
    return flattened.withColumn("text", article_text("title", "abstract"))


def article_text(title: Column | str, abstract: Column | str) -> Column:
    """Concatenate the title and abstract, each followed by a space. Null parts are skipped."""
    return concat_ws("", concat(title, lit(" ")), concat(abstract, lit(" ")))


def extract_deletion_notices(records: DataFrame) -> DataFrame:
    """Return (record_id, pmid) for each distinct, valid pmid listed in a deletion notice."""
    candidates = records.select("record_id", "xml").filter(
        col("xml").contains(DELETION_TAG)
    )
    notices = _with_parsed_fields(candidates, ["root", "named_pmids"]).filter(
        col("root") == DELETION_TAG
    )
    pmids = array_distinct(
        array_compact(transform("named_pmids", lambda text: parse_id(text)))
    )
    return notices.select("record_id", explode(pmids).alias("pmid"))


def extract_citation_summaries(records: DataFrame) -> DataFrame:
    """Return unvalidated (pmid_text, version_text, n_sections) for every citation in the article records."""
    parsed = _with_parsed_fields(records.select("xml"), ["root", "outlines"])
    return parsed.filter(col("root") == ARTICLE_TAG).select(inline("outlines"))


def _with_parsed_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `xml` and add the requested `fields` as columns.

    Filters are not pushed down past a generator, so `inline` prevents Spark from parsing a record twice.
    """
    return limit_arrow_batch_size(records).select(
        "*", inline(array(extract_record_fields("xml", fields)))
    )
