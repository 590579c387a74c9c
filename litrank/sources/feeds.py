"""Readers for tab-separated feed files, plain or compressed.

Files are read as text rather than as CSV, because the CSV reader skips lines that contain only tabs,
doesn't expose line numbers, and misses lines with the wrong field count once columns are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    transform,
    translate,
    when,
)

from litrank.functions.text import empty_to_null
from litrank.operators.joins import broadcast_if_small
from litrank.operators.numbering import number_presorted_rows
from litrank.sources.layouts import FEEDS, Feed
from litrank.sources.scratch import materialize

FIELD_SEPARATOR = "\t"
LINE_SEPARATOR = "\n"


@dataclass(frozen=True)
class RawFeed:
    """The raw data of a single feed.

    Attributes:
        rows: the feed's fields as strings, with `file_name` and `line_no` where available.
        lines: the parsed source lines; None for a feed that was staged as a table.
    """

    feed: Feed
    rows: DataFrame
    lines: DataFrame | None = None

    @classmethod
    def of_table(cls, feed: Feed, staged_df: DataFrame) -> RawFeed:
        null_metadata = {
            "file_name": lit(None).cast("string"),
            "line_no": lit(None).cast("long"),
        }
        return cls(feed, staged_df.withColumns(null_metadata))

    @classmethod
    def of_lines(cls, feed: Feed, lines_df: DataFrame) -> RawFeed:
        """Build from one feed's `split_feed_lines` output. Valid lines become rows and keep their source metadata."""
        metadata_columns = lines_df.drop("feed", "line", "status", "fields").columns
        field_exprs = (
            f"fields[{index}] AS `{field}`" for index, field in enumerate(feed.fields)
        )
        return cls(
            feed,
            lines_df.filter(col("status") == "ok").selectExpr(
                *metadata_columns, *field_exprs
            ),
            lines_df,
        )


def scan_feed(spark: SparkSession, paths: Sequence[str], feed: Feed) -> RawFeed:
    """Read and parse a feed's files, scanning them only once."""
    lines_df = scan_feed_lines(spark, paths, feed)
    return RawFeed.of_lines(
        feed,
        (
            _split_by_header(lines_df, feed)
            if feed.named_fields
            else split_feed_lines(lines_df)
        ),
    )


def scan_feed_lines(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read a feed's files as (feed, file_path, file_name, line_no, line), with `line_no` starting at 1 per file."""
    lines_df = spark.read.text(list(paths), lineSep=LINE_SEPARATOR).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        make_valid_utf8("value").alias("line"),
    )
    numbered_df = number_presorted_rows(
        lines_df, ["file_path"], "file_block_start", "line_no"
    )
    return numbered_df.select(
        lit(feed.name).alias("feed"), "file_path", "file_name", "line_no", "line"
    )


def split_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` to each (feed, line_no, line) row, and the parsed `fields` if the status is 'ok'.

    The other statuses are 'unknown_feed', 'header', 'empty' and 'wrong_width'. One trailing CR is
    dropped, values are not trimmed or unquoted, and empty fields become null.
    """
    width = coalesce(
        *(when(col("feed") == feed.name, len(feed.fields)) for feed in FEEDS)
    )
    return _validate_field_count(lines_df, width, col("values"))


def _split_by_header(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Like `split_feed_lines`, but map fields by each file's header if it contains all `named_fields`."""
    header_fields = transform(_split_values(), lambda name: translate(name, ".-", "__"))
    has_required_fields = (
        size(array_except(lit(list(feed.named_fields)), header_fields)) == 0
    )
    default_fields = split(lit(FIELD_SEPARATOR.join(feed.fields)), FIELD_SEPARATOR)
    layout = when(has_required_fields, header_fields).otherwise(default_fields)
    field_indexes = transform(
        default_fields, lambda field: (array_position(layout, field) - 1).cast("int")
    )
    layouts_df = lines_df.filter(col("line_no") == 1).select(
        "file_path", size(layout).alias("width"), field_indexes.alias("at")
    )
    selected_fields = transform("at", lambda index: get("values", index))
    joined_df = lines_df.join(broadcast_if_small(materialize(layouts_df)), "file_path")
    return _validate_field_count(joined_df, col("width"), selected_fields).drop(
        "width", "at"
    )


def _split_values() -> Column:
    line = left("line", length("line") - col("line").endswith("\r").cast("int"))
    return split(line, FIELD_SEPARATOR)


def _validate_field_count(
    lines_df: DataFrame, width: Column, fields: Column
) -> DataFrame:
    """Add `status` and `fields`. The `fields` expression selects from `values`, the split line."""
    has_header = col("feed").isin([feed.name for feed in FEEDS if feed.has_header])
    status = (
        when(width.isNull(), "unknown_feed")
        .when(has_header & (col("line_no") == 1), "header")
        .when(col("line").isin("", "\r"), "empty")
        .when(size("values") != width, "wrong_width")
        .otherwise("ok")
    )
    valid_fields = when(
        col("status") == "ok", transform(fields, lambda value: empty_to_null(value))
    )
    validated_df = lines_df.withColumn("values", _split_values()).withColumn(
        "status", status
    )
    return validated_df.withColumn("fields", valid_fields).drop("values")
