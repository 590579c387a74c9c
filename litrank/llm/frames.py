"""Helpers that add result columns to a DataFrame without affecting its other columns."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts by id and is equal only for rows with the same id and text."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column, evaluating the struct only once."""
    tmp_col = _unused_column_name(df)
    struct_df = df.withColumn(tmp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(tmp_col)[field]
            for field in struct_df.schema[tmp_col].dataType.names
        }
    ).drop(tmp_col)


def with_findings(
    df: DataFrame,
    key: Column,
    findings_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `findings_df` on `key` and add the fields of the struct returned by `build_fields`.

    `build_fields` receives the matching row of `findings_df` as a struct, or null if there is no match.
    """
    key_col = _unused_column_name(df)
    keyed_df = df.withColumn(key_col, key)
    finding_col = _unused_column_name(keyed_df)
    lookup_df = findings_df.select(
        col("key").alias(key_col),
        struct(*findings_df.drop("key").columns).alias(finding_col),
    )
    return with_fields(
        keyed_df.join(lookup_df, key_col, "left"), build_fields(col(finding_col))
    ).drop(key_col, finding_col)


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_fields{suffix}") not in existing_names
    )
