"""Skew-safe row numbering that, unlike `row_number`, does not shuffle a whole group to one task.

Each group is split into ordered blocks. Rows are numbered locally within each block, then shifted
by an offset from a table that holds the number of rows preceding each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from litrank.operators.joins import broadcast_if_small
from litrank.sources.scratch import COMPRESSION_OPTIONS, materialize


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, for groups of any size."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    with_block_ids = sorted_df.withColumn("_block", spark_partition_id())
    return number_presorted_rows(with_block_ids, group_cols, "_block", output_col).drop(
        "_block"
    )


def number_presorted_rows(
    df: DataFrame, group_cols: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, assuming each block is already sorted within one partition."""
    with_row_ids = materialize(
        df.withColumn("_place", monotonically_increasing_id()), COMPRESSION_OPTIONS
    )
    block_stats = with_row_ids.groupBy(*group_cols, block_col).agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = _block_offset(group_cols, col(block_col)) - col("_first") + 1
    offsets = materialize(
        block_stats.select(*group_cols, block_col, offset.alias("_shift"))
    )
    row_number = col("_place") + col("_shift")
    return with_row_ids.join(
        broadcast_if_small(offsets), [*group_cols, block_col]
    ).select(*df.columns, row_number.alias(output_col))


def number_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_breakers: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a low-cardinality score, descending.

    Each distinct score forms one block. `df` is scanned twice, but unlike `number_rows` this needs
    no sampling or intermediate table.
    """
    block_sizes = df.groupBy(*group_cols, score_col).agg(count("*").alias("_size"))
    offsets = block_sizes.select(
        *group_cols,
        score_col,
        _block_offset(group_cols, desc(score_col)).alias("_shift"),
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, score_col).orderBy(*tie_breakers)
    )
    row_number = col("_shift") + block_row_number
    return df.join(offsets, [*group_cols, score_col]).select(
        *df.columns, row_number.alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`.

    Spark pushes a limit on `row_number` down to each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _block_offset(group_cols: Sequence[str], block_order: Column) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(block_order)
    ) - col("_size")
