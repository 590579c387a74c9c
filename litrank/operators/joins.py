"""Join and union helpers that go beyond the built-in `DataFrame` methods."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from litrank.model import SOURCES
from litrank.session import get_shuffle_partitions
from litrank.sources.scratch import materialize, materialize_all

BROADCAST_BYTES = 32 << 20

# Target rows per side in one cell of a salted join's grid, so each cell produces about a million pairs.
CELL_SIDE = 1024

# Maximum number of records per article that are joined to its links in a single task.
SKEW_THRESHOLD_RECORDS = 32


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join that distributes its output across all tasks, even for a single hot key.

    Spark sizes tasks by their input, which is a poor estimate when each row has thousands of matches.
    If the measured size of `right` is small, it is broadcast and `left` is repartitioned by `spread_by`.
    Otherwise the hot keys are salted. Both sides are read more than once, so pass materialized DataFrames.
    """
    n_tasks = get_shuffle_partitions(left.sparkSession)
    if fits_broadcast(right):
        repartitioned = left.repartition(n_tasks, *spread_by).sortWithinPartitions(
            *spread_by
        )
        return repartitioned.join(broadcast(right), list(keys))

    bucket_counts = _count_salt_buckets(left, keys, "_row").join(
        _count_salt_buckets(right, keys, "_column"), list(keys)
    )
    hot_keys = materialize(bucket_counts.filter(col("_row") * col("_column") > 1))
    salted_keys = [*keys, "_row", "_column"]
    salted_left = _add_salt(
        left, hot_keys, keys, own="_row", other="_column"
    ).repartition(n_tasks, *salted_keys)
    salted_right = _add_salt(
        right, hot_keys, keys, own="_column", other="_row"
    ).repartition(n_tasks, *salted_keys)
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_row", "_column"
    )


def join_by_article(
    records: DataFrame,
    links: DataFrame,
    counted: DataFrame | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join records to links on `pmid`. Nearly every article has one record; skewed articles use `salted_join`.

    If `records` is expensive to read twice, pass `counted` to detect skew from instead. It must have at least
    as many rows per pmid. `merge` pre-aggregates the records of skewed articles before the join.
    """
    skewed_pmids = find_skewed_articles(records if counted is None else counted)
    if skewed_pmids.count() == 0:
        return records.join(links, "pmid")
    skewed_pmids = materialize(skewed_pmids)
    skewed_records, skewed_links = (
        semi_join(side, skewed_pmids) for side in (records, links)
    )
    sides = materialize_all(
        merge(skewed_records) if merge else skewed_records, skewed_links
    )
    salted = salted_join(*sides, ["pmid"], spread_by=records.columns)
    return (
        records.join(broadcast_if_small(skewed_pmids), "pmid", "left_anti")
        .join(links, "pmid")
        .unionByName(salted)
    )


def find_skewed_articles(records: DataFrame) -> DataFrame:
    """Return the `pmid` of each article with too many records for a single task."""
    return (
        records.groupBy("pmid")
        .count()
        .filter(col("count") > SKEW_THRESHOLD_RECORDS)
        .select("pmid")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of numeric and string columns is small enough to broadcast. Triggers a scan."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is small, to avoid shuffling the other side of a join."""
    return broadcast(table) if fits_broadcast(table) else table


def build_key_table(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the distinct keys of `df` for use in filtering other DataFrames."""
    return materialize(df.select(*keys).distinct())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df`, which is broadcast if small to avoid a shuffle."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi").select(
        df.columns
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def replace_by_key(
    df: DataFrame, keys_df: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Remove the rows of `df` that match a row of `keys_df`, then append `replacements`."""
    return df.join(keys_df, keys_df.columns, "left_anti").unionByName(replacements)


def explode_literals(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Repeat each row once per literal in the short list `values`, adding the literal as column `name`."""
    return df.withColumn(name, explode(lit(list(values))))


def fill_missing_sources(counts: DataFrame) -> DataFrame:
    """Return `counts` with exactly one row per source, filling in zeros for missing sources."""
    sources = explode_literals(
        counts.sparkSession.range(1, numPartitions=1), "source", SOURCES
    ).select("source")
    return sources.join(counts, "source", "left").fillna(0)


def _count_salt_buckets(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(ceil(count("*") / CELL_SIDE).alias(name))


def _add_salt(
    df: DataFrame, bucket_counts: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Hash each row into one salt bucket of its own side, and replicate it to every bucket of the other side."""
    with_bucket_counts = df.join(bucket_counts, list(keys), "left").fillna(
        1, [own, other]
    )
    return with_bucket_counts.select(
        *df.columns,
        pmod(xxhash64(*df.columns), col(own)).alias(own),
        explode(sequence(lit(0).cast("long"), col(other) - 1)).alias(other),
    )
