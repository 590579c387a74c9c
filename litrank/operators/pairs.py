"""Find pairs of genes that share a key, such as an article or a hash bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from litrank.operators.joins import salted_join
from litrank.sources.scratch import materialize


def pairs_sharing(symbol_keys: DataFrame, key_col: str) -> DataFrame:
    """Return (symbol_a, symbol_b, n_shared) for symbols that share a key, given distinct (symbol, key) rows.

    Callers should pre-filter the input so that only likely result pairs still share a key.
    Symbols with identical key sets are deduplicated to one representative for the self-join and expanded
    again at the end, so they cost one row per pair rather than one per pair and key.
    """
    representative_map = materialize(_find_representatives(symbol_keys, key_col))
    representatives = representative_map.filter(
        col("symbol") == col("stand_in")
    ).select("symbol")
    deduplicated = symbol_keys.join(representatives, "symbol").select(key_col, "symbol")

    cooccurrences = salted_join(
        deduplicated.toDF(key_col, "a"),
        deduplicated.toDF(key_col, "b"),
        [key_col],
        spread_by=[key_col, "a"],
    )
    pair_counts = (
        cooccurrences.filter(col("a") <= col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
    )

    left_expanded = materialize(
        pair_counts.join(representative_map.toDF("one", "a"), "a")
    )
    pairs = salted_join(
        left_expanded,
        representative_map.toDF("other", "b"),
        ["b"],
        spread_by=["one", "b"],
    )
    return pairs.filter((col("a") != col("b")) | (col("one") < col("other"))).select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "n_shared",
    )


def _find_representatives(symbol_keys: DataFrame, key_col: str) -> DataFrame:
    """Map each `symbol` to `stand_in`, the smallest symbol with the same key set, compared by 128-bit hash."""
    hash_parts = (bit_xor(xxhash64(lit(seed), key_col)) for seed in (1, 2))
    fingerprints = symbol_keys.groupBy("symbol").agg(array(*hash_parts).alias("keys"))
    representatives = fingerprints.groupBy("keys").agg(
        F.min("symbol").alias("stand_in")
    )
    return fingerprints.join(representatives, "keys").select("symbol", "stand_in")
