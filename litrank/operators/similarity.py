"""Find genes with similar literature using locality-sensitive hashing (LSH) instead of an all-pairs comparison.

Weighted MinHash generates candidate pairs, whose cosine similarity is then computed exactly. Profile
size is unbounded, so vectors are partitioned into slices by term, and every step operates on slices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sqrt,
    xxhash64,
)

from litrank.functions.vectors import (
    LOW_32_BITS_MASK,
    dot_products,
    sample_weighted_features,
)
from litrank.operators.indexing import add_tfidf_weights
from litrank.operators.pairs import pairs_sharing
from litrank.session import get_shuffle_partitions
from litrank.sources.scratch import LARGE_ROW_OPTIONS, materialize

HASHES_PER_BAND = 2
SEED = 20240101

# Each cosine similarity task holds the vector slices of two blocks of profiles in memory.
PROFILES_PER_BLOCK = 2048
ENTRIES_PER_BLOCK = 1_000_000

COSINE_DECIMALS = 6


def compute_band_count(min_cosine: float, recall: float) -> int:
    """Return the number of LSH bands needed to find a pair at `min_cosine` with probability `recall`, for any weights.

    The total variation distance between such a pair's squared weights is at most sqrt(1 - cosine ** 2), and
    two distributions at distance d have a hash collision probability of at least (1 - d) / (1 + d).
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    distance = math.sqrt(1 - min_cosine**2)
    band_miss_prob = 1 - ((1 - distance) / (1 + distance)) ** HASHES_PER_BAND
    return math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1


def find_similar_pairs(
    postings: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    """Return (symbol_a, symbol_b, cosine) for nearly all pairs with TF-IDF cosine similarity of at least `min_cosine`.

    `postings` must be a materialized table for a single source. Similarities are exact to `COSINE_DECIMALS`
    decimal places. `recall` is the minimum probability of finding any given pair.
    """
    n_bands = compute_band_count(min_cosine, recall)
    n_profiles, n_entries = postings.agg(
        approx_count_distinct("symbol"), count("*")
    ).first()
    n_blocks = max(1, math.ceil(n_profiles / PROFILES_PER_BLOCK))
    n_slices = max(1, math.ceil(n_entries / n_blocks / ENTRIES_PER_BLOCK))
    slices = materialize(_build_vector_slices(postings, n_slices), LARGE_ROW_OPTIONS)

    pair_products = _compute_dot_products(
        materialize(_find_candidate_pairs(slices, n_bands)), slices, n_blocks, n_slices
    )
    norms = slices.groupBy("symbol").agg(sqrt(F.sum("squares")))
    for side in "ab":
        pair_products = pair_products.join(
            norms.toDF(f"symbol_{side}", f"norm_{side}"), f"symbol_{side}"
        )
    cosine = least(
        F.round(col("dot") / col("norm_a") / col("norm_b"), COSINE_DECIMALS), lit(1.0)
    )
    return pair_products.select("symbol_a", "symbol_b", cosine.alias("cosine")).filter(
        col("cosine") >= min_cosine
    )


def _build_vector_slices(postings: DataFrame, n_slices: int) -> DataFrame:
    """Return (symbol, slice, features, weights, squares), excluding zero-weight terms."""
    weight = col("weight")
    entries = (
        add_tfidf_weights(postings)
        .filter(weight > 0)
        .select("symbol", xxhash64("term").alias("feature"), weight)
    )
    return (
        entries.withColumn("slice", pmod("feature", lit(n_slices)).cast("int"))
        .repartition("symbol", "slice")
        .groupBy("symbol", "slice")
        .agg(
            collect_list("feature").alias("features"),
            collect_list(weight.cast("float")).alias("weights"),
            F.sum(weight * weight).alias("squares"),
        )
    )


def _find_candidate_pairs(slices: DataFrame, n_bands: int) -> DataFrame:
    """Return the pairs whose MinHash values all match in at least one band.

    Uses an outer explode because a plain one makes Spark evaluate the sampling twice, once to check for emptiness.
    """
    samples = sample_weighted_features(
        "features", "weights", n_bands * HASHES_PER_BAND, SEED
    )
    min_hashes = (
        slices.repartition(
            get_shuffle_partitions(slices.sparkSession), "symbol", "slice"
        )
        .select("symbol", samples.alias("draws"))
        .repartition("symbol")
        .select("symbol", posexplode_outer("draws").alias("draw", "outcome"))
        .groupBy("symbol", "draw")
        .agg(F.min("outcome").bitwiseAND(LOW_32_BITS_MASK).alias("winner"))
    )
    buckets = min_hashes.groupBy("symbol", floor(col("draw") / HASHES_PER_BAND)).agg(
        bit_xor(xxhash64("draw", "winner")).alias("bucket")
    )
    return pairs_sharing(
        materialize(buckets.select("symbol", "bucket")), "bucket"
    ).drop("n_shared")


def _compute_dot_products(
    pairs: DataFrame, slices: DataFrame, n_blocks: int, n_slices: int
) -> DataFrame:
    """Compute dot products in tiles of two blocks, so each vector is shuffled once per tile rather than once per pair."""

    def block_id(symbol_col: str) -> Column:
        return pmod(xxhash64(symbol_col), lit(n_blocks))

    block_ids = block_id("symbol_a"), block_id("symbol_b")
    tiled_pairs = pairs.withColumn(
        "tile", least(*block_ids) * n_blocks + greatest(*block_ids)
    )
    tile_symbols = tiled_pairs.select(
        "tile", explode(array("symbol_a", "symbol_b")).alias("symbol")
    ).distinct()
    pair_slices = tiled_pairs.withColumn(
        "slice", explode(sequence(lit(0), lit(n_slices - 1)))
    )
    tile_vectors = slices.join(materialize(tile_symbols), "symbol")
    cogrouped = pair_slices.groupBy("tile", "slice").cogroup(
        tile_vectors.groupBy("tile", "slice")
    )
    partial_products = cogrouped.applyInArrow(
        dot_products, "symbol_a string, symbol_b string, dot double"
    )
    return partial_products.groupBy("symbol_a", "symbol_b").agg(
        F.sum("dot").alias("dot")
    )
