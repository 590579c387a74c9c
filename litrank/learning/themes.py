"""Cluster genes into themes using k-means with cosine distance on their TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    lit,
    pmod,
    when,
    xxhash64,
)

from litrank.functions.vectors import to_dense_array
from litrank.sources.scratch import materialize

DIMENSIONS = 1024
MAX_ITERATIONS = 15
SEED = 20240101

# Appended as an extra dimension, because cosine distance is undefined for a zero vector.
PERTURBATION = 1e-6


def build_hashed_vectors(term_weights: DataFrame) -> DataFrame:
    """Hash (symbol, term, weight) rows into fixed-size vectors and return (symbol, features).

    Each term maps to one dimension with a pseudo-random sign, which keeps cosine similarities unbiased
    (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009).
    """
    term_hash = xxhash64("term")
    signed_weight = when(term_hash < 0, -col("weight")).otherwise(col("weight"))
    entries = term_weights.groupBy(
        "symbol", pmod(term_hash, lit(DIMENSIONS)).alias("at")
    ).agg(F.sum(signed_weight).alias("value"))
    sparse = entries.groupBy("symbol").agg(
        *(collect_list(name).alias(name) for name in ("at", "value"))
    )
    return sparse.select(
        "symbol",
        array_append(to_dense_array("at", "value", DIMENSIONS), PERTURBATION).alias(
            "features"
        ),
    )


def cluster_profiles(term_weights: DataFrame, n_clusters: int) -> DataFrame:
    """Return (symbol, cluster_id) for every symbol in a (symbol, term, weight) table."""
    vectors = materialize(build_hashed_vectors(term_weights)).withColumn(
        "features", array_to_vector("features")
    )
    if vectors.isEmpty():
        return vectors.select("symbol", lit(0).alias("cluster_id"))
    kmeans = KMeans(
        k=n_clusters, distanceMeasure="cosine", maxIter=MAX_ITERATIONS, seed=SEED
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select("symbol", col("prediction").alias("cluster_id"))
    )
