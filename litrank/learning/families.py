"""Gene family prediction from literature with a nearest-centroid (Rocchio) classifier.

The model is a table of (family, term, weight). It is trained with one aggregation and applied per term
bucket, so neither the vocabulary nor a profile has to fit in a single task's memory.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from litrank.functions.text import split_pipe_delimited, empty_to_null, term_bucket
from litrank.operators.indexing import add_tfidf_weights
from litrank.operators.joins import broadcast_if_small
from litrank.operators.numbering import top_n_per_group
from litrank.session import compute_task_count
from litrank.sources.scratch import materialize

WEIGHTS_PER_BUCKET = 1_000_000

_DOT_PRODUCT_SCHEMA = pa.schema(
    {"symbol": pa.string(), "family": pa.string(), "product": pa.float64()}
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_family_labels(dictionary: DataFrame) -> DataFrame:
    """Return (symbol, family), taking each dictionary row's first family and the lexicographic minimum per symbol."""
    return dictionary.groupBy("symbol").agg(
        F.min(empty_to_null(split_pipe_delimited("gene_family")[0])).alias("family")
    )


def build_tfidf_vectors(postings: DataFrame) -> DataFrame:
    """Build each gene's L2-normalized TF-IDF vector from postings, as (symbol, term, weight) rows."""
    return _l2_normalize(
        add_tfidf_weights(postings).filter(col("weight") > 0), "symbol"
    )


def fit_centroids(vectors: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute normalized family centroids, keeping all terms, from `build_tfidf_vectors` and (symbol, family) labels."""
    labelled_vectors = vectors.join(broadcast_if_small(examples), "symbol")
    weight_sums = labelled_vectors.groupBy("family", "term").agg(
        F.sum("weight").alias("weight")
    )
    return _l2_normalize(materialize(weight_sums), "family")


def predict_nearest_family(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return (symbol, predicted_family) by cosine similarity, for vectors that share a term with any centroid."""
    n_buckets = compute_task_count(
        vectors.sparkSession, vectors.count(), WEIGHTS_PER_BUCKET
    )
    vector_buckets, centroid_buckets = (
        df.withColumn("bucket", term_bucket(n_buckets))
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        for df in (vectors, centroids)
    )
    products = vector_buckets.cogroup(centroid_buckets).applyInArrow(
        _partial_dot_products, "symbol string, family string, product double"
    )
    similarities = products.groupBy("symbol", "family").agg(
        F.sum("product").alias("cosine")
    )
    nearest = top_n_per_group(similarities, ["symbol"], [desc("cosine"), "family"], 1)
    return nearest.select("symbol", col("family").alias("predicted_family"))


def _partial_dot_products(vectors: pa.Table, centroids: pa.Table) -> pa.Table:
    """Compute one term bucket's partial dot products without materializing a row per (gene, family, term)."""
    symbols, terms = (
        vectors[name].combine_chunks().dictionary_encode()
        for name in ("symbol", "term")
    )
    symbol_indices = symbols.indices.to_numpy()
    term_indices = terms.indices.to_numpy()
    weights = vectors["weight"].to_numpy()
    indexed_centroids = centroids.append_column(
        "at", pc.index_in(centroids["term"], terms.dictionary)
    ).drop_null()
    families = indexed_centroids.group_by("family", use_threads=False).aggregate(
        [("at", "list"), ("weight", "list")]
    )
    tables = [_DOT_PRODUCT_SCHEMA.empty_table()]
    for family, indices, values in zip(
        families["family"], families["at_list"], families["weight_list"]
    ):
        centroid = np.zeros(len(terms.dictionary))
        centroid[indices.values.to_numpy()] = values.values.to_numpy()
        products = np.bincount(symbol_indices, weights * centroid[term_indices])
        nonzero_indices = np.flatnonzero(products)
        columns = [
            symbols.dictionary.take(nonzero_indices),
            pa.repeat(family, len(nonzero_indices)),
            products[nonzero_indices],
        ]
        tables.append(pa.table(columns, schema=_DOT_PRODUCT_SCHEMA))
    return pa.concat_tables(tables)


def _l2_normalize(df: DataFrame, key_col: str) -> DataFrame:
    norms = df.groupBy(key_col).agg(
        sqrt(F.sum(col("weight") * col("weight"))).alias("norm")
    )
    with_norms = df.join(broadcast_if_small(materialize(norms)), key_col)
    return with_norms.select(
        key_col, "term", (col("weight") / col("norm")).alias("weight")
    )
