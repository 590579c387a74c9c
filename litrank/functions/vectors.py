"""Sparse vector operations that have no Spark built-in equivalent."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

FEATURES_PER_CHUNK = 2048
UNIFORM_BITS = 23
LOW_32_BITS_MASK = 0xFFFFFFFF

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sample_weighted_features(
    features: Column | str, weights: Column | str, n_samples: int, seed: int
) -> Column:
    """Sample features in proportion to their squared weights, consistently across vectors (weighted MinHash).

    For each sample, every feature gets an exponentially distributed hash that depends only on the feature and
    its weight, and the minimum is selected (Moulton and Jiang, "Maximally Consistent Sampling", 2018).
    A sample packs the hash into its high 32 bits and the selected feature into its low 32 bits, so the
    signature of a vector split into slices is the element-wise minimum of the slices' signatures.
    """
    multipliers = np.random.default_rng(seed).integers(
        0, 2**64, (n_samples, 1), dtype=np.uint64
    ) | np.uint64(1)

    def sample_chunk(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        bits = (multipliers * ids.view(np.uint64)) >> np.uint64(64 - UNIFORM_BITS)
        uniform = (bits.astype(np.int32).astype(np.float32) + 0.5) / 2**UNIFORM_BITS
        hashes = np.log(uniform) / -np.square(values)
        return (
            hashes.min(axis=1).view(np.int32).astype(np.int64) << 32
            | ids[hashes.argmin(axis=1)] & LOW_32_BITS_MASK
        )

    def sample_vector(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        chunks = (
            slice(start, start + FEATURES_PER_CHUNK)
            for start in range(0, len(ids), FEATURES_PER_CHUNK)
        )
        return np.min(
            [sample_chunk(ids[chunk], values[chunk]) for chunk in chunks], axis=0
        )

    def sample_features(ids: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                sample_vector(*vector)
                for vector in zip(_iter_numpy_rows(ids), _iter_numpy_rows(values))
            ],
            pa.list_(pa.int64()),
        )

    return arrow_udf(sample_features, "array<long>")(features, weights)


def to_dense_array(indices: Column | str, values: Column | str, size: int) -> Column:
    """Convert sparse indices and values to a dense array of `size` doubles, with zeros elsewhere."""

    def scatter(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        rows = [
            np.bincount(idx, weights, size)
            for idx, weights in zip(
                _iter_numpy_rows(index_lists), _iter_numpy_rows(value_lists)
            )
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return arrow_udf(scatter, "array<double>")(indices, values)


def dot_products(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return (symbol_a, symbol_b, dot) for pairs with both symbols in `vectors` (symbol, features, weights)."""
    symbols = vectors["symbol"].combine_chunks()
    pairs = (
        pa.table(
            {
                **{name: pairs[name] for name in ("symbol_a", "symbol_b")},
                "a": pc.index_in(pairs["symbol_a"], symbols),
                "b": pc.index_in(pairs["symbol_b"], symbols),
            }
        )
        .drop_null()
        .sort_by("a")
    )
    features = vectors["features"].combine_chunks()
    encoded_features = features.flatten().dictionary_encode()
    feature_indices = np.split(
        encoded_features.indices.to_numpy().astype(np.intp),
        np.cumsum(features.value_lengths().to_numpy()),
    )
    weights = list(_iter_numpy_rows(vectors["weights"].combine_chunks()))

    dots = np.zeros(pairs.num_rows)
    dense_a = np.zeros(len(encoded_features.dictionary), np.float32)
    b_indices = pairs["b"].to_pylist()
    for a, start, n_pairs in zip(
        *np.unique(pairs["a"].to_numpy(), return_index=True, return_counts=True)
    ):
        dense_a[feature_indices[a]] = weights[a]
        pair_slice = slice(start, start + n_pairs)
        dots[pair_slice] = [
            (dense_a.take(feature_indices[b]) * weights[b]).sum()
            for b in b_indices[pair_slice]
        ]
        dense_a[feature_indices[a]] = 0
    return pairs.select(["symbol_a", "symbol_b"]).append_column("dot", pa.array(dots))


def _iter_numpy_rows(list_array: pa.Array) -> Iterator[np.ndarray]:
    return (row.values.to_numpy() for row in list_array)
