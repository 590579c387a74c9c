"""Tests for nearest-family prediction, which sums partial dot products over term buckets."""

import numpy as np

from litrank.learning import families
from tests.expected import collect_sorted


def test_nearest_family_with_small_buckets_matches_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(families, "WEIGHTS_PER_BUCKET", 10)
    rng = np.random.default_rng(4)
    genes, centroids = (
        rng.random((n_rows, 30)) * (rng.random((n_rows, 30)) < 0.4)
        for n_rows in (20, 4)
    )

    def to_sparse_entries(matrix, prefix):
        return [
            (f"{prefix}{row}", f"word{col}", float(matrix[row, col]))
            for row, col in zip(*matrix.nonzero())
        ]

    predictions = families.predict_nearest_family(
        spark.createDataFrame(
            [*to_sparse_entries(genes, "G"), ("ALONE", "rare", 1.0)],
            ["symbol", "term", "weight"],
        ),
        spark.createDataFrame(
            [*to_sparse_entries(centroids, "kin"), ("far", "other", 1.0)],
            ["family", "term", "weight"],
        ),
    )
    expected = (genes @ centroids.T).argmax(axis=1)
    assert dict(collect_sorted(predictions)) == {
        f"G{row}": f"kin{family}" for row, family in enumerate(expected)
    }
