"""BM25 scoring as column expressions, scaled to an integer from 0 to 1000.

The formula is from Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and
Beyond" (2009), with the always-positive IDF of Kamphuis et al., "Which BM25 Do You Mean?" (2020).
Each keyword's contribution is converted to fixed point before summing, so scores are deterministic
regardless of aggregation order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, greatest, lit, log

MAX_SCORE = 1000
FIXED_POINT_SCALE = 1e9
K3 = 8

# Pickle this module by value so executors can score arrays without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Bm25:
    """BM25 hyperparameters. Pass columns to score several settings in one query plan.

    Attributes:
        k1: term frequency saturation; higher values saturate more slowly.
        b: strength of document length normalization, from 0 to 1.
    """

    k1: float | Column = 1.2
    b: float | Column = 0.75

    def share(self, weight: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
        """Return one keyword's fixed-point contribution to a document's score. Also accepts NumPy arrays."""
        return _to_fixed_point(
            weight * (self.k1 + 1) * tf / self._damping(tf, dl, avgdl)
        )

    def best_share(self, weight: Column) -> Column:
        """Return the upper bound of `share` as term frequency approaches infinity."""
        return _to_fixed_point(weight * (self.k1 + 1))

    def saturation(self, tf: Column, dl: Column, avgdl: Column) -> Column:
        """Return the ratio of `share` to `best_share`, which is independent of the keyword's weight."""
        return tf / self._damping(tf, dl, avgdl)

    def _damping(self, tf: Column, dl: Column, avgdl: Column) -> Column:
        return tf + self.k1 * (1 - self.b + self.b * dl / avgdl)


def keyword_weight(n_documents: Column, df: Column, qtf: Column) -> Column:
    """Compute a keyword's weight from its document frequency `df` and query term frequency `qtf`."""
    return log((n_documents + 1) / (df + 0.5)) * (K3 + 1) * qtf / (K3 + qtf)


def scaled_score(total: Column, max_total: Column) -> Column:
    """Scale a document's raw score to thousandths of the maximum possible score, truncated to an integer."""
    return integer_divide(MAX_SCORE * total, greatest(max_total, lit(1))).cast("int")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, divisor)


def _to_fixed_point(value: Column | np.ndarray) -> Column | np.ndarray:
    scaled = FIXED_POINT_SCALE * value + 0.5
    return (
        np.floor(scaled).astype(np.int64)
        if isinstance(scaled, np.ndarray)
        else floor(scaled)
    )
