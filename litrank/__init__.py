"""Rank genes by how well their linked literature matches free-text keywords, using Spark."""

from litrank.corpus import open_corpus
from litrank.functions.bm25 import Bm25
from litrank.operators.ranking import results_to_json
from litrank.plans.loading import build_corpus
from litrank.search import prioritize
from litrank.sources.scratch import scratch_scope

__all__ = [
    "Bm25",
    "build_corpus",
    "open_corpus",
    "prioritize",
    "results_to_json",
    "scratch_scope",
]
