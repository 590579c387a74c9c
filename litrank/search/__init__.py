"""Keyword-based gene ranking, for a single search or a batch of requests."""

from litrank.search.single import prioritize

__all__ = ["prioritize"]
