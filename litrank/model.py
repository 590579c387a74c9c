"""Constants and settings shared by the corpus tables and search results."""

from __future__ import annotations

from dataclasses import dataclass

from litrank.functions.text import STOP_WORDS

# Labels for the two evidence sources, as used in requests and results.
CURATED = "EntrezGene"
MINED = "PubTator"
SOURCES = (CURATED, MINED)

# Search result columns, in the order clients expect: gene position, gene symbol, source,
# gene id as a string, gene description and score (higher is better).
RESULT_COLUMNS = ("gn", "geneName", "sourcetype", "nbkid", "title", "rank")

PROFILE_KEY = ["source", "symbol"]
POSTING_KEY = ["source", "symbol", "term"]
LEMMA_POSTING_KEY = ["lemma", "symbol", "source"]
LINK_KEY = ["source", "gene_id", "pmid"]

FIRST_PAGE_SIZE = 10

# Default search keywords for jobs.
EXAMPLE_KEYWORDS = "cancer"


@dataclass(frozen=True)
class TextRules:
    """Settings for tokenizing citations into search terms. They are persisted with the corpus they built.

    Attributes:
        stop_words: lowercase words excluded from indexing and search.
        full_titles: whether to index full titles. By default a title is truncated at its first inline tag.
    """

    stop_words: tuple[str, ...] = STOP_WORDS
    full_titles: bool = False
