"""Gene ranking for a single search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from litrank.corpus import Corpus
from litrank.functions.bm25 import Bm25
from litrank.operators.keywords import Keywords
from litrank.operators.ranking import (
    filter_by_gene_list,
    order_results,
    rank_scored_genes,
    build_result_rows,
    select_sources,
)
from litrank.operators.scoring import freetext_search
from litrank.session import run_concurrently


def prioritize(
    corpus: Corpus,
    keywords: str | Keywords,
    genes: str | Sequence[str] | None = None,
    source_type: str | None = None,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Rank genes by how well their literature matches free-text keywords.

    Args:
        keywords: a bag of words. A profile matches if it contains any form of any keyword. Pass
            expanded `Keywords` instead to also search for other forms or related terms.
        genes: case-insensitive candidate symbols, as a list or as text with one symbol per line.
            The filter is applied after scoring and before ranking, so it never changes a score.
        source_type: exactly 'EntrezGene' or 'PubTator' to use one source; any other value uses both.

    Returns:
        (gn, geneName, sourcetype, nbkid, title, rank) ordered by `gn`, with each gene's top hits.

    Raises:
        ValueError: if `keywords` is null or blank.
    """
    query = keywords if isinstance(keywords, Keywords) else corpus.keywords(keywords)
    ranked_genes = get_numbered_genes(corpus, query, genes, source_type, bm25)
    return order_results(build_result_rows(ranked_genes, corpus.descriptions))


def get_numbered_genes(
    corpus: Corpus,
    keywords: Keywords,
    genes: str | Sequence[str] | None = None,
    source_type: str | None = None,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return one row per gene with the `add_gene_score_stats` columns and `gn`, as used by `prioritize`."""
    index, descriptions = run_concurrently(
        corpus.spark,
        lambda: corpus.lemma_index(keywords, select_sources(source_type)),
        lambda: corpus.descriptions,
    )
    return rank_scored_genes(
        filter_by_gene_list(freetext_search(index, keywords, bm25), genes), descriptions
    )


def build_ranked_results(
    scores: DataFrame, descriptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ordered search results from (*by, source, symbol, rank) scores."""
    return order_results(
        build_result_rows(
            rank_scored_genes(scores, descriptions, by), descriptions, by
        ),
        by,
    )
