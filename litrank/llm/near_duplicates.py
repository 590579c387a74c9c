"""Clusters near-duplicate documents by word-shingle similarity and keeps the lowest id in each cluster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from litrank.llm.chosen_path import (
    Forest,
    find_best_links,
    find_cross_group_links,
    shared_nodes,
)
from litrank.llm.components import find_connected_components
from litrank.llm.frames import document_key, with_findings
from litrank.llm.minhash import hash_shingles, compute_sketch
from litrank.operators.joins import build_key_table, semi_join
from litrank.sources.scratch import LARGE_ROW_OPTIONS, materialize, materialize_result


def group_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` (true for that id).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    n-grams of `shingle_words` words, or a single shingle of all its words if it is shorter. Two documents are
    linked if the Jaccard similarity of their sets is at least `forest.similarity`. Chosen-path trees generate
    candidate pairs, which are verified against the full sets, so there are rare false negatives but no false
    positives.

    Ids must be integers. A document with null text or no words is never linked and is kept. Duplicate rows get
    the same result, and different texts with the same id are treated as one document. A row with a null id only
    matches documents with an identical shingle set; if there are none, it is kept with a null `component_id`.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    key = document_key(id_col, text_col)
    texts = docs.select(
        key.alias("key"),
        col(id_col).cast("long").alias("doc"),
        col(text_col).alias("text"),
    )
    components = materialize_result(
        docs.sparkSession, partial(_find_components, texts, forest, shingle_words)
    )

    def build_output_fields(component: Column) -> Column:
        is_canonical = component["component_id"].eqNullSafe(col(id_col))
        return struct(
            *(component[name].alias(name) for name in ("n_shingles", "component_id")),
            is_canonical.alias("kept"),
        )

    return with_findings(docs, key, components, build_output_fields)


def _find_components(texts: DataFrame, forest: Forest, shingle_words: int) -> DataFrame:
    """Return (key, n_shingles, component_id). Documents with identical shingle sets are represented by the lowest id."""
    with_sketch = texts.select(
        "key", "doc", compute_sketch("text", shingle_words).alias("set")
    )
    sketches = materialize(with_sketch.select("key", "doc", "set.*"))
    grouped_by_set = sketches.dropna(subset=["doc", "fingerprint"]).groupBy(
        "fingerprint", "n_shingles", "sketch"
    )
    distinct_sets = materialize(grouped_by_set.agg(F.min("doc").alias("doc")))
    components = _link_similar_sets(distinct_sets, texts, forest, shingle_words).toDF(
        "first", "group"
    )

    representatives = distinct_sets.select("fingerprint", col("doc").alias("first"))
    component_lookup = representatives.join(components, "first", "left").select(
        "fingerprint", coalesce("group", "first").alias("group")
    )
    assigned = sketches.join(component_lookup, "fingerprint", "left")
    return assigned.select(
        "key", "n_shingles", coalesce("group", "doc").alias("component_id")
    ).distinct()


def _link_similar_sets(
    sets: DataFrame, texts: DataFrame, forest: Forest, shingle_words: int
) -> DataFrame:
    """Return (high, low) edges from each linked set to the lowest id in its connected component."""
    node_members = materialize_result(
        sets.sparkSession, partial(shared_nodes, sets, forest, range(forest.n_trees))
    )
    candidate_texts = semi_join(
        texts.select("doc", "text"), build_key_table(node_members, "doc")
    ).distinct()
    shingles = materialize(
        candidate_texts.select(
            "doc", hash_shingles("text", shingle_words).alias("shingles")
        ),
        LARGE_ROW_OPTIONS,
    )

    components = find_connected_components(
        find_best_links(node_members, sets, shingles, forest)
    )
    cross_group_links = find_cross_group_links(
        node_members, sets, shingles, components.toDF("doc", "group"), forest
    )
    return find_connected_components(components.unionByName(cross_group_links))
