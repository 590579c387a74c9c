"""Finds personal data by its format, and learns from the words around it where more of it stands.

This is bootstrapping in the manner of Snowball (Agichtein and Gravano, 2000). Addresses and numbers
with a valid format are the seeds. The words beside a mention give patterns such as `reach me _`.
Patterns and the distinct values that fill them form a graph over the whole corpus, and confidence
flows back and forth: from trusted values to their patterns, and from trusted patterns to their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline_outer,
    lit,
    reverse,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from litrank.llm.entities import SEED_KINDS, extract_mentions
from litrank.llm.frames import document_key, with_findings
from litrank.sources.scratch import materialize, materialize_result

DISCOVERED_KIND = "identifier"

# Context window of each pattern, as (words before the value, words after the value).
PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 1), (0, 2))

# Z-score of the Wilson lower bound, which discounts a pattern's observed precision.
CAUTION = 2.0


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.75,
    n_passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `personal_data`, an array of (kind, start, end, confidence) spans sorted by start and then kind.

    Seeds have kind `email`, `ip`, `card` or `phone` and a confidence of 1. Discovered values have kind
    `identifier` and are tagged at every occurrence.

    A pattern's confidence is a lower bound on the fraction of its values that are trusted. A value takes
    the confidence of its best pattern, provided it reaches `min_confidence`. Propagation stops at most
    `n_passes` pattern hops from the seeds to limit semantic drift.

    Null or empty text yields no spans. Each value counts once per pattern, so duplicate documents and rows
    add no evidence. Duplicates and rows with a null id are annotated like any other row.
    """
    key = document_key(id_col, text_col)

    def detect_spans() -> DataFrame:
        extracted = docs.select(
            key.alias("key"), extract_mentions(text_col).alias("mentions")
        )
        # With plain `inline`, Spark would infer a filter that scans each text a second time.
        mentions = materialize(
            extracted.select("key", inline_outer("mentions")).filter(
                col("value").isNotNull()
            )
        )
        return _spans(
            mentions, propagate_confidence(mentions, min_confidence, n_passes)
        )

    def build_output_fields(findings: Column) -> Column:
        return struct(coalesce(findings["spans"], array()).alias("personal_data"))

    return with_findings(
        docs,
        key,
        materialize_result(docs.sparkSession, detect_spans),
        build_output_fields,
    )


def propagate_confidence(
    mentions: DataFrame, min_confidence: float, n_passes: int
) -> DataFrame:
    """Return (value, confidence) for the seeds in `mentions` and the values discovered from them."""
    edges = materialize(
        mentions.select(
            "value", explode(_context_patterns()).alias("pattern")
        ).distinct()
    )
    seeds = mentions.filter(col("kind").isNotNull()).select(
        "value", lit(1.0).alias("confidence")
    )
    trusted = materialize(seeds.distinct())
    for _ in range(n_passes):
        patterns = materialize(
            score_patterns(edges, trusted).filter(col("confidence") >= min_confidence)
        )
        propagated = (
            edges.join(patterns, "pattern")
            .select("value", "confidence")
            .unionByName(trusted)
        )
        previous = trusted
        trusted = materialize(
            propagated.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        if trusted.count() == previous.count():
            break
    return trusted


def score_patterns(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return (pattern, confidence), the Wilson lower bound on the mean confidence of each pattern's values."""
    # Sum as decimals so that the result does not depend on row order.
    value_confidence = coalesce("confidence", lit(0.0)).cast("decimal(7, 6)")
    by_pattern = edges.join(trusted, "value", "left").groupBy("pattern")
    pattern_stats = by_pattern.agg(
        F.sum(value_confidence).cast("double").alias("hits"), count("*").alias("n")
    )
    hits, n = col("hits"), col("n")
    margin = CAUTION * sqrt(hits * (n - hits) / n + CAUTION**2 / 4)
    return pattern_stats.select(
        "pattern",
        ((hits + CAUTION**2 / 2 - margin) / (n + CAUTION**2)).alias("confidence"),
    )


def _context_patterns() -> Column:
    def build_pattern(n_before: int, n_after: int) -> Column:
        words = (
            reverse(F.slice("before", 1, n_before)),
            lit("_"),
            F.slice("after", 1, n_after),
        )
        return when(
            (size("before") >= n_before) & (size("after") >= n_after),
            concat_ws(" ", *words),
        )

    return array_compact(array(*(build_pattern(*shape) for shape in PATTERN_SHAPES)))


def _spans(mentions: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return (key, spans) for each document that mentions a trusted value."""
    trusted_mentions = mentions.join(trusted, "value").fillna(DISCOVERED_KIND, "kind")
    kind_order = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind")).alias(
        "order"
    )
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_set(struct("start", kind_order, span)))
    return trusted_mentions.groupBy("key").agg(sorted_spans["span"].alias("spans"))
