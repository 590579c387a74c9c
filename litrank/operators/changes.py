"""Compute and apply the changes from an incremental load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, when

from litrank.model import POSTING_KEY, PROFILE_KEY
from litrank.operators.articles import ARTICLE_KEY
from litrank.operators.joins import broadcast_if_small, semi_join
from litrank.session import compute_task_count
from litrank.sources.scratch import materialize

POSTINGS_PER_TASK = 2_000_000


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each profile's latest change by `seq` as (source, symbol, seq, text). Null text marks a delete."""
    return changes.groupBy(*PROFILE_KEY).agg(
        F.max("seq").alias("seq"), max_by("text", "seq").alias("text")
    )


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the changes that are newer than `applied`, which has one (source, symbol, seq) row per profile."""
    joined = changes.join(
        applied.withColumnRenamed("seq", "applied_seq"), PROFILE_KEY, "left"
    )
    return joined.filter(
        col("applied_seq").isNull() | (col("seq") > col("applied_seq"))
    ).drop("applied_seq")


def resolve_versions(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming latest-version records that aren't stored yet, and the stored records they supersede.

    Versions are resolved using only the key columns. Both inputs are read more than once.
    """
    incoming_versions = materialize(
        incoming.groupBy("pmid").agg(F.max("version").alias("arrived"))
    )
    stored_keys = materialize(
        stored.select(*ARTICLE_KEY).join(incoming_versions, "pmid", "left_semi")
    )
    stored_versions = stored_keys.groupBy("pmid").agg(F.max("version").alias("stored"))
    versions = materialize(incoming_versions.join(stored_versions, "pmid", "left"))

    latest = versions.select("pmid", greatest("arrived", "stored").alias("version"))
    superseded = versions.filter(col("arrived") > col("stored")).select(
        "pmid", col("stored").alias("version")
    )
    added = semi_join(incoming, latest).join(
        broadcast_if_small(stored_keys), ["record_id", "pmid"], "left_anti"
    )
    return added.select(*incoming.columns), semi_join(stored, superseded)


def sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def repartition_by_term(postings: DataFrame) -> DataFrame:
    """Repartition stored postings by term. Each term has at most a few rows per profile.

    Keys are unique within a file, so partial aggregation before the shuffle would only use up memory and spill.
    """
    return postings.repartition(
        compute_task_count(postings.sparkSession, postings.count(), POSTINGS_PER_TASK),
        "term",
    )


def apply_deltas(
    postings: DataFrame, deltas: DataFrame, all_terms: bool = False
) -> DataFrame:
    """Add signed `tf` deltas to the postings. Filters on the key are still pushed down to both scans."""
    combined = postings.unionByName(deltas)
    return sum_counts(
        repartition_by_term(combined) if all_terms else combined, POSTING_KEY
    ).filter(col("tf") > 0)


def compute_tf_changes(postings: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return (source, symbol, term, tf_before, tf_after) for the keys in `deltas`, using one shuffle.

    `postings` holds signed counts that sum to the new state, so it must already include `deltas`.
    """
    combined = postings.unionByName(
        deltas.withColumnRenamed("tf", "change"), allowMissingColumns=True
    )
    changed = sum_counts(repartition_by_term(combined), POSTING_KEY).dropna(
        subset="change"
    )
    tf_after = greatest("tf", lit(0))
    return changed.select(
        *POSTING_KEY,
        (tf_after - col("change")).alias("tf_before"),
        tf_after.alias("tf_after"),
    )


def upsert_descriptions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the last incoming line for each gene id and return (gene_id, description, state).

    That line replaces all stored rows with the same id.
    """
    latest = materialize(
        incoming.groupBy("gene_id").agg(
            max_by("description", "line_id").alias("description")
        )
    )
    matched = stored.join(latest, "gene_id", "left_semi")
    previous = matched.groupBy("gene_id").agg(
        count("*").alias("n_stored"), F.max("description").alias("stored")
    )
    state = (
        when(col("n_stored").isNull(), "inserted")
        .when(
            (col("n_stored") == 1) & col("stored").eqNullSafe(col("description")),
            "unchanged",
        )
        .otherwise("updated")
    )
    upserted = latest.join(previous, "gene_id", "left").select(
        "gene_id", "description", state.alias("state")
    )
    return (
        stored.join(latest, "gene_id", "left_anti")
        .withColumn("state", lit("kept"))
        .unionByName(upserted)
    )
