"""Jobs that evaluate rankings against human relevance judgements and compare them across sources."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
)

from litrank.corpus import open_corpus
from litrank.functions.bm25 import Bm25
from litrank.model import CURATED, FIRST_PAGE_SIZE, MINED
from litrank.operators.judgements import (
    get_max_grades,
    discounted_gain,
    compute_ideal_dcg,
    filter_judged_requests,
)
from litrank.operators.numbering import top_n_per_group
from litrank.operators.ranking import explode_sources
from litrank.search import RequestBatch
from litrank.sources.inputs import InputFolder
from litrank.sources.scratch import materialize

MEAN_DECIMALS = 9


def evaluate_rankings(
    spark: SparkSession, input_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Evaluate each judged request's ranking against `relevance_labels`.

    Returns (request_id, n_relevant, ndcg10, reciprocal_rank) for requests with at least one positive grade.
    The ideal ranking includes all relevant genes, whether or not a search can return them.
    """
    relevant_genes, batch = _build_judged_batch(spark, input_dir, corpus_dir, [Bm25()])
    retrieval_metrics = (
        batch.per_request(batch.positions())
        .join(relevant_genes, ["request_id", "symbol"])
        .groupBy("request_id")
        .agg(
            discounted_gain("gn").alias("gain"),
            (1 / F.min("gn")).alias("reciprocal_rank"),
        )
    )
    relevant_counts = relevant_genes.groupBy("request_id").agg(
        count("*").alias("n_relevant")
    )
    request_metrics = (
        relevant_counts.join(compute_ideal_dcg(relevant_genes), "request_id")
        .join(retrieval_metrics, "request_id", "left")
        .fillna(0)
    )
    ndcg = col("gain") / col("ideal")
    return request_metrics.select(
        "request_id", "n_relevant", ndcg.alias("ndcg10"), "reciprocal_rank"
    )


def tune_score_parameters(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    k1_values: Sequence[float] = (0.6, 1.2, 2.0),
    b_values: Sequence[float] = (0.25, 0.75, 1.0),
) -> DataFrame:
    """Grid-search the BM25 parameters on the judged requests in a single pass over the index.

    Returns (setting, k1, b, n_requests, mean_ndcg10, is_best). Ties are broken in favour of the first setting.
    """
    settings = [Bm25(float(k1), float(b)) for k1, b in product(k1_values, b_values)]
    if len(settings) < 2:
        raise ValueError("name at least two settings to choose from")
    relevant_genes, batch = _build_judged_batch(spark, input_dir, corpus_dir, settings)
    ideal_dcg = materialize(compute_ideal_dcg(relevant_genes))
    n_requests = lit(ideal_dcg.count()).cast("long")
    ndcg_totals = (
        batch.per_request(batch.positions(FIRST_PAGE_SIZE))
        .join(relevant_genes, ["request_id", "symbol"])
        .groupBy("setting", "request_id")
        .agg(discounted_gain("gn").alias("gain"))
        .join(ideal_dcg, "request_id")
        .groupBy("setting")
        .agg(F.sum(col("gain") / col("ideal")).alias("total"))
    )
    param_grid = spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {"setting": i, "k1": bm25.k1, "b": bm25.b}
                for i, bm25 in enumerate(settings, 1)
            ]
        ),
        "setting int, k1 double, b double",
    )
    setting_metrics = param_grid.join(ndcg_totals, "setting", "left").fillna(0)
    setting_metrics = setting_metrics.withColumns(
        {"n_requests": n_requests, "mean_ndcg10": try_divide("total", n_requests)}
    )
    ndcg_window = Window.orderBy(
        F.round("mean_ndcg10", MEAN_DECIMALS).desc(), "setting"
    )
    return setting_metrics.withColumn(
        "is_best", row_number().over(ndcg_window) == 1
    ).drop("total")


def source_rank_agreement(
    spark: SparkSession, input_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Measure agreement between curated and text-mined results per request, ignoring its source filter.

    Returns (request_id, n_curated, n_mined, n_both, n_top_both, mean_gap): the number of genes matched by
    each source, by both, and on both first pages, plus the mean absolute difference between the two scores.
    """
    requests = InputFolder(spark, input_dir).table("search_requests")
    batch = RequestBatch(
        open_corpus(spark, input_dir, corpus_dir), requests, all_sources=True
    )
    gene_stats = materialize(batch.gene_stats().drop("max_rank", "avg_rank"))
    score_diff = F.abs(col(CURATED) - col(MINED))
    search_stats = gene_stats.groupBy("search_id").agg(
        count(CURATED).alias("n_curated"),
        count(MINED).alias("n_mined"),
        count(score_diff).alias("n_both"),
        avg(score_diff).alias("mean_gap"),
    )
    first_pages = top_n_per_group(
        explode_sources(gene_stats),
        ["search_id", "source"],
        [desc("rank"), "symbol"],
        FIRST_PAGE_SIZE,
    )
    first_page_overlap = first_pages.groupBy("search_id").agg(
        (count("*") - count_distinct("symbol")).alias("n_top_both")
    )
    count_cols = ["n_curated", "n_mined", "n_both", "n_top_both"]
    agreement = batch.per_request(
        search_stats.join(first_page_overlap, "search_id"), "left"
    ).fillna(0, count_cols)
    return agreement.select("request_id", *count_cols, "mean_gap")


def _build_judged_batch(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None,
    settings: Sequence[Bm25],
) -> tuple[DataFrame, RequestBatch]:
    """Return (request_id, symbol, grade) with each gene's highest positive grade, and a batch of those requests."""
    inputs = InputFolder(spark, input_dir)
    requests = inputs.table("search_requests")
    relevant_genes = materialize(
        get_max_grades(inputs.table("relevance_labels"), requests).filter(
            col("grade") > 0
        )
    )
    judged_requests = filter_judged_requests(requests, relevant_genes)
    return relevant_genes, RequestBatch(
        open_corpus(spark, input_dir, corpus_dir), judged_requests, settings
    )
