"""Human relevance judgements of genes, and the discounted cumulative gain (DCG) of a ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log2, when

from litrank.model import FIRST_PAGE_SIZE
from litrank.operators.joins import build_key_table
from litrank.operators.numbering import top_n_per_group


def get_max_grades(labels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (request_id, symbol, grade) with the highest grade for each graded gene of a logged request."""
    grades = (
        labels.dropna(subset="grade")
        .groupBy("request_id", "symbol")
        .agg(F.max("grade").alias("grade"))
    )
    return grades.join(
        build_key_table(requests, "request_id"), "request_id", "left_semi"
    )


def filter_judged_requests(requests: DataFrame, grades: DataFrame) -> DataFrame:
    """Keep the requests that have at least one row in `grades`."""
    return requests.join(
        build_key_table(grades, "request_id"), "request_id", "left_semi"
    )


def discounted_gain(position_col: str) -> Column:
    """Build the DCG aggregate used for nDCG: the sum of grade / log2(position + 1) over the first page."""
    return F.sum(
        when(
            col(position_col) <= FIRST_PAGE_SIZE,
            col("grade") / log2(col(position_col) + 1),
        )
    )


def compute_ideal_dcg(grades: DataFrame) -> DataFrame:
    """Return (request_id, ideal), where `ideal` is the first-page DCG when ranking by descending grade."""
    ideal_ranking = top_n_per_group(
        grades, ["request_id"], [desc("grade")], FIRST_PAGE_SIZE
    )
    return ideal_ranking.groupBy("request_id").agg(
        discounted_gain("place").alias("ideal")
    )
