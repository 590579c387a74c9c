"""Resolves gene aliases to current symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit, lower, when

from litrank.functions.text import split_pipe_delimited
from litrank.operators.joins import union_all
from litrank.operators.numbering import top_n_per_group


def build_alias_lookup(dictionary: DataFrame) -> DataFrame:
    """Return (name, matched_by, n_candidates, symbol) for every lowercased name in the raw dictionary.

    Each name keeps only its highest-priority match type: current symbol, then previous symbol, then alias.
    `symbol` is null unless exactly one gene has the name under that match type.
    """
    names_by_match_type = {
        "symbol": array("symbol"),
        "previous": split_pipe_delimited("prev_symbol"),
        "alias": split_pipe_delimited("alias_symbol"),
    }
    names = union_all(
        dictionary.select("symbol", explode(name_array).alias("name")).withColumns(
            {"matched_by": lit(match_type), "weakness": lit(priority)}
        )
        for priority, (match_type, name_array) in enumerate(names_by_match_type.items())
    )
    candidates = names.groupBy(
        lower("name").alias("name"), "matched_by", "weakness"
    ).agg(
        count_distinct("symbol").alias("n_candidates"), F.min("symbol").alias("symbol")
    )
    unambiguous_symbol = when(col("n_candidates") == 1, col("symbol")).alias("symbol")
    return top_n_per_group(candidates, ["name"], ["weakness"], 1).select(
        "name", "matched_by", "n_candidates", unambiguous_symbol
    )
