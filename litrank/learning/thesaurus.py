"""Build a thesaurus from words that co-occur more often than expected by chance."""

from __future__ import annotations

import sys
from functools import partial
from types import ModuleType
from typing import TypeVar

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from litrank.learning.word_pairs import PAIR_COUNT_COLUMNS, EncodedCorpus
from litrank.operators.numbering import top_n_per_group

N = TypeVar("N", Column, np.ndarray)

# Each token is paired with this many following tokens, so the cost is linear in the text length.
COOCCURRENCE_WINDOW = 8

# Minimum number of articles in which a pair must co-occur.
MIN_ARTICLES = 2

RELATED_PER_LEMMA = 5

# Conservative bound on the floating-point error of a strength score, per article counted.
ROUNDING_TOLERANCE = 1e-12

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_related_lemmas(
    articles: DataFrame, lexicon: DataFrame, limit: int = RELATED_PER_LEMMA
) -> DataFrame:
    """Return (lemma, place, related, n_articles, strength) for the top `limit` related lemmas of each lemma.

    `articles` is the output of `tokenize_documents`; duplicate records count once. `n_articles` is the number
    of articles in which the two lemmas occur within `COOCCURRENCE_WINDOW` words of each other. `strength` is the
    log-likelihood ratio of that count against chance, which favours neither rare nor common words (Dunning,
    "Accurate Methods for the Statistics of Surprise and Coincidence", 1993).
    """
    corpus = EncodedCorpus(articles, lexicon)
    totals = corpus.n_words, corpus.n_articles
    score_fn = partial(_signed_association_strength, np, *totals)
    tolerance = ROUNDING_TOLERANCE * corpus.n_articles
    pairs = corpus.leading_pairs(
        range(1, COOCCURRENCE_WINDOW + 1), MIN_ARTICLES, score_fn, limit, tolerance
    )
    strength = _signed_association_strength(
        F, *totals, *map(col, PAIR_COUNT_COLUMNS)
    ).alias("strength")
    above_chance = pairs.filter(
        col("n_articles")
        > _expected_cooccurrences(F, *totals, *map(col, PAIR_COUNT_COLUMNS[1:]))
    )
    # Ids are assigned in lemma order, so breaking ties by id is the same as breaking them by lemma.
    scored = above_chance.select("id", "other", "n_articles", strength)
    top_pairs = top_n_per_group(scored, ["id"], [desc("strength"), "other"], limit)
    lemma_lookup = corpus.lemmas.select("id", "lemma")
    lemma_pairs = top_pairs.join(lemma_lookup, "id").join(
        lemma_lookup.toDF("other", "related"), "other"
    )
    return lemma_pairs.select("lemma", "place", "related", "n_articles", "strength")


def _expected_cooccurrences(
    functions: ModuleType,
    n_words: int,
    n_articles: int,
    tf: N,
    df: N,
    other_tf: N,
    other_df: N,
) -> N:
    # Assuming independence, spread the expected co-occurrences at random over the articles containing both words.
    articles_with_both = df / n_articles * other_df
    cooccurrences = 2 * COOCCURRENCE_WINDOW * (tf / n_words) * other_tf
    return -articles_with_both * functions.expm1(-cooccurrences / articles_with_both)


def _signed_association_strength(
    functions: ModuleType, n_words: int, n_articles: int, seen: N, *frequencies: N
) -> N:
    """Compute the log-likelihood ratio from `PAIR_COUNT_COLUMNS`, negated for counts below chance.

    `functions` is `pyspark.sql.functions` for columns, or `numpy` for arrays.
    """
    expected = _expected_cooccurrences(functions, n_words, n_articles, *frequencies)
    return (
        functions.sign(seen - expected)
        * 2
        * (seen * functions.log(seen / expected) - seen + expected)
    )
