"""Derive a lexicon of plurals and verb forms from the vocabulary itself.

Suffix rules generate candidate lemmas for each term. Candidates are ranked by their support in the
vocabulary: the candidate occurs as a term itself, or other terms generate the same candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    struct,
)

from litrank.sources.scratch import materialize

MIN_LEMMA_LENGTH = 3

# English inflections as (suffix pattern, replacement). These apply without further support in the vocabulary.
UNAMBIGUOUS_SUFFIX_RULES = (
    (r"(?<=[^ae])ie[sd]", "y"),
    (r"(?<=..)(at|iz|yz)(?:ed|ing)", "$1e"),
    (r"(ss|sh|x)es", "$1"),
    (r"(?<=[^isu])s", ""),
)

# Other English inflections, then Latin and Greek plurals. These require support in the vocabulary.
AMBIGUOUS_SUFFIX_RULES = (
    (r"(?<=[^e])(?:ed|ing)", "e"),
    (r"(?<=[^e])(?:ed|ing)", ""),
    (r"([bdglmnprt])\1(?:ed|ing)", "$1"),
    (r"(ch|[osz])es", "$1"),
    (r"(?<=[iu])s", ""),
    (r"es", "is"),
    (r"a", "um"),
    (r"a", "on"),
    (r"i", "us"),
    (r"ae", "a"),
    (r"ices", "ex"),
    (r"ices", "ix"),
    (r"mata", "ma"),
)


def derive_lexicon(vocabulary: DataFrame) -> DataFrame:
    """Return (term, lemma) for every row in a table of distinct terms. Accents are preserved."""
    candidates = materialize(_generate_lemma_candidates(vocabulary))
    form_counts = candidates.groupBy("lemma").agg(count("*").alias("n_forms"))
    best_lemma = min_by("lemma", struct(-col("n_forms"), "order")).alias("lemma")
    return candidates.join(form_counts, "lemma").groupBy("term").agg(best_lemma)


def extend_lexicon(lexicon: DataFrame, words: DataFrame) -> DataFrame:
    """Add out-of-vocabulary terms from `words` that have a candidate lemma already in the lexicon."""
    candidates = _generate_lemma_candidates(
        words.join(lexicon, "term", "left_anti")
    ).join(lexicon, "lemma", "left_semi")
    return lexicon.unionByName(
        candidates.groupBy("term").agg(min_by("lemma", "order").alias("lemma"))
    )


def _generate_lemma_candidates(vocabulary: DataFrame) -> DataFrame:
    """Return (term, lemma, order) for every candidate lemma. A lower `order` means a higher-priority rule."""
    term = col("term")
    unambiguous, ambiguous = (
        [
            nullif(regexp_replace(term, rf"{suffix}\z", replacement), term)
            for suffix, replacement in rules
        ]
        for rules in (UNAMBIGUOUS_SUFFIX_RULES, AMBIGUOUS_SUFFIX_RULES)
    )
    # The term itself ranks between the two rule sets, so it takes precedence over an unsupported ambiguous candidate.
    candidates = vocabulary.select(
        term, posexplode(array(*unambiguous, term, *ambiguous)).alias("order", "lemma")
    )
    valid_candidates = candidates.filter(
        (length("lemma") >= MIN_LEMMA_LENGTH) | (col("lemma") == term)
    )
    return valid_candidates.groupBy("term", "lemma").agg(F.min("order").alias("order"))
