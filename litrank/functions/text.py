"""Tokenization and lemmatization expressions, shared by articles, profiles and keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# English function words that are neither indexed nor searched.
STOP_WORDS = tuple(
    "a and are as at be by for from in is it of on that the this to was with".split()
)

# A run of Unicode letters, marks and numbers. Listing a-z first avoids most Unicode category lookups.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"

MIN_PLURAL_LENGTH = 4


def terms(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokenize text into lowercase terms, preserving order and accents and removing stop words."""
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return F.filter(words, lambda word: ~word.isin(list(stop_words)))


def singularize(term: Column) -> Column:
    """Strip a term's regular English plural suffix (Harman, "How effective is suffixing?")."""
    return (
        when(~term.endswith("s") | (length(term) < MIN_PLURAL_LENGTH), term)
        .when(term.rlike(r"[^ae]ies\z"), concat(_drop_last_chars(term, 3), lit("y")))
        .when(term.endswith("us") | term.endswith("ss"), term)
        .otherwise(_drop_last_chars(term, 1))
    )


def expand_regular_forms(lemma: Column) -> Column:
    """Return every term that `singularize` maps to this lemma."""
    candidates = array(
        lemma, concat(lemma, lit("s")), concat(_drop_last_chars(lemma, 1), lit("ies"))
    )
    return F.filter(candidates, lambda candidate: singularize(candidate) == lemma)


def strip_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; `trim` would leave CR, tab and no-break space."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def list_entries(pasted: Column | str) -> Column:
    """Split a pasted list on LF only into distinct, stripped, non-empty lines. Null yields an empty array."""
    lines = split(coalesce(pasted, lit("")), "\n")
    return array_distinct(array_remove(transform(lines, strip_white_space), ""))


def split_pipe_delimited(field: Column | str) -> Column:
    """Split an optionally quoted, pipe-delimited feed field into trimmed items."""
    return transform(split(translate(field, '"', ""), r"\|"), lambda item: trim(item))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since TSV feeds can't distinguish them from missing values."""
    return nullif(text, lit(""))


def _drop_last_chars(text: Column, count: int) -> Column:
    return left(text, length(text) - count)


def term_bucket(n_buckets: int, term: Column | str = "term") -> Column:
    """Return the zero-based hash bucket of a term."""
    return pmod(F.hash(term), lit(n_buckets))
