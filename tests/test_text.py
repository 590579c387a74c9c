"""Tests for tokenization, lemmatization, and parsing of IDs and newline-delimited lists."""

import re
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from litrank.functions.ids import parse_id
from litrank.functions.text import list_entries, terms
from litrank.operators.keywords import expand_lemma_forms, with_lemma
from tests.expected import create_df, sort_rows, collect_sorted


def apply_column_function(spark, column_func, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_func(col("value"))).collect())


def test_terms_are_lowercased_runs_of_letters_marks_and_numbers(spark):
    cases = {
        "The IL-6_receptor, at 3.7%": ["il", "6", "receptor", "3", "7"],
        "Café café CAFE": ["café", "café", "cafe"],
        "ΟΔΟΣ İz \U0001d6fc²": ["οδος", "i̇z", "\U0001d6fc²"],
        "5 µm": ["5", "µm"],
        "of THE": [],
        "": [],
        None: None,
    }
    assert apply_column_function(spark, terms, cases) == cases


def test_parse_id_accepts_only_digits_with_optional_surrounding_spaces(spark):
    valid = {"7": 7, " 007 ": 7, "0": 0, "9" * 18: 10**18 - 1}
    invalid = [
        None,
        "",
        " ",
        "-7",
        "+7",
        "7.0",
        "1e2",
        "7\t",
        "7\n",
        "1 2",
        "٧",
        "9" * 19,
        "0" * 19,
    ]
    assert apply_column_function(spark, parse_id, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_list_entries_splits_only_on_line_feeds(spark):
    cases = {
        "A\r\n B\t\n\nA\na": ["A", "B", "a"],
        "A, B\rC  D": ["A, B\rC  D"],
        "  \r\n": [],
        None: [],
    }
    assert apply_column_function(spark, list_entries, cases) == cases


def test_lemmatization_matches_reference_and_form_expansion_inverts_it(spark):
    lemma_by_term = {"ties": "tie", "tuts": "other", "other": "tut", "eyes": "eyes"}

    def lemmatize(term):
        if term in lemma_by_term or len(term) <= 3:
            return lemma_by_term.get(term, term)
        return (
            term[:-3] + "y"
            if re.search("[^ae]ies$", term)
            else re.sub("(?<=[^us])s$", "", term)
        )

    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aeisuty", repeat=length)
    ] + ["other"]
    expected = sort_rows((word, lemmatize(word)) for word in words)
    lexicon = create_df(spark, "term string, lemma string", lemma_by_term.items())

    lemmas = with_lemma(
        create_df(spark, "term string", [(word,) for word in words]), lexicon
    )
    assert collect_sorted(lemmas) == expected
    forms = expand_lemma_forms(lemmas.select("lemma").distinct(), lexicon).filter(
        F.length("term") <= 5
    )
    assert collect_sorted(forms.select("term", "lemma")) == expected
