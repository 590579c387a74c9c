"""Query expansion: map free text to the lemmas to score and the index terms that match them.

Keywords are treated as a bag of words, with no query operators. The few keywords are expanded to all
their inflected forms, so the large index never has to be stemmed and the lexicon can change without a rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit

from litrank.functions.text import STOP_WORDS, expand_regular_forms, singularize, terms
from litrank.operators.joins import fits_broadcast
from litrank.sources.scratch import materialize

# Maximum number of forms to inline as literals in the query plan, where they are pushed down as a scan filter.
MAX_LITERAL_FORMS = 1000


@dataclass(frozen=True, eq=False)
class Keywords:
    """The expanded keywords of one or more searches.

    Attributes:
        lemmas: (lemma, qtf) rows, plus the search key if there are multiple searches.
        forms: distinct (lemma, term) rows.
        literal_terms: the terms in `forms` if they are known to be few enough to inline, otherwise None.
    """

    lemmas: DataFrame
    forms: DataFrame
    literal_terms: list[str] | None = None

    @classmethod
    def of_text(
        cls,
        text: str | None,
        lexicon: DataFrame,
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> Keywords:
        """Expand the keywords of a single search. `text` must not be null or blank."""
        return cls.of_lemmas(
            count_keyword_lemmas(
                create_search_df(lexicon.sparkSession, text), [], lexicon, stop_words
            ),
            lexicon,
        )

    @classmethod
    def of_lemmas(cls, lemmas: DataFrame, lexicon: DataFrame) -> Keywords:
        """Expand the (lemma, qtf) rows of a single search."""
        spark = lexicon.sparkSession
        forms = expand_lemma_forms(lemmas, lexicon)
        collected_forms = forms.limit(MAX_LITERAL_FORMS + 1).toArrow()
        if collected_forms.num_rows > MAX_LITERAL_FORMS:
            forms = materialize(forms)
            return cls(
                forms.select("lemma", "qtf").distinct(), forms.select("lemma", "term")
            )
        return cls(
            lemmas=spark.createDataFrame(
                collected_forms.group_by(["lemma", "qtf"]).aggregate([])
            ),
            forms=spark.createDataFrame(collected_forms.select(["lemma", "term"])),
            literal_terms=collected_forms["term"].to_pylist(),
        )

    @classmethod
    def of_table(
        cls,
        searches: DataFrame,
        key: str,
        lexicon: DataFrame,
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> Keywords:
        """Expand the `keywords` column of a table with one row per `key`."""
        lemmas = materialize(count_keyword_lemmas(searches, [key], lexicon, stop_words))
        return cls(
            lemmas,
            materialize(expand_lemma_forms(lemmas.select("lemma").distinct(), lexicon)),
        )

    @cached_property
    def are_few(self) -> bool:
        """Whether `forms` is small enough to broadcast."""
        return self.literal_terms is not None or fits_broadcast(self.forms)

    @cached_property
    def lookup(self) -> Broadcast[pa.Table] | None:
        """`forms` as a broadcast lookup table, or None if it is too large or a term maps to multiple lemmas."""
        if not self.are_few:
            return None
        forms = self.forms.select("lemma", "term").toArrow()
        is_unambiguous = len(forms["term"].unique()) == len(forms)
        return (
            self.forms.sparkSession.sparkContext.broadcast(forms)
            if is_unambiguous
            else None
        )

    @cached_property
    def scan_filter(self) -> Column:
        """A predicate on `term` to push down to a stored index scan. Always true if there are too many forms."""
        filter_terms = self.literal_terms
        if filter_terms is None:
            filter_terms = (
                self.forms.select("term")
                .limit(MAX_LITERAL_FORMS + 1)
                .toArrow()["term"]
                .to_pylist()
            )
        return (
            col("term").isin(filter_terms)
            if len(filter_terms) <= MAX_LITERAL_FORMS
            else lit(True)
        )

    def count_lemmas(self, occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate (*keys, term, tf) to (*keys, lemma, tf), summing each lemma's forms and dropping other terms."""
        if self.literal_terms is not None:
            occurrences = occurrences.filter(self.scan_filter)
        if self.are_few:
            matched = occurrences.join(broadcast(self.forms), "term")
        else:
            matched = (
                occurrences.groupBy(*keys, "term")
                .agg(F.sum("tf").alias("tf"))
                .join(self.forms, "term")
            )
        return matched.groupBy(*keys, "lemma").agg(F.sum("tf").alias("tf"))


def create_search_df(spark: SparkSession, text: str | None) -> DataFrame:
    """Create a single-row DataFrame with `text` in its `keywords` column."""
    if text is None or not text.strip():
        raise ValueError("keywords must not be null or blank")
    return spark.range(1, numPartitions=1).select(lit(text).alias("keywords"))


def with_lemma(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the `lemma` of each `term` from the lexicon, falling back to the term's singular form."""
    joined = df.join(lexicon, "term", "left")
    return joined.withColumn("lemma", coalesce("lemma", singularize(col("term"))))


def extract_keyword_terms(
    searches: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return (*keys, term, lemma) for every token in `keywords`, including duplicates."""
    return with_lemma(
        searches.select(*keys, explode(terms("keywords", stop_words)).alias("term")),
        lexicon,
    )


def count_keyword_lemmas(
    searches: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return (*keys, lemma, qtf), where `qtf` is the number of tokens in `keywords` with that lemma."""
    keyword_terms = extract_keyword_terms(searches, keys, lexicon, stop_words)
    return keyword_terms.groupBy(*keys, "lemma").agg(
        count("*").cast("int").alias("qtf")
    )


def expand_lemma_forms(lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Expand each row to one row per `term` that maps to its `lemma`. This is the inverse of `with_lemma`."""
    regular_forms = lemmas.withColumn(
        "term", explode(expand_regular_forms(col("lemma")))
    )
    return lemmas.join(lexicon, "lemma").unionByName(
        regular_forms.join(lexicon, "term", "left_anti")
    )
