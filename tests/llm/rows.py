"""Helpers for building small test DataFrames. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.expected import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_NAMES = "_fields0 _FIELDS1 key doc row id words hash start block order place line leaves value others".split()

_SYLLABLES = {
    "xa": "th er in on an wh".split(),
    "xb": "eau é oi que ment ç".split(),
    "xc": "sch ung ü ei ß tz".split(),
}


def random_words(seed, count, lang="xa"):
    """Generate random words in a synthetic language. Lists from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(seed, count, lang="xa"):
    return " ".join(random_words(seed, count, lang))


def create_documents_df(spark, texts):
    """Create a (doc_id, text) DataFrame with ids starting at 0."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts))


def collect_by_id(df, *columns):
    """Collect one column's values, or tuples for multiple columns, ordered by `doc_id`."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row)[1:] for row in sorted_rows]


def with_clashing_columns(df):
    return df.withColumns({name: lit(f"mine: {name}") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows):
    assert rows and all(
        row[name] == f"mine: {name}" for row in rows for name in CLASHING_NAMES
    )
