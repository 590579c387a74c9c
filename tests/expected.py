"""Helpers that compute expected results from the reference SQL and compare DataFrames against them."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from litrank.model import SOURCES
from litrank.plain_sql import resolve_dependencies, stated_results
from litrank.sources.layouts import TABLE_SCHEMAS
from tests.tables import arrow_schema

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


@cache
def database(folder):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(folder, query_name):
    """Run a reference query and its dependencies on an input folder and return the result."""
    connection = database(folder)
    for step in [*resolve_dependencies(query_name), query_name]:
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {step} AS {stated_results()[step]}"
        )
    return connection.table(query_name)


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def collect_sorted(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def create_df(spark, schema, rows):
    """Create a small DataFrame from tuples."""
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark configuration values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def assert_matches_sql(result_df, folder, query_name):
    """Assert that a job's schema and rows match its reference query."""
    expected = run_reference_sql(folder, query_name)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = collect_sorted(result_df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )
    assert len(actual_rows) == len(expected_rows)


def assert_index_matches_sql(corpus, folder, query_name):
    """Assert that a corpus's postings match a reference query, and its lengths and statistics match the postings."""
    assert_matches_sql(corpus.all_postings(), folder, query_name)
    lengths = run_reference_sql(folder, query_name).aggregate(
        "source, symbol, sum(tf) AS dl"
    )
    assert collect_sorted(
        corpus.profile_lengths().filter("dl > 0").drop("n_articles")
    ) == sort_rows(lengths.fetchall())
    totals = lengths.filter(f"source IN {SOURCES}").aggregate(
        "source, count(*), sum(dl), sum(dl) / count(*)"
    )
    assert collect_sorted(corpus.store.read("corpus_stats")) == sort_rows(
        totals.fetchall()
    )


def build_mined_vectors(folder):
    """Return the sorted symbols with mined literature and a dense matrix of their L2-normalized TF-IDF vectors."""
    postings = (
        run_reference_sql(folder, "build_index")
        .filter("source = 'PubTator'")
        .fetchnumpy()
    )
    symbols, row_indexes = np.unique(postings["symbol"], return_inverse=True)
    _, column_indexes, doc_freq = np.unique(
        postings["term"], return_inverse=True, return_counts=True
    )
    vectors = np.zeros((len(symbols), len(doc_freq)))
    vectors[row_indexes, column_indexes] = postings["tf"] * np.log(
        len(symbols) / doc_freq[column_indexes]
    )
    return list(symbols), vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=1e-300
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
