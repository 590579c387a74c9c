"""Parsing a batch of citations adds little memory overhead beyond the batch itself."""

import tracemalloc

import pyarrow as pa
import pytest

from litrank.functions import citation_xml
from litrank.functions.citation_xml import map_in_slices
from litrank.plans import evaluation, learning, loading
from tests.expected import collect_sorted
from tests.tables import (
    JANUARY,
    citation,
    make_literature_tables,
    make_citation_records,
    table,
    write_tables,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
RECORDS_PER_CORE = 60


def test_batch_is_never_fully_materialized_as_python_objects():
    texts = pa.array([f"{i} " + "word " * 400 for i in range(5000)])
    tracemalloc.start()
    try:
        converted = map_in_slices(str.upper, texts, pa.string())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < texts.nbytes / 10
    assert converted.to_pylist() == [text.upper() for text in texts.to_pylist()]


def test_empty_batch_has_requested_arrow_type():
    assert map_in_slices(len, pa.array([], pa.string()), pa.int32()) == pa.array(
        [], pa.int32()
    )


@pytest.fixture(scope="module")
def n_records(spark):
    return RECORDS_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory, n_records):
    """Write synthetic records for one gene, padded to about 6 MB per core."""
    pmids = range(1, n_records + 1)
    tables = make_literature_tables({}, {"A": pmids}) | {
        "citation_records": make_citation_records(
            *(citation(pmid, "hearts", after=" " * 100_000) for pmid in pmids)
        ),
        "search_requests": table("request_id sent_at keywords", (1, JANUARY, "heart")),
        "relevance_labels": table("request_id symbol grade", (1, "A", 2)),
    }
    return write_tables(tmp_path_factory.mktemp("bulky"), **tables)


@pytest.fixture
def frugal_spark(spark, monkeypatch):
    """Return a session with Spark's default batch sizes and the parser patched to fail on batches over 4.5 MB."""

    def map_with_size_limit(convert, texts, arrow_type):
        if texts.nbytes > 4_500_000:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return pa.array([convert(text) for text in texts.to_pylist()], arrow_type)

    monkeypatch.setattr(citation_xml, "map_in_slices", map_with_size_limit)
    spark.conf.unset(BATCH_BYTES_SETTING)
    return spark


def test_evaluate_rankings_limits_batch_size(frugal_spark, bulky_dir):
    assert collect_sorted(evaluation.evaluate_rankings(frugal_spark, bulky_dir)) == [
        (1, 1, 1.0, 1.0)
    ]


def test_derive_word_forms_limits_batch_size(frugal_spark, bulky_dir):
    assert collect_sorted(learning.derive_word_forms(frugal_spark, bulky_dir)) == [
        ("hearts", "heart", "heart")
    ]


def test_build_profiles_limits_batch_size(frugal_spark, bulky_dir, n_records):
    chunks = collect_sorted(
        loading.build_profiles(frugal_spark, bulky_dir).select("text")
    )
    assert "".join(text for (text,) in chunks) == "hearts " * n_records


def test_build_index_limits_batch_size(frugal_spark, bulky_dir, n_records):
    assert collect_sorted(loading.build_index(frugal_spark, bulky_dir)) == [
        ("PubTator", "A", "hearts", n_records)
    ]
