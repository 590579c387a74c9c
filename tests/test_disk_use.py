"""Tests that builds and updates minimize shuffles of text and postings, and clean up temporary data."""

import shutil

import pyarrow.parquet as pq
import pytest

from litrank import build_corpus
from litrank.corpus import loading
from litrank.operators import profiles
from litrank.operators.articles import get_latest_article_versions
from litrank.operators.changes import resolve_versions
from litrank.operators.indexing import build_postings, partition_words_by_profile
from litrank.sources import scratch
from litrank.sources.citations import scan_citation_xml
from tests.expected import create_df, collect_sorted, settings
from tests.plans import NO_AUTOMATIC_BROADCASTS, count_shuffles
from tests.tables import citation, citation_file, make_literature_tables, write_tables

TEXTS = {1: "heart", 2: "brain", 3: "kidney failure", 4: "heart"}


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        yield


def test_resolve_versions_does_not_shuffle_text(spark, capsys):
    schema = "record_id long, pmid long, version int, title string"
    stored = create_df(spark, schema, [(1, 7, 1, "old"), (2, 8, 2, "kept")])
    added, superseded = resolve_versions(
        stored, create_df(spark, schema, [(3, 7, 2, "new"), (4, 8, 1, "late")])
    )
    assert (
        count_shuffles(added, capsys, "title")
        == count_shuffles(superseded, capsys, "title")
        == 0
    )
    assert collect_sorted(added.select("title")) == [("new",)] and collect_sorted(
        superseded.select("title")
    ) == [("old",)]


def test_profile_chunk_partitions_scale_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(profiles, "TEXT_BYTES_PER_TASK", 1)
    articles = create_df(
        spark,
        "pmid long, text string",
        [(2, "zinc "), (2, "iron "), (1, "salt "), (3, "acid ")],
    )
    links = create_df(
        spark,
        "source string, symbol string, pmid long",
        [("PubTator", "A", pmid) for pmid in (1, 2, 3)],
    )
    chunks = profiles.build_profile_chunks(links, articles, piece_size=2)
    assert chunks.rdd.getNumPartitions() == 20
    assert collect_sorted(chunks.select("piece", "text")) == [
        (1, "salt iron "),
        (2, "zinc acid "),
    ]


def test_superseded_versions_are_dropped_without_shuffling_text(spark, capsys):
    versions = create_df(
        spark,
        "pmid long, version int, title string",
        [(7, 1, "old"), (7, 2, "new"), (8, 1, "only")],
    )
    latest = get_latest_article_versions(versions)
    assert count_shuffles(latest, capsys, "title") == 0
    assert collect_sorted(latest.select("title")) == [("new",), ("only",)]


def test_counts_are_merged_only_for_profiles_spanning_partitions(spark):
    article_rows = [(pmid, "heart", 1, 1) for pmid in range(200)]
    articles = create_df(
        spark, "pmid long, words string, dl int, copies int", article_rows
    )
    link_rows = [
        ("PubTator", "A", 1),
        *(("PubTator", "HOT", pmid) for pmid in range(200)),
    ]
    links = create_df(spark, "source string, symbol string, pmid long", link_rows)
    partitioned = (
        partition_words_by_profile(links, articles)
        .select("symbol", "is_whole")
        .distinct()
    )
    assert collect_sorted(partitioned) == [("A", True), ("HOT", False)]
    assert collect_sorted(build_postings(links, articles).drop("source")) == [
        ("A", "heart", 1),
        ("HOT", "heart", 200),
    ]


def test_citation_scan_assigns_ids_without_shuffle_and_compresses_scratch_files(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.xml").write_text(citation_file(citation(1), citation(2)))

    records = scan_citation_xml(spark, str(tmp_path / "files"))

    assert count_shuffles(records, capsys, "value") == 0
    assert collect_sorted(records.select("xml")) == [(citation(1),), (citation(2),)]
    footers = [pq.read_metadata(path) for path in tmp_path.glob("shared/**/*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if "value" in footer.schema.names
    } == {"ZSTD"}


def test_article_index_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(loading, "ARTICLE_BYTES_PER_TASK", 2000)
    monkeypatch.setattr(
        loading,
        "store_article_index",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    cores = spark.sparkContext.defaultParallelism
    texts = {pmid: f"heart{pmid}" for pmid in range(1, 50 * cores)}
    build_corpus(
        spark,
        write_tables(tmp_path / "inputs", **make_literature_tables(texts, {"A": [1]})),
        profile_texts=False,
    )
    assert partition_counts[0] > 2 * cores
