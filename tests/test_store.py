"""Tests for the table store, the scratch directory and full loads."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from litrank import build_corpus
from litrank.cli import discover_jobs
from litrank.plans.loading import (
    build_index,
    build_profiles,
    keep_latest_articles,
    load_citations,
    load_curated_links,
    load_mined_links,
)
from litrank.plans.searches import rank_gene_panel
from litrank.session import run_concurrently
from litrank.sources import store as store_module
from litrank.sources.scratch import materialize, scratch_scope, shared_folder
from litrank.sources.store import TableStore, committing
from tests.expected import assert_matches_sql, sort_rows, collect_sorted
from tests.tables import table, write_tables


def test_commit_is_atomic(spark, tmp_path):
    with committing(spark, str(tmp_path)) as store:
        store.replace("numbers", spark.range(2))
    with pytest.raises(RuntimeError), committing(spark, str(tmp_path)) as aborted_store:
        aborted_store.replace(
            "numbers", aborted_store.read("numbers").withColumn("id", col("id") + 10)
        )
        aborted_store.append("others", spark.range(1))
        raise RuntimeError("stopped")

    store = TableStore(spark, str(tmp_path))
    assert collect_sorted(store.read("numbers")) == [(0,), (1,)]
    assert not store.has("others")
    assert len(store.unused_folders()) == 2


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_batches_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "BATCHES_PER_MERGE", 3)
    with committing(spark, str(tmp_path)) as store:
        base_files = store.replace("numbers", spark.range(1)).inputFiles()
    for i in range(1, 14):
        with committing(spark, str(tmp_path)) as store:
            store.add_batch("numbers", spark.range(i, i + 1))

    def check_rows_and_get_dirs():
        assert collect_sorted(store.read("numbers")) == sort_rows(zip(range(14)))
        return {Path(file).parent for file in store.read("numbers").inputFiles()}

    assert (
        len(check_rows_and_get_dirs()) == 4
        and Path(base_files[0]).parent in check_rows_and_get_dirs()
    )
    store.merge_batches()
    assert len(check_rows_and_get_dirs()) == 1


def test_empty_corpus_reports_every_table(spark, empty_dir):
    table_sizes = collect_sorted(build_corpus(spark, empty_dir))
    assert len(table_sizes) == 13
    assert {(name, n_rows) for name, _, n_rows in table_sizes if n_rows} == {
        ("corpus_stats", 1)
    }


def test_reloading_one_link_source_preserves_the_other(spark, odd_dir, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    load_curated_links(spark, odd_dir, corpus_dir)
    mined_links = collect_sorted(load_mined_links(spark, odd_dir, corpus_dir))
    updated_dir = write_tables(
        tmp_path / "newer", curated_links=table("gene_id pubmed_id", ("5", "6"))
    )
    load_curated_links(spark, updated_dir, corpus_dir)
    assert collect_sorted(TableStore(spark, corpus_dir).read("links")) == [
        ("EntrezGene", 5, 6),
        *mined_links,
    ]


def test_individual_load_jobs_build_searchable_corpus(spark, odd_dir, tmp_path):
    load_jobs = [
        job for name, job in discover_jobs().items() if name.startswith("load_")
    ]
    for load_job in load_jobs:
        load_job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        build_profiles(spark, None, str(tmp_path)), odd_dir, "build_profiles"
    )
    assert_matches_sql(build_index(spark, None, str(tmp_path)), odd_dir, "build_index")
    assert_matches_sql(
        rank_gene_panel(spark, None, str(tmp_path)), odd_dir, "rank_gene_panel"
    )


def test_superseded_versions_are_removed_from_loaded_table(
    spark, odd_dir, empty_dir, tmp_path
):
    load_citations(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            keep_latest_articles(spark, empty_dir, str(tmp_path)),
            odd_dir,
            "keep_latest_articles",
        )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_failing_step_cancels_concurrent_steps(spark):
    def long_running_step():
        return spark.range(10**15, numPartitions=1).agg(F.max(xxhash64("id"))).first()

    def failing_step():
        raise ValueError("made to fail")

    with pytest.raises(ValueError, match="made to fail"):
        run_concurrently(spark, long_running_step, failing_step)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(**conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_stub_session(**{"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session())
