"""Shared fixtures for the Spark session, input folders and stored corpora."""

import os
from pathlib import Path

import pytest

from litrank import build_corpus
from litrank.session import build_session
from tests.tables import make_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.expected")

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use small memory pages so that many small concurrent broadcasts fit in the default heap.
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_corpus(spark, odd_dir, tmp_path_factory):
    """Build a corpus from the dirty tables and return its path. Tests must not modify it."""
    corpus_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    build_corpus(spark, odd_dir, corpus_dir)
    return corpus_dir


@pytest.fixture(scope="session")
def sample_corpus(spark, sample_dir, tmp_path_factory):
    """Build a corpus from the sample tables and return its path. Tests must not modify it."""
    corpus_dir = str(tmp_path_factory.mktemp("sample-corpus"))
    build_corpus(spark, sample_dir, corpus_dir, profile_texts=False)
    return corpus_dir
