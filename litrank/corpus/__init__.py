"""Access to a corpus: cleaned tables and an inverted index, derived from inputs on demand or read from storage."""

from __future__ import annotations

from pyspark.sql import SparkSession

from litrank.corpus.base import Corpus
from litrank.corpus.derived import DerivedCorpus
from litrank.corpus.stored import StoredCorpus
from litrank.sources.inputs import InputFolder
from litrank.sources.store import TableStore

__all__ = ["Corpus", "DerivedCorpus", "StoredCorpus", "open_corpus"]


def open_corpus(
    spark: SparkSession, input_dir: str | None = None, corpus_dir: str | None = None
) -> Corpus:
    """Open the corpus stored in `corpus_dir` if given, otherwise derive one from `input_dir`."""
    if corpus_dir:
        return StoredCorpus(TableStore(spark, corpus_dir))
    if input_dir:
        return DerivedCorpus(InputFolder(spark, input_dir))
    raise ValueError("name an input folder or a corpus folder")
