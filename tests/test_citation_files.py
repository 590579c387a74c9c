"""Tests for reading whole citation files: encodings, escaped tags and corruption. All records are synthetic."""

import gzip
import random

from litrank.operators.articles import validate_citations
from litrank.sources.citations import scan_citation_xml, scan_valid_files
from tests.expected import collect_sorted
from tests.tables import citation, citation_file

ARTICLE_END_TAG = "</PubmedArticle>"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4000"}


def citation_file_with_encoding(encoding, *records):
    return citation_file(*records).replace("utf-8", encoding)


def test_duplicate_records_get_unique_ids_and_gzipped_copy_is_skipped(spark, tmp_path):
    text = citation_file(
        citation(1),
        citation(1),
        citation(1).replace(ARTICLE_END_TAG, "</PubmedArticle >") * 2,
    )
    (tmp_path / "a.xml").write_text(text)
    (tmp_path / "a.xml.gz").write_bytes(gzip.compress(text.encode()))
    record_ids = [
        row.record_id for row in scan_citation_xml(spark, str(tmp_path)).collect()
    ]
    assert len(record_ids) == len(set(record_ids)) == 4


def test_update_reads_gzipped_files_only_when_enabled(spark, tmp_path):
    (tmp_path / "a.xml.gz").write_bytes(
        gzip.compress(citation_file(citation(1)).encode())
    )
    assert [df.count() for df in scan_valid_files(spark, str(tmp_path))] == [0, 0]
    assert [
        df.count() for df in scan_valid_files(spark, str(tmp_path), gzipped=True)
    ] == [1, 0]


def test_load_uses_declared_encoding_and_rejects_undecodable_records(spark, tmp_path):
    (tmp_path / "latin.xml").write_bytes(
        citation_file_with_encoding("ISO-8859-1", citation(1, "naïve café")).encode(
            "latin-1"
        )
    )
    (tmp_path / "wrong.xml").write_bytes(
        citation_file(citation(2, "naïve"), citation(3, "plain")).encode("latin-1")
    )
    validated = validate_citations(scan_citation_xml(spark, str(tmp_path)), ["title"])
    assert collect_sorted(validated.select("reason", "title")) == [
        ("malformed", None),
        (None, "naïve café"),
        (None, "plain"),
    ]
