"""Tests for tab-separated feed files. All lines, including the malformed ones, are synthetic."""

import gzip

import pytest

from litrank.corpus.loading import BadInputError
from litrank.plans.loading import load_curated_links, load_gene_dictionary
from litrank.sources.feeds import scan_feed_lines
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import CURATED_LINKS, GENE_DICTIONARY, MINED_ANNOTATIONS
from litrank.sources.store import TableStore
from tests.expected import sort_rows, collect_sorted, settings

HEADER = "#tax_id\tGeneID\tPubMed_ID\n"


def read(spark, folder, feed):
    return collect_sorted(
        InputFolder(spark, str(folder)).delivery(feed).rows.select(*feed.fields)
    )


def test_fields_are_read_verbatim(spark, tmp_path):
    (tmp_path / "curated_links_1.tsv").write_bytes(
        f'{HEADER}"open\t \\ \t#é\r\n\t\t\n\na\rb\tNULL\t\n'.encode()
    )
    (tmp_path / "gene2pubmed.gz").write_bytes(
        gzip.compress(f"{HEADER}{HEADER}1\t2\t3".encode())
    )
    for ignored_file in (
        "notes.txt",
        "gene2pubmed.bak",
        "gene2pubmed.gz.md5",
        "gene2pubmed_old",
        "curated_links_1.tsv.gz",
    ):
        (tmp_path / ignored_file).write_text("x\ty\tz\nx\ty\tz\n")

    assert read(spark, tmp_path, CURATED_LINKS) == sort_rows(
        [
            ('"open', " \\ ", "#é"),
            (None, None, None),
            ("a\rb", "NULL", None),
            tuple(HEADER.split()),
            ("1", "2", "3"),
        ]
    )


def test_mined_feed_has_no_header(spark, tmp_path):
    (tmp_path / "gene2pubtator3").write_text("1\tGene\t2;3\t\ttagger\n")
    assert read(spark, tmp_path, MINED_ANNOTATIONS) == [
        ("1", "Gene", "2;3", None, "tagger")
    ]


def test_dictionary_columns_are_resolved_by_header_with_positional_fallback(
    spark, tmp_path
):
    def positional_line(symbol, gene_id):
        return "\t".join(
            {"symbol": symbol, "entrez_id": gene_id}.get(field, "")
            for field in GENE_DICTIONARY.fields
        )

    reordered_tsv = (
        f"entrez_id\tnew\tsymbol\r\n1\tx\tMOVED\r\n{positional_line('MISFIT', '2')}\n"
    )
    (tmp_path / "hgnc_complete_set.txt").write_text(reordered_tsv)
    (tmp_path / "gene_dictionary.tsv").write_text(
        f"another header\n{positional_line('FIXED', '3')}\n"
    )
    assert collect_sorted(load_gene_dictionary(spark, str(tmp_path))) == [
        ("FIXED", 3),
        ("MOVED", 1),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    paths = [tmp_path / "a.tsv", tmp_path / "b.tsv"]
    for path in paths:
        path.write_text("".join(f"{line_no}\n" for line_no in range(1, 1001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = scan_feed_lines(spark, [str(path) for path in paths], CURATED_LINKS)
    expected = [
        (path.name, line_no, str(line_no))
        for path in paths
        for line_no in range(1, 1001)
    ]
    assert collect_sorted(lines.drop("feed", "file_path")) == sort_rows(expected)


def test_invalid_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    (tmp_path / "gene2pubmed").write_text(f"{HEADER}9\t1\t2\n9\t1\n9\t x \t2\n9\t1\t\n")
    corpus_dir = str(tmp_path / "corpus")

    assert collect_sorted(load_curated_links(spark, str(tmp_path), corpus_dir)) == [
        ("EntrezGene", 1, 2)
    ]
    assert collect_sorted(
        TableStore(spark, corpus_dir).read("feed_quarantine").drop("feed")
    ) == [
        ("gene2pubmed", 3, None, None, "wrong_width", "9\t1"),
        ("gene2pubmed", 4, "gene_id", "x", "not_a_number", "9\t x \t2"),
        ("gene2pubmed", 5, "pubmed_id", "", "missing", "9\t1\t"),
    ]


def test_strict_load_fails_on_invalid_id_and_leaves_table_unchanged(spark, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    (tmp_path / "gene2pubmed").write_text(f"{HEADER}9\t1\t2\n9\t\t2\n")
    stored_rows = collect_sorted(
        load_curated_links(spark, str(tmp_path), corpus_dir, strict=True)
    )

    (tmp_path / "gene2pubmed").write_text(f"{HEADER}9\t5\t6\n9\t12.0\t2\n")
    with pytest.raises(BadInputError, match="12.0"):
        load_curated_links(spark, str(tmp_path), corpus_dir, strict=True)
    assert collect_sorted(TableStore(spark, corpus_dir).read("links")) == stored_rows


def test_missing_input_error_includes_input_name(spark, tmp_path):
    inputs = InputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="curated_links"):
        inputs.delivery(CURATED_LINKS)
    with pytest.raises(FileNotFoundError, match="citation"):
        inputs.citation_records()
