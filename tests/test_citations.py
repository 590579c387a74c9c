"""Tests for citation XML parsing: markup that the reference SQL doesn't cover, and directories of files."""

import gzip
import uuid
from xml.etree import ElementTree

from litrank.operators.articles import (
    validate_citations,
    extract_citation_summaries,
    flatten_abstracts,
)
from litrank.plans.loading import load_citations
from litrank.sources.citations import scan_citation_xml
from tests.expected import (
    create_df,
    sort_rows,
    collect_sorted,
    settings,
    run_reference_sql,
)
from tests.tables import citation, citation_file


def run_citation_checks(spark, xml_values, *columns):
    records = create_df(spark, "record_id long, xml string", enumerate(xml_values))
    return validate_citations(records, columns).orderBy("record_id")


def test_title_is_first_text_node_outside_inline_tags(spark):
    expected_by_title = {
        "Role of <i>X</i> in Y": ("Role of ", "Role of X in Y"),
        "<i>X</i><b><i>Y</i></b> binds": (" binds", "XY binds"),
        "<i>X</i>": (None, "X"),
        " <i>X</i>": (" ", " X"),
        "a<!-- note -->b<![CDATA[ <c> & ]]>&amp;lt;": ("ab <c> & &lt;",) * 2,
        "": (None, None),
    }
    rows = run_citation_checks(
        spark,
        [citation(1, title) for title in expected_by_title],
        "title",
        "full_title",
    ).collect()
    assert [(row.title, row.full_title) for row in rows] == list(
        expected_by_title.values()
    )


def test_uses_first_direct_child_pmid_of_first_citation(spark):
    nested_pmid = '<Comments><PMID Version="9">9</PMID></Comments>'
    with_pmid = f'<MedlineCitation>{nested_pmid}<PMID Version="2">5</PMID><PMID Version="3">6</PMID></MedlineCitation>'
    without_pmid = f"<MedlineCitation>{nested_pmid}</MedlineCitation>"
    prolog = '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE PubmedArticle>'
    xml_values = [
        f"{prolog}<PubmedArticle>{body}</PubmedArticle>"
        for body in (with_pmid + without_pmid, without_pmid + with_pmid)
    ]

    records = run_citation_checks(spark, xml_values)
    assert records.select("reason", "pmid", "version").collect() == [
        (None, 5, 2),
        ("bad_pmid", None, None),
    ]
    assert collect_sorted(extract_citation_summaries(records)) == sort_rows(
        [("5", "2", 0), (None, None, 0)] * 2
    )


def test_malformed_records_are_rejected_without_failing_tasks(spark):
    # Synthetic malformed and malicious (XXE) records.
    xxe_record = (
        '<!DOCTYPE PubmedArticle [<!ENTITY file SYSTEM "file:///etc/hostname">]>'
        + citation(1, "&file;")
    )
    bad_titles = [citation(1, title) for title in ("&nbsp;", "\x00", "<i>")]
    xml_values = [citation(1) * 2, citation(1) + "x", xxe_record, *bad_titles]
    assert {row.reason for row in run_citation_checks(spark, xml_values).collect()} == {
        "malformed"
    }


def test_stored_abstract_is_well_formed_and_flattens_to_same_text(spark):
    xml_values = [
        citation(1, "T", "a <i>b</i> <b>c</b>", "", " d&#13;e "),
        citation(1, "T", "<m:mi>x</m:mi>&#13;y").replace(
            "<Article>", '<Article xmlns:m="urn:m">'
        ),
        citation(1, "T<!-- <Abstract>no</Abstract> -->", "<![CDATA[</Abstract>]]>"),
        citation(
            1,
            "T",
            "first",
            after="<Other><Abstract><AbstractText>no</AbstractText></Abstract></Other>",
        ),
        citation(
            1,
            None,
            abstract='<Abstract Language="en"><P><AbstractText>deeper</AbstractText></P></Abstract> ',
        ),
    ]
    articles = run_citation_checks(spark, xml_values, "title", "abstract_xml", "text")
    expected_texts = ["T a b c   d\re ", "T x\ry ", "T </Abstract> ", "T first ", " "]

    assert [row.text for row in articles.collect()] == expected_texts
    assert [
        row.text for row in flatten_abstracts(articles.drop("text")).collect()
    ] == expected_texts
    assert {
        ElementTree.fromstring(row.abstract_xml).tag for row in articles.collect()
    } == {"Abstract"}


def test_self_contained_abstract_is_stored_verbatim(spark):
    formula = '<m:mi xmlns:m="urn:m">x</m:mi>'
    abstract = f"<Abstract><AbstractText>3&apos; {formula}</AbstractText></Abstract>"
    assert (
        run_citation_checks(
            spark, [citation(1, formula, abstract=abstract)], "abstract_xml"
        )
        .first()
        .abstract_xml
        == abstract
    )


def test_accepts_namespace_prefix_declared_only_at_file_level(spark):
    articles = run_citation_checks(
        spark,
        [citation(1, "T", "<mml:mi>x</mml:mi> &amp; y")],
        "title",
        "abstract_xml",
        "text",
    )
    assert articles.select("reason", "text").collect() == [(None, "T x & y ")]
    assert flatten_abstracts(articles.drop("text")).first().text == "T x & y "


def test_loads_all_versions_with_unique_ids(spark, odd_dir):
    articles = load_citations(spark, odd_dir)
    expected = (
        run_reference_sql(odd_dir, "article_versions")
        .select("record_id, pmid, version, title, abstract_xml")
        .fetchall()
    )
    assert collect_sorted(articles.drop("id")) == sort_rows(expected)
    assert len({uuid.UUID(row.id) for row in articles.collect()}) == len(expected)


def test_scan_returns_all_xml_records_regardless_of_split_size(spark, tmp_path):
    book = "<PubmedBookArticle><BookDocument/></PubmedBookArticle>"
    deletion = "<DeleteCitation>\n<PMID>1</PMID>\n</DeleteCitation>"
    plain_records = [
        book,
        *(citation(pmid, "naïve " * pmid) for pmid in range(60)),
        "<PubmedArticle/>",
        citation(7),
        deletion,
    ]
    spaced_tags = citation(101).replace("Article>", "Article >")
    escaped_tags = citation(102, "<![CDATA[<PubmedArticle>]]><!-- <DeleteCitation> -->")
    many_tags = citation(103, "Long", "<i>x</i> " * 50_000)
    gzipped_records = [
        citation(100),
        citation(100),
        "<Unknown a='1'>text</Unknown>",
        spaced_tags,
        escaped_tags,
        many_tags,
    ]
    (tmp_path / "large.xml").write_text(citation_file(*plain_records), "utf-8")
    (tmp_path / "packed.xml.gz").write_bytes(
        gzip.compress(citation_file(*gzipped_records).encode())
    )
    (tmp_path / "empty.xml").write_text(citation_file(f"<!-- {citation(200)} -->"))
    (tmp_path / "large.xml.bak").write_text(citation_file(citation(300)))

    unsplit_rows = collect_sorted(scan_citation_xml(spark, str(tmp_path)))
    assert sorted(xml for _, _, xml in unsplit_rows) == sorted(
        plain_records + gzipped_records
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_df = scan_citation_xml(spark, str(tmp_path))
        assert split_df.rdd.getNumPartitions() > 20
        assert collect_sorted(split_df) == unsplit_rows


def test_truncated_record_does_not_affect_next_record(spark, tmp_path):
    # The truncated record is synthetic.
    (tmp_path / "cut.xml").write_text(
        citation_file(citation(1, "Cut")[:-40], citation(2, "Sound"))
    )
    records = validate_citations(scan_citation_xml(spark, str(tmp_path)))
    assert collect_sorted(records.select("reason", "pmid")) == [
        ("malformed", None),
        (None, 2),
    ]
