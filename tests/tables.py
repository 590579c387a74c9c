"""Builders for small input tables. All genes, articles and malformed records are synthetic test data."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from litrank.sources.layouts import GENE_INFO, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

JANUARY = datetime(2024, 1, 15, 23, 59, 59, tzinfo=timezone.utc)
MARCH = datetime(2024, 3, 1, tzinfo=timezone.utc)


def arrow_schema(schema):
    return pa.schema(
        [
            (column, ARROW_TYPES[type_name])
            for column, type_name in map(str.split, schema.split(", "))
        ]
    )


def arrow_table(name, rows):
    """Build an Arrow table from dict rows using the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(folder, **tables):
    """Write the input tables as Parquet. Omitted tables are written empty; tables passed as None are skipped."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        if rows is not None:
            pq.write_table(arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def write_feed(folder, feed, rows):
    """Write a feed file in the publisher's format, filling missing fields with `-`."""
    lines = [feed.fields] * feed.has_header + [
        [row.get(field, "-") for field in feed.fields] for row in rows
    ]
    (folder / feed.published_as).write_text(
        "".join("\t".join(line) + "\n" for line in lines), "utf-8"
    )


def citation_file(*xml_values):
    header = '<?xml version="1.0" encoding="utf-8"?>\n<!DOCTYPE PubmedArticleSet SYSTEM "set.dtd">\n<PubmedArticleSet>'
    return "\n".join([header, *xml_values, "</PubmedArticleSet>\n"])


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def citation(
    pmid,
    title=None,
    *sections,
    version=1,
    date="<Year>2012</Year>",
    abstract=None,
    after="",
):
    """Build an article's XML record. Pass a full Abstract element as `abstract` when `sections` can't express it."""
    if abstract is None:
        body = "".join(
            f'<AbstractText Label="PART">{section}</AbstractText>'
            for section in sections
        )
        abstract = (
            f"<Abstract>{body}<CopyrightInformation>Notice</CopyrightInformation></Abstract>"
            if sections
            else ""
        )
    version_attribute = "" if version is None else f' Version="{version}"'
    title_element = "" if title is None else f"<ArticleTitle>{title}</ArticleTitle>"
    return (
        f"<PubmedArticle><MedlineCitation><PMID{version_attribute}>{pmid}</PMID>"
        f"<DateRevised><Year>2023</Year></DateRevised>"
        f"<Article><Journal><JournalIssue><PubDate>{date}</PubDate></JournalIssue></Journal>"
        f"{title_element}{abstract}</Article>{after}</MedlineCitation></PubmedArticle>"
    )


def make_citation_records(*xml_values, first_id=1, issued_at=JANUARY):
    return [
        {
            "record_id": record_id,
            "file_name": f"part{record_id % 3}.xml",
            "issued_at": issued_at,
            "xml": xml,
        }
        for record_id, xml in enumerate(xml_values, first_id)
    ]


def requests(*queries):
    """Build search request rows from (keywords, genes, type) tuples, with IDs starting at 1."""
    rows = (
        (request_id, JANUARY, *query) for request_id, query in enumerate(queries, 1)
    )
    return table("request_id sent_at keywords genes type", *rows)


def make_literature_tables(texts_by_pmid, pmids_by_symbol):
    """Build input tables in which each gene has a description and mined links to the given articles."""
    gene_ids = {symbol: str(number) for number, symbol in enumerate(pmids_by_symbol, 1)}
    links = [
        (str(pmid), gene_ids[symbol])
        for symbol, pmids in pmids_by_symbol.items()
        for pmid in pmids
    ]
    return {
        "gene_dictionary": table("symbol entrez_id", *gene_ids.items()),
        "gene_info": table(
            "gene_id description",
            *((gene_id, f"protein {gene_id}") for gene_id in gene_ids.values()),
        ),
        "mined_annotations": table("pmid concept_id", *links),
        "citation_records": make_citation_records(
            *(citation(pmid, text) for pmid, text in texts_by_pmid.items())
        ),
    }


SCREENED_IDS = [str(gene_id) for gene_id in range(500, 527)]
LONGEST_ID = "9" * 18
INVALID_IDS = [None, "", " ", "-", "12.0", "+12", "1\n", "١٢", "9" * 19]


def make_dirty_tables():
    """Build all input tables, covering every data quality issue that the jobs handle."""
    lemmas = {
        "tumour": "tumor",
        "tumours": "tumor",
        "mice": "mouse",
        "kidneys": "renal",
        "lens": "lens",
    }
    return {
        "gene_dictionary": _dirty_dictionary(),
        "gene_info": _dirty_descriptions(),
        "curated_links": _dirty_curated_links(),
        "mined_annotations": _edge_case_annotations(),
        "citation_records": _edge_case_citations(),
        "feed_lines": _edge_case_feed_lines(),
        "search_requests": _edge_case_requests(),
        "relevance_labels": _edge_case_labels(),
        "profile_changes": _edge_case_changes(),
        "word_forms": table("term lemma", *lemmas.items()),
    }


def _dirty_dictionary():
    return table(
        "symbol entrez_id prev_symbol alias_symbol gene_family",
        ("KANJ4", "1", "OLD1", '"SHARED| ZUJ1"', '"Kinases|Other"'),
        ("KANJ4", " 01 ", None, None, ""),
        ("ZUJ1", "2", '"OLD2|old1"', "SHARED", " Kinases "),
        ("ZUJ1", "3", None, "ONLY", "Channels"),
        ("zuj1", "4"),
        ("PINW9", "5", None, "OLD2", "Channels"),
        ("TWIN", "5"),
        ("KEQ8", LONGEST_ID),
        ("NODESC", "6"),
        ("NOLINK", "7"),
        ("NOARTICLE", "8"),
        ("NOTERM", "9"),
        ("Ünï", "10"),
        *((f"BAD{number}", value) for number, value in enumerate(INVALID_IDS)),
        *((f"S{gene_id}", gene_id) for gene_id in SCREENED_IDS),
    )


def _dirty_descriptions():
    return table(
        "gene_id description",
        ("1", "alpha"),
        ("001", "alpha"),
        ("2", '"beta \\ subunit'),
        ("2", "β two"),
        ("3", None),
        ("3", ""),
        ("4", "-"),
        ("5", " padded "),
        ("5", None),
        (LONGEST_ID, "long"),
        *(
            (gene_id, "plain")
            for gene_id in ["7", "8", "9", "10", "777", None, "None", *SCREENED_IDS]
        ),
    )


def _dirty_curated_links():
    valid_links = "1:101 001:101 1:102 2:103 3:103 2:104 4:104 5:105 5:101 6:101 9:106 9:107 10:108"
    dangling_links = "1:999 8:998 777:101 777:997"
    return table(
        "gene_id pubmed_id",
        *(pair.split(":") for pair in valid_links.split() + dangling_links.split()),
        (LONGEST_ID, " 109"),
        (None, "101"),
        ("1", None),
        ("x", "1e2"),
        *((gene_id, "110") for gene_id in SCREENED_IDS),
    )


def _edge_case_annotations():
    return table(
        "pmid concept_id mentions resource",
        ("101", "1; 2;;01", "KANJ4|ZUJ1", "tagger|rules"),
        ("101", "1", None, None),
        ("102", "1;2;None", "KANJ4", "tagger"),
        ("104", "2;"),
        ("105", "5;1"),
        ("0109", "1;10"),
        ("108", "10;4"),
        ("110", ";".join(SCREENED_IDS[:25])),
        ("111", "500;501;1"),
        ("112", "501;502;4"),
        ("103", None),
        (None, "1"),
        ("12|7", "1\t"),
    )


def _edge_case_citations():
    tied_version = citation(
        104,
        "Café cancer",
        "Kidney tumours in naïve mice; therapies.",
        date="<Year>2019</Year>",
    )
    deleted_pmids = "".join(
        f'<PMID Version="1">{pmid}</PMID>' for pmid in ["102", " 0102 ", "x", "113"]
    )
    deletion = f"<DeleteCitation>{deleted_pmids}</DeleteCitation>"
    markup_sections = [
        "CO<sub>2</sub> &amp; cancers, p&lt;0.05 &amp;lt;",
        "",
        "<i>brain</i> <b>seizure</b>&#160; \n",
    ]
    january_records = make_citation_records(
        citation(101, "Obsolete cancer draft", version=9),
        citation(
            102,
            "Heart failure<sup>2</sup> revisited",
            date="<MedlineDate>1998 Dec-1999 Jan</MedlineDate>",
        ),
        citation(103, "", *markup_sections),
        tied_version,
        citation(
            " 0105 ",
            "<i>X</i> binds the heart",
            "Heart therapy and cancer_risk",
            version=" 02 ",
            date="",
        ),
        citation(106, "Of the", abstract="<Abstract/>"),
        citation(107),
        citation(110, "A cancer screen", date="<Year>2010</Year>"),
        citation(113, "<i>Unlinked</i>", "Seizures of the brain &#x1D6FC; ΑΒΓ"),
        deletion,
        None,
        "",
        citation(114, "Cut off")[:-30],
        citation(114, "Salt & pepper"),
        "<PubmedBookArticle><BookDocument><PMID>101</PMID></BookDocument></PubmedBookArticle>",
        "<PubmedArticle><PubmedData/></PubmedArticle>",
        "<pubmedarticle/>",
        citation("tmp-1", "Temporary id"),
        citation(101, "No version", version=None),
        citation(101, "Huge version", version="1" * 10),
    )
    march_records = make_citation_records(
        citation(
            101,
            "Cancer growth",
            "Tumor <i>cell</i> growth.",
            "Cancer risk.",
            version=10,
        ),
        tied_version,
        citation(104, "Another cancer text", date="<Year>2005</Year>"),
        citation(105, "Late, lower version of cancer"),
        citation(
            108,
            "café lens lenses",
            after="<OtherAbstract><AbstractText>cancer</AbstractText></OtherAbstract>",
        ),
        citation(
            109,
            " <b>Hearts</b>",
            '<m:math xmlns:m="urn:m"><m:mi>x</m:mi></m:math>-ray of kidneys and hearts',
        ),
        citation(
            111,
            "Heart failures",
            after='<Comments><PMID Version="7">999</PMID></Comments>',
        ),
        citation(112, "Brain tumour"),
        deletion,
        first_id=100,
        issued_at=MARCH,
    )
    return january_records + march_records


def _edge_case_feed_lines():
    def gene_info_line(gene_id, text):
        return "\t".join(
            {"gene_id": gene_id, "description": text}.get(field, "-")
            for field in GENE_INFO.fields
        )

    invalid_lines = ["", "\r", "\t\t", "9\t1", "9\tx\t7", "9\t1\t7\r\r"]
    lines_by_feed = {
        "curated_links": [
            "9\t1\t555",
            "9\t01\t101\r",
            "9\t1\t556",
            "9\t1\t556",
            *invalid_lines,
        ],
        "mined_annotations": [
            '101\tGene\t1; 9;x\t"quote\t',
            "101\tGene\t1\t\t\t",
            "999\tGene\t1\t\\\ttagger",
        ],
        "gene_info": [
            gene_info_line("1", "header"),
            gene_info_line("1", "replaced by the next line"),
            gene_info_line("01", "alpha"),
            gene_info_line("2", "β two"),
            gene_info_line("3", ""),
            gene_info_line("4", ""),
            gene_info_line("888", "new"),
            gene_info_line("bad", "lost"),
        ],
        "Gene_Info": ["unknown\tfeed"],
    }
    rows = [
        (feed, f"{feed}.tsv", line_no, line)
        for feed, lines in lines_by_feed.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(
        "line_id feed file_name line_no line",
        *((line_id, *row) for line_id, row in enumerate(rows, 1)),
    )


def _edge_case_requests():
    rows = requests(
        ("cancer", None, None),
        ("cancer", " \r\n \n", "entrezgene"),
        ("CANCERS cancer heart", "", "EntrezGene"),
        (
            '"heart" AND NOT -tumours',
            " zuj1\r\nZUJ1\n\nKANJ4,PINW9\n üNÏ\t\nkanj4\rtwin",
            "PubTator",
        ),
        ("cancer", "OLD1\nOLD2\nshared\nonly\nNOSUCH", "PubTator "),
        ("cancer", "NODESC", None),
        (None, "KANJ4", None),
        (" \t", None, ""),
        ("the of", None, None),
        ("zzqj obsolete", None, None),
        ("café mouse kidneys lens therapy", None, "All"),
        ("cancer", "TWIN\nPINW9\nS500", None),
        ("cancer", "s500\npinw9\ntwin", ""),
    )
    rows[-1]["sent_at"] = MARCH
    return [*rows, rows[0], rows[3]]


def _edge_case_labels():
    return table(
        "request_id symbol grade",
        (1, "KANJ4", 1),
        (1, "KANJ4", 2),
        (1, "NOSUCH", 2),
        (1, "zuj1", None),
        (1, "ZUJ1", -1),
        (2, "S526", 1),
        (3, "KANJ4", 0),
        (5, "KANJ4", 1),
        (7, "KANJ4", 2),
        (404, "KANJ4", 2),
        *((12, f"S{gene_id}", 1) for gene_id in SCREENED_IDS),
    )


def _edge_case_changes():
    changes = table(
        "seq source symbol text",
        (30, "PubTator", "KANJ4", "Newest <i>cancer</i> text, cancer"),
        (10, "PubTator", "KANJ4", "Older text that arrives late"),
        (30, "PubTator", "KANJ4", "Newest <i>cancer</i> text, cancer"),
        (21, "EntrezGene", "ZUJ1", None),
        (20, "EntrezGene", "ZUJ1", "Cancer, deleted afterwards"),
        (40, "EntrezGene", "PINW9", ""),
        (41, "EntrezGene", "TWIN", "of the"),
        (50, "PubTator", "NEWCOMER", "cancer \U0001d6fc"),
        (51, "PubTator", "GHOST", None),
        (60, "EntrezGene", "NOLINK", None),
        (61, "EntrezGene", "NOLINK", "Cancers at last"),
        (70, "pubtator", "KANJ4", "cancer under another label"),
    )
    return [{**change, "changed_at": JANUARY} for change in changes]
