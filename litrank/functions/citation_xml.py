"""Field extraction from citation records, with one XML parse per record.

Spark's built-in XML functions are unsuitable: `xpath_string` fails the task on a malformed record and
reparses for every field, and `from_xml` loses the order of text and inline tags. Everything
after extraction (validation, versioning, tokenization) uses native Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Root elements of the three record types in a citation file.
ARTICLE_TAG = "PubmedArticle"
BOOK_TAG = "PubmedBookArticle"
DELETION_TAG = "DeleteCitation"

# The citation element of an article record, and the paths to its fields.
CITATION_TAG = "MedlineCitation"
TITLE_PATH = "Article/ArticleTitle"
ABSTRACT_PATH = "Article/Abstract"
SECTION_TAG = "AbstractText"
PUBLICATION_DATE_PATH = "Article/Journal/JournalIssue/PubDate"

# Maximum number of records from a batch held as Python objects at once.
RECORDS_PER_SLICE = 128

_PLAIN_ABSTRACT = re.compile(r"<Abstract/>|<Abstract>.*</Abstract>", re.DOTALL)
_AMBIGUOUS_MARKUP = re.compile(r"<(?:[!?]|Abstract\s)")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Record(NamedTuple):
    xml: str
    root: Element
    citation: Element


def _inner_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _first_direct_text(element: Element | None) -> str | None:
    if element is None:
        return None
    return element.text or next((child.tail for child in element if child.tail), None)


def _version(citation: Element) -> str | None:
    pmid = citation.find("PMID")
    return None if pmid is None else pmid.get("Version")


def _flatten_abstract(abstract: Element | None) -> str | None:
    if abstract is None:
        return None
    return " ".join(
        _inner_text(section) for section in abstract.findall(SECTION_TAG)
    ).strip()


def _extract_abstract_xml(record: _Record) -> str | None:
    """Return the Abstract element's XML, verbatim if it can be extracted safely and reserialized otherwise."""
    abstract = record.citation.find(ABSTRACT_PATH)
    if abstract is None:
        return None
    match = _PLAIN_ABSTRACT.search(record.xml)
    if match and _is_unambiguous(record.xml) and _is_self_contained(match):
        return match.group()
    abstract.tail = None
    return ElementTree.tostring(abstract, encoding="unicode").replace("\r", "&#13;")


def _is_unambiguous(xml: str) -> bool:
    """Check that no other element, comment or CDATA section could be mistaken for the record's Abstract."""
    return xml.count("<Abstract>") + xml.count(
        "<Abstract/>"
    ) == 1 and not _AMBIGUOUS_MARKUP.search(xml)


def _is_self_contained(match: re.Match) -> bool:
    """Check that the matched fragment does not depend on namespace prefixes declared earlier in the record."""
    return (
        "xmlns" not in match.string[: match.start()]
        or _parse_with_namespaces(match.group()) is not None
    )


def _summarize_citation(citation: Element) -> tuple[str | None, str | None, int]:
    n_sections = len(citation.findall(f"{ABSTRACT_PATH}/{SECTION_TAG}"))
    return _inner_text(citation.find("PMID")), _version(citation), n_sections


_CITATION_SUMMARY_TYPE = pa.struct(
    [
        ("pmid_text", pa.string()),
        ("version_text", pa.string()),
        ("n_sections", pa.int32()),
    ]
)

_FIELD_EXTRACTORS = {
    "root": (pa.string(), lambda record: record.root.tag),
    "has_citation": (
        pa.bool_(),
        lambda record: record.root.find(CITATION_TAG) is not None,
    ),
    "pmid_text": (
        pa.string(),
        lambda record: _inner_text(record.citation.find("PMID")),
    ),
    "version_text": (pa.string(), lambda record: _version(record.citation)),
    "title": (
        pa.string(),
        lambda record: _first_direct_text(record.citation.find(TITLE_PATH)),
    ),
    "full_title": (
        pa.string(),
        lambda record: _inner_text(record.citation.find(TITLE_PATH)) or None,
    ),
    "abstract": (
        pa.string(),
        lambda record: _flatten_abstract(record.citation.find(ABSTRACT_PATH)),
    ),
    "abstract_xml": (pa.string(), _extract_abstract_xml),
    "date_text": (
        pa.string(),
        lambda record: _inner_text(record.citation.find(PUBLICATION_DATE_PATH)),
    ),
    "named_pmids": (
        pa.list_(pa.string()),
        lambda record: [*map(_inner_text, record.root.findall("PMID"))],
    ),
    "outlines": (
        pa.list_(_CITATION_SUMMARY_TYPE),
        lambda record: [*map(_summarize_citation, record.root.findall(CITATION_TAG))],
    ),
}


def _parse(xml: str | None) -> Element | None:
    """Return a record's root, or None if malformed. Allows namespace prefixes declared by its file or DTD."""
    root = _parse_with_namespaces(xml or "")
    return _parse_without_namespaces(xml or "") if root is None else root


def _parse_with_namespaces(xml: str) -> Element | None:
    try:
        return ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None


def _parse_without_namespaces(xml: str) -> Element | None:
    parser = expat.ParserCreate()
    builder = ElementTree.TreeBuilder()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = _reject_entity
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _reject_entity(*_) -> None:
    raise expat.ExpatError("undefined entity")


def map_in_slices(
    convert: Callable[[str | None], object], texts: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Apply `convert` to a batch in slices to bound worker memory, first releasing memory from earlier batches."""
    pa.default_memory_pool().release_unused()
    slices = (
        texts.slice(start, RECORDS_PER_SLICE)
        for start in range(0, max(len(texts), 1), RECORDS_PER_SLICE)
    )
    return pa.concat_arrays(
        [
            pa.array([convert(text) for text in text_slice.to_pylist()], kind)
            for text_slice in slices
        ]
    )


def extract_record_fields(xml: Column | str, field_names: Sequence[str]) -> Column:
    """Extract the requested fields of a record into a struct. All fields are null if the record is malformed.

    Spark can't push column pruning into a Python UDF, so callers list the fields they need.
    """
    struct_type = pa.struct(
        [(name, _FIELD_EXTRACTORS[name][0]) for name in field_names]
    )
    extractors = [_FIELD_EXTRACTORS[name][1] for name in field_names]

    def extract_fields(text: str | None) -> tuple:
        root = _parse(text)
        if root is None:
            return (None,) * len(extractors)
        citation = root.find(CITATION_TAG)
        record = _Record(
            text, root, Element(CITATION_TAG) if citation is None else citation
        )
        return tuple(extractor(record) for extractor in extractors)

    def parse_records(texts: pa.Array) -> pa.Array:
        return map_in_slices(extract_fields, texts, struct_type)

    return arrow_udf(parse_records, from_arrow_type(struct_type))(xml)


def flatten_abstract(abstract_xml: Column | str) -> Column:
    """Concatenate the sections of a stored Abstract element into one stripped string; null if it is missing."""

    def flatten_abstracts(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda text: _flatten_abstract(_parse(text)), texts, pa.string()
        )

    return arrow_udf(flatten_abstracts, "string")(abstract_xml)
