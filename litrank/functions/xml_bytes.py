"""Chunked decoding of citation files from bytes to text. Spark's `decode` supports too few encodings."""

from __future__ import annotations

import sys
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

ROOT_TAG = "PubmedArticleSet"

# Replaces undecodable bytes. This character is illegal in XML, so the enclosing record is quarantined.
UNDECODABLE_MARKER = "\uffff"

_DECLARATION_BYTES = 256
_DECLARED_ENCODING = r"""\A<\?xml\s[^>]*?encoding\s*=\s*["']([^"']+)"""

_DECODE_RESULT_TYPE = pa.struct([("markup", pa.string()), ("fault", pa.string())])

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_encoding(header_bytes: Column) -> Column:
    """Detect a file's encoding from its byte order mark, falling back to its XML declaration, then UTF-8."""
    header_text = make_valid_utf8(
        substring(header_bytes, 1, _DECLARATION_BYTES).cast("string")
    )
    declared_encoding = nullif(
        regexp_extract(header_text, _DECLARED_ENCODING, 1), lit("")
    )
    bom = F.hex(substring(header_bytes, 1, 2))
    utf16_encoding = (
        when(bom.isin("FEFF", "FFFE"), "utf-16")
        .when(bom == "003C", "utf-16be")
        .when(bom == "3C00", "utf-16le")
    )
    return coalesce(utf16_encoding, declared_encoding, lit("utf-8"))


def decode_chunk(
    content: Column, encoding: Column, is_first: Column, is_last: Column
) -> Column:
    """Decode a file chunk, split on record boundaries, into a (markup, fault) struct.

    `fault` is 'bad_encoding', 'ill_formed_file', 'other_root' or null. A file is valid if no chunk has a fault.
    """

    def decode_chunks(
        contents: pa.Array,
        encodings: pa.Array,
        first_flags: pa.Array,
        last_flags: pa.Array,
    ) -> pa.Array:
        columns = (
            values.to_pylist()
            for values in (contents, encodings, first_flags, last_flags)
        )
        return pa.array([*map(_decode, *columns)], _DECODE_RESULT_TYPE)

    return arrow_udf(decode_chunks, from_arrow_type(_DECODE_RESULT_TYPE))(
        content, encoding, is_first, is_last
    )


def _decode(
    content: bytes, encoding: str, is_first: bool, is_last: bool
) -> tuple[str, str | None]:
    try:
        markup = content.decode(encoding)
    except UnicodeError:
        return (
            content.decode(encoding, "replace").replace("\ufffd", UNDECODABLE_MARKER),
            "bad_encoding",
        )
    except LookupError:
        return _decode(content, "ascii", is_first, is_last)[0], "bad_encoding"
    return markup, _find_xml_error(
        ("" if is_first else f"<{ROOT_TAG}>")
        + markup
        + ("" if is_last else f"</{ROOT_TAG}>")
    )


def _find_xml_error(document: str) -> str | None:
    parser, root_tags = expat.ParserCreate(), []

    def capture_root_tag(name: str, _) -> None:
        root_tags.append(name)
        parser.StartElementHandler = None

    parser.StartElementHandler = capture_root_tag
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return "ill_formed_file"
    return None if root_tags == [ROOT_TAG] else "other_root"
