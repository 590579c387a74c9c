"""Helpers for text spans: (kind, start, end), with zero-based code point offsets and an exclusive end."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, concat_ws, transform

SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


def filter_spans_by_kind(spans: Column | str, kinds: Collection[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = transform(
        spans,
        lambda span: concat_ws(
            ":", *(span[name].cast("string") for name, _ in SPAN_FIELDS)
        ),
    )
    return array_join(parts, ",")


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with `[kind]`. Spans must be sorted by start; overlapping spans are merged."""

    def redact_text(original: str | None, row_spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in row_spans or ():
            if span["start"] >= cursor:
                parts += original[cursor : span["start"]], f"[{span['kind']}]"
            cursor = max(cursor, span["end"])
        return original and "".join(parts) + original[cursor:]

    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(redact_texts, "string")(text, spans)
