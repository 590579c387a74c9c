"""Readers for directories of large citation XML files.

Each file is split into byte chunks at every article end tag, so multiple tasks can read a large file. Where
that tag is inside an escaped section (a comment, CDATA or a processing instruction), the chunks are merged.
The resulting segments are decoded and scanned for records. A UTF-16 file never matches the delimiter bytes,
so it is read as a single segment.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from litrank.functions.citation_xml import ARTICLE_TAG, BOOK_TAG, DELETION_TAG
from litrank.functions.xml_bytes import ROOT_TAG, decode_chunk, detect_encoding
from litrank.operators.joins import broadcast_if_small
from litrank.operators.numbering import number_presorted_rows
from litrank.sources.files import Location
from litrank.sources.scratch import materialize, materialize_all

XML_FILE_GLOB = "*.xml"
CITATION_FILE_GLOB = "*.{xml,xml.gz}"

_ARTICLE_END_TAG = f"</{ARTICLE_TAG}>"

# Escaped sections: their opening delimiters, complete sections, and a section left unclosed at the end of a text.
_ESCAPE_OPENERS = ("<!--", "<![CDATA[", "<?")
_ESCAPE_OPEN_PATTERN = r"<!--|<!\[CDATA\[|<\?"
_ESCAPED_SECTION_PATTERN = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_UNCLOSED_ESCAPE_PATTERN = rf"(?s)\A(?:[^<]++|{_ESCAPED_SECTION_PATTERN}|(?!{_ESCAPE_OPEN_PATTERN})<)*+({_ESCAPE_OPEN_PATTERN})?"
_ESCAPE_DELIMITER_PATTERN = rf"{_ESCAPE_OPEN_PATTERN}|-->|\]\]>|\?>"

# Markup between records: escaped sections, declarations and the root element's tags.
_ENVELOPE_PATTERN = rf"{_ESCAPED_SECTION_PATTERN}|(?:{_ESCAPE_OPEN_PATTERN}).*|<![^<>]*>?|</?{ROOT_TAG}\b[^>]*>"

# A record ends at its closing tag. A truncated record ends where the next record starts, so that
# it doesn't consume the valid record after it. Tags inside escaped sections are ignored.
_MATCHING_END_TAG_PATTERN = r"</\2\s*>"
_RECORD_START_PATTERN = rf"<(?:{ARTICLE_TAG}|{BOOK_TAG}|{DELETION_TAG})[\s/>]"
_CONTENT_PATTERN = rf"(?:[^<]++|{_ESCAPED_SECTION_PATTERN}|(?!{_MATCHING_END_TAG_PATTERN}|{_RECORD_START_PATTERN})<)*+"
_RECORD_PATTERN = (
    rf"(<([^\s<>/!?]++)(?:[^<>]*/>|{_CONTENT_PATTERN}(?:{_MATCHING_END_TAG_PATTERN})?))"
)


def scan_citation_xml(spark: SparkSession, directory: str) -> DataFrame:
    """Return (record_id, file_name, xml) for each record in a directory's `*.xml` files.

    A `*.xml.gz` file is read only if the matching `*.xml` file is missing. A corrupt file still yields all its
    records, and only the affected ones are malformed. `record_id` is a hash of the file name, the record and
    its position, so duplicate records get distinct ids and ids are stable across reads.
    """
    file_names = _list_file_names(spark, directory, gzipped=True)
    return _extract_records(
        _decode_segments(_read_chunks(spark, directory, file_names))
    ).drop("place")


def scan_valid_files(
    spark: SparkSession, directory: str, gzipped: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the records of the `*.xml` files that pass file-level validation, and (file_name, reason) for the rest.

    Records have the schema of `scan_citation_xml`, plus a `place` column that orders them within their file.
    With `gzipped`, `*.xml.gz` files are also read, following the same rule as in `scan_citation_xml`.
    """
    file_names = _list_file_names(spark, directory, gzipped)
    segments = materialize(_decode_segments(_read_chunks(spark, directory, file_names)))
    all_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    file_status = segments.groupBy("file_name").agg(
        F.min("fault").alias("fault"), lit(True).alias("has_bytes")
    )
    reason = (
        when(col("has_bytes"), col("fault")).otherwise("empty_file").alias("reason")
    )
    unreadable_files = materialize(
        all_files.join(file_status, "file_name", "left")
        .select("file_name", reason)
        .dropna()
    )
    return (
        _extract_records(segments.join(unreadable_files, "file_name", "left_anti")),
        unreadable_files,
    )


def with_unreadable_files(
    rejected_records: DataFrame, unreadable_files: DataFrame
) -> DataFrame:
    """Append a row with null `xml` for each unreadable file to the rejected (record_id, file_name, reason, xml)."""
    file_rows = unreadable_files.withColumn(
        "record_id", xxhash64("file_name", "reason")
    )
    return rejected_records.unionByName(file_rows, allowMissingColumns=True)


def _list_file_names(spark: SparkSession, directory: str, gzipped: bool) -> list[str]:
    file_names = set(
        Location(spark, directory).names(
            CITATION_FILE_GLOB if gzipped else XML_FILE_GLOB
        )
    )
    return sorted(file_names - {f"{name}.gz" for name in file_names})


def _read_chunks(
    spark: SparkSession, directory: str, file_names: list[str]
) -> DataFrame:
    """Read files as (file_name, file_block_start, value), where `value` holds the raw, undecoded bytes."""
    chunks = spark.read.text(
        directory, lineSep=_ARTICLE_END_TAG, pathGlobFilter=CITATION_FILE_GLOB
    )
    with_metadata = chunks.select(
        "_metadata.file_name", "_metadata.file_block_start", col("value").cast("binary")
    )
    return with_metadata.filter(col("file_name").isin(file_names))


def _decode_segments(chunks: DataFrame) -> DataFrame:
    """Merge and decode chunks into (file_name, piece, markup, fault). `piece` is a segment's first chunk number."""
    numbered_chunks = number_presorted_rows(
        chunks, ["file_name"], "file_block_start", "number"
    )
    encoding = F.max(when(col("number") == 1, detect_encoding(col("value")))).alias(
        "encoding"
    )
    file_info = numbered_chunks.groupBy("file_name").agg(
        F.max("number").alias("n_chunks"), encoding
    )
    file_info, merge_groups = map(
        broadcast_if_small,
        materialize_all(file_info, _find_split_escaped_sections(numbered_chunks)),
    )

    is_last = col("number") == col("n_chunks")
    content = when(is_last, col("value")).otherwise(
        concat("value", lit(_ARTICLE_END_TAG.encode()))
    )
    enriched_chunks = numbered_chunks.join(file_info, "file_name").join(
        merge_groups, ["file_name", "number"], "left"
    )
    parts = enriched_chunks.select(
        "file_name",
        "encoding",
        "piece",
        "number",
        content.alias("content"),
        is_last.alias("is_last"),
    )
    sorted_contents = sort_array(collect_list(struct("number", "content")))["content"]
    merged = (
        parts.dropna(subset="piece")
        .groupBy("file_name", "encoding", "piece")
        .agg(
            aggregate(sorted_contents, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "content"
            ),
            F.max("is_last").alias("is_last"),
        )
    )
    standalone = (
        parts.filter(col("piece").isNull())
        .drop("piece")
        .withColumnRenamed("number", "piece")
    )
    decoded = decode_chunk(
        col("content"), col("encoding"), col("piece") == 1, col("is_last")
    )
    return standalone.unionByName(merged).select(
        "file_name", "piece", inline(array(decoded))
    )


def _find_split_escaped_sections(numbered_chunks: DataFrame) -> DataFrame:
    """Return (file_name, number, piece) for the chunks that share an escaped section across a chunk boundary.

    Each chunk is reduced to a transition table that maps the section open at its start to the one open at its
    end. A per-file state machine then folds over only these small tables, skipping chunks with no delimiters.
    """
    text = make_valid_utf8(col("value").cast("string"))
    states = lit(["", *_ESCAPE_OPENERS])
    end_states = transform(
        states,
        lambda state: regexp_extract(concat(state, text), _UNCLOSED_ESCAPE_PATTERN, 1),
    )
    transitions = numbered_chunks.filter(text.rlike(_ESCAPE_DELIMITER_PATTERN)).select(
        "file_name", "number", end_states.alias("ends_in")
    )
    file_transitions = transitions.groupBy("file_name").agg(
        sort_array(collect_list(struct("number", "ends_in"))).alias("steps")
    )

    def make_accumulator(
        state: Column, segment_start: Column, closed_spans: Column
    ) -> Column:
        return struct(
            state.alias("state"),
            segment_start.alias("piece"),
            closed_spans.alias("pieces"),
        )

    def apply_transition(acc: Column, transition: Column) -> Column:
        next_state = map_from_arrays(states, transition["ends_in"])[acc["state"]]
        segment_start = when(acc["state"] == "", transition["number"]).otherwise(
            acc["piece"]
        )
        closed_spans = array_append(
            acc["pieces"], array(segment_start, transition["number"])
        )
        return make_accumulator(
            next_state,
            segment_start,
            when((acc["state"] != "") & (next_state == ""), closed_spans).otherwise(
                acc["pieces"]
            ),
        )

    initial_acc = make_accumulator(
        lit(""), lit(0).cast("long"), array().cast("array<array<long>>")
    )
    spans = file_transitions.select(
        "file_name",
        explode(aggregate("steps", initial_acc, apply_transition)["pieces"]).alias(
            "span"
        ),
    )
    first_chunk = col("span")[0]
    last_chunk = col("span")[1]
    return spans.select(
        "file_name",
        explode(sequence(first_chunk, last_chunk)).alias("number"),
        first_chunk.alias("piece"),
    )


def _extract_records(segments: DataFrame) -> DataFrame:
    # Restore the end tag that the reader strips when a file ends with it. Otherwise the extra tag is ignored.
    markup = concat("markup", lit(_ARTICLE_END_TAG))
    records = array_remove(
        regexp_extract_all(
            markup, lit(f"(?s){_ENVELOPE_PATTERN}|{_RECORD_PATTERN}"), 1
        ),
        "",
    )
    exploded = segments.select(
        "file_name", "piece", posexplode(records).alias("index", "xml")
    )
    position = struct("piece", "index").alias("place")
    return exploded.select(
        xxhash64("file_name", "piece", "index", "xml").alias("record_id"),
        "file_name",
        "xml",
        position,
    )
