"""Removes lines that are exact or near duplicates, by edit distance, of an earlier line in the corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from litrank.llm.edit_join import (
    MAX_BUCKET_SIZE,
    lines_sharing_segments,
    find_near_duplicate_lines,
)
from litrank.llm.frames import document_key, let, with_findings
from litrank.operators.joins import fits_broadcast
from litrank.sources.scratch import materialize, materialize_result

# Exact matching compares two 64-bit hashes instead of the line text.
_FINGERPRINT_COLUMNS = ["line_hash", "second_hash"]


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate lines from each text, and add `n_lines`, `n_exact_repeats` and `n_near_repeats`.

    Lines are split on LF and ordered by document id, then position. A line is removed if any earlier line,
    in any document, is within a Levenshtein distance of `max_edits` code points. It counts as an exact
    duplicate if an earlier line is identical. Lines shorter than `min_chars` code points can be similar by
    chance, so they are only matched exactly. Short lines containing only ASCII whitespace are treated as
    paragraph breaks and preserved.

    A null text stays null and has zero lines; a text with all its lines removed becomes empty. Null ids
    sort first. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    key = document_key(id_col, text_col)
    lines = split(text_col, "\n")
    texts = docs.select(key.alias("key"), col(text_col).alias("text"))
    duplicates_df = materialize_result(
        docs.sparkSession,
        partial(_find_duplicate_lines, texts, max_edits, min_chars, bucket_limit),
    )

    def build_fields(duplicates: Column) -> Column:
        def remove_duplicates(doc_lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(doc_lines) - 1), duplicates["numbers"]
            )
            deduplicated_text = concat_ws(
                "\n", transform(retained_indices, lambda index: doc_lines[index])
            )
            return struct(
                when(duplicates.isNull(), col(text_col))
                .otherwise(deduplicated_text)
                .alias(text_col),
                coalesce(array_size(doc_lines), lit(0)).cast("long").alias("n_lines"),
                *(
                    coalesce(duplicates[name], lit(0)).alias(name)
                    for name in ("n_exact_repeats", "n_near_repeats")
                ),
            )

        return let(lines, remove_duplicates)

    return with_findings(docs, key, duplicates_df, build_fields)


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_chars: int, bucket_limit: int
) -> DataFrame:
    """Return (key, numbers, n_exact_repeats, n_near_repeats) for each document that has lines to remove."""
    exploded_df = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    is_long = substr("line", lit(min_chars), lit(1)) != ""
    lines_df = exploded_df.filter(is_long | col("line").rlike(r"\S")).select(
        struct("key", "number").alias("place"),
        "line",
        xxhash64("line").alias("line_hash"),
        xxhash64(lit(1), "line").alias("second_hash"),
    )
    candidates_df = materialize_result(
        texts.sparkSession,
        partial(lines_sharing_segments, lines_df.filter(is_long), max_edits),
    )

    occurrences_df = materialize(lines_df.drop("line"))
    first_seen_df = materialize(
        occurrences_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
    )
    repeated_df = occurrences_df.join(
        first_seen_df.filter(col("n") > 1), _FINGERPRINT_COLUMNS
    )
    exact_dups_df = repeated_df.filter(col("place") != col("first")).select(
        "place.*", lit(True).alias("is_exact")
    )

    candidate_positions_df = materialize(
        first_seen_df.join(candidates_df, "line_hash").select("first.*")
    )
    near_dups_df = find_near_duplicate_lines(
        _fetch_lines(texts, candidate_positions_df), max_edits, bucket_limit
    )
    duplicates_df = exact_dups_df.distinct().unionByName(
        near_dups_df.select("place.*", lit(False).alias("is_exact"))
    )
    return duplicates_df.groupBy("key").agg(
        collect_list("number").alias("numbers"),
        count_if("is_exact").alias("n_exact_repeats"),
        count_if(~col("is_exact")).alias("n_near_repeats"),
    )


def _fetch_lines(texts: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return (place, line) for each (key, number) in `positions_df`.

    The positions are broadcast when small enough, to avoid shuffling the texts.
    """
    line_numbers_df = positions_df.groupBy("key").agg(
        collect_list("number").alias("numbers")
    )
    if fits_broadcast(positions_df.select("key.*", "number")):
        line_numbers_df = broadcast(line_numbers_df)

    def select_lines(lines: Column) -> Column:
        def build_line_struct(line_number: Column) -> Column:
            return struct(
                struct("key", line_number.alias("number")).alias("place"),
                lines[line_number].alias("line"),
            )

        return transform("numbers", build_line_struct)

    return (
        texts.join(line_numbers_df, "key")
        .select(inline(let(split("text", "\n"), select_lines)))
        .distinct()
    )
