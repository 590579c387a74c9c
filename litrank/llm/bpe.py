"""Byte-level BPE encoding and decoding, using tree concatenation for long texts.

A long text is recursively split at its midpoint into short leaves, which are distributed across tasks
and encoded in parallel. Adjacent leaves are then merged up the tree, re-encoding only a window around
each boundary. The ids are identical to those from encoding the whole text at once, even if it has no
whitespace or other safe split point.

A vocabulary is under a megabyte regardless of the data, so it is shipped in the task closure.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    octet_length,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
)

from litrank.llm.batches import map_texts, chunk_by_size
from litrank.llm.frames import text_or_empty, with_findings
from litrank.llm.vocabulary import Vocabulary, is_continuation_byte
from litrank.sources.scratch import LARGE_ROW_OPTIONS, materialize

LEAF_BYTES = 1 << 15

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add an `ids` column with the token ids of the full text. Special token strings are encoded as those tokens.

    A text of up to `leaf_bytes` is a single leaf and is encoded without a shuffle. Longer texts are deduplicated
    before encoding. A null or empty text gives an empty list. Each row's ids depend only on its own text.
    """
    if leaf_bytes < 8:
        raise ValueError("leaf_bytes must be at least 8")
    is_long = octet_length(text_or_empty(text_col)) > leaf_bytes
    text_hash = sha2(text_col, 256)

    def encode(text: Column | str) -> Column:
        return map_texts(
            text, lambda texts: [*map(vocabulary.encode, texts)], _TOKEN_IDS_TYPE
        )

    leaf_texts = map_texts(
        text_col,
        lambda texts: [split_into_leaves(text, leaf_bytes) for text in texts],
        pa.list_(pa.string()),
    )
    split_docs = docs.filter(is_long).select(
        text_hash.alias("key"), leaf_texts.alias("leaves")
    )
    leaves = split_docs.select(
        "key", posexplode_outer("leaves").alias("number", "leaf")
    ).distinct()
    encoded = leaves.select(
        "key", struct("number", encode("leaf").alias("ids")).alias("leaf")
    )
    grouped = encoded.groupBy("key").agg(
        sort_array(collect_list("leaf"))["ids"].alias("leaves")
    )
    # Materialize so that Spark can split skewed partitions when heavily duplicated texts are joined to their ids.
    merged = materialize(
        grouped.select("key", _merge_leaves("leaves", vocabulary).alias("ids")),
        LARGE_ROW_OPTIONS,
    )

    long_docs = with_findings(
        docs.filter(is_long), text_hash, merged, lambda result: result
    )
    return (
        docs.filter(~is_long).withColumn("ids", encode(text_col)).unionByName(long_docs)
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the text of the token ids, including special tokens.

    Null and unknown ids are skipped, and a null list gives an empty string. Invalid UTF-8, such as from
    a list that ends mid-character, is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(map(_to_id_array, batch)):
                yield pa.array(
                    [vocabulary.decode(ids).decode(errors="replace") for ids in chunk],
                    pa.string(),
                )

    return df.withColumn("decoded", arrow_udf(decode, "string")(ids_col))


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively halve a text into leaves of at most `leaf_bytes`, splitting only at character boundaries."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while is_continuation_byte(text, middle):
        middle -= 1
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def _merge_leaves(leaves_col: str, vocabulary: Vocabulary) -> Column:
    def concatenate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(
                vocabulary.concatenate([*map(_to_id_array, leaves.values)])
                for leaves in batch
            ):
                yield pa.array(chunk, _TOKEN_IDS_TYPE)

    return arrow_udf(concatenate, "array<int>")(leaves_col)


def _to_id_array(ids: pa.ListScalar) -> np.ndarray:
    if not ids.is_valid:
        return np.empty(0, np.int32)
    return (ids.values.drop_null() if ids.values.null_count else ids.values).to_numpy()
