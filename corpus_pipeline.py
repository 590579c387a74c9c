"""Text preprocessing pipeline: language filtering, line and near deduplication, decontamination, tokenization.

Each stage takes a Spark session, the output of the previous stage, and the input directory.
All stages but the last preserve the input columns, regardless of their names. Duplicate rows are
kept or dropped together, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, xxhash64

from litrank.llm.bpe import decode_ids, encode_texts
from litrank.llm.decontamination import drop_contaminated, find_contamination
from litrank.llm.frames import text_or_empty
from litrank.llm.jobs import is_held_out, read_table
from litrank.llm.language import fit_language_model, has_letter, identify_languages
from litrank.llm.line_dedup import drop_repeated_lines
from litrank.llm.near_duplicates import group_near_duplicates
from litrank.llm.vocabulary import Vocabulary
from litrank.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    A document does not need its own label. Null texts and texts without letters are dropped. If there are
    no labels to train on, all remaining documents are kept.
    """
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.filter(has_letter("text"))
    return _unpack_extra_columns(
        identify_languages(_pack_extra_columns(docs), model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents whose text is blank."""
    deduplicated = drop_repeated_lines(_pack_extra_columns(docs)).filter(
        col("text").rlike(r"\S")
    )
    return _unpack_extra_columns(deduplicated, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words never match."""
    return _unpack_extra_columns(
        group_near_duplicates(_pack_extra_columns(docs)).filter("kept"), docs
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return _unpack_extra_columns(
        drop_contaminated(
            find_contamination(
                _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
            )
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as (doc_id, lang, source, ids, n_tokens, round_trips).

    `round_trips` is true if the ids decode back to the original text. Null text is treated as empty.
    """
    vocabulary = Vocabulary.load()
    hashed = docs.withColumn("text_hash", xxhash64(text_or_empty("text")))
    # Materialize the ids before decoding them so that no task needs two Python workers at once.
    encoded = materialize(
        encode_texts(hashed, vocabulary).select(
            "doc_id", "lang", "source", "ids", "text_hash"
        )
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (xxhash64("decoded") == col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so that an operator's output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct(*docs.drop("text").columns).alias("others")
    )


def _unpack_extra_columns(packed: DataFrame, original: DataFrame) -> DataFrame:
    return packed.select("text", "others.*").select(original.columns)
