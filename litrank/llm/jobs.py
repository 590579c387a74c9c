"""Jobs that apply each operator to a full table in an input directory and return a compact per-row report.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `benchmark` (item_id, text), each as `<table>.parquet`. Long arrays are reported
as SHA-256 digests so that runs can be compared; the underlying operators return the full arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from litrank.llm import spans
from litrank.llm.bpe import decode_ids, encode_texts
from litrank.llm.decontamination import find_contamination
from litrank.llm.entities import SEED_KINDS
from litrank.llm.frames import text_or_empty
from litrank.llm.html_text import extract_articles
from litrank.llm.language import fit_language_model, identify_languages
from litrank.llm.line_dedup import drop_repeated_lines
from litrank.llm.near_duplicates import group_near_duplicates
from litrank.llm.personal_data import find_personal_data
from litrank.llm.quality import apply_cutoffs, calibrate_cutoffs, add_quality_metrics
from litrank.llm.secret_scan import BASE_RULES, find_secrets
from litrank.llm.sharding import assign_shards, shard_for_key
from litrank.llm.vocabulary import Vocabulary
from litrank.sources.scratch import materialize

# Storage overhead per document, in addition to its text.
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language cutoffs calibrated on the labels."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read_table(spark, input_dir, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(add_quality_metrics(docs).drop("text"))
    cutoffs = calibrate_cutoffs(metrics_df, read_table(spark, input_dir, "labels"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return apply_cutoffs(metrics_df, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def shard_documents(
    spark: SparkSession, input_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot by id. `grown_shard` is its shard after scaling to `n_shards + 1`."""
    text_bytes = text_or_empty("text").cast("binary")
    records_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = shard_for_key("doc_id", n_shards + 1).alias("grown_shard")
    return assign_shards(records_df, n_shards).select(
        *records_df.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster, and flag the one with that id."""
    clustered_df = group_near_duplicates(read_table(spark, input_dir, "documents"))
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all of them."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", is_held_out("doc_id")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def scan_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the secrets found in each document."""
    scanned_df = find_secrets(read_table(spark, input_dir, "documents"))
    return _summarize_spans(scanned_df, "secrets", [rule.kind for rule in BASE_RULES])


def scan_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    return _summarize_spans(
        find_personal_data(read_table(spark, input_dir, "documents")),
        "personal_data",
        SEED_KINDS,
    )


def tokenize_documents(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting the token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file)
    encoded_df = encode_texts(read_table(spark, input_dir, "documents"), vocabulary)
    return decode_ids(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report each document's text and duplicate counts."""
    deduplicated_df = drop_repeated_lines(read_table(spark, input_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
    )


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles_df = extract_articles(read_table(spark, input_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def find_benchmark_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and how many benchmark items match."""
    contamination_df = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


JOBS = {
    job.__name__: job
    for job in (
        judge_quality,
        shard_documents,
        find_near_duplicates,
        predict_languages,
        scan_secrets,
        scan_personal_data,
        tokenize_documents,
        deduplicate_lines,
        extract_page_texts,
        find_benchmark_passages,
    )
}


def is_held_out(id_col: str) -> Column:
    """Return whether an id is in the deterministic 25% holdout set excluded from language classifier training."""
    return crc32(col(id_col).cast("string")) % 4 == 2


def _sha256_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def _summarize_spans(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    return docs.select(
        "doc_id",
        *(
            size(spans.filter_spans_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_spans_by_kind(spans_col, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )
