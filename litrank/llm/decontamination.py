"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window probes it
by 64-bit hash, and a match counts only if the words are also equal. Only the matches are shuffled.

If the benchmark is too large to broadcast, only its hashes are broadcast, as a Bloom filter. The few windows
that pass the filter are then verified with a join, which gives the same result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from litrank.llm.frames import document_key, let, text_or_empty, with_findings
from litrank.operators.joins import BROADCAST_BYTES, explode_literals, union_all
from litrank.sources.scratch import materialize, materialize_result

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Per-row overhead in a broadcast table, excluding the text.
ENTRY_BYTES = 48

# At this load, the Bloom filter's false positive rate is about 1 in 200.
WINDOWS_PER_BLOOM_BLOCK = 4
BLOOM_BITS_PER_WINDOW = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with a `benchmark` of (item_id, text).

    n_words       the document's word count; A-Z are lower-cased and ASCII punctuation is ignored
    hit_spans     the (start, end) word spans covered by benchmark windows, zero-based, end exclusive
    n_hit         the number of words in those spans
    item_ids      the sorted ids of the items with a matching window
    contaminated  whether any window matched

    A window is `window_words` consecutive words of an item, or all the words of a shorter item. No
    broadcast exceeds `broadcast_bytes`; at the default, one scan of the documents covers 2.8 million windows.

    Null and empty texts have no words, in either input. An item with a null id can match but is not listed.
    Duplicate items count once; duplicate documents and those with a null id are processed like any other.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    key = document_key(id_col, text_col)
    tokenized = docs.select(
        key.alias("key"), _tokenize_normalized(text_col).alias("words")
    )

    def compute_findings() -> DataFrame:
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        hits = _find_window_matches(tokenized, windows, broadcast_bytes)
        item_hits = (
            hits.select("key", "window")
            .distinct()
            .join(windows.select("window", "item_id"), "window")
        )
        items = item_hits.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return _merge_hit_spans(hits).join(items, "key")

    def build_report(findings: Column) -> Column:
        return struct(
            coalesce(findings["hit_spans"], array()).alias("hit_spans"),
            coalesce(findings["n_hit"], lit(0)).alias("n_hit"),
            coalesce(findings["item_ids"], array()).alias("item_ids"),
            findings.isNotNull().alias("contaminated"),
        )

    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")
    )
    return with_findings(
        with_counts,
        key,
        materialize_result(docs.sparkSession, compute_findings),
        build_report,
    )


def drop_contaminated(annotated: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`."""
    return annotated.filter(~col("contaminated"))


def remove_contaminated_spans(
    annotated: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Remove each span found by `find_contamination` from the text, from its first word through its last."""
    text, spans = col(text_col), col("hit_spans")
    separators_and_words = zip_with(
        split(text, WORD_PATTERN),
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda sep, word: array(sep, word),
    )
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], col("n_words").cast("int"))

    def join_clean_slices(parts: Column) -> Column:
        slices = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(parts, 2 * start + 1, 2 * (end - start) + 1),
        )
        return array_join(flatten(slices), "")

    cleaned = let(flatten(separators_and_words), join_clean_slices)
    return annotated.withColumn(
        text_col, when(col("contaminated"), cleaned).otherwise(text)
    )


def _tokenize_normalized(text_col: str) -> Column:
    lowered = translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _explode_start_positions(tokenized: DataFrame) -> DataFrame:
    """Add the per-word `hashes` and explode to one row per start position in `words`."""
    hashed = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    return hashed.withColumn("start", explode(sequence(lit(0), size("words"))))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (item_id, width, hash, window) rows of a benchmark."""
    items = benchmark.select("item_id", _tokenize_normalized("text").alias("words"))
    positions = _explode_start_positions(
        items.withColumn("width", least(size("words"), lit(window_words)))
    )
    full_windows = positions.filter(
        (col("width") > 0) & (col("start") + col("width") <= size("words"))
    )
    return full_windows.select(
        "item_id",
        "width",
        xxhash64(_slice_window("hashes")).alias("hash"),
        array_join(_slice_window("words"), " ").alias("window"),
    ).distinct()


def _find_window_matches(
    tokenized: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return (key, start, end, window) for every occurrence of a benchmark window in the documents."""
    entries = materialize(windows.select("width", "hash", "window").distinct())
    widths, total_bytes = entries.agg(
        collect_set("width"), F.sum(octet_length("window") + ENTRY_BYTES)
    ).first()

    end = col("start") + col("width")
    positions = explode_literals(
        _explode_start_positions(tokenized), "width", sorted(widths) or [1]
    ).filter(end <= size("words"))
    positions = positions.withColumn("own_hash", xxhash64(_slice_window("hashes")))
    doc_hash = col("own_hash")
    doc_window = array_join(_slice_window("words"), " ")

    def probe(table: DataFrame, join_condition: Column) -> DataFrame:
        matches = positions.join(broadcast(table), join_condition)
        return materialize(
            matches.select("key", "start", end.alias("end"), doc_window.alias("window"))
        )

    if (total_bytes or 0) <= broadcast_bytes:
        # A plain equality would become a join key and be evaluated for non-matching rows too.
        has_same_words = array_contains(array("window"), doc_window)
        return probe(
            entries.select("hash", "window"), (doc_hash == col("hash")) & has_same_words
        )
    candidates = union_all(
        probe(*shard)
        for shard in _build_bloom_filters(entries, doc_hash, broadcast_bytes)
    )
    return candidates.join(entries, "window", "left_semi")


def _build_bloom_filters(
    entries: DataFrame, probe_hash: Column, broadcast_bytes: int
) -> Iterator[tuple[DataFrame, Column]]:
    """Build Bloom filter shards of at most `broadcast_bytes`, each paired with the join condition for `probe_hash`.

    This is a blocked Bloom filter: each hash sets a few bits in one 64-bit block (Putze, Sanders and Singler, 2007).
    """
    blocks_per_shard = max(broadcast_bytes // ENTRY_BYTES, 1)
    n_shards = math.ceil(entries.count() / (blocks_per_shard * WINDOWS_PER_BLOOM_BLOCK))

    def block_index(value: Column) -> Column:
        return pmod(
            shiftright(value, 6 * BLOOM_BITS_PER_WINDOW),
            lit(blocks_per_shard * n_shards),
        )

    def bit_mask(value: Column) -> Column:
        offsets = (
            shiftright(value, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BLOOM_BITS_PER_WINDOW)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    entry_hash = col("hash")
    blocks = entries.groupBy(block_index(entry_hash).alias("block")).agg(
        bit_or(bit_mask(entry_hash)).alias("bits")
    )
    might_contain = (block_index(probe_hash) == col("block")) & (
        bit_mask(probe_hash).bitwiseAND(bitwise_not("bits")) == 0
    )
    return (
        (blocks.filter(col("block") % n_shards == shard), might_contain)
        for shard in range(n_shards)
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and return (key, hit_spans, n_hit)."""
    longest = hits.groupBy("key", "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = longest.withColumn("opens", col("start") > prev_max_end)
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window_spec))
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
