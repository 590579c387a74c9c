"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). In each stratum, one split of the labelled
documents is used to propose a cutoff for every rule, and the rest are held out. Increasingly loose
multiples of those cutoffs are evaluated on the holdout set with an exact binomial test, and the strictest
that passes is selected. The candidates are nested, so this is fixed-sequence testing and needs no
multiple-testing correction within a stratum; a Bonferroni correction is applied across strata.

Call `add_quality_metrics` and persist its result, then call `calibrate_cutoffs` and `apply_cutoffs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    flatten,
    get,
    lead,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from litrank.llm.frames import let, text_or_empty, with_fields, with_findings
from litrank.operators.joins import explode_literals
from litrank.sources.scratch import materialize, materialize_result

# List whitespace characters individually: Java regex uses a lookup table for those but checks ranges one by one.
WORD_PATTERN = r"[^\x20\x09\x0A\x0B\x0C\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"

# Base rules, applied in every stratum.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Calibrated rules, as (numerator, denominator) columns. Each rejects documents whose ratio exceeds its cutoff.
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

# The cutoff search buckets ratios into this many bins and uses 1 in `PROPOSAL_SPLIT_MODULUS` labelled documents.
RATIO_BINS = 200
PROPOSAL_SPLIT_MODULUS = 4

# Multipliers applied to the proposed cutoffs to generate the candidates to test.
SLACK_FACTORS = tuple(1 + step / 10 for step in range(31))

_FOLD_CHUNK_SIZE = 512

# Each n-gram is packed into one long for sorting: its start index in these low bits and its hash in the rest.
_START_BITS = 31


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full text, and `base_failed`.

    n_words         tokens separated by ASCII whitespace
    word_chars      code points in words
    n_symbols       characters matching `SYMBOL_PATTERN`
    n_capitals      uppercase letters
    n_lines         non-blank lines
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a trigram that occurs more than once

    Null or empty text gets zero for every metric and fails the base rules.
    """
    text = text_or_empty(text_col)
    metrics = with_fields(
        docs,
        let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: _text_counts(text, words),
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Return (stratum, cutoffs, n_good, n_rejected, p_value) for each stratum whose cutoffs pass the test.

    With probability at least 1 - `error_chance`, the cutoffs reject at most `max_false_rejection` of the good
    documents that pass the base rules, in every stratum, provided the labelled documents are a random sample.
    The counts cover the good documents in the holdout set.

    Label 1 means good and 0 bad; a document with both is good. Null labels and ids are ignored, and duplicate
    rows count once. A null stratum is treated like any other. Strata with too few labels are omitted.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 1):
        raise ValueError(
            "max_false_rejection and error_chance must lie between 0 and 1"
        )
    doc_labels = labels.groupBy(col(id_col).alias("id")).agg(
        F.max(col(label_col) == 1).alias("is_good")
    )
    eligible = metrics.filter(~col("base_failed")).select(
        col(id_col).alias("id"),
        _stratum_key(stratum_col).alias("key"),
        array(*map(_rule_ratio, RATIO_RULES)).alias("shares"),
    )

    def select_cutoffs() -> DataFrame:
        labelled = materialize(eligible.distinct().join(doc_labels.dropna(), "id"))
        in_proposal_split = pmod(xxhash64("id"), lit(PROPOSAL_SPLIT_MODULUS)) == 0
        proposals = materialize(_propose_cutoffs(labelled.filter(in_proposal_split)))
        test_results = _count_rejections(
            labelled.filter(~in_proposal_split & col("is_good")), proposals
        ).withColumn(
            "p_value",
            binomial_p_value(col("n_rejected"), col("n_good"), max_false_rejection),
        )
        significant = test_results.filter(
            col("p_value") * proposals.count() <= error_chance
        )
        cutoffs = map_from_arrays(lit(list(RATIO_RULES)), "cutoffs").alias("cutoffs")
        strictest = min_by(
            struct(cutoffs, "n_good", "n_rejected", "p_value"), "slack"
        ).alias("strictest")
        return (
            significant.groupBy("key")
            .agg(strictest)
            .select("key.stratum", "strictest.*")
        )

    return materialize_result(metrics.sparkSession, select_cutoffs)


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add `failed_rules`, the calibrated rules that a document violates, and `kept`.

    A ratio equal to its cutoff passes. Only the base rules apply in a stratum without cutoffs.
    """

    def evaluate_rules(stratum: Column) -> Column:
        violations = (
            when(_rule_ratio(rule) > stratum["cutoffs"][rule], rule)
            for rule in RATIO_RULES
        )
        failed_rules = array_compact(array(*violations))
        return struct(
            failed_rules.alias("failed_rules"),
            (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        )

    cutoffs_by_stratum = cutoffs.select(_stratum_key("stratum").alias("key"), "cutoffs")
    return with_findings(
        metrics, _stratum_key(stratum_col), cutoffs_by_stratum, evaluate_rules
    )


def binomial_p_value(k: Column, n: Column, rate: float) -> Column:
    """Return the exact P(X <= k) for X ~ Binomial(n, rate), or 1 if `k` is not below the mean."""
    log_choose = _fold_range(k, 0.0, lambda acc, i: acc + log((n - i + 1) / i))
    last_term = exp(log_choose + k * log(lit(rate)) + (n - k) * log1p(lit(-rate)))
    # Scale the sum by its last and largest term to avoid intermediate underflow.
    scaled_sum = _fold_range(
        k, 1.0, lambda acc, i: 1 + acc * i * (1 - rate) / ((n - i + 1) * rate)
    )
    return when(k < n * rate, last_term * scaled_sum).otherwise(1.0)


def _fold_range(
    last: Column, start: float, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold `merge` over 1 to `last` with initial value `start`, generating the range in chunks to limit memory use."""

    def fold_chunk(acc: Column, chunk_start: Column) -> Column:
        return aggregate(
            sequence(chunk_start, least(chunk_start + _FOLD_CHUNK_SIZE - 1, last)),
            acc,
            merge,
        )

    chunk_starts = when(
        last > 0, sequence(lit(1), last, lit(_FOLD_CHUNK_SIZE))
    ).otherwise(array())
    return aggregate(chunk_starts, lit(start), fold_chunk)


def _text_counts(text: Column, words: Column) -> Column:
    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeat_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), build_counts
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorts by hash and compares text only where hashes match."""

    def pack_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return shiftleft(ngram_hash, _START_BITS) + start

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    packed_ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), pack_ngram)
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda entry: shiftright(entry, _START_BITS)
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["start"], ngram["start"] + REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries whose `key` occurs more than once. The entries must sort by `key` first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), filter_sorted)


def _stratum_key(stratum_col: str) -> Column:
    return struct(col(stratum_col).alias("stratum"))


def _rule_ratio(rule: str) -> Column:
    return coalesce(try_divide(*RATIO_RULES[rule]), lit(0.0))


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return (key, proposed), with the cutoff for each rule that maximizes bad minus good documents rejected.

    A cutoff is the midpoint between the lowest rejected ratio and the next ratio below it. Ties go to the
    loosest cutoff, and a rule with no positive gain defaults to 1.
    """
    ratios = labelled.select(
        "key", "is_good", posexplode("shares").alias("rule", "share")
    )
    bins = ratios.groupBy(
        "key", "rule", ceil(col("share") * RATIO_BINS).alias("step")
    ).agg(
        F.sum(when(col("is_good"), -1).otherwise(1)).alias("gain"),
        F.min("share").alias("lowest"),
        F.max("share").alias("highest"),
    )
    desc_window = Window.partitionBy("key", "rule").orderBy(desc("step"))
    cutoff = (col("lowest") + lead("highest", default=0.0).over(desc_window)) / 2
    candidates = bins.select(
        "key",
        "rule",
        F.sum("gain").over(desc_window).alias("gain"),
        cutoff.alias("cutoff"),
    )
    valid_candidates = candidates.filter((col("gain") > 0) & (col("cutoff") > 0))
    best_cutoffs = (
        F.max(when(col("rule") == rule, struct("gain", "cutoff")))["cutoff"]
        for rule in range(len(RATIO_RULES))
    )
    return valid_candidates.groupBy("key").agg(
        array(*(coalesce(best, lit(1.0)) for best in best_cutoffs)).alias("proposed")
    )


def _count_rejections(good_docs: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return (key, slack, cutoffs, n_good, n_rejected) for each stratum and slack factor."""
    with_cutoffs = explode_literals(
        good_docs.join(proposals, "key"), "slack", SLACK_FACTORS
    ).withColumn(
        "cutoffs",
        transform("proposed", lambda cutoff: least(cutoff * col("slack"), lit(1.0))),
    )
    is_rejected = array_max(
        zip_with("shares", "cutoffs", lambda ratio, cutoff: ratio > cutoff)
    )
    return with_cutoffs.groupBy("key", "slack", "cutoffs").agg(
        F.count("*").alias("n_good"), count_if(is_rejected).alias("n_rejected")
    )
