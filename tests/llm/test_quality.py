"""Tests for quality metrics against a pure-Python reference and for the statistical guarantee of the cutoffs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, lit

from litrank.llm import quality
from litrank.llm.jobs import judge_quality, read_table
from litrank.llm.quality import (
    apply_cutoffs,
    binomial_p_value,
    calibrate_cutoffs,
    add_quality_metrics,
)
from tests.expected import create_df
from tests.llm.rows import collect_by_id, create_documents_df


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_metrics_match_python_reference(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(quality, "_START_BITS", 62)
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "\x01",
        "é#",
        "😀",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)
    ] + ["a a a", "a a a a", "\n\n"]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_id(
        add_quality_metrics(create_documents_df(spark, texts)), *columns
    ) == [*map(plain_counts, texts)]


def test_binomial_p_value_matches_exact_tail_probability(spark):
    cases = [
        (0, 1),
        (0, 90),
        (3, 200),
        (49, 1000),
        (512, 11_000),
        (513, 11_000),
        (900, 20_000),
        (50, 1000),
    ]
    rate = Fraction(1, 20)

    def reference_p_value(k, n):
        return (
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
            if k < n * rate
            else 1
        )

    p_values_df = create_df(spark, "k long, n long", cases).select(
        binomial_p_value(col("k"), col("n"), float(rate))
    )
    assert [row[0] for row in p_values_df.collect()] == pytest.approx(
        [reference_p_value(*case) for case in cases], rel=1e-8
    )


def create_metrics_and_labels(spark, strata):
    """Build the metrics and labels DataFrames from {stratum: [(symbols per 1,000 characters, label)]}."""
    rows = [(lang, *doc) for lang, docs in strata.items() for doc in docs]
    df = create_df(
        spark,
        "doc_id long, lang string, n_symbols long, quality int",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    constant_metrics = {
        "word_chars": 1000,
        "n_capitals": 0,
        "n_repeat_words": 0,
        "n_words": 100,
        "n_dup_lines": 0,
        "n_lines": 1,
    }
    metrics_df = df.withColumns(
        {
            name: lit(value)
            for name, value in {**constant_metrics, "base_failed": False}.items()
        }
    )
    return metrics_df, df.select("doc_id", "quality")


def test_selects_strictest_certifiable_cutoff_per_stratum(spark):
    rng = random.Random(2)

    def sample_docs(count, low, high, label):
        return [(rng.randint(low, high), label) for _ in range(count)]

    strata = {
        "apart": sample_docs(400, 0, 20, 1) + sample_docs(100, 200, 400, 0),
        None: sample_docs(400, 300, 400, 1) + sample_docs(100, 600, 700, 0),
        "overlapping": sample_docs(2000, 0, 200, 1) + sample_docs(4000, 100, 300, 0),
        "few labels": sample_docs(60, 0, 20, 1) + sample_docs(40, 200, 400, 0),
    }
    metrics_df, labels_df = create_metrics_and_labels(spark, strata)
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df)
    keep_rates_df = (
        apply_cutoffs(metrics_df, cutoffs_df)
        .groupBy("lang", "quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = {(lang, label): rate for lang, label, rate in keep_rates_df.collect()}

    assert [
        keep_rates[lang, label] for lang in ("apart", None) for label in (1, 0)
    ] == [1, 0, 1, 0]
    assert keep_rates["few labels", 0] == keep_rates["few labels", 1] == 1
    # The cutoff with the highest gain would reject half of the good documents.
    assert keep_rates["overlapping", 1] >= 0.95 and keep_rates["overlapping", 0] <= 0.55
    certified_cutoffs = cutoffs_df.collect()
    assert {row.stratum for row in certified_cutoffs} == {"apart", None, "overlapping"}
    assert all(row.p_value <= 0.05 / len(strata) for row in certified_cutoffs)


def test_more_strata_require_more_labels_per_stratum(spark):
    minimal_sample = [(0, 1)] * 100 + [(300, 0)] * 30
    assert (
        calibrate_cutoffs(
            *create_metrics_and_labels(spark, {"0": minimal_sample})
        ).count()
        == 1
    )
    assert (
        calibrate_cutoffs(
            *create_metrics_and_labels(
                spark, {str(n): minimal_sample for n in range(20)}
            )
        ).count()
        == 0
    )


def test_job_rejects_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    english_ids_df = (
        read_table(spark, sample_dir, "documents").where("lang = 'en'").select("doc_id")
    )
    quality_df = (
        judge_quality(spark, sample_dir)
        .where("NOT base_failed")
        .join(english_ids_df, "doc_id")
    )
    results = quality_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        results.kept[results.quality == 1].mean() >= 0.95
        and results.kept[results.quality == 0].mean() <= 0.3
    )
