"""Find lines within a small edit distance of an earlier line by partitioning them into segments.

This implements Pass-Join (Li, Deng, Wang and Feng, 2011). If a line is split into `max_edits + 1` segments,
at least one is unchanged by `max_edits` edits and shifts by only a few positions. Lines are therefore indexed
by length and segment, and probed with a few substrings for each candidate length.

The result is exact, and large buckets are never expanded into all pairs. Each line is first compared with the
earliest line in each of its buckets, which resolves clusters of near-duplicates. The lines left in a large
bucket share a segment, so that segment is removed and the remainders are partitioned again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    reverse,
    struct,
    substr,
    xxhash64,
)

from litrank.llm.edit_distance import (
    banded_levenshtein,
    to_code_units,
    common_affix_lengths,
    may_be_within_distance,
    count_characters,
    parity_sketch,
    slice_code_units,
    strip_affixes,
)
from litrank.operators.joins import explode_literals, union_all
from litrank.sources.scratch import materialize

MAX_BUCKET_SIZE = 1024


class Cut(NamedTuple):
    """A position at which a line may contain a segment of a line that is `gap` characters shorter."""

    gap: int
    segment: int
    shift: int


def lines_sharing_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_hash` of each (line_hash, line) row that shares a bucket with a different line.

    All other lines have no near-duplicate. Only hashes are shuffled, and no pairs are generated.
    """
    encoded = lines.withColumn("units", to_code_units(col("line")))
    units = col("units")
    index_cuts = _build_index_cuts(max_edits)
    probe_cuts = _build_probe_cuts(range(max_edits + 1), max_edits)

    def bucket_key(cut: Cut) -> Column:
        length = count_characters(units) - cut.gap
        start, size = _segment_bounds(length, lit(cut.segment), max_edits)
        return xxhash64(
            length, lit(cut.segment), slice_code_units(units, start + cut.shift, size)
        )

    key_cols = {cut: f"key{i}" for i, cut in enumerate(probe_cuts)}
    keys = materialize(
        encoded.select(
            "line_hash", *(bucket_key(cut).alias(key_cols[cut]) for cut in probe_cuts)
        ).distinct()
    )

    def explode_buckets(cuts: Sequence[Cut]) -> DataFrame:
        return keys.select(
            "line_hash",
            explode(array(*(key_cols[cut] for cut in cuts))).alias("bucket"),
        )

    # Materialize the index so that Spark can split the probe side of a skewed bucket.
    index = materialize(
        explode_buckets(index_cuts)
        .groupBy("bucket")
        .agg(F.min("line_hash").alias("first"))
    )
    collisions = (
        explode_buckets(probe_cuts)
        .join(index, "bucket")
        .filter(col("line_hash") != col("first"))
    )
    return collisions.select(
        explode(array("line_hash", "first")).alias("line_hash")
    ).distinct()


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the `place` of each (place, line) row within `max_edits` of a line with a smaller `place`.

    Both columns must be unique. `bucket_limit` only controls when a bucket is partitioned again.
    """
    sketched = materialize(
        lines.select("place", "line", parity_sketch(col("line")).alias("sketch"))
    )
    return union_all(
        _iter_matches_by_level(sketched, max_edits, bucket_limit)
    ).distinct()


def _iter_matches_by_level(
    lines: DataFrame, max_edits: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield the matched `place` values at each partitioning level. `rest` holds a row's text not yet matched."""
    gaps = range(-max_edits, max_edits + 1)

    def bucket_by_length(length_gaps: Sequence[int]) -> DataFrame:
        rows = explode_literals(
            lines.withColumnRenamed("line", "rest"), "gap", length_gaps
        )
        return rows.withColumn("bucket", F.length("rest") - col("gap"))

    index_rows = bucket_by_length([0])
    probe_rows = bucket_by_length(gaps)
    while True:
        index = _assign_buckets(index_rows, _build_index_cuts(max_edits), max_edits)
        probes = _assign_buckets(
            probe_rows, _build_probe_cuts(gaps, max_edits), max_edits
        )
        buckets = materialize(_summarize_buckets(index, max_edits, bucket_limit))

        candidates = materialize(
            probes.drop("rest").join(buckets, "bucket").filter(_is_after_partner())
        )
        matched = materialize(_confirm(candidates, lines, max_edits))
        yield matched

        unmatched = (
            candidates.filter(col("size") > 1)
            .join(matched, "place", "left_anti")
            .drop("partner")
        )
        partners = index.select("bucket", _partner_struct())
        yield materialize(
            _confirm(
                unmatched.filter(~col("is_large")).join(partners, "bucket"),
                lines,
                max_edits,
            )
        )

        large_buckets = materialize(
            unmatched.filter("is_large").select("bucket").distinct()
        )
        if large_buckets.isEmpty():
            return
        remaining_probes = probes.join(large_buckets, "bucket").join(
            matched, "place", "left_anti"
        )
        index_rows, probe_rows = _strip_common_affixes(
            index.join(large_buckets, "bucket"), remaining_probes
        )


def _build_index_cuts(max_edits: int) -> list[Cut]:
    return [Cut(0, segment, 0) for segment in range(max_edits + 1)]


def _build_probe_cuts(gaps: Iterable[int], max_edits: int) -> list[Cut]:
    """List the substring positions to probe for each length difference in `gaps`.

    Some unedited segment i has at most i edits before it and `max_edits - i` after it, which bounds its shift.
    """
    return [
        Cut(gap, segment, shift)
        for gap in gaps
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_edits - segment
    ]


def _segment_bounds(
    length: Column, segment: Column, max_edits: int
) -> tuple[Column, Column]:
    """Return the zero-based start and the size of one of a line's near-equal segments."""
    start, end = (
        (length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    return start, end - start


def _assign_buckets(rows: DataFrame, cuts: Sequence[Cut], max_edits: int) -> DataFrame:
    """Assign each row to one bucket per applicable cut, and remove that segment from its `rest`."""
    cut_array = array(
        *(
            struct(*(lit(value).alias(name) for name, value in cut._asdict().items()))
            for cut in cuts
        )
    )
    exploded = rows.withColumn("cut", explode(cut_array)).filter(
        col("cut.gap") == col("gap")
    )
    rest = col("rest")
    start, size = _segment_bounds(
        F.length(rest) - col("gap"), col("cut.segment"), max_edits
    )
    start += col("cut.shift")
    bucket = xxhash64("bucket", "cut.segment", rest.substr(start + 1, size))
    remainder = concat(left(rest, start), substr(rest, start + size + 1))
    return exploded.withColumns({"bucket": bucket, "rest": remainder}).drop("cut")


def _summarize_buckets(
    index: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Return (bucket, partner, size, is_large), where `partner` is the bucket's earliest line.

    A bucket whose remainders are all too short to partition is never marked large: its lines differ in at
    most `max_edits` fixed positions, so the alphabet bounds its size.
    """
    entries = index.select(
        "bucket", _partner_struct(), (F.length("rest") > max_edits).alias("can_split")
    )
    return entries.groupBy("bucket").agg(
        F.min("partner").alias("partner"),
        count("*").alias("size"),
        ((count("*") > bucket_limit) & F.max("can_split")).alias("is_large"),
    )


def _partner_struct() -> Column:
    return struct("place", "sketch").alias("partner")


def _is_after_partner() -> Column:
    return col("place") > col("partner.place")


def _confirm(meetings: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Verify (place, sketch, partner) candidates and return each `place` within `max_edits` of an earlier partner."""
    filtered = meetings.filter(
        may_be_within_distance(col("sketch"), col("partner.sketch"), max_edits)
        & _is_after_partner()
    )
    pairs = filtered.select("place", col("partner.place").alias("earlier")).distinct()
    texts = lines.select("place", "line")
    joined = pairs.join(texts, "place").join(
        texts.toDF("earlier", "earlier_line"), "earlier"
    )
    distance = banded_levenshtein(col("line"), col("earlier_line"), max_edits)
    return joined.filter(distance <= max_edits).select("place").distinct()


def _strip_common_affixes(
    index: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip the prefix and suffix shared by all remainders in a bucket, such as template boilerplate."""
    combined = index.withColumn("probes", lit(False)).unionByName(
        probes.withColumn("probes", lit(True))
    )
    rows = materialize(combined.distinct())
    extremes = [
        agg_fn(text)
        for text in (col("rest"), reverse("rest"))
        for agg_fn in (F.min, F.max)
    ]
    bounds = rows.groupBy("bucket").agg(
        array(*extremes).alias("extremes"), F.min(F.length("rest")).alias("room")
    )
    affix_lengths = common_affix_lengths(
        *(col("extremes")[i] for i in range(4)), col("room")
    )
    bucket_affixes = materialize(bounds.select("bucket", affix_lengths.alias("ends")))
    trimmed = rows.join(bucket_affixes, "bucket").withColumn(
        "rest", strip_affixes(col("rest"), col("ends"))
    )
    stripped = materialize(trimmed.drop("ends"))
    return stripped.filter(~col("probes")).drop("probes"), stripped.filter(
        "probes"
    ).drop("probes")
