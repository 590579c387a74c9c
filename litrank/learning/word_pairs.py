"""Count the articles in which two lemmas co-occur within a window.

There are several times as many pairs as words, and most are rare, so one row per pair would be by far the largest
shuffle of any job. Instead, articles are hash-partitioned into chunks and lemmas are encoded as integer ids. Each
chunk pre-aggregates its pairs and packs the counts by bucket; each bucket then sums the partial counts.
Chunk and bucket sizes stay constant, and only their number grows with the corpus.

Lemmas are partitioned into stripes, and each bucket holds the pairs of two stripes. A bucket therefore needs only
those two stripes' frequencies to score its pairs, and only each lemma's top pairs are emitted as rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    zeroifnull,
)

from litrank.functions.packing import pack, unpack
from litrank.operators.joins import broadcast_if_small
from litrank.operators.keywords import with_lemma
from litrank.operators.numbering import number_rows
from litrank.session import compute_task_count
from litrank.sources.scratch import LARGE_ROW_OPTIONS, materialize

WORDS_PER_CHUNK = 400_000
CHUNKS_PER_TASK = 4
PAIRS_PER_BUCKET = 8_000_000

# A bucket merges its buffered partial counts into its running totals once it has this many.
COUNTS_PER_FOLD = 1_000_000
ROWS_PER_BATCH = 100_000

# Scoring inputs for a pair: its article count, and the term and document frequency of each lemma.
PAIR_COUNT_COLUMNS = ("n_articles", "tf", "df", "other_tf", "other_df")

_ENCODED_CHUNK_SCHEMA = (
    "chunk int, n_articles long, terms array<string>, counts array<long>, words binary"
)
_STRIPE_SCHEMA = "bucket int, stripe binary"
_SCORED_PAIR_COLUMNS = ("id", "other", *PAIR_COUNT_COLUMNS)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EncodedCorpus:
    """Articles from `tokenize_documents`, encoded as sequences of lemma ids. Duplicate records count once.

    Attributes:
        lemmas: (lemma, tf, id), where `tf` is the lemma's total number of occurrences.
        n_words: the total number of tokens.
        n_articles: the number of non-empty articles.
    """

    def __init__(self, articles: DataFrame, lexicon: DataFrame):
        spark = articles.sparkSession
        n_chunks = compute_task_count(
            spark, articles.agg(F.sum("dl")).first()[0], WORDS_PER_CHUNK
        )
        n_tasks = compute_task_count(spark, n_chunks, CHUNKS_PER_TASK)
        chunk = pmod(F.hash("pmid", "words"), lit(n_chunks)).alias("chunk")
        partitioned = (
            articles.filter(col("words") != "")
            .select(chunk, "pmid", "words")
            .repartitionById(n_tasks, "chunk")
        )
        texts = partitioned.distinct().drop("pmid")
        encoded = materialize(
            texts.groupBy("chunk").applyInArrow(_encode_words, _ENCODED_CHUNK_SCHEMA),
            LARGE_ROW_OPTIONS,
        )

        counts = encoded.select(inline(arrays_zip("terms", "counts"))).toDF(
            "term", "tf"
        )
        terms = materialize(
            with_lemma(counts.groupBy("term").agg(F.sum("tf").alias("tf")), lexicon)
        )
        lemmas = materialize(terms.groupBy("lemma").agg(F.sum("tf").alias("tf")))
        self.lemmas = materialize(number_rows(lemmas, [], ["lemma"], "id"))

        term_ids = broadcast_if_small(
            materialize(terms.join(self.lemmas, "lemma").select("term", "id"))
        )
        ids = (
            encoded.select("chunk", posexplode("terms").alias("code", "term"))
            .join(term_ids, "term")
            .drop("term")
        )
        words, ids = (
            df.repartitionById(n_tasks, "chunk")
            for df in (encoded.select("chunk", "words"), ids)
        )
        cogrouped = words.groupBy("chunk").cogroup(
            ids.toDF("of_chunk", "code", "id").groupBy("of_chunk")
        )
        chunks = materialize(
            cogrouped.applyInArrow(_map_words_to_ids, "chunk int, words binary"),
            LARGE_ROW_OPTIONS,
        )
        self._chunks = chunks.repartitionById(n_tasks, "chunk").select("words")
        self.n_articles = encoded.agg(zeroifnull(F.sum("n_articles"))).first()[0]
        self.n_words, self._n_ids = self.lemmas.agg(
            zeroifnull(F.sum("tf")), count("*") + 1
        ).first()

    def count_pairs(self, distances: Sequence[int], min_articles: int) -> DataFrame:
        """Return (a, b, n_articles) for ids a <= b that co-occur at any of `distances` in at least `min_articles` articles."""
        n_buckets, counts = self._packed_counts(distances)
        buckets = counts.repartitionById(n_buckets, "bucket")
        return buckets.mapInArrow(
            partial(_emit_bucket_pairs, self._n_ids, min_articles),
            "a long, b long, n_articles long",
        )

    def leading_pairs(
        self,
        distances: Sequence[int],
        min_articles: int,
        rate: Callable[..., np.ndarray],
        limit: int,
        slack: float,
    ) -> DataFrame:
        """Return (id, other, *PAIR_COUNT_COLUMNS) for pairs of distinct lemmas that may rank in the top `limit` for `id`.

        Pairs are counted as in `count_pairs` and scored by `rate`, which takes one array for each of
        `PAIR_COUNT_COLUMNS`. A pair is pruned only if it scores below -`slack`, or if `limit` other pairs
        of its lemma outscore it by more than `slack`.
        """
        # Counting pairs at distance 0 matches each word with itself, which gives its document frequency.
        doc_freqs = self.count_pairs([0], min_articles).select(
            col("a").alias("id"), col("n_articles").alias("df")
        )
        n_buckets, counts = self._packed_counts(distances)
        grid = _build_bucket_grid(n_buckets)
        lemma_stats = doc_freqs.join(self.lemmas, "id").select(
            (col("id") % len(grid)).alias("stripe"), "id", "tf", "df"
        )
        stripes = lemma_stats.groupBy("stripe").applyInArrow(
            lambda lemmas: _pack_stripe(grid, lemmas), _STRIPE_SCHEMA
        )
        buckets = counts.unionByName(stripes, allowMissingColumns=True).repartitionById(
            n_buckets, "bucket"
        )
        score_bucket = partial(
            _score_bucket_pairs, self._n_ids, min_articles, rate, limit, slack
        )
        return buckets.mapInArrow(
            score_bucket, ", ".join(f"{name} long" for name in _SCORED_PAIR_COLUMNS)
        )

    def _packed_counts(self, distances: Sequence[int]) -> tuple[int, DataFrame]:
        """Return the number of buckets and each chunk's packed partial counts as (bucket, counts)."""
        n_buckets = compute_task_count(
            self._chunks.sparkSession, self.n_words * len(distances), PAIRS_PER_BUCKET
        )
        count_chunks = partial(
            _count_pairs_by_chunk, distances, self._n_ids, _build_bucket_grid(n_buckets)
        )
        return n_buckets, self._chunks.mapInArrow(
            count_chunks, "bucket int, counts binary"
        )


def _build_bucket_grid(n_buckets: int) -> np.ndarray:
    """Build a symmetric matrix that maps each pair of stripes to a bucket.

    Diagonal cells cover half as many lemma pairs, so two of them share a bucket.
    """
    n_stripes = math.isqrt(2 * n_buckets)
    rows, cols = np.triu_indices(n_stripes, 1)
    grid = np.diag(len(rows) + np.arange(n_stripes) // 2)
    grid[rows, cols] = grid[cols, rows] = np.arange(len(rows))
    return grid.astype(np.min_scalar_type(n_buckets))


def _encode_words(texts: pa.Table) -> pa.Table:
    """Dictionary-encode a chunk into one row: its terms, their counts, and a packed (article, term code) per word."""
    words = pc.split_pattern(texts["words"].combine_chunks(), " ")
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = [0, len(encoded.dictionary)]
    terms, counts = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (encoded.dictionary, np.bincount(codes))
    )
    packed = pack(pc.list_parent_indices(words).to_numpy(), codes)
    return pa.table(
        {
            "chunk": texts["chunk"][:1],
            "n_articles": [len(words)],
            "terms": terms,
            "counts": counts,
            "words": [packed],
        }
    )


def _map_words_to_ids(chunk: pa.Table, ids: pa.Table) -> pa.Table:
    """Map a chunk's term codes to global lemma ids, returning one row with a packed (article, id) per word."""
    articles, codes = unpack(chunk["words"][0].as_py())
    id_by_code = np.empty(len(ids), np.int64)
    id_by_code[ids["code"].to_numpy()] = ids["id"].to_numpy()
    return pa.table(
        {"chunk": chunk["chunk"], "words": [pack(articles, id_by_code[codes])]}
    )


def _pack_stripe(grid: np.ndarray, lemmas: pa.Table) -> pa.Table:
    """Pack a stripe's (id, tf, df) and replicate it to every bucket that holds its pairs."""
    sorted_lemmas = lemmas.sort_by("id")
    buckets = grid[lemmas["stripe"][0].as_py()]
    packed = pack(*(sorted_lemmas[name].to_numpy() for name in ("id", "tf", "df")))
    return pa.table(
        {"bucket": buckets.astype(np.int32), "stripe": [packed] * len(buckets)}
    )


def _count_pairs_by_chunk(
    distances: Sequence[int],
    n_ids: int,
    grid: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (words.as_py() for batch in batches for words in batch["words"]):
        articles, ids = unpack(chunk)
        unique_ids, words = np.unique(ids, return_inverse=True)
        a, b, counts = _count_pairs_in_chunk(articles, words, distances)
        stripes = unique_ids % len(grid)
        buckets = grid[stripes[a], stripes[b]]
        order = np.argsort(buckets, kind="stable")
        buckets, pairs, counts = (
            buckets[order],
            (unique_ids[a] * n_ids + unique_ids[b])[order],
            counts[order],
        )
        starts = _run_starts(buckets)
        packed = [
            pack(pairs[start:end], counts[start:end])
            for start, end in zip(starts, [*starts[1:], None])
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[starts].astype(np.int32),
                "counts": pa.array(packed, pa.binary()),
            }
        )


def _count_pairs_in_chunk(
    articles: np.ndarray, words: np.ndarray, distances: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the lower local id, higher local id and article count of each pair in a chunk, sorted by pair."""
    vocab_size = words.max() + 1
    n_articles = articles[-1] + 1

    def encode_cooccurrences(distance: int) -> np.ndarray:
        left = words[: -distance or None]
        right = words[distance:]
        article = articles[distance:]
        parts = np.minimum(left, right), np.maximum(left, right), article
        return np.ravel_multi_index(parts, (vocab_size, vocab_size, n_articles))[
            article == articles[: -distance or None]
        ]

    pairs = np.concatenate([encode_cooccurrences(distance) for distance in distances])
    pairs.sort()
    pairs = pairs[_run_starts(pairs)] // n_articles
    starts = _run_starts(pairs)
    return *np.divmod(pairs[starts], vocab_size), np.diff(starts, append=len(pairs))


def _emit_bucket_pairs(
    n_ids: int, min_articles: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = _sum_bucket_counts(
        n_ids,
        min_articles,
        (counts.as_py() for batch in batches for counts in batch["counts"]),
    )
    yield from pa.table([*totals], ["a", "b", "n_articles"]).to_batches(ROWS_PER_BATCH)


def _score_bucket_pairs(
    n_ids: int,
    min_articles: int,
    rate: Callable[..., np.ndarray],
    limit: int,
    slack: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stripes = []

    def iter_packed_counts() -> Iterator[bytes]:
        for batch in batches:
            stripes.extend(map(unpack, batch["stripe"].drop_null().to_pylist()))
            yield from batch["counts"].drop_null().to_pylist()

    a, b, counts = _sum_bucket_counts(n_ids, min_articles, iter_packed_counts())
    is_distinct = a != b
    if not is_distinct.any():
        return
    ids, tf, df = np.concatenate(stripes, axis=1)
    a, b, counts = (
        *(pc.index_in(side[is_distinct], pa.array(ids)).to_numpy() for side in (a, b)),
        counts[is_distinct],
    )
    lemma_idx, pair_idx = _select_top_pairs(
        a, b, rate(counts, tf[a], df[a], tf[b], df[b]), limit, slack
    )
    other_idx = a[pair_idx] + b[pair_idx] - lemma_idx
    columns = [
        ids[lemma_idx],
        ids[other_idx],
        counts[pair_idx],
        tf[lemma_idx],
        df[lemma_idx],
        tf[other_idx],
        df[other_idx],
    ]
    yield from pa.table(columns, list(_SCORED_PAIR_COLUMNS)).to_batches(ROWS_PER_BATCH)


def _select_top_pairs(
    a: np.ndarray, b: np.ndarray, scores: np.ndarray, limit: int, slack: float
) -> tuple[np.ndarray, ...]:
    """Return the lemma and pair indices of each lemma's top `limit` pairs, with a score tolerance of `slack`."""
    score_order = np.argsort(-scores)[: np.count_nonzero(scores >= -slack)]
    ranks = np.arange(len(score_order))
    keys = np.concatenate(
        [side[score_order].astype(np.int64) * len(scores) + ranks for side in (a, b)]
    )
    keys.sort()
    lemma_idx, ranks = np.divmod(keys, len(scores))
    pair_idx = score_order[ranks]
    starts = _run_starts(lemma_idx)
    group_sizes = np.diff(starts, append=len(lemma_idx))
    thresholds = scores[pair_idx[starts + np.minimum(group_sizes, max(limit, 1)) - 1]]
    is_top = scores[pair_idx] >= np.repeat(thresholds - slack, group_sizes)
    return lemma_idx[is_top], pair_idx[is_top]


def _sum_bucket_counts(
    n_ids: int, min_articles: int, packed_counts: Iterable[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the lower id, higher id and total count of each pair found in at least `min_articles` articles."""
    parts = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for packed in packed_counts:
        parts.append(unpack(packed))
        n_buffered += parts[-1].shape[1]
        if n_buffered >= COUNTS_PER_FOLD:
            parts, n_buffered = [_merge_pair_counts(parts)], 0
    totals = _merge_pair_counts(parts)
    pairs, counts = totals[:, totals[1] >= min_articles]
    return *np.divmod(pairs, n_ids), counts


def _merge_pair_counts(parts: list[np.ndarray]) -> np.ndarray:
    """Merge sorted (pairs, counts) arrays into one, summing the counts for each pair."""
    pairs, counts = np.concatenate(parts, axis=1)
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    starts = _run_starts(pairs)
    return np.array([pairs[starts], np.add.reduceat(counts, starts)])


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
