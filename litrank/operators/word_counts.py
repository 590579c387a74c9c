"""Count keywords in presorted texts without exploding them into one row per word."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from litrank.session import limit_arrow_batch_size

# Pickle this small module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_lemmas_in_runs(
    documents: DataFrame, keys: Sequence[str], forms: Broadcast[pa.Table]
) -> DataFrame:
    """Return (*keys, lemma, tf) for each run of consecutive `tokenize_documents` rows with equal keys in a partition.

    `forms` is a (lemma, term) lookup table with unique terms. Each task holds one batch of texts and the
    counts of one run in memory.
    """
    key_schema = "".join(
        f"`{name}` {dtype}, " for name, dtype in documents.select(*keys).dtypes
    )
    texts = limit_arrow_batch_size(documents).select(*keys, "words", "copies")
    return texts.mapInArrow(
        partial(_count_runs, list(keys), forms), f"{key_schema}lemma string, tf long"
    )


def _count_runs(
    keys: list[str], forms: Broadcast[pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms = forms.value["term"].combine_chunks()
    lemmas = forms.value["lemma"].combine_chunks().dictionary_encode()
    n_lemmas = max(len(lemmas.dictionary), 1)

    def to_record_batch(
        run_keys: pa.RecordBatch, cell_ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        run_ids, lemma_ids = np.divmod(cell_ids, n_lemmas)
        return pa.record_batch(
            [
                *run_keys.take(run_ids).columns,
                lemmas.dictionary.take(lemma_ids),
                counts,
            ],
            [*keys, "lemma", "tf"],
        )

    # A batch's last run may continue into the next batch, so its counts are carried over as run 0.
    last_run_key = None
    pending_counts = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        is_run_start = _run_start_mask(batch.select(keys))
        run_keys = batch.select(keys).filter(is_run_start)
        if last_run_key is not None and not last_run_key.equals(run_keys[:1]):
            yield to_record_batch(last_run_key, *pending_counts)
            pending_counts = pending_counts[:, :0]
        row_indices, lemma_ids = _find_lemmas(batch["words"], terms, lemmas.indices)
        batch_counts = (np.cumsum(is_run_start) - 1)[
            row_indices
        ] * n_lemmas + lemma_ids, batch["copies"].to_numpy()[row_indices]
        cell_ids, counts = _sum_by_cell(
            *np.concatenate([pending_counts, batch_counts], axis=1)
        )
        last_run_offset = (len(run_keys) - 1) * n_lemmas
        n_complete = np.searchsorted(cell_ids, last_run_offset)
        yield to_record_batch(run_keys, cell_ids[:n_complete], counts[:n_complete])
        last_run_key = run_keys[-1:]
        pending_counts = np.array(
            [cell_ids[n_complete:] - last_run_offset, counts[n_complete:]]
        )
    if last_run_key is not None:
        yield to_record_batch(last_run_key, *pending_counts)


def _run_start_mask(keys: pa.RecordBatch) -> np.ndarray:
    codes = [
        column.dictionary_encode("encode").indices.to_numpy() for column in keys.columns
    ]
    return np.diff(codes, prepend=-1).any(axis=0)


def _find_lemmas(
    texts: pa.Array, terms: pa.Array, term_lemma_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and lemma id of every word that appears in `terms`."""
    words = pc.split_pattern(texts, " ")
    encoded_words = words.flatten().dictionary_encode()
    term_codes = pc.index_in(terms, encoded_words.dictionary)
    lemma_id_by_code = np.full(len(encoded_words.dictionary), -1, np.int32)
    lemma_id_by_code[term_codes.drop_null().to_numpy()] = term_lemma_ids.filter(
        term_codes.is_valid()
    ).to_numpy()
    lemma_ids = lemma_id_by_code[encoded_words.indices.to_numpy()]
    match_indices = np.flatnonzero(lemma_ids >= 0)
    return (
        pc.list_parent_indices(words).to_numpy()[match_indices],
        lemma_ids[match_indices],
    )


def _sum_by_cell(
    cell_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell ids (flattened run and lemma indices) in ascending order, and each one's total count."""
    sort_order = np.argsort(cell_ids)
    cell_ids = cell_ids[sort_order]
    group_starts = np.flatnonzero(np.diff(cell_ids, prepend=-1))
    return cell_ids[group_starts], np.add.reduceat(counts[sort_order], group_starts)
