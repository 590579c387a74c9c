"""Identifies the language of a text from its UTF-8 bytes using a bidirectional GRU.

Each text is split into consecutive segments of the length used in training, and the network predicts
language probabilities for every byte. These are averaged to get the document's probabilities. Segments
from many texts are batched together, so a very long text costs no more per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from litrank.llm.batches import map_texts
from litrank.llm.frames import with_fields
from litrank.llm.gru import PAD, Weights, predict_label_probabilities, train

UNDETERMINED = "und"

SEGMENT_BYTES = 64
SEGMENTS_PER_SAMPLED_DOC = 8

# Inference batch size, chosen so that the hidden states fit in the CPU cache.
SEGMENTS_PER_BATCH = 512

_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_shares", pa.map_(pa.string(), pa.float64())),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language of each label. Small enough to serialize with the task closure."""

    languages: tuple[str, ...]
    weights: Weights | None

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the mean per-byte probabilities with shape (text, language). Empty texts get all zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return sums
        symbols, text_indices = _segment_texts(texts)
        for start in range(0, len(text_indices), SEGMENTS_PER_BATCH):
            batch = slice(start, start + SEGMENTS_PER_BATCH)
            np.add.at(
                sums,
                text_indices[batch],
                predict_label_probabilities(self.weights, symbols[:, batch])
                .sum(axis=1)
                .T,
            )
        return np.divide(
            sums, sums.sum(axis=1, keepdims=True), out=sums, where=sums > 0
        )


def fit_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 1000,
    max_docs: int = 50_000,
    n_units: int = 12,
    n_steps: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a few random segments per document in a bounded sample of `labelled_df`.

    The sample contains at most `docs_per_language` documents per language and `max_docs` in total. Sampling
    is hash-based, so it doesn't depend on row order. Rows with a null language or no letters are ignored;
    if no rows remain, the returned model has no languages.
    """
    valid_df = labelled_df.filter(
        col(lang_col).isNotNull() & has_letter(text_col)
    ).select(
        col(lang_col).alias("lang"),
        xxhash64(id_col, text_col).alias("draw"),
        col(text_col).cast("binary").alias("bytes"),
    )
    n_offsets = greatest(length("bytes") - SEGMENT_BYTES + 1, lit(1))
    starts = (
        pmod(F.hash("draw", lit(i)), n_offsets) + 1
        for i in range(SEGMENTS_PER_SAMPLED_DOC)
    )
    segments = array(
        *(col("bytes").substr(start, lit(SEGMENT_BYTES)) for start in starts)
    )
    # Hash each language's documents into slots and keep one per slot, so no single task gets a whole language.
    slot = pmod("draw", lit(docs_per_language)).alias("slot")
    by_slot = valid_df.select("lang", slot, "draw", segments.alias("segments")).groupBy(
        "slot", "lang"
    )
    sample = (
        by_slot.agg(min_by("segments", "draw").alias("segments"))
        .orderBy("slot", "lang")
        .limit(max_docs)
        .collect()
    )
    if not sample:
        return LanguageModel((), None)

    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    symbols, _ = _segment_texts(
        [bytes(segment) for row in sample for segment in row.segments]
    )
    weights = train(symbols, labels.repeat(SEGMENTS_PER_SAMPLED_DOC), n_units, n_steps)
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `lang_shares`, a map from each language to its probability.

    For mixed-language text, the probability is split in proportion to each language's bytes. Ties are broken
    alphabetically. Null texts and texts with no letters get `und` with a score of 0, as do all texts if the
    model has no languages. Each row's result depends only on its own text.
    """

    def to_prediction(probs: np.ndarray) -> tuple:
        if not probs.any():
            return UNDETERMINED, 0.0, []
        return (
            model.languages[probs.argmax()],
            probs.max(),
            [*zip(model.languages, probs)],
        )

    valid_text = when(has_letter(text_col), col(text_col))
    predictions = map_texts(
        valid_text,
        lambda texts: [*map(to_prediction, model.probabilities(texts))],
        _PREDICTION_TYPE,
    )
    return with_fields(docs, predictions)


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a Unicode letter, which language identification requires."""
    return col(text_col).rlike(r"\p{L}")


def _segment_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments, returning the (position, segment) symbols and each segment's text index."""
    segment_counts = np.array([-(-len(text) // SEGMENT_BYTES) for text in texts])
    symbols = np.full(segment_counts.sum() * SEGMENT_BYTES, PAD, np.int16)
    for text, start in zip(
        texts, (segment_counts.cumsum() - segment_counts) * SEGMENT_BYTES
    ):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, SEGMENT_BYTES).T, np.arange(len(texts)).repeat(
        segment_counts
    )
