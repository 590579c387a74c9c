"""Computes shingle sets and MinHash sketches of texts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from litrank.llm.batches import map_texts, chunk_by_size

# Number of 16-bit MinHash tokens per sketch, stored as all the low bytes followed by all the high bytes.
N_TOKENS = 256

# Number of shingles hashed per chunk, chosen so that a chunk stays in the CPU cache.
_SHINGLE_BLOCK_SIZE = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_SHINGLES_TYPE = pa.list_(pa.int64())
_SKETCH_RESULT_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("fingerprint", pa.binary()), ("sketch", pa.binary())]
)


def hash_shingles(text: Column | str, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""
    return map_texts(
        text,
        lambda texts: [
            _shingle_set(text_bytes, width).view(np.int64) for text_bytes in texts
        ],
        _SHINGLES_TYPE,
    )


def compute_sketch(text: Column | str, width: int) -> Column:
    """Return a (n_shingles, fingerprint, sketch) struct for a text.

    Equal shingle sets have equal fingerprints. An empty set has a null fingerprint and sketch.
    """
    return map_texts(text, partial(_sketch_texts, width=width), _SKETCH_RESULT_TYPE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 mixing function."""
    mixed = values + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * _MIX_SECOND
    return mixed ^ (mixed >> 31)


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    # On bytes, lower() only affects A-Z and split() only recognizes ASCII whitespace.
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= _GOLDEN
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _sketch_texts(texts: list[bytes], width: int) -> list[tuple]:
    shingle_sets = [_shingle_set(text, width) for text in texts]
    sketches = (
        sketch
        for chunk in chunk_by_size(filter(len, shingle_sets), _SHINGLE_BLOCK_SIZE)
        for sketch in _sketch_sets(chunk)
    )
    return [
        (
            (len(shingles), xxhash.xxh3_128_digest(shingles), next(sketches))
            if len(shingles)
            else (0, None, None)
        )
        for shingles in shingle_sets
    ]


def _sketch_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    """Compute a MinHash sketch for each shingle set.

    Each token identifies the minimum shingle under one permutation, which multiplies the hashes by an odd number.
    """
    multipliers = (mix64(np.arange(N_TOKENS + 1, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    shingles = (np.concatenate(shingle_sets) >> 32 | 1).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in multipliers[1:]
        ],
        axis=1,
    )
    tokens = min_hashes * multipliers[0] >> 16
    return [
        row.tobytes()
        for row in np.hstack([tokens & 0xFF, tokens >> 8]).astype(np.uint8)
    ]
