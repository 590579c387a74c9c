"""A byte-level BPE vocabulary for encoding text, decoding token ids, and merging encoded chunks."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace. Long runs
# of whitespace are matched in fixed-size chunks to keep the regex engine's stack small.
SPLIT_PATTERN = r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:(?>\s{64})(?=\s\s))*\s+(?!\S)|\s"

# Whether the pattern splits at a given position depends on at most four surrounding characters.
_SPLIT_LOOKAHEAD_BYTES = 16

# Bytes that map to themselves in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """Maps byte strings and special tokens to token ids. A byte string's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]):
        self._ranks, self._special = ranks, special_tokens
        self._margin = _SPLIT_LOOKAHEAD_BYTES + max(
            (len(token.encode()) for token in special_tokens), default=0
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a `tokenizers` JSON file. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                "utf-8"
            )
        )
        _validate_byte_bpe(config)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = config["model"]["vocab"].items()
        return cls(
            {
                bytes(map(char_to_byte.get, token)): rank
                for token, rank in tokens
                if token not in special_tokens
            },
            special_tokens,
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._special)

    def encode(self, text: bytes) -> np.ndarray:
        return self._encoder.encode_to_numpy(text.decode(), allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        return b"".join(
            self._tokens[ids[(ids >= 0) & (ids < len(self._tokens))]].tolist()
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text, by divide and conquer."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings by re-encoding a growing window around their boundary until it aligns with both.

        A token sequence is a text's encoding if and only if each adjacent pair is the encoding of its own bytes,
        so two encodings can be spliced at any shared token (Berglund and van der Merwe, 2023). That token
        must be far enough from the boundary and the window edges, where pre-tokenization is unreliable.
        """
        ids = np.concatenate([left, right])
        text = self.decode(ids)
        offsets = self._bounds(ids, 0)
        boundary = offsets[len(left)]
        radius = self._margin
        while True:
            radius *= 2
            window_start, window_end = max(len(left) - radius, 0), min(
                len(left) + radius, len(ids)
            )
            while is_continuation_byte(text, offsets[window_start]):
                window_start -= 1
            while is_continuation_byte(text, offsets[window_end]):
                window_end += 1
            window_ids = self.encode(text[offsets[window_start] : offsets[window_end]])
            starts, old_indices, new_indices = np.intersect1d(
                offsets[window_start:window_end],
                self._bounds(window_ids, offsets[window_start])[:-1],
                assume_unique=True,
                return_indices=True,
            )
            old_indices += window_start
            is_same_token, ends = (
                ids[old_indices] == window_ids[new_indices],
                offsets[old_indices + 1],
            )
            left_matches, right_matches = (
                np.flatnonzero(
                    is_same_token
                    & (starts >= low + self._margin)
                    & (ends <= high - self._margin)
                )
                for low, high in (
                    (offsets[window_start], boundary),
                    (boundary, offsets[window_end]),
                )
            )
            if (len(left_matches) or window_start == 0) and (
                len(right_matches) or window_end == len(ids)
            ):
                prefix_end, splice_start = (
                    (old_indices[left_matches[0]], new_indices[left_matches[0]])
                    if len(left_matches)
                    else (0, 0)
                )
                suffix_start, splice_end = (
                    (old_indices[right_matches[0]], new_indices[right_matches[0]])
                    if len(right_matches)
                    else (len(ids), len(window_ids))
                )
                return np.concatenate(
                    [
                        ids[:prefix_end],
                        window_ids[splice_start:splice_end],
                        ids[suffix_start:],
                    ]
                )

    def _bounds(self, ids: np.ndarray, start: int) -> np.ndarray:
        """Return the starting byte offset of each token, followed by the end offset of the last token."""
        return start + np.append(0, self._lengths[ids].cumsum())

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _tokens(self) -> np.ndarray:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        id_to_token |= {rank: token.encode() for token, rank in self._special.items()}
        return np.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)], object
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self._tokens), np.int64)


def is_continuation_byte(text: bytes, offset: int) -> bool:
    return offset < len(text) and text[offset] >> 6 == 0b10


def _validate_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_bpe = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    has_unsupported_options = any(
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_bpe
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or has_unsupported_options
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be used"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("the vocabulary's ids must follow the order of its merges")
