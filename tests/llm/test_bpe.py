"""Test that BPE token ids match the `tokenizers` library regardless of how the text is chunked."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from litrank.llm.bpe import decode_ids, encode_texts, split_into_leaves
from litrank.llm.jobs import read_table, tokenize_documents
from litrank.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.rows import collect_by_id, create_documents_df, random_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    *"a the ing ' 's 'll l é 😀 漢 1 00 = <|endoftext|> <|".split(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def reference_encode(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def encode_in_chunks(vocabulary, text, leaf_bytes):
    return vocabulary.concatenate(
        [*map(vocabulary.encode, split_into_leaves(text.encode(), leaf_bytes))]
    ).tolist()


def generate_edge_case_texts(count):
    rng = random.Random(1)
    for _ in range(count):
        fragments = rng.sample(TEXT_FRAGMENTS, rng.randint(1, 6))
        yield "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 70])
            for _ in range(rng.randint(0, 150))
        )


def test_chunked_encoding_matches_reference(vocabulary, tokenizer):
    for index, text in enumerate(generate_edge_case_texts(200)):
        assert encode_in_chunks(
            vocabulary, text, (8, 100, 1000)[index % 3]
        ) == reference_encode(tokenizer, text), text


@pytest.mark.parametrize("unit", ["a", "=", "😀", "ab", " "])
def test_chunked_encoding_handles_long_repeated_sequences(vocabulary, tokenizer, unit):
    text = f"x{unit * 30_001}y"
    assert encode_in_chunks(vocabulary, text, 1000) == reference_encode(tokenizer, text)


def test_many_blank_lines_do_not_overflow_stack(vocabulary):
    text = b"\n" * 1_200_000 + b"end"
    assert vocabulary.decode(vocabulary.encode(text)) == text


def test_concatenate_reencodes_only_chunk_boundaries(vocabulary, monkeypatch):
    text = random_text(1, 20_000).replace(" ", "").encode()
    encoded_chunks = [*map(vocabulary.encode, split_into_leaves(text, 20_000))]
    original_encode, windows = vocabulary.encode, []
    monkeypatch.setattr(
        vocabulary,
        "encode",
        lambda window: windows.append(window) or original_encode(window),
    )
    assert (
        vocabulary.concatenate(encoded_chunks).tolist()
        == original_encode(text).tolist()
    )
    assert 0 < sum(map(len, windows)) < len(text) / 20


def test_chunks_are_reassembled_per_document(spark, vocabulary, tokenizer):
    texts = [*generate_edge_case_texts(30)] * 2
    encoded_df = encode_texts(
        create_documents_df(spark, texts), vocabulary, leaf_bytes=200
    )
    expected = [(reference_encode(tokenizer, text), text) for text in texts]
    assert (
        collect_by_id(decode_ids(encoded_df, vocabulary), "ids", "decoded") == expected
    )


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, tokenizer):
    partial_char_ids = reference_encode(tokenizer, "😀")[:1]
    invalid_ids = [partial_char_ids, [64, 99_999, 50_256], [None, -1, 64], None]
    ids_df = spark.createDataFrame(enumerate(invalid_ids), "doc_id int, ids array<int>")
    expected = [
        tokenizer.decode(partial_char_ids),
        tokenizer.decode([64, 99_999, 50_256], skip_special_tokens=False),
        "a",
        "",
    ]
    assert collect_by_id(decode_ids(ids_df, vocabulary), "decoded") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_job_hashes_ids_and_decoded_text(spark, sample_dir, tokenizer):
    def build_expected_row(text):
        ids = reference_encode(tokenizer, text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    expected = [
        *map(
            build_expected_row,
            collect_by_id(read_table(spark, sample_dir, "documents"), "text"),
        )
    ]
    assert (
        collect_by_id(
            tokenize_documents(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
