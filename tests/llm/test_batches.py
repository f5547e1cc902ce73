"""Tests that splitting, hashing and tokenizing Arrow batches matches per-text processing."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.errors import ConfigurationError
from clicksieve.llm.batches import (
    Ragged,
    hash_strings,
    hash_windows,
    slice_batches,
    split_words,
)
from clicksieve.llm.subwords import DEFAULT_TOKENIZER_FILE, SubwordTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_key, words_in

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZé漢😀1.'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, max_examples=300, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encoders() -> tuple[SubwordTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    return SubwordTokenizer(path), Tokenizer.from_file(path)


def assert_same_ids(encoders: tuple[SubwordTokenizer, Tokenizer], texts: list) -> None:
    tokenizer, reference = encoders
    expected = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    token_ids = tokenizer.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert token_ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.to_lists().to_pylist() == [words_in(text) for text in texts]


def test_string_hashes_are_distinct_and_position_independent():
    strings = [
        "",
        "\0",
        "\0\0",
        "a",
        "a\0",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert list(hashes) == [hash_strings(pa.array([string]))[0] for string in strings]


def test_window_hashes_respect_row_boundaries_and_order():
    values = np.array([1, 2, 3, 9, 2, 1, 2], np.uint64)
    windows = hash_windows(Ragged(values, np.array([0, 3, 3, 4, 7])), 2)
    assert list(windows.lengths) == [2, 0, 0, 2]
    assert windows[0][0] == windows[3][1] != windows[3][0]


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = ["x" * 900] * 50 + [None, "y" * 20_000, ""]
    batches = slice_batches([pa.record_batch({"text": texts})], "text", 5000)
    parts = [batch["text"].to_pylist() for batch in batches]
    assert sum(parts, []) == texts
    assert all(sum(len(text or "") for text in part[:-1]) <= 5000 for part in parts)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_token_ids_match_reference_on_edge_cases(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_reference_on_corpus_and_long_runs(encoders, small_dir):
    long_runs = ["a" * 30_000, "\n" * 1_100_000 + "x", " " * 9000 + "x"]
    assert_same_ids(
        encoders,
        [*read_column_by_key(small_dir).values(), *EDGE_CASE_TEXTS, *long_runs],
    )


def test_token_ids_match_reference_across_unicode(encoders):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    assert_same_ids(
        encoders, [" ".join(f"{chr(code_point)}'s" for code_point in code_points)]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        SubwordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
