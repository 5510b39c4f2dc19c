"""Tests for vectorized word splitting, hashing and tokenization against reference results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.llm import tokenizing
from reelkeep.llm.queries import default_tokenizer
from reelkeep.llm.words import RollingHashes, WordBatch
from tests.llm.support import encode_token_ids, split_into_words

TEXT_FRAGMENTS = [
    *"ab AB\n\t\r\v\f'.,!-1sté語\x00\x1c\x85  　“🙂",
    "  ",
    "'ll",
    "longerword",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


@given(TEXTS)
def test_split_matches_reference_with_one_hash_per_distinct_word(texts):
    words = WordBatch.split(pa.array(["skipped", *texts])[1:])
    expected = [split_into_words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == all_words
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_plain_words_ignore_case_and_punctuation():
    words = WordBatch.plain(pa.array(["“Ärger”—IS 42, isn't it?"]))
    assert words.strings().to_pylist() == ["ärger", "is", "42", "isn", "t", "it"]


def test_rolling_hash_depends_only_on_words_and_their_order():
    rolling_hashes = RollingHashes(
        WordBatch.split(pa.array(["a b c", "x a b c b a"])).hashes()
    )
    original_hash, duplicate_hash, reversed_hash = rolling_hashes.of(
        np.array([0, 4, 6]), 3
    )
    assert original_hash == duplicate_hash != reversed_hash


def encode_texts(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder() -> tokenizing.Encoder:
    return tokenizing.encoder_for(Path(default_tokenizer()).read_text("utf-8"))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    texts = [*texts, "a <|endoftext|> b"]
    assert encode_texts(encoder, texts) == [
        [*encode_token_ids(text), 7] for text in texts
    ]


def test_fragment_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 60)
    for text in ("one two three four five six", "six five four, three"):
        assert encode_texts(encoder, [text]) == [[*encode_token_ids(text), 7]]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = Path(default_tokenizer()).with_name("word_bpe_49k.json")
    texts = ["Some  Words, it's said.", ""]
    encoder = tokenizing.Encoder(path.read_text("utf-8"))
    assert encode_texts(encoder, texts) == [
        [*encode_token_ids(text, str(path)), 7] for text in texts
    ]
