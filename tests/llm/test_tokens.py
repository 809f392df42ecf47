"""Token counts and byte-level BPE against the libraries the vocabularies are made for."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costwise.llm import byte_bpe, pieces
from costwise.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = ["", " ", "It's THE end<|endoftext|>now", "<|endoftext|", "ΑΣ Σας", "İstanbul ǅ", "ée", "\u0085a\x1cb​c",
       "12345 ½ ²", "'S 's ''s don't", "\n\n  a \t b", "日本語 テスト", "👩‍👩‍👧 ok", "_a__b_", "x" * 3000, " " * 500 + "y"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(WORDS)


@pytest.fixture(scope="module")
def counter():
    with open(WORDS, encoding="utf-8") as file:
        return TokenCounter(file.read()).prove_whole_words()


@pytest.fixture(scope="module")
def own_bpe():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(RANKS))


@pytest.fixture(scope="module")
def reference_bpe():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("text", ODD)
def test_counts_equal_the_library(text, library, counter):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_any_text_is_counted_and_encoded_alike(library, counter, own_bpe, reference_bpe, text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False))
    ids = own_bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference_bpe.encode_ordinary(text)
    assert own_bpe.decode(ids) == text.encode()


def test_most_words_need_no_merging(counter):
    assert len(counter.whole) > 30_000 and "house" in counter.whole


@pytest.mark.parametrize("text", ODD)
def test_byte_bpe_round_trip(text, own_bpe, reference_bpe):
    ids = own_bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference_bpe.encode_ordinary(text)
    assert own_bpe.decode(ids) == text.encode()


def test_long_texts_are_cut_where_no_piece_reaches(own_bpe, reference_bpe, monkeypatch):
    text = "some words,  and 12 spaces \n\n here's more " * 50
    monkeypatch.setattr(pieces, "_PART", 37)
    assert len(list(pieces.parts(text))) > 20 and "".join(pieces.parts(text)) == text
    assert np.frombuffer(own_bpe.encode(text), "<u4").tolist() == reference_bpe.encode_ordinary(text)


def test_tables_with_nulls_repeats_and_no_rows(texts):
    rows = count_tokens(texts(None, "", "one two", "one two"), WORDS).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit, r.score) for r in rows] == [
        (0, 0, False, "kept"), (0, 0, False, "kept"), (7, 2, False, "kept"), (7, 2, False, "kept")]
    empty = texts("a").limit(0)
    assert count_tokens(empty, WORDS).count() == 0
    assert byte_bpe.encode_texts(empty, byte_bpe.load_byte_bpe(empty.sparkSession, RANKS)).count() == 0
