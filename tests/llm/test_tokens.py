"""Encoded texts against the tokenizer applied to each whole text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def both(request):
    plain = Tokenizer.from_file(path(request.param))
    plain.encode_special_tokens = True
    return tokens.Encoder(path(request.param)), plain


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet="aB9'sé.,! \n\t\r\x1c\x85 　<|>Ġ😀́", max_size=40), max_size=5))
def test_any_text(both, texts):
    encoder, plain = both
    assert [e.tolist() for e in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_odd_texts_and_a_small_cache(both, monkeypatch):
    encoder, plain = both
    monkeypatch.setattr(encoder.memory, "most", 5)
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 10)
    texts = [None, "", " ", "\n", "a  b", "it's <|endoftext|> here", "x " * 500, "word\n\nnext line\n", "y" * 3000]
    assert [e.tolist() for e in encoder.encode(texts)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_after_line_ends_are_learned_together(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    encoder, calls = tokens.Encoder(path(FILES[0])), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: calls.append(len(texts)) or encode(texts))
    assert [len(ids) for ids in encoder.encode(["one\ntwo three\nfour"])] == [6]
    assert calls == [1, 1]
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
