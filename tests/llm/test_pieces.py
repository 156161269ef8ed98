import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)

ODD = ["", " ", "\n", "\n\n x\n", "a  b", " a ", "▁a ▁", "    " * 9, "x" * 3000, "<s></s><unk><0x0A>", "a\x00\r\n\tb", "☃☃ 漢字𠀀𠀀a", "éé"]


def test_odd_texts_encode_as_the_library_does():
    assert [i.tolist() for i in pieces.encoder(MODEL).encode(ODD)] == LIBRARY.encode(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("abehinorst ▁.\n", max_size=60)), max_size=5))
def test_any_text_encodes_as_the_library_does(texts):
    assert [i.tolist() for i in pieces.encoder(MODEL).encode(texts)] == LIBRARY.encode(texts)


def test_forgetting_words_and_pairs_changes_nothing(monkeypatch):
    monkeypatch.setattr(pieces, "WORDS_KEPT", 4)
    monkeypatch.setattr(pieces, "PAIR_SLOTS", 7)
    monkeypatch.setattr(pieces, "CHUNK_CHARS", 20)
    texts = ["the other thing", "the rest of the others", "another thing altogether", "the the the"] * 3
    assert [i.tolist() for i in pieces.PieceEncoder(MODEL).encode(texts)] == LIBRARY.encode(texts)


def test_digests_of_rows(spark):
    rows = [(1, "One text.", "x"), (1, "One text.", "y"), (2, None, "z"), (None, "", "z")]
    found = pieces.piece_digests(spark.createDataFrame(rows, "doc_id int, text string, n_tokens string"), MODEL).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = LIBRARY.encode("One text.", add_eos=True)
    one = (len(ids), sha(" ".join(map(str, ids))), sha("One text."))
    none = (1, sha("2"), sha(""))
    assert [tuple(r) for r in found] == [(1, *one), (1, *one), (2, *none), (None, *none)]
    assert pieces.piece_digests(spark.createDataFrame([], "doc_id int, text string"), MODEL).count() == 0
