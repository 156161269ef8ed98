"""Fingerprints: equality, located edits and likeness."""

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.merkle import _leaves, compare_texts, edits, likeness, tree

TEXT = st.text(alphabet="ab. \n!\r\x0b", max_size=60)


@given(TEXT, TEXT)
def test_roots_tell_texts_apart(a, b):
    x, y = tree(a), tree(b)
    assert (x.digest == y.digest) == (a == b) == (not edits(x, y))
    assert x.size == len(a) and 0 <= likeness(x, y) == likeness(y, x) <= 1
    assert sum(leaf.size for leaf in _leaves(x)) == len(a)


def test_edits_are_located():
    text = "First one. Second two.\nNext line.\n\nNew section. With more.\nLast line."
    base = tree(text)
    assert len(base.children) == 2
    assert edits(base, tree(text.replace("more", "less"))) == ["1.1.1"]
    assert edits(base, tree(text.replace("Next line.\n", ""))) == ["0.1"]
    assert edits(base, tree(text + "\n\nThird section.")) != []
    assert 0.7 < likeness(base, tree(text.replace("more", "less"))) < 1


def test_odd_rows(spark):
    rows = [(1, None, "", "a. b."), (2, "a. b.", "a. b.", None), (2, "x. " * 50_000, "x. " * 49_999 + "y. ", "")]
    df = spark.createDataFrame(rows, "id bigint, text string, other string, third string")
    got = [(r.near_other, r.near_third, r.fingerprint == r.other_fingerprint) for r in compare_texts(df, "text", ["other", "third"]).collect()]
    assert got[:2] == [(1.0, 0.0, True), (1.0, 0.0, True)] and 0.99 < got[2][0] < 1
    assert compare_texts(df.limit(0), "text", ["other"]).count() == 0
