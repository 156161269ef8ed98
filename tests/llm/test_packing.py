"""Packing: every piece once, no gaps, few sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("kind", ["even", "short", "long", "one", "none"])
def test_plan_uses_each_length_and_few_sequences(kind):
    rng, capacity = np.random.default_rng(3), 512
    lengths = {
        "even": rng.integers(1, capacity + 1, 60_000),
        "short": np.minimum(capacity, 1 + rng.exponential(40, 50_000).astype(int)),
        "long": rng.integers(300, capacity + 1, 20_000),
        "one": np.full(1000, 200),
        "none": np.empty(0, int),
    }[kind]
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan, used = packing.plan(histogram), np.zeros(capacity + 1, int)
    for pattern, repeats in plan:
        assert repeats > 0 and sum(a * n for a, n in pattern) <= capacity
        for length, n in pattern:
            used[length] += n * repeats
    assert (used == histogram).all()
    # No two lengths above half fit together; below that, the sum of lengths bounds the number.
    least = max(-(-int(lengths.sum()) // capacity), int((lengths > capacity // 2).sum()), 500 if kind == "one" else 0)
    assert sum(r for _, r in plan) <= least * 1.01 + 1


def test_packed_sequences_hold_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_CELL", 20)
    texts = [None, "", "a", "a", "many words here " * 90, *("w " * (i % 23) for i in range(150))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    plain, whole = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    pieces = packing.stored(packing.token_pieces(docs, TOKENIZER, 64), "pieces")
    sequences = defaultdict(list)
    for r in packing.pack(pieces, ["id", "piece"], 64).orderBy("id", "piece").collect():
        assert r.start == len(whole[r.id]) and (r.piece == 0 or r.length == 64)
        whole[r.id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)} == whole
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    joined = packing.packed_sequences(docs, TOKENIZER, 64).collect()
    assert sum(r.n_tokens for r in joined) == sum(map(len, whole.values()))
    assert all(len(r.ids) == 4 * r.n_tokens for r in joined)
    assert packing.packed_sequences(docs.limit(0), TOKENIZER).count() == 0
