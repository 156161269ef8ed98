import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def plain(rows, least, top):
    """The same table by comparing every two sources term by term."""
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in (tuple(x or "" for x in r) for r in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang, number in documents.items():
        kept = [t for t, n in number.items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            far = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            special = [(usual[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(far)), ("term", sorted(special)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("least", [1, 3, 50])
def test_matches_a_plain_comparison(spark, monkeypatch, least):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 4)
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 10)
    dice = random.Random(3)
    words = ["Alpha", "alpha", "beta", "gamma-ray", "ÄÖ", "äö", "don't", "x1y", "漢字", "12", "é", "delta"]
    source = lambda: dice.choice(["a", "a", "a", "b", "c", "d", "é", "", None])
    rows = [(dice.choice(["en", "de", None]), source(), " ".join(dice.choices(words, k=dice.randrange(9)))) for _ in range(90)]
    rows += rows[:5] + [("en", "e", None), ("fr", "only", "12"), ("en", "b", "alpha " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as block").repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(docs, least, 3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, least, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
