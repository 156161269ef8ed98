"""The licence scan against a search at every word."""

import random
import re

from tidemark.llm.licences import NOTICES, Template, scan

PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("twice", "all in all done", "once all in all done"),
]


def brute_force(text, templates):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), sorted(
        (i, k) for k, t in enumerate(templates) for i in range(len(words)) if words[i : i + len(t.key.split())] == t.key.split()
    )


def test_all_places_are_found(spark):
    rng = random.Random(4)
    parts = ["under", "the MIT", "License", "cc-by", "nc", "CC", "by", "all", "in", "done", "É", "K", "İn", "gnu general public license", "x.", "\n"]
    texts = [None, "", "cc by nc", "by nc", "CC BY-NC 4.0, CC-BY-NC", "word " * 20_000 + "cc by nc"]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, matches string")
    templates = PHRASES + NOTICES
    for r in scan(docs, templates).collect():
        assert (r.n_words, sorted((m.start, m.template) for m in r.matches)) == brute_force(texts[r.doc_id], templates), texts[r.doc_id]
        assert all(0 < m.score <= 1 for m in r.matches)


def test_score_counts_the_words_around(spark):
    docs = spark.createDataFrame([("Released under the MIT License.",), ("the mit license",), ("nothing",)], "text string")
    scores = [[m.score for m in r.matches if m.template == 1] for r in scan(docs).collect()]
    assert scores[0] == [1.0] and 0 < scores[1][0] < 1 and scores[2] == []
    assert scan(docs.limit(0)).count() == 0
