"""Mixes: targets by hand, whole coverage, evenness and repeatability."""

from collections import Counter, defaultdict

import pytest

from tidemark.llm import mixing
from tidemark.llm.mixing import mix, mixed_documents, targets


def test_targets_by_hand():
    assert targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    # The third would get 240 of 480 but stops at 3 * 20; the rest is shared 1 : 2.
    assert targets([200, 260, 20], [1, 2, 3]) == [140, 280, 60]
    assert targets([0, 0], [1, 2]) == [0, 0] and targets([], []) == []


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i * 37 % 400)), f"s{i % 5}" if i % 5 else "s0") for i in range(700)]
    rows += [(1000 + i, "a  b\nc", None) for i in range(4)] + [(2000, None, "s1"), (2001, " ", "void")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, source string, size string")


def test_every_source_gives_its_target_in_whole_rounds(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 100)
    mixed, sizes = mix(docs)
    sizes = {r.id: r for r in sizes.collect()}
    assert len(sizes) == 706
    taken, by_round, by_source = Counter(), defaultdict(list), Counter()
    slots = mixed.orderBy("slot").collect()
    for r in slots:
        taken[r.id] += r.words
        by_round[r.id, r.round].append((r.first, r.words))
        by_source[sizes[r.id].source] += r.words
    for r in sizes.values():
        assert taken[r.id] <= 3 * r.size and abs(by_source[r.source] - r.target) <= 1
    for parts in by_round.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *parts], parts))
    # Any tenth of the mix is near the targets.
    total = sum(by_source.values())
    tenth = Counter()
    for r in slots:
        if r.slot < 0.1 * slots[-1].slot:
            tenth[sizes[r.id].source] += r.words
    for source, n in by_source.items():
        assert abs(tenth[source] / sum(tenth.values()) - n / total) < 0.03
    assert sorted(map(tuple, mix(docs.repartition(7))[0].collect())) == sorted(map(tuple, slots))


def test_mixed_documents_repeat_and_cut_texts(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    aims = {r.source: r.target for r in mix(docs)[1].collect()}
    assert all(abs(words[s] - aims[s]) <= 1 for s in aims)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_source_names_stay_whole(spark):
    names = ['a "quoted" \\ name', "line\nbreak", "é\U0001f600", "", None]
    docs = spark.createDataFrame([(i, "one two three", n) for i, n in enumerate(names)], "doc_id bigint, text string, source string")
    assert {(r.id, r.source) for r in mix(docs)[1].collect()} == set(enumerate(names))
