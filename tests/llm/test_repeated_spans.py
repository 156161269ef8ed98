"""Repeated passages on small made-up documents."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.repeated_spans import parts, remove, spans, without_repeats


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab .!?\n\t。", max_size=40))
def test_parts_rejoin(text):
    for text in (text, text * 8):
        count = len(parts(text)[2])
        gone = lambda first, last: {"first": first, "last": last, "hash": 1, "own": False}
        # Each part alone is what stays when all others go.
        alone = [remove(text, [gone(0, k - 1)] * (k > 0) + [gone(k + 1, count)]) for k in range(count)]
        assert "".join(alone) == text


def test_equal_words_have_equal_hashes_in_any_place_and_spacing():
    passage = " ".join(f"w{k * k}" for k in range(90))
    one, other = (set(spans(t)[2].tolist()) for t in ("Lead. " + passage, "Another lead in.\n\n" + passage.upper().replace(" ", "  ")))
    assert len(one & other) > 0.8 * len(one)


def prose(rng, n, longest=14):
    return " ".join(" ".join(f"{rng.choice('bcdfg')}{rng.randrange(10**6)}" for _ in range(rng.randint(1, longest))) + "." for _ in range(n))


def run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash int")
    found = without_repeats(docs)
    assert found.columns == docs.columns
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in found.collect())


def test_only_the_first_copy_of_a_passage_stays(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for k in range(20):
        passage = prose(rng, 12) + "\n"
        for i in range(k % 4 + 1):
            own = prose(rng, 8) + "\n", prose(rng, 5)
            rows.append((10 * k + i, own[0] + passage + own[1], 1))
            expected.append((10 * k + i, own[0] + (passage if i == 0 else "") + own[1]))
    got = run(spark, rows[::-1])
    # White space that begins the next sentence may go with it.
    assert [(i, t.split()) for i, t in got] == [(i, t.split()) for i, t in sorted(expected)]


def test_copies_repeats_within_and_odd_rows(spark):
    rng = random.Random(3)
    text, long = prose(rng, 9, 5), prose(rng, 1, 3)[:-1] + " word" * 70
    short = "Yes. No. Fine."
    rows = [(5, text, 1), (6, text.upper(), 1), (7, text + "\n" + text, 1), (1, None, 1), (2, "", 1), (3, short, 1), (4, short, 1)]
    rows += [(8, text, 1), (8, text, 1), (None, text, 1), (20, long, 1), (21, "Before it. " + long, 1)]
    got = run(spark, rows)
    texts = dict(got)
    assert len(got) == 12 and texts[5] == text and texts[6] == texts[7].strip() == texts[8] == ""
    assert (texts[1], texts[2], texts[3], texts[4], texts[-1]) == (None, "", short, short, text)
    assert len(texts[21]) < 12 and len(set(texts[20].split())) > 1
    assert run(spark, []) == []
    same = [(8, text, 1), (8, text, 1)]
    assert run(spark, same) == [(8, text)] * 2


def test_a_passage_goes_whatever_text_leads_to_it(spark):
    rng = random.Random(4)
    words = lambda n: [f"{rng.choice('bcdfg')}{rng.randrange(10**6)}" for _ in range(n)]
    plain, marked = words(60), prose(rng, 12, 9).split()
    rows = []
    for k, passage in enumerate((plain, marked)):
        rows += [(100 * k + lead, " ".join(words(20 + lead) + passage + words(30)), 1) for lead in range(13)]
    texts = dict(run(spark, rows))
    for i, text, _ in rows:
        passage, lead = (plain, marked)[i // 100], i % 100
        left = texts[i].split()
        assert left[: 20 + lead] == text.split()[: 20 + lead] and left[-30:] == text.split()[-30:]
        assert lead == 0 and texts[i] == text or lead and len(left) - 50 - lead < len(passage) / 3
