"""Text counts against plain Python, and line removal on small made-up hosts."""

import random
import re

from tidemark.llm.quality import judge, line_verdicts, text_counts


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a a a a a a", "😀 é#\x85b $$ |", "same\nsame\n\n\nsame \n"]
    texts += [" ".join(rng.choices("ab", k=n)).replace("b a", "b\na", 2) for n in range(5, 60)]
    texts += [" ".join(map(str, range(3000))) + " 7 8 9 10 11 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in text_counts(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_documents_of_common_lines_only_are_depleted(spark):
    # Made-up menus: the same two lines in many texts of host "a", in few of host "b".
    rows = [(i, f"Home  Page {i % 9}\nLOG in\n" + " ".join(f"own{chr(97 + i)}{chr(97 + k)}" for k in range(20)), "a") for i in range(12)]
    rows += [(100, "home page 3\nlog in", "a"), (101, "home page 3\nlog in", "b"), (102, None, None), (103, "", "a")]
    rows += [(200 + i, "copied text that is the same everywhere", "c") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {r.id: (r.words_left, r.depleted) for r in line_verdicts(docs, most_documents=10).collect()}
    assert found == {**{i: (20, False) for i in range(12)}, 100: (0, True)}


def test_one_of_many_near_copies_stays(spark):
    # Made-up notices that differ in digits, case and spacing, or in one of their lines.
    words = lambda name, n: " ".join(f"{name}{chr(97 + k)}" for k in range(n))
    rows = [(10 + i, f"{words('notice', 12)} {i}\n{words('Ending' if i % 2 else 'ending', 9)}{' ' * (i % 3)} end", "a") for i in range(150)]
    edited = [[words(f"part{chr(97 + k)}", 6) for k in range(20)] for _ in range(150)]
    for i, lines in enumerate(edited):
        lines[i % 20] = words(f"edit{chr(97 + i // 20)}{chr(97 + i % 20)}", 6)
    rows += [(1000 + i, "\n".join(lines), "b") for i, lines in enumerate(edited)]
    # The smallest id with the notice fails the base rules, so it can't keep the notice for the others.
    rows += [(1, "\n".join([rows[0][1]] * 9), "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(r.doc_id for r in judge(docs).where("kept").collect()) == [10, 1000]


def test_verdicts_do_not_change_with_the_number_of_documents(spark):
    # Made-up hosts: a tenth of the texts hold one line, a twenty-fifth another; two pages have nothing else.
    for texts in (300, 1200):
        own = [f"own{i}x " + " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{k}" for k in "abcdef") for i in range(texts)]
        rows = [(i, t + ("\nmenu and search" if i % 10 == 0 else "\nsee also" if i % 25 == 1 else ""), "a") for i, t in enumerate(own)]
        rows += [(5000, "menu and search", "a"), (5001, "see also", "a")]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        found = line_verdicts(docs)
        assert [r.id for r in found.where("depleted").collect()] == [5000] and found.count() == texts // 10 + 1


def test_verdicts_and_odd_tables(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, good, "a", 5), (1, good, "a", 5), (2, "too short", None, 5), (3, "again and again " * 9, "a", 5), (None, good, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int")
    got = sorted(((r.doc_id or 0, r.base_failed, r.kept) for r in judge(docs).collect()))
    assert got == [(0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, True, False)]
    assert judge(docs.limit(0)).count() == 0
