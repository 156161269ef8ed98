"""The Jaccard join against a brute-force comparison of all pairs."""

import re

import pytest

from tidemark.llm.similar_texts import similar_texts


def brute_force(rows, width=5, percent=75):
    sets = {}
    for key, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[key] = set(runs)
    component = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    return {k: (len(sets[k]), component[k]) for k in keys}


def result(spark, rows, **options):
    found = similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), **options).collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def test_made_up_copies_chains_and_odd_texts(spark):
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join(base[:k] + [f"new{k}{j}" for j in range(60 - k)]) for k in range(60, 20, -4)]
    rows = [(i + 10, t) for i, t in enumerate(chain)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\ttwo"), (6, "two one"), (7, "É é"), (8, "é é")]
    rows += [(100 + i, " ".join(base)) for i in range(20)] + [(9, "long " * 3000)]
    rows += [(200 + i, " ".join(base[:45] + [f"tail{i}x{j}" for j in range(6)])) for i in range(25)]
    assert result(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("percent", [60, 75, 90])
def test_shared_passages_at_other_thresholds(spark, percent):
    shared = [f"s{i}" for i in range(30)]
    rows = [(i, " ".join(shared[i % 7 :] + [f"u{i // 3}-{j}" for j in range(i % 11)])) for i in range(90)]
    assert result(spark, rows, percent=percent) == brute_force(rows, percent=percent)


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(spark, rows) == brute_force(rows)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert result(spark, []) == {}
    docs = spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 1), (None, "a b c", 2)], "doc_id bigint, text string, id int")
    found = [tuple(r) for r in similar_texts(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, None)], key=str)
