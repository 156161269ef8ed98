"""Record files: exact round trips, damage, and reads through the index."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import records

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_in_id_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "TEXT_BYTES_PER_FILE", 200)
    texts = [None, "", "\n", "same", "same", "Ünïcode  text\twith \x00 bytes", "long words " * 400, *(f"text {i}" for i in range(60))]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string").repartition(3)
    records.write_records(docs, f"{scratch}/out", TOKENIZER)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.id: r for r in records.read_records(spark, f"{scratch}/out").collect()}
    assert len(got) == len(rows)
    for key, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[key].ids, "<u4").tolist() == ids and got[key].start == start
        start += len(ids)
    index = records.read_index(spark, f"{scratch}/out")
    assert index.select("part").distinct().count() > 5
    chosen = index.orderBy(F.xxhash64("id")).limit(9)
    some = records.read_records(spark, f"{scratch}/out", chosen).collect()
    assert {r.id: r.ids for r in some} == {r.id: got[r.id].ids for r in chosen.collect()}


def test_empty_table_and_repeated_ids(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    records.write_records(none, f"{scratch}/none", TOKENIZER)
    assert records.read_records(spark, f"{scratch}/none").count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b c")], "doc_id bigint, text string")
    records.write_records(twice, f"{scratch}/twice", TOKENIZER)
    assert records.read_records(spark, f"{scratch}/twice").count() == 3


def test_damage_is_noticed():
    good = records.frame(5, np.arange(9, dtype="<u2"))
    assert records.unframe(good)[1].tolist() == list(range(9))
    for at in (0, 9, 20, len(good) - 1):
        with pytest.raises(ValueError):
            records.unframe(good[:at] + bytes([good[at] ^ 1]) + good[at + 1 :])
