"""Removal of repeated passages by sliding spans of sentences.

Sentences are cut further after words chosen by their hash, so that a passage
falls into the same parts wherever it stands. At every part a span of several
consecutive parts begins and another ends. All spans are hashed and counted
across the corpus. A part goes if a repeated span covers it that isn't the
first of its kind, by document id and then by place.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.worker_memory import give_back

LEAST_SENTENCES = 3
LEAST_WORDS = 15
ENOUGH_WORDS = 25
LONGEST = 12
CUT_EVERY = 5
WORDS_KEPT = 300_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
SPANS_AT_ONCE = 50_000
#: Bits per repeated span in the filter that spares others the join, and the most 64-bit words it may have.
FILTER_BITS, FILTER_WORDS = 16, 1_000_000
SENTENCE = re.compile(r"[^.!?。！？\n]*+[.!?。！？\n]++|[^.!?。！？\n]++")
WORD = re.compile(r"\s*+\S++(?:\s++\Z)?|\s++")


class _Hashes(dict):
    """Hashes of words; remembers up to ``WORDS_KEPT`` of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


_hashes = _Hashes()


@functools.cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2^bits`` powers of ``base`` modulo 2^64."""
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


def parts(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of ``text``, hashes of its words, and per part the words up to its end and the number of its sentence.

    Sentences end with final marks and lines. Within them, parts end after words
    chosen by their hash, and after ``LONGEST`` words without one, so copies of a
    passage are cut at the same places whatever text leads to them.
    """
    sentences, words, ends = SENTENCE.findall(text), [], []
    for s in sentences:
        words += s.lower().split()
        ends.append(len(words))
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    last = np.array(ends, np.int64)
    cut = hashes % np.uint64(CUT_EVERY) == 0
    cut[last[last > 0] - 1] = False
    inner = np.flatnonzero(cut) + 1
    ends = np.concatenate((last, inner))
    of = np.concatenate((np.arange(len(last)), np.searchsorted(last, inner)))
    order = np.argsort(ends, kind="stable")
    ends, of = ends[order], of[order]
    before = np.append(0, ends[:-1])[: len(ends)]
    more = np.maximum(ends - before - 1, 0) // LONGEST
    if more.any():
        step = np.arange(len(ends) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1) + 1
        ends = np.minimum(np.repeat(before, more + 1) + step * LONGEST, np.repeat(ends, more + 1))
        of = np.repeat(of, more + 1)
    return sentences, hashes, ends, of


def spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First part, last part and hash of: from and up to each part, the shortest span with enough words, or enough sentences and words."""
    _, hashes, ends, of = parts(text)
    n, before = len(ends), np.append(0, ends)
    new = np.append(True, np.diff(of) > 0)[:n]  # parts that begin a sentence
    # How many sentences begin before each part, and end by its end.
    begun, ended = of + ~new, np.append(0, of + np.append(new[1:], True)[:n])
    start, stop = before[:-1], before[1:]
    to = np.minimum(
        np.searchsorted(before, start + ENOUGH_WORDS),
        np.maximum(np.searchsorted(before, start + LEAST_WORDS), np.searchsorted(ended, begun + LEAST_SENTENCES)),
    )
    since = np.maximum(
        np.searchsorted(before, stop - ENOUGH_WORDS, "right"),
        np.minimum(np.searchsorted(before, stop - LEAST_WORDS, "right"), np.searchsorted(begun, ended[1:] - LEAST_SENTENCES, "right")),
    )
    forward, backward = np.flatnonzero(to <= n), np.flatnonzero(since > 0)
    first = np.concatenate((forward, since[backward] - 1))
    last = np.concatenate((to[forward] - 1, backward))
    first, last = np.divmod(np.unique(first * n + last), n) if n else (first, last)
    # A span's hash is a polynomial of its words' hashes, taken from sums over the text.
    bits = len(hashes).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(BASE, bits)[: len(hashes)], dtype=np.uint64))
    found = (sums[ends[last]] - sums[before[first]]) * _powers(pow(BASE, -1, 1 << 64), bits)[before[first]]
    return first, last, found.view(np.int64)


def remove(text: str, marks: list[dict]) -> str:
    """``text`` without the parts under repeated spans; ``own`` marks keep their first place."""
    own: dict[int, int] = {}
    for m in marks:
        if m["own"]:
            own[m["hash"]] = min(m["first"], own.get(m["hash"], m["first"]))
    if all(own.get(m["hash"]) == m["first"] for m in marks):
        return text
    sentences, _, ends, of = parts(text)
    gone = np.zeros(len(ends), bool)
    for m in marks:
        if own.get(m["hash"]) != m["first"]:
            gone[m["first"] : m["last"] + 1] = True
    kept = []
    firsts = np.searchsorted(of, np.arange(len(sentences) + 1)).tolist()
    lost = np.append(0, np.cumsum(gone)).tolist()
    for s, a, b in zip(sentences, firsts, firsts[1:]):
        if lost[a] == lost[b]:
            kept.append(s)
        elif lost[b] - lost[a] < b - a:
            words, start = WORD.findall(s), ends[a - 1] if a else 0
            cuts = [0, *(ends[a:b] - start).tolist()]
            kept += ["".join(words[i:j]) for i, j, g in zip(cuts, cuts[1:], gone[a:b]) if not g]
    return "".join(kept)


def _possibly_repeated(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """``found`` without most spans whose hash is not in ``repeated``; no other is lost.

    Each repeated hash sets one bit of a table that is broadcast. Its size follows
    the number of hashes up to ``FILTER_WORDS`` rows; beyond that it lets more spans
    through to the join that decides.
    """
    words = min(1 + repeated.count() * FILTER_BITS // 64, FILTER_WORDS)
    word = F.pmod("hash", F.lit(words))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(hash), 64) as int))")
    bits = repeated.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    kept = found.withColumn("word", word).join(F.broadcast(bits), "word")
    return kept.where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text column; all rows and columns stay.

    A span has at least three whole sentences and 15 words, or 25 words anywhere,
    in any case and spacing. Up to its first and last cut, a few words of a
    passage that begins or ends within a sentence can stay.
    Of passages that several documents share, the smallest id keeps its copy; in
    that document the first place stays. A text that only repeats others becomes
    empty; null texts stay null. Rows that repeat an id count as one document.
    Rows without an id keep their text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def taken() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "first", "last", "hash"])

        for batch in batches:
            for key, text in zip(*batch.columns):
                if text.is_valid:
                    places = spans(text.as_py())
                    found.append((np.full(len(places[0]), key.as_py(), np.int64), *places))
                    held += len(places[0])
                if held >= SPANS_AT_ONCE:
                    yield taken()
                    found, held = [], 0
        if found:
            yield taken()
        _hashes.clear()
        give_back()

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            pairs = ((text.as_py(), marks.as_py()) for text, marks in zip(*batch))
            yield pa.array([t if m is None or t is None else remove(t, m) for t, m in pairs], pa.string())
        _hashes.clear()
        give_back()

    given = docs.select(F.col(id_column).cast("bigint"), text_column).where(f"`{id_column}` is not null")
    found = stored(given.mapInArrow(rows, "id bigint, first bigint, last bigint, hash bigint"), "spans")
    repeated = found.groupBy("hash").agg(F.min("id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("hash", "owner"), "repeated-spans")
    marks = _possibly_repeated(found, repeated).join(repeated, "hash").select("id", F.struct("first", "last", "hash", (F.col("id") == F.col("owner")).alias("own")).alias("mark"))
    marks = marks.groupBy("id").agg(F.collect_list("mark").alias("_marks"))
    # Only documents with a mark that isn't the first of its kind change.
    several = F.size("_marks") > F.size(F.array_distinct(F.transform("_marks", lambda m: m["hash"])))
    marks = stored(marks.where(several | F.exists("_marks", lambda m: ~m["own"])), "span-marks")
    joined = docs.join(marks.withColumnRenamed("id", "_id"), F.col(id_column) == F.col("_id"), "left")
    # Python sees only the texts that change.
    marked = F.col("_marks").isNotNull()
    text = F.when(marked, cleaned(F.when(marked, F.col(text_column)), "_marks")).otherwise(F.col(text_column))
    return joined.withColumn(text_column, text).select(*docs.columns)
