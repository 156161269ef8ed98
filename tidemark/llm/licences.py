"""Licence scan by a positional index of rare tokens.

Each licence template has a mandatory key phrase. The corpus tells which words
of that phrase are rarest; a file is looked up by those words alone. Two of them
must point to the same start of the phrase, by their positions in the file and
in the template, before the whole phrase is compared. How much of the rest of
the template stands around the phrase gives the score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Lower-case words, separated by single spaces; ``key`` must be part of ``text``."""

    label: str
    key: str
    text: str


#: Notices of common licences, by their usual wording.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mit", "the mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "licensed under the gnu affero general public license"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHIFT = 1000  # a candidate is start * _SHIFT + template number


def words(text: str) -> Column:
    """Words of ASCII digits, letters and all non-ASCII characters, with A-Z as a-z."""
    # Only these two other capitals have ASCII letters in lower case; they must stay foreign.
    safe = F.replace(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("κ")), F.lit("İ"), F.lit("ι"))
    return F.regexp_extract_all(F.lower(safe), F.lit(WORD), F.lit(0))


def rarity(docs: DataFrame, templates: list[Template], text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word over all of ``docs``."""
    known = sorted({w for t in templates for w in t.text.split()})
    found = docs.select(F.array_intersect(words(text_column), F.lit(known)).alias("found"))
    counts = found.select(F.explode(F.concat("found", F.array(F.lit("")))).alias("word")).groupBy("word").count()
    seen = {r.word: r["count"] for r in counts.collect()}  # at most one row per template word
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) + 1e-6 for w in known}


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _starts(places: Column, anchors: list[tuple[str, int]]) -> Column:
    """Where each template's phrase would start, judged by one of its words."""
    by_word: dict[str, list[tuple[int, int]]] = {}
    for number, (word, at) in enumerate(anchors):
        by_word.setdefault(word, []).append((number, at))

    def postings(place: Column) -> Column:
        cases = F.lit(None).cast("array<bigint>")
        for word, posted in by_word.items():
            starts = F.array(*[(place["at"] - at) * _SHIFT + number for number, at in posted])
            cases = F.when(place["word"] == word, starts.cast("array<bigint>")).otherwise(cases)
        return F.coalesce(cases, F.array().cast("array<bigint>"))

    return F.flatten(F.transform(places, postings))


def scan(docs: DataFrame, templates: list[Template] = NOTICES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: template (number in the list), label, start and score.

    ``start`` is the word, from 0, where the template's key phrase begins; every
    place is listed, by start. ``score`` is the share of the template's words
    found around it, weighted by rarity: 1 if the whole text stands there.
    Texts that are null or empty have no words and no matches. All columns and
    rows are kept; existing columns named ``n_words`` or ``matches`` are replaced.
    Write the result before filtering by it: Spark would move the filter into the
    search, word by word.
    """
    if len(templates) >= _SHIFT or any(len(set(t.key.split())) < 2 or t.key not in t.text for t in templates):
        raise ValueError("a key phrase needs two different words and must be part of its text")
    weight = rarity(docs, templates, text_column)
    anchors = []
    for t in templates:
        key = t.key.split()
        rare = sorted(set(key), key=lambda w: (-weight[w], w))[:2]
        anchors.append([(w, key.index(w)) for w in rare])
    first, second = ([a[k] for a in anchors] for k in (0, 1))
    rarest = sorted({w for w, _ in first})
    looked_up = sorted({w for a in anchors for w, _ in a})

    columns = [c for c in docs.columns if c.lower() not in ("n_words", "matches", "_words", "_found")]
    split = docs.withColumn("_words", words(text_column))
    places = F.filter(
        F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.cast("bigint").alias("at"))),
        lambda p: p["word"].isin(looked_up),
    )
    none = F.array().cast("array<struct<word:string,at:bigint>>")
    split = split.withColumn("_found", F.when(F.arrays_overlap("_words", _strings(rarest)), places).otherwise(none))
    # A word may stand twice in a phrase; the first place of each anchor suffices, as every place of the word is looked up.
    candidates = F.array_sort(F.array_intersect(_starts(F.col("_found"), first), _starts(F.col("_found"), second)))

    def match(candidate: Column) -> Column:
        number, start = F.pmod(candidate, F.lit(_SHIFT)), F.floor(candidate / _SHIFT)
        result = F.lit(None).cast("struct<template:int,label:string,start:bigint,score:double>")
        for k, t in enumerate(templates):
            key, text = t.key.split(), t.text.split()
            ahead = len(t.text[: t.text.index(t.key)].split())
            around = [F.when(F.get("_words", (start - ahead + j).cast("int")) == w, weight[w]).otherwise(0.0) for j, w in enumerate(text)]
            score = sum(around[1:], around[0]) / sum([weight[w] for w in text][1:], weight[text[0]])
            there = (start >= 0) & (F.slice("_words", F.greatest(start, F.lit(0)).cast("int") + 1, len(key)) == _strings(key))
            hit = F.struct(F.lit(k).alias("template"), F.lit(t.label).alias("label"), start.alias("start"), F.least(score, F.lit(1.0)).alias("score"))
            result = F.when((number == k) & there, hit).when(number != k, result)
        return result

    matches = F.filter(F.transform(candidates, match), lambda m: m.isNotNull())
    return split.select(*columns, F.size("_words").cast("bigint").alias("n_words"), matches.alias("matches"))
