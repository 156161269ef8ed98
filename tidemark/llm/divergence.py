"""How far the word use of a corpus's sources lies apart, language by language.

Terms are runs of letters. A language keeps the terms that enough of its
documents have. Each source of a language gives each kept term a smoothed share
of its words, in billionths; two sources differ by the sum of the absolute
differences. All arithmetic is on integers.

The comparison of all pairs is a cube: sources by sources by terms, cut into
blocks along each axis. A task owns one cell. It gets the shares of its two
source blocks for its term block, compares them, and the cells' partial sums are
added along the axis of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BILLION = 1_000_000_000
SMOOTHING = 5
TERMS_PER_BLOCK = 8192
SOURCES_PER_BLOCK = 32
COUNTED_AT_ONCE = 300_000
GROUP = ["lang", "source"]

#: Bytes outside terms become spaces, A to Z become a to z; bytes of other letters stay.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of documents with ``lang``, ``source`` and ``text``.

    Tasks count their own documents first, so a common term or a large source
    is a few rows of each task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, held = {}, {}, 0

        def counted() -> pa.RecordBatch:
            found = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = lang.as_py(), source.as_py()
                terms = text.as_py().translate(_TERMS).split()
                if not terms:
                    continue
                known = counts.setdefault(group, Counter())
                held -= len(known)
                known.update(terms)
                held += len(known)
                documents.setdefault(group, Counter()).update(set(terms))
                if held > COUNTED_AT_ONCE:
                    yield counted()
                    counts, documents, held = {}, {}, 0
        if counts:
            yield counted()

    found = docs.select("lang", "source", F.col("text").cast("binary"))
    found = found.mapInArrow(rows, "lang string, source string, term binary, count bigint, documents bigint")
    return found.groupBy(*GROUP, F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, count, block, place): terms in enough documents of a language, dealt to blocks and numbered there."""
    terms = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    terms = stored(terms.where(F.col("documents") >= least_documents).select("lang", "term", "count"), "kept-terms")
    # Stored, these few rows are broadcast, and no language's terms meet in one task.
    blocks = stored(terms.groupBy("lang").agg(F.ceil(F.count("*") / TERMS_PER_BLOCK).cast("int").alias("blocks")), "term-blocks")
    dealt = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    # A block has about TERMS_PER_BLOCK terms, so its numbering is one small window.
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    return dealt.select("lang", "term", "count", "block", place.alias("place"))


def _share(count, total, terms):
    """``1 + floor(10^9 * (count + 5) / (total + 5 * terms))``, exactly."""
    whole = lambda c: c.cast("decimal(38,0)")
    above = whole((count + SMOOTHING).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"))
    return F.call_function("div", above, whole(total + SMOOTHING * terms)) + 1


def _pairs(groups: DataFrame, shares: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, other, value) of every two different sources of a language, in both directions."""
    sizes = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("size"))
    sides = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).cast("int").alias("sides"))
    groups = groups.join(sides, "lang").withColumn("side", F.pmod(F.xxhash64("source"), "sides").cast("int"))
    slices = shares.groupBy(*GROUP, "block").agg(F.collect_list(F.struct("place", "share")).alias("slice"))
    # Every source has a slice of every block, as terms that it lacks have a share too.
    slices = groups.join(sizes, "lang").join(slices, [*GROUP, "block"], "left")
    other = F.explode(F.sequence(F.lit(0), F.col("sides") - 1))
    cells = slices.withColumn("other", other).select(
        "lang",
        "block",
        F.least("side", "other").alias("first"),
        F.greatest("side", "other").alias("second"),
        "side",
        "source",
        "size",
        "least",
        F.col("slice.place").alias("places"),
        F.col("slice.share").alias("shares"),
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """Partial differences of all pairs of the cell's two source blocks over its terms."""
        table = np.repeat(cell["least"].to_numpy()[:, None], cell["size"].iloc[0], axis=1)
        for row, places, shares in zip(table, cell["places"], cell["shares"]):
            if places is not None:
                row[places] = shares
        names, side = cell["source"].to_numpy(), cell["side"].to_numpy()
        first, second = (np.flatnonzero(side == cell[c].iloc[0]) for c in ("first", "second"))
        found = [np.abs(table[second] - table[i]).sum(axis=1) for i in first]
        return pd.DataFrame(
            {
                "lang": cell["lang"].iloc[0],
                "a": np.repeat(names[first], len(second)),
                "b": np.tile(names[second], len(first)),
                "value": np.concatenate(found) if found else np.zeros(0, np.int64),
                "crossed": bool(cell["first"].iloc[0] != cell["second"].iloc[0]),
            }
        )

    partial = cells.groupBy("lang", "first", "second", "block").applyInPandas(compare, "lang string, a string, b string, value bigint, crossed boolean")
    sums = partial.groupBy("lang", "a", "b", "crossed").agg(F.sum("value").alias("value"))
    # Cells on the diagonal hold both directions already.
    ways = F.when(F.col("crossed"), F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).otherwise(F.array(F.struct("a", "b")))
    found = sums.where("a <> b").select("lang", "value", F.explode(ways).alias("way")).select("lang", F.col("way.a").alias("source"), F.col("way.b").alias("item"), "value")
    # A language that keeps no term has equal sources.
    empty = groups.join(sizes, "lang", "left_anti").select(*GROUP)
    pairs = empty.join(empty.withColumnRenamed("source", "item"), "lang").where("source <> item")
    return found.unionByName(pairs.withColumn("value", F.lit(0).cast("bigint")))


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair`` ranks the other sources of the language by their difference,
    largest first; part ``term`` the terms that the source uses more than the
    language does, up to ``top_terms``. Ties go by name. A null text, language or
    source counts as empty. Rows that repeat count each time; other columns are
    ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts = stored(term_counts(docs), "term-counts")
    terms = stored(kept_terms(counts, least_documents), "terms")
    found = counts.select(*GROUP, "term", "count").join(terms.withColumnRenamed("count", "all"), ["lang", "term"])
    found = stored(found, "kept-counts")
    langs = terms.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("terms"))
    totals = found.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("least", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
    groups = stored(groups, "sources")
    shares = found.join(groups, GROUP).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    usual = _share(F.col("all"), F.col("lang_total"), F.col("terms"))
    special = shares.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - usual).alias("value"))
    pairs = _pairs(groups.select(*GROUP, "least"), shares, terms).withColumn("part", F.lit("pair"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    special = special.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(special).select(*GROUP, "part", "item", "value", "rank")
