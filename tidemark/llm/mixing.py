"""Mixing sources to target weights by a low-discrepancy schedule.

The multiples of the golden ratio, modulo 1, fall evenly on every interval.
Mapped through the sources' cumulative targets, they say which source each slot
of the mix draws from, so every stretch of the mix is near the target weights.
The n-th slot of a source takes the n-th of the equally long blocks into which
the source's shuffled documents are cut. A source that must give more than it
has starts again from its beginning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
BLOCK_WORDS = 2048
MOST_REPEATS = 3
CELLS = 1024
ROWS_PER_CELL = 200_000
SOURCE_COLUMNS = {
    "source_no": "int",
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "words": "bigint",
    "low": "double",
    "high": "double",
}


def cyclic_weight(position: int) -> float:
    """1, 2, 3, and again, for the sources in order."""
    return 1 + position % 3


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Shares of the total size by weight; none above ``most_repeats`` times its own size, the excess reshared."""
    found, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = {i for i in open_ if unit * weights[i] > most_repeats * sizes[i]}
        for i in above or open_:
            found[i] = float(most_repeats * sizes[i]) if above else unit * weights[i]
        left -= sum(found[i] for i in above)
        open_ -= above or open_
    return found


def _schedule(sources: DataFrame, total: int) -> DataFrame:
    """(slot, source_no, rank, slots): the source of each slot, its rank there, and the source's number of slots."""
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    wide = sources.where("high > low").select("source_no", "low", "high", F.explode(cells).alias("cell"))
    slots = sources.sparkSession.range(-(-total // BLOCK_WORDS)).withColumn("point", F.pmod(F.col("id") * GOLDEN, F.lit(1.0)))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(wide, "cell").where("low <= point and point < high")
    # Sources too small for any slot get one at the end.
    late = sources.where("words > 0").join(slots.select("source_no").distinct(), "source_no", "left_anti")
    slots = slots.select("id", "source_no").union(late.select(F.lit(-(-total // BLOCK_WORDS)) + F.col("source_no"), "source_no"))
    slots = slots.withColumn("part", F.expr(f"id div {ROWS_PER_CELL}"))
    counts = slots.groupBy("source_no", "part").agg(F.count("*").alias("n"))
    by_source = Window.partitionBy("source_no")
    counts = counts.select(
        "source_no", "part", (F.sum("n").over(by_source.orderBy("part")) - F.col("n")).alias("base"), F.sum("n").over(by_source).alias("slots")
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("id")) - 1
    ranked = slots.withColumn("rank", rank).join(counts, ["source_no", "part"])
    return ranked.select(F.col("id").alias("slot"), "source_no", (F.col("rank") + F.col("base")).alias("rank"), "slots")


def _shuffled(docs: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """``docs`` (id, source_no, size) with ``start``: words of the source's documents that come before, in random order.

    The columns of ``blocks``, a row per source, come along with each part's
    start, so that no source's documents meet in one task.
    """
    cells = 1 + docs.count() // ROWS_PER_CELL
    docs = docs.withColumn("key", F.xxhash64("id", F.lit(seed)))
    docs = docs.withColumn("part", F.floor((F.col("key") / 2.0**64 + 0.5) * cells))
    totals = docs.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    base = F.sum("n").over(Window.partitionBy("source_no").orderBy("part")) - F.col("n")
    within = Window.partitionBy("source_no", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("through", F.sum("size").over(within))
    parts = totals.select("source_no", "part", base.alias("base")).join(blocks, "source_no")
    placed = placed.join(parts, ["source_no", "part"]).withColumn("start", F.col("base") + F.col("through") - F.col("size"))
    return placed.drop("key", "part", "through", "base")


def mix(
    docs: DataFrame,
    weight: Callable[[int], float] = cyclic_weight,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws from.

    The mix has (slot, id, round, first, words): slot by slot, which words of
    which document it takes, from word ``first``, in the source's how manieth
    round. The other table has (id, source, size, source_size, target), in words,
    for every row of ``docs``.

    Sources are taken in code point order, a null source last; ``weight`` gives
    the weight of each position. Together the sources give as many words as there
    are. Only a source's last document can be taken in part. Null and blank texts
    have no words and are never taken. Rows that repeat an id are mixed one by
    one. The result depends only on the rows and ``seed``.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    docs = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size), "sizes")
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()  # a row per source
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    aims, total, low, rows = targets(sizes, [weight(i) for i in range(len(found))]), sum(sizes), 0.0, []
    for number, (r, aim) in enumerate(zip(found, aims)):
        high = low + aim / total if total else low
        rows.append((number, r.source, r["size"], aim, round(aim), low, 1.0 if number == len(found) - 1 and total else high))
        low = high
    fields = ", ".join(f"{name}: {kind}" for name, kind in SOURCE_COLUMNS.items())
    # A list given to createDataFrame would start Python workers on the executors.
    listed = F.from_json(F.lit(json.dumps([dict(zip(SOURCE_COLUMNS, r)) for r in rows])), f"array<struct<{fields}>>")
    sources = docs.sparkSession.range(1).select(F.inline(listed))
    docs = docs.withColumnRenamed("source", "name").join(F.broadcast(sources) if len(rows) < 100_000 else sources, F.expr("name <=> source"))
    slots = _schedule(sources, total)

    given = slots.groupBy("source_no").agg(F.first("slots").alias("slots")).join(sources, "source_no")
    blocks = given.select("source_no", "source_size", "words", F.ceil(F.col("words") / F.col("slots")).alias("block"))
    placed = _shuffled(docs.where("size > 0").select("id", "source_no", "size"), blocks, seed)
    rounds = placed.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    rounds = rounds.withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
    rounds = rounds.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words"))).where("begin < end")
    pieces = rounds.withColumn("rank", F.explode(F.expr("sequence(begin div block, (end - 1) div block)")))
    first = F.greatest("begin", F.col("rank") * F.col("block"))
    last = F.least("end", (F.col("rank") + 1) * F.col("block"))
    pieces = pieces.select("source_no", "rank", "id", "round", (first - F.col("begin")).alias("first"), (last - first).alias("words"))
    mixed = slots.join(pieces, ["source_no", "rank"]).select("slot", "id", "round", "first", "words")
    return mixed, docs.select("id", "source", "size", "source_size", "target")


def mixed_documents(docs: DataFrame, weight: Callable[[int], float] = cyclic_weight, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that a mix takes, each as often as it takes them, with the same columns.

    The last document of a source may be cut after the last word taken. Columns
    ``doc_id``, ``text`` and ``source`` are needed; ``n_chars``, if there, follows
    the text.
    """
    mixed, sizes = mix(docs, weight, seed)
    copies = mixed.groupBy("id", "round").agg(F.sum("words").alias("_taken"))
    copies = copies.join(sizes.groupBy("id").agg(F.sum("size").alias("_size")), "id")
    drawn = docs.join(copies.withColumnRenamed("id", "doc_id"), "doc_id")
    parts = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(parts, F.lit(1), F.col("_taken").cast("int")), "")
    drawn = drawn.withColumn("text", F.when(F.col("_taken") < F.col("_size"), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        drawn = drawn.withColumn("n_chars", F.length("text").cast("bigint"))
    return drawn.select(*docs.columns)
