"""Best-fit packing of token sequences by non-negative least squares.

Short patterns of lengths that fill a sequence exactly are enumerated, and
their repeat counts fitted to the histogram of lengths. Rounded down, they pack
most documents without waste. Best-fit packing places the rest. Both steps see
only the histogram, whose size is the capacity, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.records import encoder
from tidemark.llm.storage import stored
from tidemark.llm.worker_memory import giving_back

#: How often a pattern of distinct lengths occurs: [(length, times in the pattern), ...], repeats.
Pattern = tuple[list[tuple[int, int]], int]
ROWS_PER_CELL = 500_000


def exact_patterns(capacity: int, thirds: int = 8) -> np.ndarray:
    """Patterns of one to three lengths that sum to ``capacity``; 0 fills up short rows.

    All singles and pairs are listed, and for every smallest length of a triple
    up to ``thirds`` evenly spread middle lengths.
    """
    rows = [(capacity, 0, 0), *((a, capacity - a, 0) for a in range(1, capacity // 2 + 1))]
    for a in range(1, capacity // 3 + 1):
        middles = np.unique(np.linspace(a, (capacity - a) // 2, thirds).astype(int))
        rows += [(a, int(b), capacity - a - int(b)) for b in middles]
    return np.array(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Whole repeat counts near the non-negative least-squares fit that never use more than there is."""

    def use(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, len(histogram)) for column in patterns.T)
        total[0] = 0
        return total

    def gather(v: np.ndarray) -> np.ndarray:
        return v[patterns].sum(axis=1)

    target = histogram.astype(float)
    target[0] = 0
    # Accelerated projected gradient; the row sums of A'A bound its largest eigenvalue.
    step = 1 / gather(use(np.ones(len(patterns)))).max()
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - step * gather(use(ahead) - target))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - x)
        x = new
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.nan_to_num(np.minimum(1, target / use(x)), nan=1.0, posinf=1.0)
    share[0] = 1
    return np.floor(x * share[patterns].min(axis=1) + 1e-9).astype(np.int64)


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    capacity = len(histogram) - 1
    room: dict[int, list[Pattern]] = {}
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        for space in [s for s in sorted(room) if s >= length]:
            while left and room.get(space):
                lengths, repeats = room[space].pop()
                each = min(space // length, max(1, left // repeats))
                taken = min(repeats, left // each)
                if taken < repeats:
                    room[space].append((lengths, repeats - taken))
                room.setdefault(space - each * length, []).append(([*lengths, (length, each)], taken))
                left -= each * taken
        each = capacity // length
        if left >= each:
            room.setdefault(capacity - each * length, []).append(([(length, each)], left // each))
        if left % each:
            room.setdefault(capacity - left % each * length, []).append(([(length, left % each)], 1))
    return [pattern for patterns in room.values() for pattern in patterns]


def plan(histogram: np.ndarray) -> list[Pattern]:
    """Patterns that use each length exactly as often as ``histogram`` counts it."""
    patterns = exact_patterns(len(histogram) - 1)
    repeats = fit_repeats(patterns, histogram)
    chosen, rest = [], histogram.astype(np.int64).copy()
    for row, times in zip(patterns[repeats > 0], repeats[repeats > 0]):
        lengths, each = np.unique(row[row > 0], return_counts=True)
        rest[lengths] -= each * times
        chosen.append((list(zip(lengths.tolist(), each.tolist())), int(times)))
    return chosen + best_fit(rest)


def _places(patterns: list[Pattern], capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces: first rank (as length * 2**44 + rank), first sequence, offset."""
    used, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for lengths, repeats in patterns:
        offset = 0
        for length, each in lengths:
            for _ in range(each):
                runs.append(((length << 44) + int(used[length]), sequence, offset))
                used[length] += repeats
                offset += length
        sequence += repeats
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``, gapless from 0.

    ``length`` must be from 1 to ``capacity``. ``pieces`` is read several times,
    so pass a stored table; ``order`` names columns that tell equally long
    pieces apart, and ties among exact copies are broken either way.
    """
    cells = 1 + pieces.count() // ROWS_PER_CELL
    pieces = pieces.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = pieces.groupBy("length", "_cell").agg(F.count("*").alias("_n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    firsts, sequences, offsets = _places(plan(histogram), capacity)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy(zero_copy_only=False).astype(np.int64) << 44) + rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(firsts, key, side="right") - 1
        places = [pa.array(sequences[run] + key - firsts[run]), pa.array(offsets[run])]
        return pa.StructArray.from_arrays(places, names=["sequence_id", "offset"])

    # Equally long pieces are ranked cell by cell, so that no common length meets in one task.
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_cell")) - F.col("_n")
    bases = counts.select("length", "_cell", before.alias("_base"))
    rank = F.row_number().over(Window.partitionBy("length", "_cell").orderBy(*order)) - 1
    ranked = pieces.withColumn("_rank", rank).join(bases, ["length", "_cell"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_base")))
    return placed.select(*[c for c in pieces.columns if c != "_cell"], "_place.*")


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids"])


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): every whole text's token ids and ``end_id``, cut only where longer than ``capacity``.

    All pieces but the first are full. ``ids`` holds little-endian 32-bit
    integers. A null or empty text is one piece with the end id. Rows that repeat
    an id, or have none, keep their own pieces. Other columns are ignored.
    """

    @giving_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, found = encoder(tokenizer), []
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), encode.encode(t.as_py() for t in batch.column(1))):
                ids = np.append(ids, encode.dtype.type(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                    found.append((key, k, begin, end - begin, ids[begin:end].tobytes()))
                    if len(found) == 1024:
                        yield _piece_batch(found)
                        found = []
        if found:
            yield _piece_batch(found)

    docs = docs.select(F.col(id_column).cast("bigint"), text_column)
    return docs.mapInArrow(rows, "id bigint, piece int, start bigint, length bigint, ids binary")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(sequence_id, n_tokens, doc_ids, ids): all of ``docs`` packed into sequences of at most ``capacity`` tokens."""
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    placed = pack(pieces, ["id", "piece", "ids"], capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "id", "ids"))).alias("parts")
    whole = placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts)
    joined = F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids")
    return whole.select("sequence_id", "n_tokens", F.col("parts.id").alias("doc_ids"), joined)
