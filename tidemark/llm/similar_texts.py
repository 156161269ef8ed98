"""Exact Jaccard join of texts by a token-group matrix.

Similar documents are first gathered into groups around central documents. A
matrix then stores, for each group, the union of its members' index tokens.
Every document asks the matrix which other groups could hold a partner, by an
upper bound on the overlap, and only the groups that qualify are opened and
compared document by document.

A document's index tokens are its rarest shingles, just enough of them that two
documents at the threshold must share one. Copies of one text are compared once
per task, and a group's members are never compared with each other, so work
grows with the members of a group and not with its pairs. Before two whole sets
are compared, small parity maps of them rule out most pairs that cannot link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shingles import shingle_set, word_hashes
from tidemark.llm.storage import only_ids, stored
from tidemark.llm.worker_memory import giving_back

COMMON_TOKENS = 200_000
_PROFILE = "id bigint, n_shingles bigint, first bigint, copies_of bigint, parities binary, common array<struct<token: bigint, n: bigint>>"


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(id, sorted shingle hashes) for each row of (id, text); no text has no shingles."""
    texts = (t.as_py() or b"" for t in batch.column(1).cast(pa.large_binary()))
    for key, words in zip(batch.column(0).to_pylist(), word_hashes(texts)):
        yield key, shingle_set(words, width)


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit key of a whole set."""
    with np.errstate(over="ignore"):
        spread = tokens * np.uint64(0x9E3779B97F4A7C15)
        return int((np.bitwise_xor.reduce(spread ^ (spread >> np.uint64(29))) + tokens.sum()).view(np.int64))


def _parities(tokens: np.ndarray) -> bytes:
    """For each slot that hashes fall in, whether an odd number of the set's do.

    There are at least as many slots as shingles, and a power of two of them, so
    that a longer map folds to the length of a shorter one.
    """
    slots = max(64, 1 << (len(tokens) - 1).bit_length())
    counts = np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least are in only one of two sets, by their parity maps."""
    width = min(len(a), len(b))
    folded = [np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, width), axis=0) for p in (a, b)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def _profile(docs: DataFrame, width: int) -> DataFrame:
    """Set size of every row, the first equal document of its task, and shingles common in its batch.

    The first of equal documents also has the key and the parity map of their set.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            sets = list(_sets(batch, width))
            tokens, counts = np.unique(np.concatenate([s for _, s in sets] or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= 3
            common = [{"token": t, "n": c} for t, c in zip(tokens[often].view(np.int64).tolist(), counts[often].tolist())]
            keys = [(_set_key(s), len(s)) if len(s) and i is not None else None for i, s in sets]
            firsts = [seen.setdefault(k, i) if k else i for k, (i, _) in zip(keys, sets)]
            new = [k is not None and f == i for k, f, (i, _) in zip(keys, firsts, sets)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for _, s in sets], pa.int64()),
                    pa.array(firsts, pa.int64()),
                    pa.array([k[0] if is_new else None for k, is_new in zip(keys, new)], pa.int64()),
                    pa.array([_parities(s) if is_new else None for (_, s), is_new in zip(sets, new)], pa.binary()),
                    pa.array([common if r == 0 else None for r in range(len(sets))], pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())]))),
                ],
                names=["id", "n_shingles", "first", "copies_of", "parities", "common"],
            )

    return docs.mapInArrow(giving_back(rows), _PROFILE)


def _index_tokens(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """(token, id, n, rest): each distinct text's rarest tokens; ``rest`` counts it and those after it.

    ``common`` lists common tokens from rarest to most frequent. They come last
    in a document's order. Any order gives the same links; this one keeps
    passages that many documents share out of the index.
    """
    by_value = np.argsort(common)
    values = common[by_value]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            picked, ids, sizes, rests = [], [], [], []
            for key, tokens in _sets(batch, width):
                n = len(tokens)
                if not n or key is None or (same := (_set_key(tokens), n)) in seen:
                    continue
                seen.add(same)
                if len(values):
                    at = np.minimum(np.searchsorted(values, tokens), len(values) - 1)
                    known = values[at] == tokens
                    tokens = np.concatenate((tokens[~known], common[np.sort(by_value[at[known]])]))
                k = n - -(-percent * n // 100) + 1
                picked.append(tokens[:k])
                ids.append(np.full(k, key, np.int64))
                sizes.append(np.full(k, n, np.int32))
                rests.append(np.arange(n, n - k, -1, dtype=np.int32))
            if picked:
                columns = [np.concatenate(c) for c in (picked, ids, sizes, rests)]
                columns[0] = columns[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "id", "n", "rest"])

    return docs.mapInArrow(giving_back(rows), "token bigint, id bigint, n int, rest int")


def _could_link(n1: str, rest1: str, n2: str, rest2: str, percent: int) -> Column:
    """Whether two sets that first meet at a token can reach the threshold, by sizes and what is left."""
    return F.expr(
        f"100 * {n1} >= {percent} * {n2} and 100 * {n2} >= {percent} * {n1}"
        f" and {100 + percent} * least({rest1}, {rest2}) >= {percent} * ({n1} + {n2})"
    )


def _close(pairs: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different sets that may reach the threshold by their parity maps."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b = (batch.column(c).to_pylist() for c in ("sizes", "a_parities", "b_parities"))
            keep = [(100 - percent) * n >= (100 + percent) * _least_difference(x, y) for n, x, y in zip(sizes, a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    maps = profile.where("copies_of is not null")
    for end in ("a", "b"):
        own = maps.selectExpr(f"id as {end}", f"n_shingles as {end}_n", f"copies_of as {end}_key", f"parities as {end}_parities")
        pairs = pairs.join(own, end)
    different = pairs.where("a_key != b_key or a_n != b_n")
    return different.selectExpr("a", "b", "a_n + b_n as sizes", "a_parities", "b_parities").mapInArrow(giving_back(rows), "a bigint, b bigint")


def _linked(pairs: DataFrame, profile: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of different sets whose whole shingle sets reach the threshold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, width))
            ends = np.cumsum([0, *(len(s) for _, s in sets)])
            values = np.concatenate([s for _, s in sets] or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.LargeListArray.from_arrays(pa.array(ends), pa.array(values)).cast(pa.list_(pa.int64()))],
                names=["id", "tokens"],
            )

    pairs = stored(_close(pairs.distinct(), profile, percent).distinct(), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    sets = only_ids(docs, ids, "id").mapInArrow(giving_back(rows), "id bigint, tokens array<bigint>")
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("b_tokens"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens")).alias("shared")
    sizes = (F.size("a_tokens") + F.size("b_tokens")).alias("sizes")
    found = pairs.join(left, "a").join(right, "b").select("a", "b", shared, sizes)
    return stored(found.where(f"{100 + percent} * shared >= {percent} * sizes").select("a", "b"), "linked")


def _nodes(profile: DataFrame) -> DataFrame:
    """(id, n_shingles, node, copies_of): equal documents of a task share a node, the smallest id of them."""
    smallest = profile.groupBy("first").agg(F.min("id").alias("node"))
    return profile.drop("common", "parities").join(smallest, "first", "left").drop("first")


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, n_shingles, component_id) of every row, from verified links and equal sets."""
    sets = nodes.where("copies_of is not null")
    one = sets.groupBy("copies_of", "n_shingles").agg(F.min("node").alias("b"))
    same = sets.join(one, ["copies_of", "n_shingles"]).select(F.col("node").alias("a"), "b")
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node")), end)
    found = components(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).union(same))
    named = nodes.join(found, "node", "left")
    return named.select("id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of non-white-space, A-Z as a-z. Two texts link when their
    distinct ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. A component is named by its smallest id. A text with
    fewer words is one shingle. A null, empty or blank text has none, links
    with nothing and is its own component. Rows that repeat an id keep their own
    ``n_shingles`` and share a component. A null id has a null component. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    profile = stored(_profile(docs, width), "set-profile")
    nodes = stored(_nodes(profile), "set-nodes")
    counts = profile.select(F.inline("common")).groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toPandas().iloc[::-1]
    common = top["token"].to_numpy(np.int64).view(np.uint64)

    index = _index_tokens(docs, common, width, percent).withColumn("holders", F.count("*").over(Window.partitionBy("token")))
    index = stored(index.where("holders > 1").drop("holders"), "shared-tokens")

    # Groups: each token proposes its most central document, the one with most of its tokens shared.
    central = index.groupBy("id").agg((F.count("*") / F.first("n")).alias("central"))
    ranked = index.join(central, "id").select("token", F.struct("central", "id", "n", "rest").alias("top"))
    leads = ranked.groupBy("token").agg(F.max("top").alias("top"))
    leads = leads.selectExpr("token", "top.id as lead", "top.n as lead_n", "top.rest as lead_rest")
    near = index.join(leads, "token").where("id != lead").where(_could_link("n", "rest", "lead_n", "lead_rest", percent))
    proposed = near.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b"))
    links = _linked(proposed, profile, docs, width, percent)
    grouped = stored(_labels(nodes, links).select("id", F.col("component_id").alias("group")).distinct(), "groups")

    # Matrix: a row per token and group, with the bounds that its members allow.
    members = stored(index.join(grouped, "id"), "members")
    matrix = members.groupBy("token", "group").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("rest").alias("most_rest")
    )
    mixed = matrix.groupBy("token").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where("g1 != g2").select("token")
    matrix = stored(matrix.join(mixed, "token"), "matrix").withColumnRenamed("group", "other")
    queries = members.join(matrix, "token").where(
        F.expr(
            f"group < other and 100 * n >= {percent} * least_n and 100 * most_n >= {percent} * n"
            f" and {100 + percent} * least(rest, most_rest) >= {percent} * (n + greatest(least_n, n * {percent} div 100))"
        )
    )
    opened = members.selectExpr("token", "group as other", "id as partner", "n as partner_n", "rest as partner_rest")
    pairs = queries.select("token", "other", "id", "n", "rest").join(opened, ["token", "other"])
    pairs = pairs.where(_could_link("n", "rest", "partner_n", "partner_rest", percent))
    opened_pairs = pairs.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b"))
    more = _linked(opened_pairs, profile, docs, width, percent)
    return _labels(nodes, links.union(more)).withColumnRenamed("id", id_column)
