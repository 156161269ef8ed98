"""Document fingerprints by a Merkle tree over sections, paragraphs and sentences.

Every node hashes its children's hashes, and a sentence its text. Equal roots
mean equal texts. Where roots differ, only branches with differing hashes need
to be followed to find the edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Blank lines end a section, line ends a paragraph, final marks a sentence. Each part keeps what ends it.
SECTION = re.compile(r"(?<=\n)(?=[^\S\n]*\n)(?<!\n\n)")
SENTENCE = re.compile(r"[^.!?。！？]*+[.!?。！？]++|[^.!?。！？]++")


class Node(NamedTuple):
    digest: bytes
    size: int
    children: tuple


def _leaf(text: str) -> Node:
    return Node(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), len(text), ())


def _parent(children: list[Node]) -> Node:
    return Node(blake2b(b"".join(c.digest for c in children), digest_size=16).digest(), sum(c.size for c in children), tuple(children))


def tree(text: str) -> Node:
    """The root; its children are sections, theirs paragraphs, theirs sentences."""
    return _parent([
        _parent([_parent([_leaf(s) for s in SENTENCE.findall(p)]) for p in section.splitlines(keepends=True)])
        for section in SECTION.split(text)
        if section
    ])


def _leaves(node: Node) -> Iterator[Node]:
    if not node.children:
        yield node
    for child in node.children:
        yield from _leaves(child)


def likeness(a: Node, b: Node) -> float:
    """Twice the characters in sentences that both have, over the characters of both; 1 for equal texts."""
    if a.digest == b.digest:
        return 1.0
    both = Counter(_leaves(a)) & Counter(_leaves(b))
    return 2 * sum(leaf.size * n for leaf, n in both.items()) / (a.size + b.size)


def edits(a: Node, b: Node, path: str = "") -> list[str]:
    """Paths, as ``section.paragraph.sentence`` from 0, of the branches of ``a`` that ``b`` lacks.

    Branches at both ends that agree are passed over, so an insertion doesn't
    shift the rest. What only ``b`` has is reported as the place in ``a``, with ``+``.
    """
    if a.digest == b.digest:
        return []
    x, y = a.children, b.children
    head = next((i for i, (p, q) in enumerate(zip(x, y)) if p.digest != q.digest), min(len(x), len(y)))
    most = min(len(x), len(y)) - head
    tail = next((i for i in range(most) if x[-1 - i].digest != y[-1 - i].digest), most)
    old, new = x[head : len(x) - tail], y[head : len(y) - tail]
    if len(old) == len(new) == 1 and old[0].children and new[0].children:
        return edits(old[0], new[0], f"{path}{head}.")
    return [f"{path}{head + i}" for i in range(len(old))] or [f"{path}{head}+"]


def compare_texts(df: DataFrame, text_column: str, others: list[str]) -> DataFrame:
    """``df`` without the texts, with ``fingerprint`` and, for each other column, its fingerprint, likeness and edits.

    Adds ``<other>_fingerprint``, ``near_<other>`` (0 to 1) and ``<other>_edits``.
    A null text counts as empty; two empty texts are alike. Rows stay as they
    are; the new columns must not exist yet.
    """
    texts = [text_column, *others]
    kept = [f for f in df.schema.fields if f.name not in texts]
    added = [("fingerprint", "string")]
    for name in others:
        added += [(f"{name}_fingerprint", "string"), (f"near_{name}", "double"), (f"{name}_edits", "array<string>")]
    if taken := {f.name.lower() for f in kept} & {name.lower() for name, _ in added}:
        raise ValueError(f"columns exist already: {sorted(taken)}")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` {t}" for n, t in added)])
    types = {"string": pa.string(), "double": pa.float64(), "array<string>": pa.list_(pa.string())}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for row in zip(*(batch.column(name) for name in texts)):
                first, *rest = (tree(t.as_py() or "") for t in row)
                found = [first.digest.hex()]
                for other in rest:
                    found += [other.digest.hex(), likeness(first, other), edits(first, other)]
                values.append(found)
            new = [pa.array([v[k] for v in values], types[t]) for k, (_, t) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *new], names=[*(f.name for f in kept), *(n for n, _ in added)])

    return df.mapInArrow(rows, schema)
