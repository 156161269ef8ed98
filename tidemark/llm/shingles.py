"""Word-shingle sets of texts as sorted arrays of 64-bit hashes, computed with numpy.

Texts are joined into blocks of about ``BLOCK`` bytes, so memory follows the
block size (or the longest single word), not the batch or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.Generator(np.random.PCG64(2026))
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_WORD = _rng.integers(0, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_WORD[-1])
_powers: list[np.ndarray] = []


def _position_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                _powers.append(np.cumprod(factors, dtype=np.uint64))
            del _powers[:-2]
    return _powers[0][:n], _powers[1][:n]


def _mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def _words(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every white-space separated word, A-Z as a-z."""
    data = np.frombuffer(block, np.uint8)
    inside = ~_WHITE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return start, np.empty(0, np.uint64)
    up, down = _position_factors(len(data) + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:-1], dtype=np.uint64)))
        return start, _mix((sums[end] - sums[start]) * down[start])


def _long_words(text: bytes) -> np.ndarray:
    """Word hashes of one text, block by block, cutting only at white space."""
    parts, at = [], 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and not _WHITE[text[end]]:
            end += 1
        parts.append(_words(text[at:end])[1])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """For each text, in order, the hashes of its words."""

    def joined(group: list[bytes]) -> Iterator[np.ndarray]:
        start, words = _words(b" ".join(group))
        ends = np.cumsum([len(t) + 1 for t in group])
        yield from np.split(words, np.searchsorted(start, ends[:-1])) if group else ()

    group, size = [], 0
    for text in texts:
        if size + len(text) > BLOCK and group:
            yield from joined(group)
            group, size = [], 0
        if len(text) > BLOCK:
            yield _long_words(text)
        else:
            group.append(text)
            size += len(text) + 1
    yield from joined(group)


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    n = len(words)
    if not n:
        return words
    k = min(n, width)
    with np.errstate(over="ignore"):
        runs = sum((words[i : n - k + 1 + i] * _WORD[i] for i in range(k)), np.full(n - k + 1, k, np.uint64))
    return np.unique(_mix(runs))
