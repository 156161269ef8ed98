"""Token ids of words seen before, in one array, so that the ids of a text are gathered at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np


class Numbers(dict):
    """Numbers words from 0 as they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordTable:
    """Ids of numbered words; counts uses, so that the frequent ones can be kept when it grows too large."""

    def __init__(self, dtype: np.dtype):
        self.ids, self.places, self.uses = np.empty(0, dtype), np.zeros((2, 0), np.int64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.uses)

    def extend(self, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray | None = None) -> None:
        """Add words: how many of ``ids`` each has, and where they start; by default one word after another."""
        starts = np.cumsum(sizes) - sizes if starts is None else starts
        self.places = np.concatenate((self.places, np.stack((len(self.ids) + starts, sizes))), axis=1)
        self.ids = np.concatenate((self.ids, ids.astype(self.ids.dtype)))
        self.uses = np.concatenate((self.uses, np.zeros(len(sizes), np.int64)))

    def gather(self, words: np.ndarray) -> np.ndarray:
        """The ids of the given words, one after another."""
        starts, sizes = self.places[:, words]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.ids[shift + np.arange(len(shift))]

    def count(self, words: np.ndarray) -> None:
        self.uses += np.bincount(words, minlength=len(self.uses))

    def keep_frequent(self, most: int) -> np.ndarray:
        """Keep up to ``most`` of the words used most, in their order; returns their old numbers. Older uses count half."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:most])
        ids, sizes, uses = self.gather(kept), self.places[1, kept], self.uses[kept] // 2
        self.ids, self.places, self.uses = ids[:0], self.places[:, :0], self.uses[:0]
        self.extend(ids, sizes)
        self.uses[:] = uses
        return kept


class WordMemory:
    """Ids of texts that are cut into words. ``learn`` encodes words not held and gives the arguments of ``WordTable.extend``.

    Beyond ``most`` words, the half used most is kept.
    """

    def __init__(self, dtype: np.dtype, most: int, learn: Callable[[list[str]], tuple[np.ndarray, ...]]):
        self.words, self.table, self.most, self.learn = Numbers(), WordTable(dtype), most, learn

    def encode(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        if len(self.words) > self.most:
            words = list(self.words)
            self.words = Numbers((words[k], i) for i, k in enumerate(self.table.keep_frequent(self.most // 2)))
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(texts)), np.int64)
        new = list(islice(self.words, len(self.table), None))
        if new:
            self.table.extend(*self.learn(new))
        self.table.count(numbers)
        starts = np.append(0, np.cumsum(self.table.places[1, numbers]))
        ends = np.cumsum([len(words) for words in texts])
        yield from np.split(self.table.gather(numbers), starts[ends[:-1]])
