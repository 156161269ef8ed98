"""Fast encoding of whole texts with a ``tokenizers`` file.

A byte-level tokenizer never merges across the white space between two words,
so the ids of a text are those of its words in turn. Words repeat, and each is
encoded once per worker while the bounded memory holds it; frequent words stay.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.word_table import WordMemory

WORDS_KEPT = 250_000
CHUNK_CHARS = 500_000
#: White space as the tokenizer's own split pattern sees it, which leaves out U+001C to U+001F.
_WORD = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]++")


class Encoder:
    """Encodes texts to token ids without special tokens; their strings count as ordinary text."""

    def __init__(self, path: str):
        # Spark already runs a task per core; further threads would only take memory from the executor.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Only this part is read as JSON, since the whole file takes much memory for a moment.
        split = json.loads(self.tokenizer.pre_tokenizer.__getstate__()) if self.tokenizer.pre_tokenizer else {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split["use_regex"]
            and not split["add_prefix_space"]
            and not self.tokenizer.normalizer
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        # A space and a line end as byte-level tokens write them.
        self.after_space[[i for t, i in vocabulary.items() if t.startswith(("\u0120", "\u010a"))]] = True
        self.memory = WordMemory(self.dtype, WORDS_KEPT, self._learn)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode new words. Those after one space or line end are joined, which is faster, and split where a token starts with one."""
        plain = np.array([len(w) > 1 and w[0] in " \n" and not w[1].isspace() for w in words])
        alone = self._encode([w for w, p in zip(words, plain) if not p])
        joined = self._encode(["".join(w for w, p in zip(words, plain) if p)])[0]
        cuts = np.append(np.flatnonzero(self.after_space[joined]), len(joined))
        sizes, starts = np.zeros((2, len(words)), np.int64)
        sizes[plain], starts[plain] = np.diff(cuts), cuts[:-1]
        sizes[~plain] = [len(ids) for ids in alone]
        starts[~plain] = len(joined) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate((joined, *alone)), sizes, starts

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text is empty."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        yield from self.memory.encode([_WORD.findall(t) for t in texts]) if self.by_word else self._encode(texts)
