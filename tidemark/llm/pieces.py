"""SentencePiece BPE encoding by a table of each prefix's last token.

BPE merges the best-scored pair of neighbours until none is left. Two tokens can
stand side by side in a result exactly if the text of the two alone encodes to
them, and a sequence in which all neighbours fit is the encoding of its text. So
each prefix of a text has one last token: the token that ends there and fits the
last token of the prefix before it. An automaton lists the tokens that end at
each place; walking back from the end of the text reads off the ids.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_table import WordMemory

SPACE = "▁"
#: Between these, no token crosses: a run of spaces begins a word, and a line end stands alone.
WORDS = re.compile(f"{SPACE}*+[^{SPACE}\n]++|{SPACE}++|\n")
WORDS_KEPT = 300_000
PAIR_SLOTS = 1 << 20
CHUNK_CHARS = 1_000_000
NONE = -1


class PieceEncoder:
    """Encodes as the ``sentencepiece`` library does with a BPE model that has byte pieces and no user-defined symbols."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(map(model.is_byte, self.bytes.tolist())):
            raise ValueError("the model has no byte pieces")
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        ordinary = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not special(i)}
        if any("\n" in t or re.search(f"[^{SPACE}]{SPACE}", t) for t in ordinary):
            raise ValueError("the model has pieces that reach across words")
        self.scores = {t: model.get_score(i) for t, i in ordinary.items()}
        merges = {t: self._merges(t) for t in ordinary}
        # Only tokens that their own text encodes to can be in a result.
        self.tokens = [t for t, (_, whole) in merges.items() if whole]
        self.merges = [merges[t][0] for t in self.tokens]
        self.ids = np.array([ordinary[t] for t in self.tokens])
        self.lengths = np.array([len(t) for t in self.tokens])
        self.endings = ahocorasick.Automaton()
        for k, token in enumerate(self.tokens):
            self.endings.add_word(token, k)
        self.endings.make_automaton()
        self.pairs, self.fit = np.full(PAIR_SLOTS, NONE), np.zeros(PAIR_SLOTS, bool)
        self.memory = WordMemory(np.dtype("<i4"), WORDS_KEPT, self._learn)

    def _merges(self, token: str) -> tuple[list[tuple[float, str, str]], bool]:
        """How a token's characters merge on their own, and whether they end as the token.

        Each entry has the score of the next merge, and the first and the last
        symbol before it; the last entry has no merge to come.
        """
        symbols, found = list(token), []
        while True:
            pairs = [self.scores.get(a + b) for a, b in zip(symbols, symbols[1:])]
            best = max((s for s in pairs if s is not None), default=None)
            found.append((float("-inf") if best is None else best, symbols[0], symbols[-1]))
            if best is None:
                return found, len(symbols) == 1
            k = pairs.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]

    def _fits(self, first: int, second: int) -> bool:
        """Whether two tokens' text encodes to the two: no merge across them comes before their own.

        Of equal scores the leftmost merges first: the first token's own, the one
        across, the second token's own.
        """
        left, right = self.merges[first], self.merges[second]
        i = j = 0
        while True:
            across = self.scores.get(left[i][2] + right[j][1])
            if across is not None and across > left[i][0] and across >= right[j][0]:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if i < len(left) - 1 and left[i][0] >= right[j][0]:
                i += 1
            else:
                j += 1

    def _all_fit(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs. Each slot remembers the last pair that fell into it."""
        pairs = first * len(self.tokens) + second
        slots = pairs % PAIR_SLOTS
        found, new = self.fit[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            unknown, places = np.unique(pairs[new], return_inverse=True)
            fit = np.array([self._fits(*divmod(p, len(self.tokens))) for p in unknown.tolist()])
            found[new] = fit[places]
            # A slot takes its pair and its answer from the same place.
            slots, last = np.unique(unknown % PAIR_SLOTS, return_index=True)
            self.pairs[slots], self.fit[slots] = unknown[last], fit[last]
        return found

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without line ends, one after another, and how many each has. All words advance together."""
        text = "\n".join(words) + "\n"
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        word = np.repeat(np.arange(len(words)), sizes + 1)
        matches = np.fromiter(chain.from_iterable(self.endings.iter(text)), np.int64).reshape(-1, 2)
        ends, tokens = matches[:, 0] + 1, matches[:, 1]
        depth = ends - starts[word[matches[:, 0]]]
        order = np.argsort(depth, kind="stable")
        ends, tokens = ends[order], tokens[order]
        begins = ends - self.lengths[tokens]
        # The last token of each prefix; none at a word's start and after a character that no piece has.
        last = np.full(len(text) + 1, NONE)
        for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(depth[order])) + 1):
            before, token = last[begins[part]], tokens[part]
            fits = before == NONE
            joined = np.flatnonzero(~fits)
            fits[joined] = self._all_fit(before[joined], token[joined])
            last[ends[part[fits]]] = token[fits]
        # Back from the end of each word, one token at a time.
        chosen, at, start = np.zeros(len(text) + 1, bool), (starts + sizes)[sizes > 0], starts[sizes > 0]
        while len(at):
            chosen[at] = True
            token = last[at]
            at = at - np.where(token == NONE, 1, self.lengths[token])
            at, start = at[at > start], start[at > start]
        places = np.flatnonzero(chosen)
        token = last[places]
        ids, counts = self.ids[token], np.ones(len(places), np.int64)
        unknown = np.flatnonzero(token == NONE)
        if len(unknown):
            spelled = [self.bytes[list(text[places[u] - 1].encode())] for u in unknown]
            counts[unknown] = [len(b) for b in spelled]
            ids = np.repeat(ids, counts)
            for at, b in zip((np.cumsum(counts) - counts)[unknown], spelled):
                ids[at : at + len(b)] = b
        return ids, np.bincount(word[places - 1], counts, len(words)).astype(np.int64)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; a null text is empty. Special pieces' names count as ordinary text."""
        chunk, size = [], 0
        for text in texts:
            text = self.model.normalize(text or "")
            chunk.append(WORDS.findall(text))
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self.memory.encode(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self.memory.encode(chunk)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_words`` for words of which one may be the line end, which separates the others there."""
        ids, sizes = self.encode_words([w if w != "\n" else "" for w in words])
        if "\n" in words:
            k = words.index("\n")
            ids, sizes[k] = np.insert(ids, sizes[:k].sum(), self.bytes[10]), 1
        return ids, sizes

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process."""
    return PieceEncoder(path)


def piece_digests(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, count and SHA-256 of its token ids with an end id, and SHA-256 of the text they decode to.

    Ids are hashed as decimals joined by one space, texts as UTF-8. A null text
    counts as empty and has only the end id. Rows may repeat or lack an id; other
    columns are ignored.
    """
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model)
        end = encode.model.eos_id()
        for batch in batches:
            found = []
            for ids in encode.encode(t.as_py() for t in batch.column(1)):
                ids = [*ids.tolist(), end]
                found.append((len(ids), sha(" ".join(map(str, ids))), sha(encode.decode(ids))))
            sizes, encoded, decoded = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(rows, "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
