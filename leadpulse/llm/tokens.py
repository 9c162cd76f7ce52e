"""Exact token ids of whole texts.

The vocabulary's tokenizer lower-cases, drops white space and never joins characters across
it, so the ids of a text are those of its white-space separated chunks in order. Chunks
repeat heavily: each Python worker looks them up by hash, a slice of texts at a time, and
only chunks new to it reach the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from leadpulse.llm.textarrays import find_runs, hash_ranges

VOCABULARY = "word_bpe_49k.json"

#: Chunks that a worker remembers (about 150 MB); then it starts afresh.
REMEMBERED = 1_500_000

_SLOTS = 1 << 22
_MARKS = b".,|"
#: Signs that may follow a word within a chunk. An apostrophe could start a contraction.
_TAIL = ".,|!?#$%&*:;)-"


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a letter: visible ones as themselves, the
    others as the letters from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


def _chunk_table() -> np.ndarray:
    """Keeps all bytes but ASCII white space (and NUL, see ``Encoder.encode``); folds A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


class Encoder:
    """Encodes slices of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.table = _chunk_table()
        self.marks = np.isin(np.arange(256), list(_MARKS))
        self.letter = np.isin(np.arange(256), np.arange(0x61, 0x7B))
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory: entry n has ids pool[begin[n]:begin[n + 1]]."""
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.found = np.zeros(_SLOTS, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.begin = np.zeros(1 << 20, np.int64)
        self.known = 0
        self.tails: dict[str, list[int]] = {}
        self.mark_entry = np.zeros(256, np.int64)
        self.mark_entry[list(_MARKS)] = self._add([bytes([mark]) for mark in _MARKS])

    def chunk_ids(self, chunk: bytes) -> list[int]:
        """Ids of one chunk without white space."""
        text = chunk.decode()
        tail = text[len(text.rstrip(_TAIL)) :]
        core = text[: len(text) - len(tail)]
        if not (core.isalpha() and core.lower() == core and max(core) < "\u0300"):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = [t.id for t in self.model.tokenize(core if core.isascii() else core.encode().decode("latin-1").translate(self.letters))]
        if tail:  # letters and other signs are never in one token
            if tail not in self.tails:
                self.tails[tail] = self.tokenizer.encode(tail, add_special_tokens=False).ids
            ids += self.tails[tail]
        return ids

    def _add(self, chunks: list[bytes]) -> np.ndarray:
        """Remember the ids of ``chunks``; their entries."""
        each = [self.chunk_ids(chunk) for chunk in chunks]
        flat = np.fromiter(chain.from_iterable(each), np.uint32)
        n, at = self.known, self.begin[self.known]
        while n + len(each) >= len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        while at + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[at : at + len(flat)] = flat
        self.begin[n + 1 : n + 1 + len(each)] = at + np.cumsum(np.fromiter(map(len, each), np.int64, len(each)))
        self.known += len(each)
        return np.arange(n, self.known)

    def _look_up(self, h: np.ndarray) -> np.ndarray:
        """Entry of each hash, -1 where it is new. Open addressing: follow slots to a free one."""
        out = np.full(len(h), -1, np.int64)
        left = np.arange(len(h))
        slot = (h & np.uint64(_SLOTS - 1)).astype(np.int64)
        while len(left):
            key = self.keys[slot]
            hit = key == h[left]
            out[left[hit]] = self.found[slot[hit]]
            on = ~hit & (key != 0)
            left, slot = left[on], (slot[on] + 1) & (_SLOTS - 1)
        return out

    def _learn(self, folded: np.ndarray, start: np.ndarray, end: np.ndarray, h: np.ndarray) -> None:
        key, at = np.unique(h, return_index=True)
        entry = self._add([folded[a:b].tobytes() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)])
        slot = (key & np.uint64(_SLOTS - 1)).astype(np.int64)
        while len(key):
            free = np.flatnonzero(self.keys[slot] == 0)
            self.keys[slot[free]] = key[free]  # of two keys for one slot the last one stays
            self.found[slot[free]] = entry[free]
            left = self.keys[slot] != key
            key, entry, slot = key[left], entry[left], (slot[left] + 1) & (_SLOTS - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray, count_only: bool = False) -> tuple[np.ndarray | None, np.ndarray]:
        """Ids of a slice of texts, and where each text's ids begin (one entry more than texts).

        A text with a NUL character, which marks white space here, is encoded as a whole.
        """
        if len(data) and not data.all():
            each = [self.tokenizer.encode(data[a:b].tobytes().decode(), add_special_tokens=False).ids for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.array([i for ids in each for i in ids], np.uint32), np.cumsum([0, *map(len, each)])
        folded = self.table[data]
        start, end = find_runs(folded, offsets)
        long = end - start > 1
        marked = np.zeros(len(end), bool)  # a mark right after a letter is a token of its own
        marked[long] = self.marks[folded[end[long] - 1]] & self.letter[folded[end[long] - 2]]
        core = end - marked
        h = np.maximum(hash_ranges(folded, start, core), np.uint64(1))
        if self.known > REMEMBERED:
            self.forget()
        entry = self._look_up(h)
        if len(new := np.flatnonzero(entry < 0)):
            # A slice has far fewer chunks than free slots, but for a text of many millions.
            if self.known + len(new) > _SLOTS // 2 and len(offsets) == 2:
                ids = self.tokenizer.encode(data.tobytes().decode(), add_special_tokens=False).ids
                return np.array(ids, np.uint32), np.array([0, len(ids)])
            self._learn(folded, start[new], core[new], h[new])
            entry[new] = self._look_up(h[new])
        place = np.arange(len(entry)) + np.cumsum(marked) - marked
        pieces = np.zeros(len(entry) + int(marked.sum()), np.int64)
        pieces[place] = entry
        pieces[place[marked] + 1] = self.mark_entry[folded[end[marked] - 1]]
        begin = self.begin[pieces]
        size = self.begin[pieces + 1] - begin
        total = np.concatenate([[0], np.cumsum(size)])
        first = np.searchsorted(start, offsets)
        ids = None if count_only else self.pool[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.append(place, len(pieces))[first]]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for one vocabulary file."""
    return Encoder(path)
