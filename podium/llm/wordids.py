"""Token ids of many words at once, kept by word hash in flat arrays.

A text has few different words compared with its length, so a tokenizer needs to see each
only once. A dictionary of byte strings would take some hundred bytes a word; here a word
takes about twenty, and whole chunks of words are looked up without Python code per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Slots of a table; it starts anew when half of them are taken.
SLOTS = 1 << 21


class WordIds:
    """Ids by word hash, with open addressing.

    `encode` gives the ids of a list of words. Words with no ids are kept as such.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], slots: int = SLOTS) -> None:
        self._encode, self._least = encode, slots
        self._clear(0)

    def _clear(self, words: int) -> None:
        slots = max(self._least, 1 << (4 * words).bit_length())
        self._keys = np.zeros(slots, np.uint64)
        self._entry = np.zeros(slots, np.int32)
        self._starts = np.zeros(slots // 2 + 1, np.int32)
        self._ids = np.zeros(slots, np.uint16)
        self._words = 0

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        last = np.uint64(len(self._keys) - 1)
        slot, out = (keys & last).astype(np.int64), np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        while len(open_):
            held = self._keys[slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = slot[open_[hit]]
            open_ = open_[~hit & (held != 0)]
            slot[open_] = (slot[open_] + 1) & int(last)
        return out

    def _insert(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        counts = np.array([len(i) for i in ids])
        starts = self._starts[self._words] + np.append(0, np.cumsum(counts))
        if starts[-1] > len(self._ids):
            self._ids = np.append(self._ids, np.zeros(max(len(self._ids), int(starts[-1]) - len(self._ids)), np.uint16))
        self._ids[starts[0] : starts[-1]] = np.fromiter((i for word in ids for i in word), np.uint16, int(counts.sum()))
        self._starts[self._words : self._words + len(keys) + 1] = starts
        last = len(self._keys) - 1
        slot, open_ = (keys & np.uint64(last)).astype(np.int64), np.arange(len(keys))
        while len(open_):
            free = self._keys[slot[open_]] == 0
            self._keys[slot[open_[free]]] = keys[open_[free]]
            placed = free & (self._keys[slot[open_]] == keys[open_])
            self._entry[slot[open_[placed]]] = self._words + open_[placed]
            open_ = open_[~placed]
            slot[open_] = (slot[open_] + 1) & last
        self._words += len(keys)

    def entries(self, keys: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """The number of each word's entry; `word` gives the bytes of one by its position in `keys`."""
        slots = self._slots_of(keys)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            fresh, first = np.unique(keys[missing], return_index=True)
            if 2 * (self._words + len(fresh)) > len(self._keys):
                fresh, missing = np.unique(keys, return_index=True)
                self._clear(len(fresh))
                first = slice(None)
            self._insert(fresh, self._encode([word(i) for i in missing[first].tolist()]))
            slots = self._slots_of(keys)
        return self._entry[slots]

    def counts(self, entries: np.ndarray) -> np.ndarray:
        """How many ids each entry has."""
        return (self._starts[entries + 1] - self._starts[entries]).astype(np.int64)

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """The ids of all entries in a row."""
        counts = self.counts(entries)
        ends = np.cumsum(counts)
        return self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[entries] - (ends - counts), counts)]
