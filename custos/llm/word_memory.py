"""Token ids of texts put together from those of their words, which are remembered."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

#: Different words that a memory holds before it drops the older half.
REMEMBERED = 600_000


class WordMemory:
    """``encode`` takes new words and gives them back in an order of its own, with all their ids in a row
    and the number of ids of each."""

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: set[str]) -> None:
        if len(self.number) > self.limit:
            half = len(self.number) // 2
            self.number = {w: k - half for w, k in self.number.items() if k >= half}
            self.ids, self.ends = self.ids[self.ends[half] :], self.ends[half:] - self.ends[half]
        new = list(words.difference(self.number))
        if new:
            new, ids, sizes = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def __call__(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its words, in a row, and the number of ids of each text."""
        texts = list(texts)
        self._learn(set(chain.from_iterable(texts)))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), np.int64)
        first = self.ends[numbers]
        lengths = self.ends[numbers + 1] - first
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - after[:-1], lengths) + np.arange(after[-1])]
        return ids, np.diff(after[np.concatenate([[0], np.cumsum([len(w) for w in texts])]).astype(np.int64)])
