"""Remembers what was computed for a word, since most words of a text have been seen before."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np


class WordMemory:
    """A row of numbers per word, computed once by ``compute`` for many new words together.

    Emptied when it holds ``limit`` words, so a task's memory stays bounded.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.place: dict = {}
        self.table: np.ndarray | None = None

    def rows(self, texts: Iterable[list], together: int = 500) -> Iterator[np.ndarray]:
        """For each text, given as its words, the rows of these words. Takes ``together`` texts at a time."""
        for part in batched(texts, together):
            words = set().union(*part)
            if len(self.place) > self.limit:
                self.place, self.table = {}, None
            new = list(words.difference(self.place))
            if new or self.table is None:
                found = self.compute(new)
                self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
                self.table = found if self.table is None else np.concatenate([self.table, found])
            for text in part:
                yield self.table[[self.place[w] for w in text]] if text else self.table[:0]
