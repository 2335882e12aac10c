"""Byte-pair merging with a heap over a linked list of symbols, and the shared split pattern."""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable
from typing import Any

import regex

#: Splits text into the pieces within which byte-level BPE merges; as published with the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Symbols are numbers below this; a pair's key is its first symbol times this plus its second.
SYMBOLS = 1 << 20


def merge_pairs(symbols: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until none is left; returns the symbols left.

    ``pairs`` gives by a pair's key the symbol that it merges into; symbols
    are numbered in the order of their merges, so the lowest comes first.
    Candidate pairs wait in a heap, each as its merged symbol and position in
    one number; a popped pair whose symbols have changed meanwhile is skipped.
    Takes O(n log n) for n symbols and changes the list it is given.
    """
    n = len(symbols)
    find = pairs.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        new = find(symbols[i] * SYMBOLS + symbols[i + 1])
        if new is not None:
            heap.append((new << 32) + i)
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        top = pop(heap)
        new, i = top >> 32, top & 0xFFFFFFFF
        j = after[i]
        if j >= n or symbols[i] < 0 or find(symbols[i] * SYMBOLS + symbols[j]) != new:
            continue
        symbols[i], symbols[j] = new, -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            pair = find(new * SYMBOLS + symbols[k])
            if pair is not None:
                push(heap, (pair << 32) + i)
        h = before[i]
        if h >= 0:
            pair = find(symbols[h] * SYMBOLS + new)
            if pair is not None:
                push(heap, (pair << 32) + h)
    return [s for s in symbols if s >= 0]


class Remembered(dict):
    """Results of a function by its argument, computed on first use; emptied when ``size`` are held."""

    def __init__(self, function: Callable[[str], Any], size: int = 500_000):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key: str) -> Any:
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PieceSplitter:
    """Applies a function to every piece of a text and joins the results, remembering frequent stretches.

    A space that is not within a run of white space always starts a piece, so
    texts are first cut at spaces, which is fast, and only new stretches
    between them go through the split pattern.  Texts with longer runs of white
    space go through the pattern whole.
    """

    def __init__(self, of_piece: Callable[[str], Any], join: Callable[[Any], Any]):
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.join = join
        self.by_piece = Remembered(of_piece)
        self.by_word = Remembered(lambda word: self.whole(" " + word))
        self.long_runs = re.compile(r"\s (?!\S)").search

    def whole(self, text: str) -> Any:
        return self.join(map(self.by_piece.__getitem__, self.find(text)))

    def __call__(self, text: str) -> Any:
        if self.long_runs(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.join((self.whole(first), self.join(map(self.by_word.__getitem__, words))))

    def forget(self) -> None:
        """Give back the memory of what is remembered; a worker lives on after its task."""
        self.by_piece.clear()
        self.by_word.clear()
