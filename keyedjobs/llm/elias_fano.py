"""Sorted numbers and an n-gram trie in few bits, searched for whole arrays at a time."""

from __future__ import annotations

import mmap

import numpy as np

U = np.uint64


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of an array in a memory map of its own, which is freed as soon as nothing refers to it."""
    area = np.frombuffer(mmap.mmap(-1, max(1, values.nbytes)), values.dtype, values.size)
    area[:] = values
    return area


class EliasFano:
    """Ascending numbers below ``limit``: high parts as gaps in a bit vector, low parts as packed bits."""

    def __init__(self, values: np.ndarray, limit: int):
        self.size = values.size
        self.low_bits = max(0, (limit // max(1, self.size)).bit_length() - 1)
        values = values.astype(np.uint64)
        at = np.arange(self.size, dtype=np.uint64)
        # A one for every number, and a zero wherever the high part goes up by one.
        bits = np.zeros(self.size + (limit >> self.low_bits) + 2, bool)
        bits[((values >> U(self.low_bits)) + at).astype(np.int64)] = True
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(-(-packed.size // 8), np.uint64)
        words.view(np.uint8)[: packed.size] = packed
        self.high = mapped(words)
        ones = np.bitwise_count(words).astype(np.int64)
        self.ones_before = mapped(np.concatenate([[0], np.cumsum(ones)[:-1]]))
        self.zeros_before = mapped(np.arange(words.size) * 64 - self.ones_before)
        low = np.zeros(self.size * self.low_bits // 64 + 2, np.uint64)
        if self.low_bits:
            part, first = values & U((1 << self.low_bits) - 1), at * U(self.low_bits)
            word, shift = (first >> U(6)).astype(np.int64), first & U(63)
            np.bitwise_or.at(low, word, part << shift)
            np.bitwise_or.at(low, word + 1, (part >> U(1)) >> (U(63) - shift))
        self.low = mapped(low)

    def select(self, one: bool, rank: np.ndarray) -> np.ndarray:
        """Positions in the bit vector of the ones, or zeros, of the given ranks."""
        before = self.ones_before if one else self.zeros_before
        word = np.searchsorted(before, rank, "right") - 1
        bits, left = (self.high[word] if one else ~self.high[word]), rank - before[word]
        position = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & U((1 << width) - 1))
            beyond = left >= inside
            left = left - inside * beyond
            bits = np.where(beyond, bits >> U(width), bits)
            position += width * beyond
        return position

    def low_part(self, at: np.ndarray) -> np.ndarray:
        first = at.astype(np.uint64) * U(self.low_bits)
        word, shift = (first >> U(6)).astype(np.int64), first & U(63)
        return ((self.low[word] >> shift) | ((self.low[word + 1] << U(1)) << (U(63) - shift))) & U((1 << self.low_bits) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        return ((self.select(True, at) - at).astype(np.uint64) << U(self.low_bits)) | self.low_part(at)

    def find(self, values: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of every value, or -1 where it is not among the numbers from ``begin`` up to ``stop``."""
        found = np.full(values.size, -1, np.int64)
        if not self.size:
            return found
        high, low = (values >> U(self.low_bits)).astype(np.int64), values & U((1 << self.low_bits) - 1)
        # Numbers with the same high part stand between its zero and the one before; halve that range.
        start = np.maximum(begin, np.where(high > 0, self.select(False, np.maximum(high - 1, 0)) + 1 - high, 0))
        end = np.minimum(stop, self.select(False, high) - high)
        first, last, open_ = start, end.copy(), np.flatnonzero(start < end)
        while open_.size:
            middle = (first[open_] + last[open_]) >> 1
            below = self.low_part(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        there = np.flatnonzero(first < end)
        hit = there[self.low_part(first[there]) == low[there]]
        found[hit] = first[hit]
        return found


class BigramTrie:
    """Two levels: predicted words, then the words seen before each of them, with a 16-bit score each.

    ``pointers`` gives where the children of every word begin. A child is
    stored relative to its word, so that the whole level ascends.
    """

    def __init__(self, parents: np.ndarray, children: np.ndarray, scores: np.ndarray, n_parents: int):
        """Children sorted by parent (an index) and 32-bit id, without repeats."""
        starts = np.searchsorted(parents, np.arange(n_parents + 1))
        self.pointers = EliasFano(starts, children.size + 1)
        self.children = EliasFano((parents.astype(np.uint64) << U(32)) | children.astype(np.uint64), (n_parents + 1) << 32)
        self.lowest = float(scores.min()) if scores.size else 0.0
        self.step = (float(scores.max()) - self.lowest) / 65535 or 1.0 if scores.size else 1.0
        self.codes = mapped(np.rint((scores - self.lowest) / self.step).astype(np.uint16))

    def scores(self, parent: np.ndarray, child: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The score of every child under its parent, or the value of ``otherwise`` where it is not there."""
        result = otherwise.copy()
        starts = self.pointers.get(np.arange(self.pointers.size)).astype(np.int64)
        begin, stop = starts[parent], starts[parent + 1]
        asked = np.flatnonzero(begin < stop)
        wanted = (parent[asked].astype(np.uint64) << U(32)) | child[asked].astype(np.uint64)
        at = self.children.find(wanted, begin[asked], stop[asked])
        hit = at >= 0
        result[asked[hit]] = self.lowest + self.step * self.codes[at[hit]]
        return result
