"""Canonical Huffman codes of limited length, written and read for whole arrays at a time."""

from __future__ import annotations

import numpy as np

U = np.uint64
STRETCH = 128  # symbols between two checkpoints


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The best code lengths of at most ``limit`` bits for symbols with these counts, by package-merge.

    Each round pairs up the packages of the one before and sorts them in among
    the symbols. Taking the 2n - 2 lightest of the last round decides how many
    are taken of each earlier one; a symbol's length is the number of rounds in
    which it is taken.
    """
    if counts.size < 2:
        return np.ones(counts.size, np.int64)
    if counts.size > 1 << limit:
        raise ValueError(f"{counts.size} symbols do not fit into codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    merged, is_symbol, rounds = weights, np.ones(weights.size, bool), []
    for _ in range(limit):
        rounds.append(is_symbol)
        pairs = merged[: merged.size // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        merged, is_symbol = both[place], place < weights.size
    lengths, taken = np.zeros(counts.size, np.int64), 2 * counts.size - 2
    for is_symbol in reversed(rounds):
        symbols = int(is_symbol[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Code:
    """A canonical code: shorter codes come first, and equally long ones in the order of their symbols."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        room = np.int64(1) << (self.width - lengths)  # entries of the decoding table that a code takes
        starts = np.cumsum(room) - room
        self.length_of = np.zeros(int(symbols.max(initial=0)) + 1, np.uint8)
        self.code_of = np.zeros(self.length_of.size, np.uint32)
        self.length_of[symbols], self.code_of[symbols] = lengths, starts >> (self.width - lengths)
        self.symbol_at = np.zeros(1 << self.width, np.uint32)
        self.length_at = np.ones(1 << self.width, np.uint8)
        used = int(room.sum())
        self.symbol_at[:used], self.length_at[:used] = np.repeat(symbols, room), np.repeat(lengths, room)

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The codes of texts with ``sizes`` symbols each, every text in 64-bit words of its own.

        Returns the words, each text's number of them, the bit of its text at
        which every stretch begins, and each text's number of stretches.
        """
        lengths = self.length_of[symbols].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        last = np.cumsum(sizes)
        first = last - sizes
        n_words = ends[last] - ends[first] + 63 >> 6
        moved = 64 * (np.cumsum(n_words) - n_words) - ends[first]
        starts = ends[:-1] + np.repeat(moved, sizes)
        word, free = starts >> 6, 64 - (starts & 63) - lengths  # bits left in the word after the code
        codes = self.code_of[symbols].astype(np.uint64)
        out = np.zeros(int(n_words.sum()) + 1, ">u8")
        if symbols.size:
            own = np.where(free >= 0, codes << np.maximum(free, 0).astype(np.uint64), codes >> np.maximum(-free, 0).astype(np.uint64))
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[firsts]] = np.bitwise_or.reduceat(own, firsts)
            over = np.flatnonzero(free < 0)
            out[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        n_stretches = -(-sizes // STRETCH)
        before = np.cumsum(n_stretches) - n_stretches
        at = np.repeat(first - STRETCH * before, n_stretches) + STRETCH * np.arange(n_stretches.sum())
        return out[:-1], n_words, ends[at] - np.repeat(ends[first], n_stretches), n_stretches

    def decode(self, texts: list[tuple[bytes, np.ndarray, int]]) -> np.ndarray:
        """The symbols of texts of (codes, stretches, number of symbols), one after another.

        All stretches are read side by side: each step looks up the next code
        of every stretch in the table.
        """
        begins = np.cumsum([0, *(len(bits) for bits, _, _ in texts)]) * 8
        words = np.frombuffer(b"".join(bits for bits, _, _ in texts) + bytes(8 * (2 + STRETCH * self.width // 64)), ">u8").astype(np.uint64)
        at = np.concatenate([[], *(begin + stretches for begin, (_, stretches, _) in zip(begins, texts))]).astype(np.int64)
        sizes = np.concatenate([[], *(np.minimum(STRETCH, n - STRETCH * np.arange(stretches.size)) for _, stretches, n in texts)])
        symbols = np.empty((at.size, STRETCH), np.uint32)
        for step in range(STRETCH):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            ahead = (words[word] << shift) | ((words[word + 1] >> U(1)) >> (U(63) - shift))
            entry = ahead >> U(64 - self.width)
            symbols[:, step] = self.symbol_at[entry]
            at += self.length_at[entry]
        return symbols[np.arange(STRETCH) < sizes[:, None]]
