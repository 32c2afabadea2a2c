"""A compressed full-text index over word sequences.

The index keeps the Burrows-Wheeler transform of a text over integer symbols in
a wavelet matrix: one bit vector for each bit of a symbol, with counts that make
rank queries constant-time.  A pattern is searched from its last word backwards;
each step narrows the range of suffixes that start with it.  Many patterns are
searched side by side.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class BitVector:
    """Bits with constant-time counts of ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // WORD_BITS * WORD_BITS + WORD_BITS, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.uint32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A symbol sequence that answers how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, symbol_count: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in range(max(int(symbol_count - 1).bit_length(), 1) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def ranges(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the occurrences of each symbol in [low, high) lie once all are
        sorted by symbol in the matrix's own order."""
        for shift, bits, zeros in self.levels:
            ones = (symbols >> shift & 1).astype(bool)
            low_ones, high_ones = bits.rank(low), bits.rank(high)
            low = np.where(ones, zeros + low_ones, low - low_ones)
            high = np.where(ones, zeros + high_ones, high - high_ones)
        return low, high


def _next_order(order_rank: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of suffixes by twice as many symbols: by their own rank, then by
    that of the suffix ``shift`` further on."""
    following = np.zeros(len(order_rank), np.int64)
    following[:-shift] = order_rank[shift:] + 1
    return np.unique(order_rank * (len(order_rank) + 2) + following, return_inverse=True)[1]


class FMIndex:
    """Counts, for every window of a text, how often its words occur in the text.

    ``text`` holds symbols from 1 on, with 0 between pieces; ``weights`` says
    how many times each position's piece counts.  Suffixes are ordered by a
    little more than one window of words, which is all that a search needs.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray, window: int):
        self.window = window
        ranks, depth = text.astype(np.int64), 1
        by_depth = {1: ranks}
        while depth < window:
            ranks = _next_order(ranks, depth) if depth < len(text) else ranks
            depth *= 2
            by_depth[depth] = ranks
        self.order = np.argsort(ranks, kind="stable")
        self.symbols = WaveletMatrix(text[self.order - 1], int(text.max()) + 1)
        # the matrix lists symbols by their reversed bits; this leads back to the order of suffixes
        counts = np.bincount(text, minlength=int(text.max()) + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        every = np.arange(len(counts))
        self.base = self.symbols.ranges(every, np.zeros_like(every), np.zeros_like(every))[0]
        self.weight_before = np.concatenate([[0], np.cumsum(weights[self.order])])
        # suffixes that share all words of a window but its last form one context
        context = self._context_ranks(by_depth, window - 1, len(text))[self.order]
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        self.context_of = np.cumsum(np.isin(np.arange(len(text)), starts, assume_unique=True)) - 1
        self.context_start = np.append(starts, len(text))

    @staticmethod
    def _context_ranks(by_depth: dict[int, np.ndarray], length: int, size: int) -> np.ndarray:
        """Equal for suffixes that agree in ``length`` symbols."""
        depth = max(d for d in by_depth if d <= length)
        ranks, rest = by_depth[depth], length - depth
        if not rest:
            return ranks
        tail = np.full(size, -1, np.int64)
        tail[: max(size - rest, 0)] = ranks[rest:]  # overlaps the part already compared
        return np.unique(ranks * (size + 2) + tail + 1, return_inverse=True)[1]

    def window_counts(self, pieces: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Matching statistics of streamed pieces, text[pieces[i]:ends[i]]: for
        each position of ``text`` the weight of the windows equal to the one
        that starts there; 0 where a piece has no whole window."""
        found = np.zeros(len(text), np.int64)
        order = np.argsort(pieces - ends, kind="stable")  # longest first, so that those still running stay in front
        at, stop = ends[order] - 1, pieces[order]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.order), np.int64)
        lengths = at - stop + 1
        for step in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            at, low, high = at[:active], low[:active], high[:active]
            symbol = text[at]
            low, high = self.symbols.ranges(symbol, low, high)
            back = self.first[symbol] - self.base[symbol]
            low, high = low + back, high + back
            if step >= self.window - 1:
                found[at] = self.weight_before[high] - self.weight_before[low]
            if step >= self.window - 2:  # forget the last word, as the next window won't hold it
                context = self.context_of[low]
                low, high = self.context_start[context], self.context_start[context + 1]
            at = at - 1
        return found
