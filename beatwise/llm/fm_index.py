"""A compressed full-text index over word sequences: Burrows-Wheeler transform, wavelet matrix, backward search.

All queries of a call advance together, one word at a time, so the work is a few numpy passes per word.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes, sorted by at least their first `depth` symbols, which are numbers from 0 up.

    Each round sorts by the ranks of several neighbouring prefixes at once, as many as fit in 63 bits.
    """
    rank, width, order = text.astype(np.int64), 1, np.zeros(0, np.int64)
    while len(text):
        bits = int(rank.max() + 1).bit_length()
        joined = min(max(2, 63 // bits), -(-depth // width))
        key = rank.copy()
        for k in range(1, joined):
            key <<= bits
            key[: max(0, len(text) - k * width)] += rank[k * width :] + 1  # nothing comes before any symbol
        order, width = np.argsort(key), width * joined
        key = key[order]
        fresh = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if width >= depth or fresh[-1] == len(text) - 1:
            break
        rank[order] = fresh
    return order


#: The bits below each bit of a word.
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first `end` bits are set."""
        word = end >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & _BELOW[end & 63])


class Index:
    """Finds where sequences of up to `depth` numbers from 0 up stand in `text`."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.order = suffix_order(text, depth)
        column = text[self.order - 1].astype(np.int32)
        symbols = int(text.max(initial=0)) + 1
        self.levels = []
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            bits = (column >> shift & 1).astype(bool)
            zeros = column[~bits]
            self.levels.append((shift, BitVector(bits), len(zeros)))
            column = np.concatenate([zeros, column[bits]])
        #: Where each symbol's suffixes begin.
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # The same, less where the wavelet matrix puts the symbol's first occurrence.
        fresh = np.flatnonzero(np.diff(column, prepend=-1))
        self.shift = self.begin[:-1].copy()
        self.shift[column[fresh]] -= fresh

    def find(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with `symbol`."""
        return self.begin[symbol], self.begin[symbol + 1]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with `symbol` and go on as those in low:high do."""
        for shift, bits, zeros in self.levels:
            right = (symbol >> shift & 1).astype(bool)
            before, upto = bits.ones(low), bits.ones(high)
            low, high = np.where(right, zeros + before, low - before), np.where(right, zeros + upto, high - upto)
        return low + self.shift[symbol], high + self.shift[symbol]
