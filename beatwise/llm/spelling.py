"""Bit-by-bit text model: logistic mixing of hashed-context predictors.

Each bit of a text is predicted by counts found under the last 0 to 5 bytes, across words. Weights chosen by how many
of those contexts are known combine the predictions in the logistic domain; they are learned online. A last table
corrects the mixed prediction by what came true before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

#: Context lengths; places in the count table (its size bounds the model: 16 MB); steps of the correcting table.
ORDERS, SLOTS, STEPS = 6, 1 << 21, 33
#: Windows handled at a time, bits per weight update, and the size of an update.
SPAN, BATCH, RATE = 1 << 15, 4096, 0.05
#: Predictions that are kept for later texts; of more, those of the last block only.
REMEMBERED = 2_000_000
_U = np.uint64
_UNPLACED = np.zeros(0, np.int32)


@dataclass
class Stream:
    """The different windows of some texts, a window being a byte and the ORDERS - 1 bytes before it.

    A byte's prediction depends on its window alone, so each different window is predicted once. `windows` holds them
    with the predicted byte lowest, `count` how often each occurs; `place` has the window of every byte, where asked for.
    """

    windows: np.ndarray
    count: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, at: np.ndarray, placed: bool = True) -> Stream:
        """The windows that end at the places `at` of `data`, numbers or a mask."""
        pairs = data.astype(np.uint16)
        pairs[1:] |= data[:-1].astype(np.uint16) << np.uint16(8)
        every = pairs.astype(_U)
        for k in range(2, ORDERS, 2):  # ORDERS is even
            earlier = pairs[:-k].astype(_U)
            earlier <<= _U(8 * k)
            every[k:] |= earlier
        found = pa.array(every[at]).dictionary_encode()
        windows, place = found.dictionary.to_numpy(), found.indices.to_numpy()
        return cls(windows, np.bincount(place, minlength=len(windows)), place if placed else _UNPLACED)

    @classmethod
    def counted(cls, windows: np.ndarray, count: np.ndarray) -> Stream:
        """Different windows that are known already, with their counts."""
        return cls(windows, count, _UNPLACED)

    @classmethod
    def together(cls, streams: list[Stream]) -> Stream:
        """The windows of several streams, sorted, equal ones joined."""
        every, count = (np.concatenate([getattr(s, part) for s in streams]) for part in ("windows", "count"))
        order = np.argsort(every, kind="stable")
        first = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        return cls(every[order[first]], np.add.reduceat(count[order], first) if len(first) else count, _UNPLACED)

    def mixed(self) -> Stream:
        """The windows in an arbitrary but fixed order, so that neighbours have nothing in common."""
        order = np.random.default_rng(0).permutation(len(self.windows))
        return Stream(self.windows[order], self.count[order], _UNPLACED)

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
        """For each of the eight bits of a span of windows: table places (one row per order), the bits, and the span."""
        for start in range(0, len(self.windows), SPAN):
            own = slice(start, start + SPAN)
            window = self.windows[own]
            byte, context, contexts = window & _U(255), np.zeros(len(window), _U), []
            for k in range(ORDERS):
                if k:
                    context = (context + ((window >> _U(8 * k)) & _U(255)) + _U(1)) * _U(0x9E3779B97F4A7C15)
                contexts.append(context + _U(k * 0x632BE5AB))
            hashed, node = np.array(contexts), np.ones(len(window), _U)
            for b in range(7, -1, -1):
                bit = (byte >> _U(b)) & _U(1)
                places = ((hashed + node * _U(0xD6E8FEB86659FD93)) * _U(0xFF51AFD7ED558CCD)) >> _U(43)
                yield places.view(np.int64), bit.view(np.int64), own
                node = node * _U(2) + bit


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log-odds of a one after so many zeros and ones; exactly zero only if nothing was seen."""
    odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
    odds[(odds == 0) & (zeros > 0)] = np.float32(1e-9)
    return odds


def count_bits(streams: Iterator[Stream]) -> np.ndarray:
    """Zeros and ones seen per table place."""
    counts = np.zeros((2, SLOTS), np.int64)
    flat = counts.reshape(-1)
    for stream in streams:
        for places, bit, own in stream.bits():
            np.add.at(flat, (places + bit * SLOTS).reshape(-1), np.tile(stream.count[own], ORDERS))
    return counts


@dataclass
class Speller:
    """`counts`: zeros and ones seen per table place; `weights` per number of known contexts; `corrected`: outcomes."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((2, SLOTS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((ORDERS + 1, ORDERS), 0.3, np.float32))
    corrected: np.ndarray = field(default_factory=lambda: np.zeros((2, ORDERS + 1, STEPS)))

    def _mix(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of known contexts, and the mixed log-odds."""
        gate = np.count_nonzero(inputs, axis=0)
        return gate, np.einsum("ij,ij->j", self.weights.T[:, gate], inputs)

    def learn(self, stream: Stream) -> None:
        """Fit the weights online, and note what came true at each mixed prediction.

        Each bit's own occurrence is taken out of the counts, so that a text is predicted as if it were new.
        """
        # The log-odds of each table place without one zero, and without one one; exactly zero only if nothing is left.
        tables = np.concatenate([_log_odds(np.maximum(self.counts[0] - 1, 0), self.counts[1]),
                                 _log_odds(self.counts[0], np.maximum(self.counts[1] - 1, 0))])
        stream = stream.mixed()
        for all_places, all_bits, own in stream.bits():
            for a in range(0, len(all_bits), BATCH):
                places, y, times = all_places[:, a : a + BATCH], all_bits[a : a + BATCH], stream.count[own][a : a + BATCH]
                one = y.astype(np.float32)
                inputs = tables[places + y * SLOTS]
                gate, odds = self._mix(inputs)
                self.corrected += np.bincount((y * (ORDERS + 1) + gate) * STEPS + _step(odds), times,
                                              minlength=self.corrected.size).reshape(self.corrected.shape)
                error = ((gate == np.arange(ORDERS + 1)[:, None]) * ((one - _squash(odds)) * times)).astype(np.float32)
                members = np.maximum(np.bincount(gate, times, minlength=ORDERS + 1), 1).astype(np.float32)
                self.weights += np.float32(RATE) * (error @ inputs.T) / members[:, None]

    def log10(self, stream: Stream) -> np.ndarray:
        """The log10 probability of every byte of the stream."""
        return self.log10_of_windows(stream)[stream.place]

    def log10_of_windows(self, stream: Stream) -> np.ndarray:
        """The log10 probability of the byte that ends each different window of the stream."""
        out = np.zeros(len(stream.windows))
        table = _log_odds(*self.counts)
        total = self.corrected.sum(axis=0) + 20
        for places, bit, own in stream.bits():
            inputs = table[places]
            gate, odds = self._mix(inputs)
            p, step = _squash(odds), _step(odds)
            p = (p + (self.corrected[1][gate, step] + 20 * p) / total[gate, step]) / 2
            out[own] += np.log10(np.where(bit == 1, p, 1 - p))
        return out


class Predicted:
    """A model's predictions for windows, remembered from one block of texts to the next."""

    def __init__(self, speller: Speller) -> None:
        self.speller = speller
        self.windows, self.spelled = np.zeros(0, _U), np.zeros(0)

    def log10(self, stream: Stream) -> np.ndarray:
        """The log10 probability of the byte that ends each window of the stream; its windows must be sorted."""
        at = np.searchsorted(self.windows, stream.windows)
        known = np.zeros(len(at), bool)
        inside = at < len(self.windows)
        known[inside] = self.windows[at[inside]] == stream.windows[inside]
        out = np.empty(len(at))
        out[known] = self.spelled[at[known]]
        new = stream.windows[~known]
        out[~known] = self.speller.log10_of_windows(Stream.counted(new, stream.count[~known]))
        if len(self.windows) + len(new) > REMEMBERED:
            self.windows, self.spelled = stream.windows, out
        else:
            self.windows, self.spelled = (np.insert(old, at[~known], more) for old, more in (
                (self.windows, new), (self.spelled, out[~known])))
        return out


def _step(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(odds * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
