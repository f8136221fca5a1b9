"""The bit-by-bit text model against a plain version that goes over every byte."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np

from beatwise.llm.spelling import ORDERS, STEPS, Predicted, Speller, Stream, count_bits

WRAP = (1 << 64) - 1


def bits_of(text: bytes):
    """For each bit of each byte: the table places of its contexts, and the bit."""
    padded = bytes(ORDERS) + text
    for i in range(ORDERS, len(padded)):
        context, contexts = 0, []
        for k in range(ORDERS):
            if k:
                context = (context + padded[i - k] + 1) * 0x9E3779B97F4A7C15 & WRAP
            contexts.append(context + k * 0x632BE5AB & WRAP)
        node = 1
        for b in range(7, -1, -1):
            bit = padded[i] >> b & 1
            yield [((c + node * 0xD6E8FEB86659FD93) * 0xFF51AFD7ED558CCD & WRAP) >> 43 for c in contexts], bit
            node = 2 * node + bit


def streamed(text: bytes) -> Stream:
    return Stream.of(np.frombuffer(bytes(ORDERS) + text, np.uint8), np.arange(ORDERS, ORDERS + len(text)))


def test_each_different_window_stands_for_all_its_bytes():
    rng = random.Random(4)
    words = [b"amber ", b"birch ", "öl ".encode(), b"\x00 ", b"cedar\n"]
    known, new = (b"".join(rng.choice(words) for _ in range(n)) for n in (300, 40))
    counts = count_bits([streamed(known)])
    plain = Counter((bit, p) for places, bit in bits_of(known) for p in places)
    assert counts.sum() == 8 * ORDERS * len(known)
    assert all(counts[bit, p] == n for (bit, p), n in plain.items())

    weights = np.array([[rng.uniform(0.1, 0.5) for _ in range(ORDERS)] for _ in range(ORDERS + 1)], np.float32)
    found = Speller(counts.astype(np.float32), weights).log10(streamed(new))
    expected = 0.0
    for places, bit in bits_of(new):
        pairs = [(plain[0, p], plain[1, p]) for p in places]
        gate = sum(a + b > 0 for a, b in pairs)
        odds = sum(float(w) * math.log((b + 0.4) / (a + 0.4)) for w, (a, b) in zip(weights[gate], pairs))
        p = 1 / (1 + math.exp(-max(-20, min(20, odds))))
        expected += math.log10(p if bit else 1 - p)
    assert len(found) == len(new) and math.isclose(found.sum(), expected, rel_tol=1e-4)


def test_learning_weighs_windows_by_how_often_they_occur():
    text = b"the same words again and again " * 200
    counts = count_bits([streamed(text)]).astype(np.float32)
    before, after = Speller(counts), Speller(counts)
    after.learn(streamed(text))
    assert after.corrected.sum() == 8 * len(text) and after.corrected.shape == (2, ORDERS + 1, STEPS)
    assert after.log10(streamed(text)).sum() > before.log10(streamed(text)).sum()


def test_windows_take_few_bytes_of_memory_per_byte_of_text():
    data = np.frombuffer(bytes(ORDERS) + b"the same words again and again " * 30_000, np.uint8)
    inside = np.arange(ORDERS, len(data))
    Stream.of(data, inside)  # loads what it needs
    tracemalloc.start()
    try:
        stream = Stream.of(data, inside)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert stream.count.sum() == len(stream.place) == len(inside)
    assert peak < 32 * len(data)


def test_later_texts_use_what_was_predicted_before():
    asked = []

    class Counting(Speller):
        def log10_of_windows(self, stream):
            asked.extend(stream.windows.tolist())
            return super().log10_of_windows(stream)

    texts = [b"amber and birch\n", b"birch and cedar\n", b"amber and birch\n"]
    speller = Counting(count_bits([streamed(b"".join(texts))]).astype(np.float32))
    predicted = Predicted(speller)
    for text in texts:
        stream = Stream.together([streamed(text)])
        found = predicted.log10(stream)
        assert np.array_equal(found, Speller(speller.counts).log10_of_windows(stream))
    assert len(asked) == len(set(asked))
