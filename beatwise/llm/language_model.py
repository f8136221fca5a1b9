"""Log-probabilities of whole texts under a model learned from the rest of the corpus.

Every byte of every text is predicted bit by bit by logistic context mixing (see `spelling`), with counts and weights
from all training texts. Equal bytes after equal contexts are predicted once for many texts together. A text's words
are lower-cased and parted by one space each, as for the word counts that the model is compared with.

Texts are packed into blocks with a dictionary each, so only distinct words per block are exchanged, not tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.spelling import ORDERS, SLOTS, STEPS, Predicted, Speller, Stream, count_bits
from beatwise.llm.words import SPACED, pieces, split_words
from beatwise.operators.lineage import cut_lineage

#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000
#: Words whose bytes are predicted at a time.
PART_WORDS = 500_000
#: Words' facts that a task gathers before it packs them by block.
GATHERED = 250_000
#: Windows that a task gathers before it learns from them.
GATHERED_WINDOWS = 4_000_000
#: The token that ends every text; no word holds a line feed.
END = "\n"


def held_out(key) -> bool:
    """One text in five, by the checksum of its key, is never learned from."""
    return zlib.crc32(str("" if key is None else key).encode()) % 5 == 1


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value stands first, in that order, and each value's place among them."""
    coded = pa.array(values).dictionary_encode()
    place, first = coded.indices.to_numpy(), np.empty(len(coded.dictionary), np.int64)
    first[place[::-1]] = np.arange(len(place))[::-1]  # of equal places the last assignment stays
    return first, place


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts at some byte bounds of `data`."""
    length = end - start
    ends = np.concatenate([[0], np.cumsum(length)])
    own = data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(own))


class _Block:
    """Texts' tokens as numbers in a dictionary of the block's distinct words."""

    def __init__(self) -> None:
        self.keys, self.sizes, self.bytes = [], [], 0
        #: Per part its different words, their hashes, and each token's place among them.
        self.words, self.hashes, self.places = [], [], []

    def add(self, part: pa.RecordBatch) -> None:
        found = split_words(part.column("text"), SPACED, lower=True)
        hashes = found.hashes()
        first, place = _distinct(hashes)
        self.words.append(_texts(found.data, found.start[first], found.end[first]))
        self.hashes.append(hashes[first])
        self.places.append(place)
        self.keys += part.column("key").to_pylist()
        self.sizes.append(found.counts())
        self.bytes += len(found.data)

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        """Tokens, compressed, and each distinct word with its count in the training texts."""
        first, number = _distinct(np.concatenate(self.hashes))
        words, sizes = pa.concat_arrays(self.words).take(pa.array(first)), np.concatenate(self.sizes)
        numbers = np.split(number, np.cumsum([len(h) for h in self.hashes])[:-1])
        tokens = np.concatenate([own[place] for own, place in zip(numbers, self.places)])
        learned = np.array([not held_out(k) for k in self.keys])
        counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
        counts = np.append(counts, np.count_nonzero(learned))  # the end comes last
        whole = pa.array([0, len(words) + 1], pa.int32())
        packed = zstandard.ZstdCompressor(level=1).compress(tokens.astype("<u4").tobytes())
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().int >> 65]), pa.array([self.keys], schema.field("keys").type), pa.array([sizes]),
            pa.array([packed], pa.binary()), pa.ListArray.from_arrays(whole, pa.concat_arrays([words, pa.array([END])])),
            pa.ListArray.from_arrays(whole, pa.array(counts))], schema=schema)


def _blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = own.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, schema = _Block(), None
        for batch in batches:
            schema = schema or pa.schema([
                ("block", pa.int64()), ("keys", pa.list_(batch.schema.field("key").type)), ("sizes", pa.list_(pa.int64())),
                ("tokens", pa.binary()), ("word", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))])
            for piece in pieces(batch):
                block.add(piece)
                if block.bytes >= BLOCK_BYTES:
                    yield block.row(schema)
                    block = _Block()
        if block.keys:
            yield block.row(schema)

    return own.mapInArrow(run, f"block long, keys array<{kind}>, sizes array<long>, tokens binary, "
                               "word array<string>, n array<long>")


def _tokens(row: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(row.column("tokens")[0].as_py()), "<u4")


class _Spelling:
    """The bytes of a block's words, each with a space after it, then of the end and of the gap before a text."""

    def __init__(self, row: pa.RecordBatch) -> None:
        words = pc.binary_join_element_wise(row.column("word").flatten(), "", " ")
        ends = np.frombuffer(words.buffers()[1], np.int32)[1 : len(words)]  # the end comes last and has no space
        own = np.frombuffer(words.buffers()[2], np.uint8)[: ends[-1] if len(ends) else 0]
        self.data = np.concatenate([own, np.frombuffer(END.encode() + bytes(ORDERS), np.uint8)])
        self.end, self.gap = len(ends), len(ends) + 1
        self.start = np.concatenate([[0], ends, [len(self.data) - ORDERS]])
        self.size = np.diff(self.start, append=len(self.data))

    def stream(self, tokens: np.ndarray, placed: bool = True) -> Stream:
        """The bytes of all tokens but the gaps."""
        length = self.size[tokens]
        source = np.repeat((self.start[tokens] - (np.cumsum(length) - length)).astype(np.int32), length)
        source += np.arange(len(source), dtype=np.int32)
        return Stream.of(self.data[source], source < self.start[self.gap], placed)


def _parts(row: pa.RecordBatch, spelling: _Spelling, chosen: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A block's chosen texts, about PART_WORDS words at a time to bound memory: their numbers, and their tokens.

    Each text has a gap before it and an end after it.
    """
    chosen = np.array(chosen, np.int64)
    sizes, tokens = row.column("sizes").flatten().to_numpy(), _tokens(row)
    first, words = np.cumsum(sizes) - sizes, np.cumsum(sizes[chosen])
    for own in np.split(chosen, np.flatnonzero(np.diff(words // PART_WORDS)) + 1):
        if len(own):
            yield own, np.concatenate([x for i in own for x in (
                [spelling.gap], tokens[first[i] : first[i] + sizes[i]], [spelling.end])]).astype(np.int64)


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[Stream]:
    """The windows of the texts to learn from, those of many texts together."""
    gathered, size = [], 0
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            learned = [j for j, k in enumerate(row.column("keys").flatten().to_pylist()) if not held_out(k)]
            spelling = _Spelling(row)
            for _, tokens in _parts(row, spelling, learned):
                gathered.append(spelling.stream(tokens, placed=False))
                size += len(gathered[-1].windows)
                if size >= GATHERED_WINDOWS:
                    gathered, size = [Stream.together(gathered)], 0
                    yield gathered.pop()
    if gathered:
        yield Stream.together(gathered)


def _windows(blocks: DataFrame) -> DataFrame:
    """The windows of all training texts with their counts, found once for all that is learned from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for stream in _training(batches):
            # Sorted windows as distances, equal bytes of all together: most of them are zeros.
            values = np.stack([np.diff(stream.windows, prepend=np.uint64(0)), stream.count.astype(np.uint64)], axis=1)
            packed = compress(np.ascontiguousarray(values.view(np.uint8).T).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["windows"])

    return blocks.select("keys", "sizes", "tokens", "word").mapInArrow(run, "windows binary")


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[Stream]:
    """The windows as they were packed."""
    for batch in batches:
        for packed in batch.column("windows"):
            values = _planes(packed.as_py())
            yield Stream.counted(np.cumsum(values[:, 0].view(np.uint64)), values[:, 1].copy())


def _sum_arrays(windows: DataFrame, work, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all partitions of work(streams), an array of a fixed size; added up in parallel, slice by slice."""
    size, slices = int(np.prod(shape)), 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = work(_streams(batches)).astype("<f4").ravel()
        cut = np.array_split(total, slices)
        packed = [zstandard.ZstdCompressor(level=1).compress(c.tobytes()) for c in cut]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices)), pa.array(packed)], ["slice", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for i, data in zip(b.column("slice").to_pylist(), b.column("data").to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<f4")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [s.astype("<f4").tobytes() for s in sums.values()], pa.binary())], ["slice", "data"])

    schema = "slice long, data binary"
    rows = windows.mapInArrow(run, schema).repartition("slice").mapInArrow(add, schema).collect()
    flat = b"".join(r["data"] for r in sorted(rows, key=lambda r: r["slice"]))
    return (np.frombuffer(flat, "<f4") if flat else np.zeros(size, "<f4")).reshape(shape)


def learn_model(blocks: DataFrame) -> Speller:
    """A model of all training texts in `blocks`; its size is fixed, however many there are."""
    windows = cut_lineage(_windows(blocks))
    counts = _sum_arrays(windows, count_bits, (2, SLOTS))
    shared = blocks.sparkSession.sparkContext.broadcast(counts)

    def learn(streams: Iterator[Stream]) -> np.ndarray:
        speller, size = Speller(counts=shared.value), 0
        for stream in streams:
            speller.learn(stream)
            size += int(stream.count.sum())
        return np.concatenate([[size], (speller.weights * size).ravel(), speller.corrected.ravel()])

    fitted = _sum_arrays(windows, learn, (1 + (ORDERS + 1) * (ORDERS + 2 * STEPS),)).astype(float)
    split = 1 + (ORDERS + 1) * ORDERS
    if not fitted[0]:
        return Speller()
    return Speller(counts, (fitted[1:split] / fitted[0]).reshape(ORDERS + 1, ORDERS).astype(np.float32),
                   fitted[split:].reshape(2, ORDERS + 1, STEPS))


def _pack(facts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Rows of (block, place, count) as one compressed value per block.

    Places become distances, and equal bytes of all rows stand together, so most of a value is zeros.
    """
    facts = facts[np.lexsort((facts[:, 1], facts[:, 0]))]
    starts = np.flatnonzero(np.diff(facts[:, 0], prepend=facts[0, 0] - 1))
    compress = zstandard.ZstdCompressor(level=1).compress
    for own in np.split(facts, starts[1:]):
        values = own[:, 1:].copy()
        values[1:, 0] = np.diff(own[:, 1])
        yield int(own[0, 0]), compress(np.ascontiguousarray(values.view(np.uint8).T).tobytes())


def _planes(packed: bytes) -> np.ndarray:
    """Rows of two numbers whose equal bytes were stored together."""
    width = 8 * 2
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(np.int64)


def _unpack(packed: bytes) -> np.ndarray:
    """(place, count) as they were packed, one row per word."""
    values = _planes(packed)
    values[:, 0] = np.cumsum(values[:, 0])
    return values


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        blocks, values = zip(*_pack(np.concatenate(gathered)))
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(values, pa.binary())], ["block", "facts"])

    gathered, rows = [], 0
    for batch in batches:
        if len(batch):
            gathered.append(np.stack([c.to_numpy() for c in batch.columns], axis=1).astype(np.int64, copy=False))
            rows += len(batch)
        if rows >= GATHERED:
            yield packed()
            gathered, rows = [], 0
    if rows:
        yield packed()


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: key, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Tokens are the words (white space apart, A-Z lower-cased) and one end. `base_score` is the log10 probability under
    smoothed word counts, `score` that under the model, and `bits_per_byte` the same as a code length. A null text has
    no words but an end. Rows that share a key, and repeated rows, are scored and learned from one by one; a null key is
    learned from; long texts are never cut.
    """
    blocks = cut_lineage(_blocks(docs, key, text))
    entries = blocks.select("block", F.posexplode(F.arrays_zip("word", "n")).alias("place", "e")).select("block", "place", "e.*")
    vocabulary = cut_lineage(entries.groupBy("word").agg(F.sum("n").alias("count")))
    distinct, total = vocabulary.where("count > 0").agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    speller = docs.sparkSession.sparkContext.broadcast(learn_model(blocks))
    answers = entries.select("block", "place", "word").join(vocabulary, "word").select(
        "block", "place", "count").mapInArrow(_pack_batches, "block long, facts binary").groupBy("block").agg(
        F.collect_list("facts").alias("facts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predicted = Predicted(speller.value)
        for batch in batches:
            for i in range(len(batch)):
                yield _score_block(batch.slice(i, 1), total, distinct, predicted)

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.select("block", "keys", "sizes", "tokens", "word").join(answers, "block").mapInArrow(
        run, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
             "score double, bits_per_byte double").withColumnRenamed("key", key)


def _score_block(row: pa.RecordBatch, total: int, distinct: int, predicted: Predicted) -> pa.RecordBatch:
    column = lambda name: row.column(name).flatten()
    facts = np.concatenate([_unpack(x) for x in column("facts").to_pylist()])
    facts = facts[np.argsort(facts[:, 0])]  # every word of the block has a place of its own
    words, counts = len(facts), facts[:, 1]
    base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
    tokens = _tokens(row)
    size, keys = column("sizes").to_numpy(), column("keys")
    first = np.concatenate([[0], np.cumsum(size)])
    end = words - 1  # the end token has the last place

    def sums(values: np.ndarray) -> np.ndarray:
        """Per text the sum over its tokens and its end."""
        out = np.full(len(size), values[end], float)
        full = np.flatnonzero(size)
        if len(full):
            out[full] += np.add.reduceat(values[tokens], first[full])
        return out

    spelling, score = _Spelling(row), np.zeros(len(size))
    length = sums(spelling.size).astype(np.int64)
    parts = [(own, spelling.stream(part)) for own, part in _parts(row, spelling, range(len(size)))]
    every = Stream.together([stream for _, stream in parts])
    spelled = predicted.log10(every)
    for own, stream in parts:
        found = spelled[np.searchsorted(every.windows, stream.windows)][stream.place]
        score[own] = np.add.reduceat(found, np.cumsum(length[own]) - length[own])
    return pa.RecordBatch.from_arrays([
        keys, pa.array([held_out(k) for k in keys.to_pylist()]), pa.array(size + 1, pa.int64()),
        pa.array(sums((counts > 0).astype(float)).astype(np.int64)), pa.array(np.full(len(size), total, np.int64)),
        pa.array(sums(base)), pa.array(score), pa.array(-score * np.log2(10) / length),
    ], ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])
