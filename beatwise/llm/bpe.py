"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every byte prefix of a piece of text there is exactly one token that its encoding can end with:
the one that forms a valid pair with the last token of the prefix before it. Storing that token per
prefix encodes a piece in one pass, lets bytes be appended without starting again, and after an edit
only the prefixes behind the edit are worked out anew.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import pieces

#: Unicode's white space; \s would add four control characters.
_W = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pattern(letters: str, numbers: str) -> str:
    """Splits a text into the pieces that are encoded separately, given the classes of letters and numbers."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_W}{letters}{numbers}]+"
            rf"|[{_W}]+(?![^{_W}])|[{_W}]+")


SPLIT_PATTERN = _pattern(r"\p{L}", r"\p{N}")

_SPLIT = regex.compile(SPLIT_PATTERN).findall
#: The same pieces of a text that is ASCII throughout, found in half the time.
_SPLIT_ASCII = re.compile(_pattern("A-Za-z", "0-9")).findall

#: Encoded pieces and prefixes that a worker remembers; then it starts to collect anew.
REMEMBERED_PIECES, REMEMBERED_PREFIXES = 200_000, 400_000

#: Lengths of tokens that may end anywhere.
SHORT = (2, 1)

#: Prefixes up to this length are shared between pieces; a longer piece has a table of its own.
SHARED_BYTES = 48


class Remembered(dict):
    """Results of a function by argument; once there are too many, all are dropped."""

    def __init__(self, work: Callable, most: int) -> None:
        self.work, self.most = work, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work(key)
        return value


class Vocabulary:
    """Token bytes and their ranks, with the merge rule that says which tokens may stand side by side."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            self.token[rank] = token
        #: Each token's id as it stands in encoded texts.
        self.packed = {token: struct.pack("<I", rank) for token, rank in self.rank.items()}
        #: Lengths of the tokens that end with given three bytes, longest first, and those of shorter tokens.
        self.lengths = {}
        for token in sorted(self.rank, key=len):
            known = self.lengths.get(token[-3:], SHORT)
            if len(token) > known[0]:
                self.lengths[token[-3:]] = (len(token), *known)
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._pieces = Remembered(self._encode_piece, REMEMBERED_PIECES)
        self._prefixes = Remembered(self._encode_prefix, REMEMBERED_PREFIXES)
        #: Whether a token may follow another, by their packed ids; one id alone stands at the start.
        self.pairs = Remembered(self._is_pair, REMEMBERED_PREFIXES)

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Plain BPE on the bytes of a token: join the neighbours of lowest rank, down to `parts_left` parts."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.token)
        while len(parts) > parts_left:
            ranks = [self.rank.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges(self, token: int) -> tuple[list, list] | None:
        """How the token's last and its first part grow while it is merged: (bytes, rank that takes the part up).

        None for a token that merging never makes.
        """
        if token not in self._edges:
            data, never = self.token[token], len(self.token)
            if len(data) == 1:
                self._edges[token] = [(data, never)], [(data, never)]
            elif self.merge(data) != [data]:
                self._edges[token] = None
            else:
                left, right = (self.edges(self.rank[part]) for part in self.merge(data, 2))
                self._edges[token] = tuple(
                    [*side[:-1], (side[-1][0], token), (data, never)] for side in (right[0], left[1]))
        return self._edges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether both tokens stay as they are when their bytes are encoded together; before = -1 is the start.

        They do unless, at some moment of their own merges, the parts that touch would join first. At equal
        ranks the merge further left comes first.
        """
        if before < 0 or (own := self.edges(token)) is None:
            return self.edges(token) is not None
        a, b, i, j, never = self.edges(before)[0], own[1], 0, 0, len(self.token)
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            joined = self.rank.get(x + y, never)
            if joined < x_taken and joined <= y_taken and joined != never:
                return False
            if x_taken == y_taken == never:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        split = _SPLIT_ASCII if text.isascii() else _SPLIT
        return b"".join(map(self._pieces.__getitem__, split(text)))

    def _encode_piece(self, piece: str) -> bytes:
        """A piece that is itself a token is that token; others follow from their prefix table."""
        data = piece.encode()
        whole = self.packed.get(data)
        if whole is not None:
            return whole
        return PrefixTable(self, data).packed_ids() if len(data) > SHARED_BYTES else self._prefixes[data]

    def _encode_prefix(self, data: bytes) -> bytes:
        """The ids of `data`: its last token's behind those of the prefix before it."""
        if not data:
            return b""
        packed = self.packed.get
        for length in self.lengths.get(data[-3:], SHORT):
            token = packed(data[-length:])
            if token is not None and length <= len(data):
                before = self._prefixes[data[:-length]]
                if self.pairs[before[-4:] + token]:
                    return before + token
        raise ValueError(f"the vocabulary has no token for byte {data[-1]}")

    def _is_pair(self, ids: bytes) -> bool:
        *before, token = struct.unpack(f"<{len(ids) // 4}I", ids)
        return self.may_follow(before[0] if before else -1, token)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that `encode` was given."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixTable:
    """The last token of every byte prefix of `data`."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[bytes] = [b""]  # as packed ids
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing before them is worked out again."""
        start = len(self.data)
        data = self.data = self.data + more
        last = self.last
        packed, pairs, lengths = self.vocabulary.packed.get, self.vocabulary.pairs, self.vocabulary.lengths.get
        for end in range(start + 1, len(data) + 1):
            for length in lengths(data[max(0, end - 3) : end], SHORT):
                begin = end - length
                token = packed(data[begin:end]) if begin >= 0 else None
                if token is not None and pairs[last[begin] + token]:
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
            last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Edit data[start:end]; the prefixes before `start` are kept."""
        rest = new + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(rest)

    def packed_ids(self) -> bytes:
        """Follow the last tokens from the end to the start."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.token[int.from_bytes(out[-1], "little")])
        return b"".join(reversed(out))

    def ids(self) -> list[int]:
        return np.frombuffer(self.packed_ids(), "<u4").tolist()


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def append_values(batches: Iterator[pa.RecordBatch], source: str, target: str, work) -> Iterator[pa.RecordBatch]:
    """The rows with work(value) in binary column `target`, in small batches, so that few results are held at a time."""
    for batch in batches:
        for part in pieces(batch, source):
            values = pa.array((work(x.as_py()) for x in part.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, target])


def _map_column(df: DataFrame, source: str, target: str, rank_file: bytes, work) -> DataFrame:
    """Append binary column `target`, made from `source` by work(vocabulary, value); it replaces one of that name."""
    df = df.drop(target) if target != source else df
    schema = df.select("*", F.lit(b"").alias(target)).schema if target != source else df.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(rank_file)
        return append_values(batches, source, target, lambda value: work(vocabulary, value))

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Every row of `docs` with `ids`, its text's tokens as little-endian unsigned 32-bit integers.

    `rank_path` names a file of base64 tokens and their ranks, one per line, on the machine that starts the
    job; its content (about a megabyte) travels with the tasks. A null or empty text has no tokens. All other
    columns stay; an input column named like `ids` is replaced.
    """
    return _map_column(docs, text, ids, Path(rank_path).read_bytes(), lambda v, x: v.encode(x or ""))


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Every row of `encoded` with `data`, the UTF-8 bytes that its ids stand for; null ids give no bytes."""
    return _map_column(encoded, ids, data, Path(rank_path).read_bytes(), lambda v, x: v.decode(x or b""))
