"""Removal of passages that an earlier document holds too, through FM-indexes over shards of the corpus.

Text is routed to shards by content: all 13-word windows that share an anchor (the smallest hash among their short
word groups) travel together as one segment, so equal windows always meet. Anchors that a single document holds
are sorted out before any text is sent. Each shard indexes its distinct segments, streams them through the index
by backward search, and reports for each window the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.fm_index import Index
from beatwise.llm.words import SPACED, Words, mix, pieces, shingles, split_words
from beatwise.operators.lineage import cut_lineage

#: Words in a window, and in the groups whose smallest hash is a window's anchor.
WINDOW, GROUP = 13, 3
#: Shards per task, so that tasks are about equally full.
SHARDS_PER_TASK = 16


def _segments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, then per segment its anchor, document number, first word and last word (exclusive)."""
    hashes, owner = words.hashes(), words.owner()
    count = max(0, len(hashes) - WINDOW + 1)
    low, reach = shingles(hashes, GROUP), 1
    wanted = WINDOW - GROUP + 1
    while reach < wanted:  # the smallest of ever more neighbours
        step = min(reach, wanted - reach)
        low, reach = np.minimum(low[: max(0, len(low) - step)], low[step:]), reach + step
    low = low[:count]
    inside = owner[:count] == owner[WINDOW - 1 :][:count]
    at = np.flatnonzero(inside)
    if not len(at):
        none = np.zeros(0, np.int64)
        return hashes, low[:0], none, none, none
    fresh = np.concatenate([[True], (np.diff(at) != 1) | (low[at[1:]] != low[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])])
    first = at[fresh]
    last = at[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(at) - 1]])]
    return hashes, low[first], owner[first], first, last + WINDOW


def _lists(names: list[str], columns: list[np.ndarray], group: np.ndarray, first: str) -> pa.RecordBatch:
    """One row per value of `group`, which is sorted: the value, and the columns' parts as lists."""
    cut = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    ends = pa.array(np.append(cut, len(group)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(group[cut]), *(pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns)], [first, *names])


def _read(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """The lists of all rows, joined per column."""
    parts: list[list] = [[] for _ in names]
    for batch in batches:
        for own, name in zip(parts, names):
            own.append(batch.column(name).flatten().to_numpy())
    return [np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts]


def shared_anchors(docs: DataFrame, shards: int) -> DataFrame:
    """(id, anchors): for each document its anchors that another document has as well."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                _, anchor, owner, _, _ = _segments(split_words(part.column("text"), SPACED))
                ids = part.column("id").to_numpy()[owner]
                shard = (anchor % np.uint64(shards * SHARDS_PER_TASK)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                yield _lists(["ids", "anchors"], [ids[order], anchor.view(np.int64)[order]], shard[order], "shard")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, anchors = _read(batches, ["ids", "anchors"])
        order = np.lexsort((ids, anchors))
        ids, anchors = ids[order], anchors[order]
        edge = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(ids) else np.zeros(0, np.int64)
        size = np.diff(np.append(edge, len(ids)))
        shared = np.repeat(ids[edge] != ids[edge + size - 1], size)
        yield _parted(ids[shared], {"anchors": anchors[shared]}, shards)

    sent = docs.mapInArrow(collect, "shard long, ids array<long>, anchors array<long>")
    found = sent.repartition(shards, "shard").mapInArrow(compare, "part long, ids array<long>, anchors array<long>")
    return by_document(found, ("anchors",), shards)


def first_holders(codes: np.ndarray, start: np.ndarray, size: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For every window of every segment the smallest holder of a segment that contains the same window.

    Segment i is codes[start[i] : start[i] + size[i]]; windows are in the order of segments and places.
    """
    symbol = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1  # 0 ends a segment
    text = np.zeros(len(codes) + len(start), np.int64)
    place = start + np.arange(len(start))
    text[np.arange(len(codes)) + np.repeat(np.arange(len(start)), size)] = symbol
    index = Index(text, WINDOW)
    windows = size - WINDOW + 1
    at = np.repeat(place - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows) + np.arange(windows.sum())
    first = np.repeat(holder, windows)
    open_, (low, high) = np.arange(len(at)), index.find(text[at + WINDOW - 1])
    for k in range(WINDOW - 2, -1, -1):
        more = high - low > 1  # a single place can only be the window's own
        open_, low, high = open_[more], low[more], high[more]
        low, high = index.extend(text[at[open_] + k], low, high)
    if len(open_):
        owner = np.append(np.repeat(holder, size + 1)[index.order], np.iinfo(np.int64).max)
        ranges, one, back = np.unique(low, return_index=True, return_inverse=True)
        first[open_] = np.minimum.reduceat(owner, np.stack([ranges, high[one]], 1).ravel())[::2][back]
    return first


def by_document(found: DataFrame, columns: tuple[str, ...], shards: int) -> DataFrame:
    """(id, *columns), one row per document, from rows (part, ids, *columns) that hold many documents' entries."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, *values = _read(batches, ["ids", *columns])
        order = np.argsort(ids, kind="stable")
        yield _lists(list(columns), [v[order] for v in values], ids[order], "id")

    return found.repartition(shards, "part").mapInArrow(gather, ", ".join(["id long", *(f"{c} array<long>" for c in columns)]))


def _parted(ids: np.ndarray, columns: dict[str, np.ndarray], shards: int) -> pa.RecordBatch:
    """Entries packed for `by_document`."""
    part = (mix(ids.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return _lists(["ids", *columns], [ids[order], *(c[order] for c in columns.values())], part[order], "part")


def repeated_spans(docs: DataFrame, shards: int) -> DataFrame:
    """(id, begins, ends): runs of words, from 0, inside windows that a document with a smaller id holds too."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                found = split_words(part.column("text"), SPACED)
                hashes, anchor, owner, first, last = _segments(found)
                lists = part.column("anchors")
                known = lists.flatten().to_numpy().view(np.uint64)
                of = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
                # Anchor and document together say whether the segment is wanted.
                keep = np.isin(mix(anchor) + owner.astype(np.uint64), mix(known) + of.astype(np.uint64))
                anchor, owner, first, last = (x[keep] for x in (anchor, owner, first, last))
                shard = (anchor % np.uint64(shards * SHARDS_PER_TASK)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                anchor, owner, first, last = (x[order] for x in (anchor, owner, first, last))
                size = last - first
                at = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]) if len(size) else first, size) + np.arange(size.sum())
                codes = (hashes[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                batch_ = _lists(["ids", "starts", "sizes"], [
                    part.column("id").to_numpy()[owner], (first - found.first[owner]).astype(np.int32),
                    size.astype(np.int32)], shard[order], "shard")
                words_ = _lists(["codes"], [codes], np.repeat(shard[order], size), "shard")
                yield pa.RecordBatch.from_arrays([*batch_.columns, words_.column("codes")], ["shard", "ids", "starts", "sizes", "codes"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, sizes, codes = _read(batches, ["ids", "starts", "sizes", "codes"])
        if not len(ids):
            return
        sizes = sizes.astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # Equal segments are indexed once, under their first holder.
        weight = mix(np.arange(int(sizes.max()), dtype=np.uint64) + np.uint64(1))
        place = np.arange(len(codes)) - np.repeat(begin, sizes)
        name = np.add.reduceat(mix(codes.view(np.uint32).astype(np.uint64) + weight[place]), begin)
        _, pick, same = np.unique(name, return_index=True, return_inverse=True)
        holder = np.full(len(pick), np.iinfo(np.int64).max)
        np.minimum.at(holder, same, ids)
        size = sizes[pick]
        start = np.concatenate([[0], np.cumsum(size)[:-1]])
        own = codes[np.repeat(begin[pick] - start, size) + np.arange(size.sum())]
        first = first_holders(own, start, size, holder)
        # Back to all documents that hold a segment.
        windows = size - WINDOW + 1
        offset = np.concatenate([[0], np.cumsum(windows)[:-1]])
        count = windows[same]
        step = np.arange(count.sum()) - np.repeat(np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        doc = np.repeat(ids, count)
        again = first[np.repeat(offset[same], count) + step] < doc
        doc, word = doc[again], (np.repeat(starts.astype(np.int64), count) + step)[again]
        order = np.lexsort((word, doc))
        doc, word = doc[order], word[order]
        fresh = np.concatenate([[True], (doc[1:] != doc[:-1]) | (word[1:] > word[:-1] + 1)]) if len(doc) else np.zeros(0, bool)
        edge = np.flatnonzero(fresh)
        last = np.append(edge[1:], len(doc)) - 1
        yield _parted(doc[edge], {"begins": word[edge], "ends": word[last[: len(edge)]] + WINDOW}, shards)

    wanted = docs.join(cut_lineage(shared_anchors(docs, shards)), "id").select("id", "text", "anchors")
    sent = wanted.mapInArrow(send, "shard long, ids array<long>, starts array<int>, sizes array<int>, codes array<int>")
    found = sent.repartition(shards, "shard").mapInArrow(
        search, "part long, ids array<long>, begins array<long>, ends array<long>")
    return by_document(found, ("begins", "ends"), shards)


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int | None = None) -> DataFrame:
    """One row per row of `docs`: key, n_words, n_removed and `kept`, the other words joined by one space.

    Words are parted by white space and taken as they are. Keys are integers, and the document with the smallest one
    keeps a passage. A null text has no words. Rows with a null key stay whole and take nothing from others. Rows
    that share a key count as one document, and a place that goes in one of them goes in all. `shards` is as many as
    the session's shuffle partitions unless given.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(own.where("id is not null"), shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                words = split_words(part.column("text"), SPACED)
                data, counts = words.data.tobytes(), words.counts()
                kept, removed = [], np.zeros(len(part), np.int64)
                for i, (begins, ends) in enumerate(zip(part.column("begins").to_pylist(), part.column("ends").to_pylist())):
                    stays = np.ones(counts[i], bool)
                    for a, b in zip(begins or (), ends or ()):
                        stays[a:b] = False
                    removed[i] = counts[i] - stays.sum()
                    at = words.first[i] + np.flatnonzero(stays)
                    kept.append(b" ".join([data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(removed), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "kept"])

    return own.join(spans, "id", "left").select("id", "text", "begins", "ends").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", key)
