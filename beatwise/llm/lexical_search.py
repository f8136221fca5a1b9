"""Rank all documents for each of many queries by the words they share, exactly.

A dual-tree search: queries and documents both form a hierarchy of groups that are
alike. A group of documents keeps each term's largest effect in any of them, a group
of queries the terms of all of them. Together they bound the score of every pair in
them, so where that bound is below the weakest score on the queries' lists so far,
the whole batch of pairs is passed over.

Documents are read once: what stays of each is its length and how often the queries'
terms occur. The trees are built over bounded blocks of these, and each task hands on
no more than the best documents of each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.llm.words import ALPHANUMERIC, pieces, split_words
from beatwise.operators.lineage import cut_lineage

#: Queries searched at a time; more of them go in further rounds.
QUERY_BLOCK = 500
#: Distinct terms of the queries searched at a time, unless a single query has more.
TERM_BLOCK = 10_000
#: Documents in one tree.
DOCUMENT_BLOCK = 2048
#: Groups of queries and of documents that are not split further.
_FEW_QUERIES, _FEW_DOCUMENTS = 8, 32


@dataclass
class Group:
    """Rows low:high of a block; `most` holds each term's largest value in them."""

    low: int
    high: int
    most: np.ndarray
    parts: tuple[Group, Group] | None = None


def _halve(rows: np.ndarray) -> np.ndarray:
    """An order of the rows in which each half is alike: near one or the other of two rows that have little in common."""
    size = np.sqrt(np.einsum("ij,ij->i", rows, rows)) + 1e-9
    one = rows[np.argmin(rows @ rows.sum(0) / size)]
    other = rows[np.argmin(rows @ one / size)]
    return np.argsort(rows @ (one - other) / size, kind="stable")


def _grow(rows: np.ndarray, order: np.ndarray, low: int, high: int, few: int) -> Group:
    """The tree over the places low:high of `order`, which is put in the tree's order."""
    if high - low <= few:
        return Group(low, high, rows[order[low:high]].max(0))
    order[low:high] = order[low:high][_halve(rows[order[low:high]])]
    middle = (low + high) // 2
    parts = _grow(rows, order, low, middle, few), _grow(rows, order, middle, high, few)
    return Group(low, high, np.maximum(parts[0].most, parts[1].most), parts)


def build_tree(rows: np.ndarray, few: int) -> tuple[Group, np.ndarray]:
    """A balanced tree over the rows, and the order in which they then stand.

    Nothing keeps the rows once the caller lets go of them, so a long search holds one block at a time.
    """
    order = np.arange(len(rows))
    return _grow(rows, order, 0, len(rows), few), order


class Search:
    """The best documents of some queries; `weights` holds a row of term weights for each query.

    `scored` counts the pairs whose score was worked out rather than ruled out.
    """

    def __init__(self, weights: np.ndarray, top: int):
        self.top = top
        self.queries, self.order = build_tree(weights.astype(np.float32), _FEW_QUERIES)
        self.weights = weights[self.order].astype(np.float64)
        self.terms: dict[tuple[int, int], np.ndarray] = {}
        self.weakest = np.zeros(len(weights))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in weights]
        self.scored = 0

    def add(self, keys: np.ndarray, effects: np.ndarray) -> None:
        """Search a block of documents; `effects` holds a row for each, of every term's effect in it."""
        documents, order = build_tree(effects, _FEW_DOCUMENTS)
        self._visit(self.queries, documents, keys[order], effects[order])

    def _terms(self, group: Group) -> np.ndarray:
        found = self.terms.get((group.low, group.high))
        if found is None:
            found = self.terms[group.low, group.high] = np.flatnonzero(group.most)
        return found

    def _visit(self, queries: Group, documents: Group, keys: np.ndarray, effects: np.ndarray) -> None:
        # All numbers are whole and their sums below 2^53, so these products are exact.
        terms = self._terms(queries)
        bound = documents.most[terms].astype(np.float64) @ queries.most[terms].astype(np.float64)
        if bound <= 0 or bound < self.weakest[queries.low : queries.high].min():
            return
        if queries.parts and (not documents.parts or queries.high - queries.low > _FEW_QUERIES * 4):
            for part in queries.parts:
                self._visit(part, documents, keys, effects)
        elif documents.parts:
            for part in documents.parts:
                self._visit(queries, part, keys, effects)
        elif queries.parts:
            for part in queries.parts:
                self._visit(part, documents, keys, effects)
        else:
            own = slice(documents.low, documents.high)
            scores = effects[own][:, terms].astype(np.float64) @ self.weights[queries.low : queries.high, terms].T
            self.scored += scores.size
            for query, column in enumerate(scores.T, queries.low):
                good = (column > 0) & (column >= self.weakest[query])
                if good.any():
                    self._enter(query, keys[own][good], column[good].astype(np.int64))

    def _enter(self, query: int, keys: np.ndarray, scores: np.ndarray) -> None:
        keys = np.concatenate([self.best[query][0], keys])
        scores = np.concatenate([self.best[query][1], scores])
        first = np.lexsort((keys, -scores))[: self.top]
        self.best[query] = keys[first], scores[first]
        if len(first) == self.top:
            self.weakest[query] = scores[first[-1]]

    def results(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, keys, scores) of every query with any."""
        for query, (keys, scores) in zip(self.order, self.best):
            if len(keys):
                yield int(query), keys, scores


def _terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' numbers of terms, and a hash and the text's number for every single term."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return words.counts(), words.hashes(), words.owner()


_VECTOR = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def _count_terms(vocabulary: np.ndarray):
    """Reduce documents to their length and how often each term of the sorted vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                lengths, hashes, owner = _terms_of(piece.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(piece) + 1) * len(vocabulary)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32)))
                    for v in (pairs % len(vocabulary), times)]
                rows = pa.RecordBatch.from_arrays([piece.column("key"), pa.array(lengths), *lists], schema=_VECTOR)
                yield rows.filter(pa.array(lengths > 0))

    return run


def _search_task(weights: np.ndarray, top: int, documents: int, length: int):
    """Search the documents of a partition block by block and give out each query's best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights, top)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_BLOCK):
                rows = batch.slice(at, DOCUMENT_BLOCK)
                n = rows.column("n").to_numpy()
                around = 50 + 50 * n * documents // length
                terms, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                owner = np.repeat(np.arange(len(rows)), rows.column("terms").value_lengths().to_numpy())
                effects = np.zeros((len(rows), weights.shape[1]), np.float32)
                effects[owner, terms] = 1_000_000_000 * times // (1000 * times + 20 * around[owner])
                search.add(rows.column("key").to_numpy(), effects)
        for query, keys, scores in search.results():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), query, np.int32)), pa.array(keys), pa.array(scores)], ["query", "doc_id", "score"])

    return run


def _blocks(queries: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Queries in bounded blocks: their ids, their distinct terms, and which terms each has (a row of 0 and 1)."""
    def block(ids, terms):
        vocabulary = np.unique(np.concatenate(terms))
        return ids, vocabulary, np.array([np.isin(vocabulary, t) for t in terms], np.int64)

    ids, terms, size = [], [], 0
    for item, text in queries.toLocalIterator():
        own = np.unique(_terms_of(pa.array([text], pa.string()))[1])
        if not len(own):
            continue
        if ids and (len(ids) == QUERY_BLOCK or size + len(own) > TERM_BLOCK):
            yield block(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(own)
        size += len(own)
    if ids:
        yield block(ids, terms)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    they are compared by a 64-bit hash. A document scores for each of the query's
    distinct terms, more for rare terms, for frequent ones in it and for short
    documents. Only scores above 0 are ranked; equal ones go by doc_id.

    A null or empty text has no terms and is never found. Documents without
    doc_id count in all statistics but aren't ranked; repeated rows are documents
    of their own. Queries that share an item_id are one query with all their
    terms. Other columns are ignored.
    """
    texts = F.array_join(F.collect_list("text"), " ")
    queries = queries.select("item_id", "text").groupBy("item_id").agg(texts.alias("text"))
    item_type = queries.schema["item_id"].dataType.simpleString()
    spark = documents.sparkSession
    ranked = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for ids, vocabulary, has in _blocks(queries):
        source = documents.select(F.col("doc_id").cast("long").alias("key"), "text")
        vectors = cut_lineage(source.mapInArrow(
            _count_terms(vocabulary), "key long, n long, terms array<int>, times array<int>"))
        count, length = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not count:
            return ranked
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in holders])
        found = vectors.where(F.col("key").isNotNull()).mapInArrow(
            _search_task(has * weights, top, count, length), "query int, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {item_type}")
        best = found.withColumn("rank", place).where(F.col("rank") <= top).join(names, "query")
        ranked = ranked.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return ranked
