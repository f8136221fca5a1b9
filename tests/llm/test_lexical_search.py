"""Ranked search against scoring every pair, and that whole batches are passed over."""

import gc
import math
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest

from beatwise.llm import lexical_search
from beatwise.llm.lexical_search import Search, build_tree, rank_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def _terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    counted = [(key, Counter(_terms(text))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    count, length = len(counted), sum(n for *_, n in counted)
    holders = Counter(term for _, c, _ in counted for term in c)
    rows = []
    for item, terms in items.items():
        scores = []
        for key, c, n in counted:
            around = 50 + 50 * n * count // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * around))
                for t in terms if c[t])
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def _corpus(dice):
    words = [f"{a}{b}" for a in ("ka", "Lo", "mí", "ße", "x9") for b in ("", "ra", "ts", "o", "ün", "77")]
    docs = [(i, " ".join(dice.choices(words, k=dice.randrange(1, 60)))) for i in range(400)]
    items = [(i, " ".join(dice.sample(words, dice.randrange(1, 9)))) for i in range(40)]
    return docs, items


@pytest.mark.parametrize("query_block,document_block", [(500, 2048), (7, 30)])
def test_ranking_equals_scoring_all_pairs(spark, monkeypatch, query_block, document_block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(lexical_search, "DOCUMENT_BLOCK", document_block)
    docs, items = _corpus(random.Random(4))
    # Made-up odd rows: nothing to find, whole copies that tie, a very long text, no id, and a repeated row.
    docs += [(1000, None), (1001, ""), (1002, "... --"), *((2000 - i, docs[3][1]) for i in range(30)),
             (3000, "kara " * 40_000), (None, "lots ka"), (7, docs[7][1])]
    items += [(100, None), (101, ""), (102, "unheard"), (5, "x977 kara")]
    got = rank_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), top=10)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(_terms(text))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, terms, 10)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "ka lo", "x", 5)], DOCS + ", item_id string, score int")
    items = spark.createDataFrame([(1, "ka", "x", 5)], ITEMS + ", key string, rank int")
    assert [r["doc_id"] for r in rank_documents(docs, items).collect()] == [1]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_batches_of_pairs_are_ruled_out():
    dice = np.random.default_rng(5)
    # Ten subjects with terms of their own; queries and documents each keep to one.
    def about(subject, rows):
        own = np.zeros((rows, 200), np.int64)
        own[:, subject * 20 : subject * 20 + 20] = dice.integers(0, 2, (rows, 20))
        return own

    queries = np.concatenate([about(s, 10) for s in range(10)])
    search = Search(queries * 1000, top=5)
    blocks = [np.concatenate([about(s, 100) for s in range(10)]) for _ in range(3)]
    for i, block in enumerate(blocks):
        search.add(np.arange(1000) + 1000 * i, (block * 500).astype(np.float32))
    assert search.scored < 0.3 * 3000 * 100
    everything = np.concatenate(blocks) @ queries.T * 500_000
    for query, keys, scores in search.results():
        expected = np.lexsort((np.arange(3000), -everything[:, query]))[:5]
        assert list(keys) == list(expected) and list(scores) == list(everything[expected, query])


def test_a_searched_block_is_let_go_at_once():
    rows = np.random.default_rng(6).random((300, 40), np.float32)
    held = weakref.ref(rows)
    gc.disable()  # numpy's memory does not count towards a collection, so blocks that wait for one pile up
    try:
        build_tree(rows, 32)
        del rows
        assert held() is None
    finally:
        gc.enable()
