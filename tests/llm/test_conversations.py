"""The conversation tree against a plain version, for any cut into shards."""

import hashlib
import random
from collections import defaultdict

import pytest
from compare import rows_of_spark

from beatwise.llm import conversations
from beatwise.llm.conversations import Trie, ordered_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(turns: dict[int, tuple]) -> set[tuple]:
    """All nodes from conversations given as tuples of (role, text)."""
    members, ending = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        ending[turns[c]].append(c)
        for d in range(len(turns[c]) + 1):
            members[turns[c][:d]].append(c)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = hashlib.sha256(",".join(map(str, ending[path])).encode()).hexdigest()
        children = sum(len(p) == len(path) + 1 for p in below)
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), children, len(leaves), saved, ends))
    return rows


def _tree(df):
    rows = rows_of_spark(prefix_tree(df))
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("shard_turns,ids_per_row", [(100_000, 1024), (5, 2), (1, 1)])
def test_tree_equals_a_plain_version(spark, monkeypatch, shard_turns, ids_per_row):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversations, "IDS_PER_ROW", ids_per_row)
    # Made-up turns: many common beginnings, whole copies, and one conversation that a third of all repeat.
    dice = random.Random(11)
    turns = {c: tuple(("u", dice.choice(["a", "bé", "ccc"])) for _ in range(dice.randrange(6))) for c in range(0, 300, 2)}
    turns |= {c: (("u", "hi"), ("a", "hello"), ("u", "bye")) for c in range(1, 150, 2)}
    rows = [(c, i, r, t) for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    dice.shuffle(rows)
    told = {c: ts for c, ts in turns.items() if ts}
    got = _tree(ordered_turns(spark.createDataFrame(rows, SCHEMA)).repartition(3))
    assert got == plain_tree(told)


def test_conversations_without_turns_belong_to_the_root(spark):
    df = spark.createDataFrame([(5, []), (7, [("d" * 32, 3)])], "conv_id long, turns array<struct<digest: string, chars: long>>")
    rows = {r[1]: r for r in _tree(df)}
    assert rows[0][:7] == (5, 0, None, 2, 1, 1, 0) and rows[0][7] == hashlib.sha256(b"5").hexdigest()
    assert rows[1][:7] == (7, 1, 5, 1, 0, 1, 0)


def test_nulls_ties_repeats_and_other_columns(spark):
    rows = [(1, 0, "u", "x"), (1, None, None, None), (1, 0, "u", "x"), (2, 3, "b", "2"), (2, 3, "a", "9"), (2, 3, "b", "1"),
            (None, 0, "u", "lost"), (3, None, "", "")]
    df = spark.createDataFrame([(*r, "other", 0) for r in rows], SCHEMA + ", key string, n_convs int")
    assert _tree(ordered_turns(df)) == plain_tree({
        1: (("", ""), ("u", "x"), ("u", "x")), 2: (("a", "9"), ("b", "1"), ("b", "2")), 3: (("", ""),)})
    assert _tree(ordered_turns(spark.createDataFrame([], SCHEMA))) == set()


def test_long_conversation(spark):
    turns = {1: tuple(("u", str(i % 7)) for i in range(3000)), 2: tuple(("u", str(i % 7)) for i in range(2990))}
    rows = [(c, i, r, t) for c, ts in turns.items() for i, (r, t) in enumerate(ts)]
    got = _tree(ordered_turns(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == 3001 and max(r[6] for r in got) == 2990


def test_trie_finds_exactly_its_beginnings():
    dice = random.Random(2)
    sequences = sorted({tuple(dice.randrange(1, 9) for _ in range(dice.randrange(5))) for _ in range(300)})
    trie = Trie([list(s) for s in sequences])
    known = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(trie.parent) == len(known)
    for _ in range(3000):
        s = tuple(dice.randrange(1, 10) for _ in range(dice.randrange(5)))
        path = trie.path(list(s))
        assert (path is not None) == (s in known)
        assert path is None or len(path) == len(s) + 1
