"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's sketch holds the smallest hashes of its word shingles. Runs of neighbouring values are the keys of
inverted lists: documents that are alike share many runs, documents that share a passage share few. Documents of a
list whose sketches promise enough overlap belong to one family: each member is first compared with the list's most
central documents, then the families that a list still spans with each other. Every text of a family is then sent to
one place, where full shingle sets decide which documents are linked. No step puts out more links than it has documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from beatwise.llm.words import SPACED, Words, pieces, shingles, split_words
from beatwise.operators.components import connected_components
from beatwise.operators.lineage import cut_lineage

#: Values in a sketch.
SKETCH = 64
#: Neighbouring values in a key. Two sets with a similarity of 0.8 and 16 values or more between them always share a
#: run of 4 when sketched whole, and miss one with a chance under one in a million when only 64 values are kept.
#: Smaller sets share a run of 2, and sets under 4 values are alike only when equal.
RUN, SHORT_RUN, SMALL_SET, EQUAL_ONLY = 4, 2, 20, 4
#: The least similarity for which this holds.
LEAST_THRESHOLD = 0.8
#: The chance that the sketches of two sets at the threshold share too few values to be compared in full.
LOSS = 1e-6
#: Documents of each list or large family that all its members are compared with first; sketches on each side that are
#: compared at a time; shingles that are compared in one place.
CENTRES, BLOCK, PLACE = 3, 500, 500_000
#: Entries of a table of sets by values, and bytes of text, that a comparison holds at a time. They take 8 MB each, or
#: little more, however many sets or texts there are.
CELLS, TEXT_BYTES = 2_000_000, 250_000
#: Documents that are listed for every task by a number each, so that no other texts are shuffled. Of more documents,
#: the texts are found by a shuffle of all.
MOST_LISTED = 5_000_000


def _sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingles, sorted; a text of fewer words is one shingle, an empty one has none."""
    hashes = words.hashes()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield np.unique(shingles(hashes[a:b], min(size, b - a))) if b > a else hashes[:0]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.uint32).view(np.int32)))


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """(id, n_shingles, same, sketch) per document; equal shingle sets have equal `same`, null if empty.

    A sketch keeps its values' order but only their lower 32 bits, which tell two documents' values apart well enough.
    """
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = own.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, most=TEXT_BYTES):
                sets = list(_sets(split_words(part.column("text"), SPACED, lower=True), size))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    _lists([s[:SKETCH] for s in sets]),
                ], ["id", "n_shingles", "same", "sketch"])

    return own.mapInArrow(run, f"id {kind}, n_shingles long, same binary, sketch array<int>")


def _runs(sketch: Column) -> Column:
    """A hash for each run of neighbouring values."""
    of = lambda n: F.transform(F.sequence(F.lit(1), F.size(sketch) - (n - 1)), lambda i: F.xxhash64(F.slice(sketch, i, n)))
    return F.when(F.size(sketch) >= SMALL_SET, of(RUN)).when(
        F.size(sketch) >= EQUAL_ONLY, F.concat(of(RUN), of(SHORT_RUN)))


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """(run, id, members) for every run that several documents hold."""
    entries = sketches.select("id", F.explode(F.array_distinct(_runs(F.col("sketch")))).alias("run"))
    lists = entries.groupBy("run").agg(F.count("*").alias("members")).where("members > 1")
    return entries.join(lists, "run")


def candidates(shared: DataFrame) -> DataFrame:
    """Distinct pairs (id, centre): members of an inverted list and that list's most central documents.

    A document is central if its runs are common, as those of the original are among its edited copies. Every list
    gives at most CENTRES pairs per member, however long it is.
    """
    central = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    weighted = shared.join(central, "id")
    first = Window.partitionBy("run").orderBy(F.desc("weight"), "id")
    centres = weighted.select("run", F.col("id").alias("centre"), F.row_number().over(first).alias("rank")).where(
        F.col("rank") <= CENTRES)
    pairs = shared.join(centres, "run").where("id != centre")
    return pairs.select(F.greatest("id", "centre").alias("id"), F.least("id", "centre").alias("centre")).distinct()


@lru_cache(maxsize=None)
def least_common(threshold: float) -> np.ndarray:
    """For each size of a sketch the fewest values that two sets at the threshold share, but for a chance of LOSS."""
    least = np.zeros(SKETCH + 1, np.int64)
    for n in range(1, SKETCH + 1):
        below = 0.0
        for k in range(n + 1):
            below += math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            if below > LOSS:
                least[n] = k
                break
    return least


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    values = np.intersect1d(*flat)
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(1, CELLS // max(out.shape))
    for start in range(0, len(values), width):
        columns, held = values[start : start + width], []
        for own, rows, count in zip(flat, owner, out.shape):
            at = np.minimum(np.searchsorted(columns, own), len(columns) - 1)
            hit = columns[at] == own
            held.append(np.zeros((count, len(columns)), np.float32))
            held[-1][rows[hit], at[hit]] = 1
        out += held[0] @ held[1].T
    return out


def remaining(shared: DataFrame, sketches: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id, centre) that join different groups of a list, if their sketches promise enough overlap.

    `groups` has (id, component) for documents that are joined already. Members outside a list's largest group are
    compared with all its members, in blocks; each block gives only as many pairs as it joins groups.
    """
    # In shorter lists every pair holds a centre.
    placed = shared.where(F.col("members") > CENTRES + 1).join(groups, "id", "left").select(
        "run", "id", "members", F.coalesce("component", "id").alias("component"))
    lists = placed.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("largest"))
    opened = placed.join(lists, "run").where("largest < members").join(sketches.select("id", "sketch"), "id")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    every, outside = blocks(F.col("members")), blocks(F.col("members") - F.col("largest"))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    kept = ["run", "id", "component", "sketch"]
    left = opened.where("component != main").select(*kept, F.lit(True).alias("left"), own(outside).alias("i"), numbers(every).alias("j"))
    right = opened.select(*kept, F.lit(False).alias("left"), own(every).alias("j"), numbers(outside).alias("i"))
    least = least_common(threshold)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side, column = table.column("left").to_numpy(), table.column("id")
        a, b = np.flatnonzero(side), np.flatnonzero(~side)
        pairs = []
        if len(a) and len(b):
            lists = table.column("sketch").combine_chunks()
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy()
            sets = [values[x:y] for x, y in zip(ends[:-1], ends[1:])]
            size = np.diff(ends)
            enough = _common([sets[x] for x in a], [sets[x] for x in b]) >= least[np.maximum.outer(size[a], size[b])]
            _, group = np.unique(table.column("component").to_numpy(), return_inverse=True)
            for x, near in zip(a.tolist(), enough):
                near = b[near]
                found, first = np.unique(group[near], return_index=True)
                joined = found != group[x]
                if joined.any():
                    pairs += [(x, y) for y in near[first[joined]].tolist()]
                    group[np.isin(group, found)] = group[x]
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"id": column.take(pa.array(left)), "centre": column.take(pa.array(right))})

    kind = shared.schema["id"].dataType.simpleString()
    found = left.unionByName(right).groupBy("run", "i", "j").applyInArrow(compare, f"id {kind}, centre {kind}")
    return found.select(F.greatest("id", "centre").alias("id"), F.least("id", "centre").alias("centre")).distinct()


def promising(a: Column, b: Column, threshold: float) -> Column:
    """Whether two sketches share enough values for their sets to be compared in full."""
    least = F.array(*(F.lit(int(n)) for n in least_common(threshold)))
    return F.size(F.array_intersect(a, b)) >= F.get(least, F.greatest(F.size(a), F.size(b)))


def _linked(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    size, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    for start in range(0, len(sets), BLOCK):
        common = _common(sets[start : start + BLOCK], sets[start:]).astype(np.int64)
        union = np.add.outer(size[start : start + BLOCK], size[start:]) - common
        for near in (common > 0) & (100 * common >= share * union):
            found = np.unique(group[start:][near])
            if len(found) > 1:
                group[np.isin(group, found)] = found[0]
    return group


def _links(members: DataFrame, docs: DataFrame, threshold: float, size: int) -> DataFrame:
    """(src, dst) that join the linked documents of each family; `members` has (place, component, id)."""
    kind, share = docs.schema["id"].dataType.simpleString(), round(threshold * 100)

    def run(table: pa.Table) -> pa.Table:
        sets = []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in pieces(batch, most=TEXT_BYTES):
                sets += _sets(split_words(part.column("text"), SPACED, lower=True), size)
        _, family = np.unique(table.column("component").to_numpy(), return_inverse=True)
        order = np.argsort(family, kind="stable")
        src, dst = [], []
        for own in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            first = own[_linked([sets[i] for i in own], share)]
            src.append(own[first != own])
            dst.append(first[first != own])
        ids = table.column("id")
        return pa.table({"src": ids.take(pa.array(np.concatenate(src))), "dst": ids.take(pa.array(np.concatenate(dst)))})

    return members.join(docs, "id").select("place", "component", "id", "text").groupBy("place").applyInArrow(
        run, f"src {kind}, dst {kind}")


def _texts_of(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `members` may need."""
    if members.count() > MOST_LISTED:
        return docs
    listed = members.select(F.xxhash64("id").alias("listed")).distinct()
    return docs.join(F.broadcast(listed), F.xxhash64(docs["id"]) == listed["listed"], "left_semi")


def confirm(families: DataFrame, docs: DataFrame, threshold: float, size: int = 3) -> DataFrame:
    """(id, component) for documents whose full shingle sets have a Jaccard similarity of `threshold` or more.

    `families` has (id, component, n_shingles, weight) and `docs` (id, text). Small families share places. A large one is
    dealt over several, its documents of most weight going to each; only if that leaves it in several groups are
    those outside the largest group compared with all others.
    """
    parts = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PLACE).alias("parts"))
    dealt = cut_lineage(families.join(parts, "component"))
    docs = _texts_of(dealt, docs)
    small, large = dealt.where("parts = 1"), dealt.where("parts > 1")
    places = math.ceil((small.agg(F.sum("n_shingles")).first()[0] or 1) / PLACE)
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    place = lambda *own: F.concat_ws("/", *own).alias("place")
    order = Window.partitionBy("component").orderBy(F.desc("weight"), "id")
    central = large.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CENTRES)
    first = small.select(place(F.pmod(F.xxhash64("component"), F.lit(places))), "component", "id").unionByName(
        large.select("component", "id", part(F.col("parts")).alias("part")).union(
            central.select("component", "id", every(F.col("parts")))).distinct().select(
            place("component", "part"), "component", "id"))
    links = cut_lineage(_links(first, docs, threshold, size))
    groups = _join_groups(links)
    if not large.take(1):
        return groups
    placed = large.join(groups.withColumnRenamed("component", "own"), "id", "left").withColumn("own", F.coalesce("own", "id"))
    sizes = placed.groupBy("component", "own").agg(F.sum("n_shingles").alias("n"))
    main = sizes.groupBy("component").agg(F.max_by("own", F.struct("n", "own")).alias("main"),
                                          F.ceil((F.sum("n") - F.max("n")) / PLACE).alias("outer")).where("outer > 0")
    opened = placed.join(main, "component")
    pairs = opened.where("own != main").select("component", "id", part(F.col("outer")).alias("i"), every(F.col("parts")).alias("j")).union(
        opened.select("component", "id", every(F.col("outer")), part(F.col("parts")))).distinct()
    more = cut_lineage(_links(pairs.select(place("component", "i", "j"), "component", "id"), docs, threshold, size))
    return _join_groups(links.union(more)) if more.take(1) else groups


def _join_groups(links: DataFrame) -> DataFrame:
    linked = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    return cut_lineage(connected_components(linked, links))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.85,
                    size: int = 3) -> DataFrame:
    """One row per row of `docs`: key, n_shingles, and component_id, the smallest key among all it is linked with.

    Words are lower-cased (A-Z) and parted by white space. Texts that are null or without words are linked with
    nothing; rows that share a key count as one document, and a null key is a group of its own. A `threshold` under
    0.8 is an error, as such documents may share no key.
    """
    if threshold < LEAST_THRESHOLD:
        raise ValueError(f"threshold must be {LEAST_THRESHOLD} or more, not {threshold}")
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = cut_lineage(sketch(own, "id", "text", size))
    # Equal sets are one class, so that very many copies meet in one count and not in pairs.
    classes = cut_lineage(sketches.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("first")))
    chosen = cut_lineage(sketches.join(classes.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi"))
    shared = cut_lineage(inverted_lists(chosen))
    pairs = candidates(shared)
    brief = chosen.groupBy("id").agg(F.first("sketch").alias("sketch"))
    likely = cut_lineage(pairs.join(brief, "id").join(
        brief.select(F.col("id").alias("centre"), F.col("sketch").alias("other")), "centre").where(
        promising(F.col("sketch"), F.col("other"), threshold)).select(F.col("id").alias("src"), F.col("centre").alias("dst")))
    families = _join_groups(likely)
    more = cut_lineage(remaining(shared, brief, families, threshold))
    if more.take(1):
        families = _join_groups(families.select(F.col("id").alias("src"), F.col("component").alias("dst")).union(more))
    weights = likely.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("weight"))
    lengths = chosen.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    groups = confirm(families.join(lengths, "id").join(weights, "id", "left"), own, threshold, size)
    rooted = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "same", F.coalesce("component", "first").alias("component"))
    return sketches.join(rooted, "same", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.85, size: int = 3) -> DataFrame:
    """The rows of `docs` whose key is the smallest of their group, unchanged."""
    found = near_duplicates(docs, key, text, threshold, size)
    gone = cut_lineage(found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_gone")).distinct())
    if isinstance(docs.schema[key].dataType, NumericType) and gone.count() <= MOST_LISTED:
        gone = F.broadcast(gone)
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")
