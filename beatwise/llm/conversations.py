"""Find how conversations share their beginnings: a tree with one node per distinct beginning.

A node tells how many conversations start with its turns, how many ways they go
on, and how much text is saved below it when every shared beginning is kept once.

Turns travel as digests. Conversations are sorted by them, so those with a common
beginning lie together, and are cut into shards of bounded size. Each shard packs
its beginnings into a double-array trie. Only the nodes on a shard's first and last
path can go on in another shard: their figures are merged afterwards, corrected for
what both neighbours have counted. All other nodes are final where they are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage

#: Turns that one trie holds, more only if a single conversation has more.
SHARD_TURNS = 100_000
#: Ids of equal conversations that travel as one row.
IDS_PER_ROW = 1024
#: Places that a family of children tries before it goes behind all others.
_TRIES = 16
_DIGEST = 32
_NODE = """key string, parent string, shared boolean, parent_shared boolean, depth long, conv_id long,
parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string,
start string, first array<struct<key: string, chars: long, total: long>>, last array<string>"""
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_RESULT = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` in order, each a digest of role and text and its length in code points.

    Takes conv_id, turn, role and text; other columns are ignored. A null turn
    comes first; a null role or text is empty. Rows with equal turns follow each
    other by role, then by the text's beginning, then by digest; repeated rows
    are turns of their own. Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    row = F.struct(
        "turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), digest.alias("digest"),
        F.length(text).cast("long").alias("chars"))
    grouped = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", row.alias("row")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    turns = F.transform("rows", lambda r: F.struct(r["digest"].alias("digest"), r["chars"].alias("chars")))
    return grouped.select("conv_id", turns.alias("turns"))


class Trie:
    """A double-array trie over sorted sequences of small codes from 1 up.

    The child of the node in slot s by code c lies in slot base[s] + c, and
    check[base[s] + c] is s. Nodes are numbered from the root down, so every
    parent has a smaller number than its children.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check, self.node = [0], [0], [0]
        self.parent, self.code, self.children = [-1], [0], [0]
        self._free = 1
        families = [(0, 0, 0, len(sequences))]
        for slot, depth, low, high in families:
            if low < high and len(sequences[low]) == depth:
                low += 1
            runs = []
            for i in range(low, high):
                code = sequences[i][depth]
                if not runs or runs[-1][0] != code:
                    runs.append((code, i))
            if not runs:
                continue
            base = self.base[slot] = self._place([code for code, _ in runs])
            above = self.node[slot]
            self.children[above] = len(runs)
            for k, (code, start) in enumerate(runs):
                child = base + code
                self.check[child], self.node[child] = slot, len(self.parent)
                self.parent.append(above)
                self.code.append(code)
                self.children.append(0)
                families.append((child, depth + 1, start, runs[k + 1][1] if k + 1 < len(runs) else high))

    def _place(self, codes: list[int]) -> int:
        """A base at which the slots of all ``codes`` are free; it may be negative, the slots never are."""
        check = self.check
        while self._free < len(check) and check[self._free] >= 0:
            self._free += 1
        low, high = min(codes), max(codes)
        slot = self._free
        for _ in range(_TRIES):
            if all(slot - low + c >= len(check) or check[slot - low + c] < 0 for c in codes):
                break
            slot += 1
        else:
            slot = len(check)
        more = slot - low + high + 1 - len(check)
        if more > 0:
            for cells, empty in ((check, -1), (self.base, 0), (self.node, -1)):
                cells.extend([empty] * more)
        return slot - low

    def path(self, codes: list[int]) -> list[int] | None:
        """The numbers of the nodes from the root along ``codes``; None if the trie has no such beginning."""
        slot, found = 0, [0]
        for code in codes:
            child = self.base[slot] + code
            if not 0 < child < len(self.check) or self.check[child] != slot:
                return None
            slot = child
            found.append(self.node[slot])
        return found


def _nodes(shard: list[tuple]) -> pa.RecordBatch:
    """The trie nodes of sorted (path, chars, number, smallest id, digest of the ids) rows, with this shard's figures."""
    code_of: dict[str, int] = {}
    size = {0: 0}
    sequences = []
    for path, chars, *_ in shard:
        digests = [path[i : i + _DIGEST] for i in range(0, len(path), _DIGEST)]
        sequences.append([code_of.setdefault(d, len(code_of) + 1) for d in digests])
        size.update(zip(sequences[-1], chars))
    trie = Trie(sequences)
    count = len(trie.parent)
    chars = [size[c] for c in trie.code]
    digest_of = ["", *code_of]
    keys, depth = ["root"], [0]
    for parent, code in zip(trie.parent[1:], trie.code[1:]):
        keys.append(hashlib.md5((keys[parent] + digest_of[code]).encode()).hexdigest())
        depth.append(depth[parent] + 1)

    number, least, ends = [0] * count, [None] * count, [None] * count
    paths = {}
    for i, (sequence, (_, _, n, smallest, digest)) in enumerate(zip(sequences, shard)):
        path = trie.path(sequence)
        number[path[-1]], least[path[-1]], ends[path[-1]] = n, smallest, digest
        if i in (0, len(shard) - 1):
            paths[i] = path
    leaves, saved = [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        leaves[node] += trie.children[node] == 0
        saved[node] += (number[node] - 1) * chars[node]
        above = trie.parent[node]
        if above >= 0:
            number[above] += number[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])

    first, last = paths[0], paths[len(shard) - 1]
    shared = {*first, *last}
    total, edge = 0, []
    for node in first:
        total += chars[node]
        edge.append({"key": keys[node], "chars": chars[node], "total": total})
    rest = [None] * (count - 1)
    above = trie.parent
    columns = [
        keys, [None, *(keys[p] for p in above[1:])], [n in shared for n in range(count)], [p in shared for p in above],
        depth, least, [None, *(least[p] for p in above[1:])], number, trie.children, leaves, saved, ends,
        [shard[0][0], *rest], [edge, *rest], [[keys[n] for n in last], *rest]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


_EDGE = pa.struct([("key", pa.string()), ("chars", pa.int64()), ("total", pa.int64())])
_SCHEMA = pa.schema(
    [("key", pa.string()), ("parent", pa.string()), ("shared", pa.bool_()), ("parent_shared", pa.bool_())]
    + [(c, pa.int64()) for c in ["depth", "conv_id", "parent_conv_id", *_SUMS]]
    + [("ends_sha256", pa.string()), ("start", pa.string()), ("first", pa.list_(_EDGE)), ("last", pa.list_(pa.string()))])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted sequences of a partition into shards and give out their nodes."""
    shard, turns = [], 0
    path, ids = None, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "n", "least", "ids"))):
            if row[0] == path:
                # More ids of the same conversation: the digest goes on, whatever their number.
                ids.update(b"," + row[4].encode())
                shard[-1][2] += row[2]
                continue
            if shard:
                shard[-1].append(ids.hexdigest())
            if turns >= SHARD_TURNS:
                yield _nodes(shard)
                shard, turns = [], 0
            path, ids = row[0], hashlib.sha256(row[4].encode())
            shard.append(list(row[:4]))
            turns += len(row[1]) + 1
    if shard:
        shard[-1].append(ids.hexdigest())
        yield _nodes(shard)


def _overlaps(nodes: DataFrame) -> DataFrame:
    """What neighbouring shards have both counted, as corrections of the nodes on their common path."""
    edges = nodes.where(F.col("first").isNotNull()).withColumn("before", F.lag("last").over(Window.orderBy("start")))
    same = F.zip_with(F.transform("first", lambda n: n["key"]), "before", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    common = F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")
    # A conversation that ends the shard before isn't a leaf if this shard goes on from it.
    goes_on = (F.size("before") == F.col("common")) & (F.size("first") > F.col("common"))
    both = edges.where(F.col("before").isNotNull()).withColumn("common", common).select(
        "common", goes_on.alias("goes_on"), F.element_at("first", F.col("common"))["total"].alias("total"),
        F.posexplode(F.slice("first", F.lit(1), F.col("common"))).alias("place", "node"))
    return both.select(
        F.col("node.key").alias("key"), F.lit(0).alias("n_convs"),
        F.when(F.col("place") + 1 < F.col("common"), -1).otherwise(0).alias("n_children"),
        F.when(F.col("goes_on"), -1).otherwise(0).alias("n_leaves"),
        (F.col("total") - F.col("node.total") + F.col("node.chars")).alias("saved_tokens"))


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """The tree of the beginnings of conversations (conv_id, turns as ``ordered_turns`` gives them).

    One row per distinct beginning, the empty one included:

    * conv_id, depth: the smallest conversation that begins so, and the number of turns;
    * parent_conv_id: conv_id of the beginning one turn shorter, null for the empty one;
    * n_convs, n_children: conversations that begin so, and distinct next turns;
    * n_leaves: beginnings from here on that no conversation goes on from;
    * saved_tokens: over all beginnings from here on, the length of the last turn for
      each conversation but one;
    * ends_sha256: SHA-256 of the ids of the conversations that end here, ascending,
      comma-joined (of nothing, if there are none).

    Ids are whole numbers, one row each. Without conversations there are no rows.
    The turns' digests of one conversation must fit in memory, their texts needn't.
    """
    rows = sequences.select(
        F.array_join(F.transform("turns", lambda t: t["digest"]), "").alias("path"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"),
        F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part"), F.col("conv_id").cast("long").alias("conv_id"))
    # A conversation that many repeat travels once for every stretch of ids.
    equal = rows.groupBy("path", "chars", "part").agg(F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        "path", "chars", "part", F.size("ids").alias("n"), F.col("ids")[0].alias("least"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    lined_up = cut_lineage(equal).repartitionByRange("path").sortWithinPartitions("path", "part")
    nodes = cut_lineage(lined_up.mapInArrow(_grow, _NODE))

    upper = nodes.where("shared").select("key", "parent", "depth", "conv_id", "ends_sha256", *_SUMS).unionByName(
        _overlaps(nodes), allowMissingColumns=True)
    upper = cut_lineage(upper.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in _SUMS)))
    own = nodes.where("not shared")
    parents = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = own.where("parent_shared").drop("parent_conv_id").select(*upper.columns).unionByName(upper).join(
        parents, "parent", "left")
    tree = own.where("not parent_shared").select(*_RESULT).unionByName(below.select(*_RESULT))
    return tree.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
