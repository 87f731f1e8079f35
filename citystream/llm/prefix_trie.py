"""Prefix trie of conversations: the openings they share, and the text that sharing them saves.

A node stands for the first turns of some conversations.  Tasks insert their
conversations into compacted tries, which they keep bounded; what they found
per node is then added up over all tasks, so no key gathers in one place.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citystream.operators.components import stored

HELD_TURNS = 1 << 18  # turns that a task's trie holds before its nodes are passed on
BLOCK = 4096  # conversation ids that are joined to one text together
NOBODY = (1 << 63) - 1  # stands for a null conversation id, after all others
START = bytes(16)
NODE = "node binary, parent binary, depth long, chars long, conv long, first long, second long"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Edge:
    """A node of the compacted trie with the turns that lead to it from its parent."""
    __slots__ = ("path", "chars", "depth", "parent", "conv", "first", "second")

    def __init__(self, path: list[bytes], chars: list[int], depth: int, parent: Edge | None):
        self.path, self.chars, self.depth, self.parent = path, chars, depth, parent
        self.conv, self.first, self.second = NOBODY, 0, 0


class Trie:
    """A z-fast trie: edges are hashed by the digest at the two-fattest depth of each.

    ``path[d]`` is the digest of a conversation's first ``d`` turns.
    """

    def __init__(self) -> None:
        self.root = Edge([START], [0], 0, None)
        self.edges, self.handles, self.names, self.held = [self.root], {}, {}, 0

    def hang(self, edge: Edge) -> None:
        above = edge.parent.depth
        self.handles[edge.path[two_fattest(above, edge.depth)]] = edge
        self.names[edge.path[above + 1]] = edge

    def exit(self, path: list[bytes]) -> Edge:
        """The edge on which ``path`` leaves the trie, by binary search over the depths of handles."""
        edge, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = two_fattest(low, high)
            hit = self.handles.get(path[at])
            if hit is None:
                high = at - 1
            elif hit.depth < len(path) and path[hit.depth] == hit.path[hit.depth]:
                edge, low = hit, hit.depth
            else:
                return hit
        return self.names.get(path[edge.depth + 1], edge) if edge.depth + 1 < len(path) else edge

    def add(self, path: list[bytes], chars: list[int], conv: int, first: int, second: int) -> None:
        edge = self.exit(path)
        above = edge.parent.depth if edge.parent else 0
        both = range(above, min(edge.depth, len(path) - 1) + 1)
        shared = above + bisect_left(both, True, key=lambda d: path[d] != edge.path[d]) - 1
        if shared < edge.depth:
            fork = Edge(edge.path, edge.chars, shared, edge.parent)
            del self.handles[edge.path[two_fattest(above, edge.depth)]]
            edge.parent = fork
            self.hang(fork)
            self.hang(edge)
            self.edges.append(fork)
            edge = fork
        if shared < len(path) - 1:
            edge = Edge(path, chars, len(path) - 1, edge)
            self.hang(edge)
            self.edges.append(edge)
            self.held += len(path)
        edge.conv, edge.first, edge.second = min(edge.conv, conv), edge.first + first, edge.second + second

    def nodes(self) -> Iterator[tuple]:
        """One row per depth of every edge, with the totals of all conversations below it."""
        for edge in sorted(self.edges, key=lambda e: -e.depth):
            up, totals = edge.parent, (edge.conv, edge.first, edge.second)
            if up is None:
                yield START, None, 0, 0, *totals
                continue
            up.conv, up.first, up.second = min(up.conv, edge.conv), up.first + edge.first, up.second + edge.second
            for d in range(up.depth + 1, edge.depth + 1):
                yield edge.path[d], edge.path[d - 1], d, edge.chars[d], *totals


def _insert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[
        (c, pa.int64()) for c in ("depth", "chars", "conv", "first", "second")]])

    def rows(trie: Trie) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*trie.nodes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    trie, some = Trie(), False
    for batch in batches:
        for turns, chars, conv, first, second in zip(*(batch.column(c).to_pylist() for c in (
                "turns", "chars", "conv", "first", "second"))):
            path = [START]
            for turn in turns:
                path.append(hashlib.md5(path[-1] + turn).digest())
            trie.add(path, [0, *chars], conv, first, second)
            some = True
            if trie.held > HELD_TURNS:
                yield from rows(trie)
                trie, some = Trie(), False
    if some:
        yield from rows(trie)


def _node_totals(paths: DataFrame) -> DataFrame:
    """Per node: the smallest conversation and the sums of ``first`` and ``second`` over all that pass it."""
    found = paths.select("turns", "chars", "conv", "first", "second").mapInArrow(_insert, NODE)
    return (found.groupBy("node", "parent", "depth", "chars")
            .agg(F.min("conv").alias("conv"), F.sum("first").alias("first"), F.sum("second").alias("second")))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation with the digests and lengths of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NOBODY)).alias("conv")
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"),
                    F.length(text).cast("long").alias("chars"))
    rows = turns.select(conv, turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv, F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    said = F.sort_array(F.collect_list("said"))  # leaves out the null of a conversation without turns
    return (rows.groupBy("conv").agg(said.alias("said"))
            .select("conv", F.col("said.said").alias("turns"), F.col("said.chars").alias("chars")))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the ids of each node, read in order, piece by piece."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                          "ends_sha256": pa.array([digest.hexdigest()])})


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their ids, ascending and comma-joined."""
    def step(so_far: Column, turn: Column) -> Column:
        return F.unhex(F.md5(F.concat(so_far, turn)))
    ends = paths.filter(F.col("conv") != NOBODY).select(
        F.aggregate("turns", F.lit(START), step).alias("node"), "conv", F.floor(F.col("conv") / BLOCK).alias("block"))
    return (ends.groupBy("node", "block").agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_joined_ids, "node binary, ends_sha256 string"))


def _with_parent_conv(nodes: DataFrame) -> DataFrame:
    """Adds the conversation that names the parent.

    Parents with over a thousandth of all nodes as children, at most a
    thousand of them, are broadcast; no other key is that large.
    """
    many = nodes.count() // 1000
    names = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), "n_children")
    hot = F.broadcast(names.filter(F.col("n_children") > many).drop("n_children"))
    rest = nodes.join(hot, "parent", "left_anti").join(names.drop("n_children"), "parent", "left")
    return nodes.join(hot, "parent").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (role and text of the first turns) of the conversations.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored.
    ``conversations`` may name ids that take part even without turns.  Turns
    are ordered by number, null first, and repeated numbers by content; a
    null role or text is empty.  Rows without an id are one conversation,
    which names a node only where no other does and is missing in
    ``ends_sha256``.  Without conversations there are no rows.  The digests
    of one conversation's turns, not its texts, must fit a task.

    ``conv_id`` is the smallest conversation with the opening and ``depth``
    its turns; ``n_leaves`` counts openings below it that none continues.
    ``saved_chars`` is the text below it, itself included, that a store or
    cache keeping each node once need not repeat.
    """
    paths = stored(_paths(turns, conversations), "conversation_paths")
    counted = stored(_node_totals(paths.withColumns({"first": F.lit(1).cast("long"), "second": F.lit(0).cast("long")})),
                     "conversation_nodes").withColumnRenamed("first", "n_convs").drop("second")
    children = counted.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    # Each node belongs to the smallest conversation that passes it, and the nodes of one conversation follow
    # each other to its end.  So a subtree holds the nodes of its conversations, but for those above its top.
    above = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(counted.join(children, "node", "left").fillna(0, "n_children")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
                   .withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))), "conversation_trie")
    own = (nodes.groupBy("conv").agg(F.sum("saved").alias("first"), F.count_if(F.col("n_children") == 0).alias("second")))
    below = _node_totals(paths.join(own.filter("first > 0 or second > 0"), "conv")).select("node", "first", "second")
    name = lambda c: F.nullif(F.col(c), F.lit(NOBODY))
    return (_with_parent_conv(nodes).join(below, "node", "left").join(_ends(paths), "node", "left")
            .select(name("conv").alias("conv_id"), "depth", name("parent_conv").alias("parent_conv_id"), "n_convs",
                    "n_children", F.col("second").alias("n_leaves"),
                    (F.coalesce("first", F.lit(0)) - F.col("above")).alias("saved_chars"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
