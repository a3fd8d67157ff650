"""A prefix trie of conversations, built from sorted neighbours.

A conversation is a path of turn digests. In the order of their paths, the
number of turns that neighbours have in common tells where they part. Union-find
over these common lengths, the longest first, builds the tree from below: every
merge of two groups makes or extends a branching node. Each partition of the
sorted paths does so on its own. Only what lies on its first and last path may
go on in other partitions: those nodes are contracted to a few totals and merged
with those of the partitions beside it, until one group is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadcast.session import ship_package
from roadcast.sources.workspace import written

TOKEN = 20  # bytes per turn in a path: a digest of role and text, then the text's length
PARTITION_PATHS = 100_000
MERGED_PARTITIONS = 64
IDS_PER_ROW = 500


def _longs(struct: T.StructType, *names: str) -> T.StructType:
    for name in names:
        struct.add(name, T.LongType())
    return struct


NODE = _longs(T.StructType().add("node", T.StringType()).add("parent", T.StringType()), "conv_id", "depth", "parent_conv_id",
              "n_convs", "n_children", "n_leaves", "saved_tokens").add("ends_sha256", T.StringType())
STEP = (_longs(T.StructType().add("path", T.BinaryType()), "part", "low", "n", "children", "leaves", "saved")
        .add("first", T.BooleanType()).add("ids", T.ArrayType(T.StringType())).add("result", NODE))
SCHEMA = to_arrow_schema(STEP)
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass(eq=False)
class Node:
    """A branching node or the end of a path, with totals over the subtrees that are complete.

    ``low`` is the smallest id below it, ``n`` the number of conversations, ``ids``
    those that end here. ``parent`` is the next such node above, any number of
    turns higher up. An ``open`` node may go on in other partitions.
    """
    path: bytes
    low: int = 2**63 - 1
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ids: list[int] = field(default_factory=list)
    parent: Node | None = None
    open: bool = False

    @property
    def depth(self) -> int:
        return len(self.path) // TOKEN

    def add(self, low: int, n: int, children: int, leaves: int, saved: int) -> None:
        self.low = min(self.low, low)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def repeated(self, depth: int) -> int:
        """Code points of the turn at this depth that all conversations but one repeat."""
        return (self.n - 1) * int.from_bytes(self.path[depth * TOKEN - 4:depth * TOKEN], "big") if depth else 0


def _common_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths share at their beginning."""
    low, high = 0, min(len(a), len(b)) // TOKEN
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TOKEN] == b[:middle * TOKEN]:
            low = middle
        else:
            high = middle - 1
    return low


def tree(ends: list[Node]) -> list[Node]:
    """All nodes over the sorted, different paths of ``ends``, the deepest first, with their parents set."""
    nodes = list(ends)
    group = list(range(len(ends)))
    top = list(ends)

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    common = [0] + [_common_turns(a.path, b.path) for a, b in zip(ends, ends[1:])]
    for right in sorted(range(1, len(ends)), key=lambda i: -common[i]):
        a, b = find(right - 1), find(right)
        if top[a].depth > common[right]:
            nodes.append(Node(top[a].path[:common[right] * TOKEN]))
            top[a].parent = nodes[-1]
            top[a] = nodes[-1]
        top[b].parent = top[a]
        group[b] = a
    return sorted(nodes, key=lambda node: -node.depth)


def _name(path: bytes) -> str:
    return hashlib.md5(path).hexdigest()


def finished(ends: list[Node], first: Node | None) -> Iterator[dict]:
    """Results of the nodes that are complete, and entries for the others, to be merged with those of other partitions.

    ``first`` ends the smallest path of a conversation among them. The nodes on it
    and on the largest one are open; without ``first``, in the last merge, all are
    complete. Results name their node or its parent where rows of other merges
    have to be joined to them.
    """
    nodes = tree(ends)
    for node in (first, ends[-1]) if first else ():
        while node is not None and not node.open:
            node.open = True
            node = node.parent
    for node in nodes:  # children come before their parents
        if node.open:
            continue
        node.leaves += node.children == 0
        node.saved += node.repeated(node.depth)
        if node.parent:
            between = sum(map(node.repeated, range(node.parent.depth + 1, node.depth)))
            node.parent.add(node.low, node.n, 1, node.leaves, node.saved + between)
    for node in nodes:
        if node.open:
            if node.n:
                ids = [",".join(map(str, node.ids[i:i + IDS_PER_ROW])) for i in range(0, len(node.ids), IDS_PER_ROW)]
                yield {"path": node.path, "low": node.low, "n": node.n, "children": node.children, "leaves": node.leaves,
                       "saved": node.saved, "first": node is first, "ids": ids}
            continue
        top, saved = node.parent.depth + 1 if node.parent else 0, node.saved
        for depth in range(node.depth, top - 1, -1):  # the node, then those above it that have no other child
            own = depth == node.depth
            result = {"conv_id": node.low, "depth": depth, "parent_conv_id": node.low, "n_convs": node.n,
                      "n_children": node.children if own else 1, "n_leaves": node.leaves, "saved_tokens": saved,
                      "ends_sha256": NO_ENDS}
            if own:
                result["ends_sha256"] = hashlib.sha256(",".join(map(str, node.ids)).encode()).hexdigest()
                result["node"] = None if node.ids else _name(node.path)
            if depth == top:
                result["parent_conv_id"] = node.parent.low if node.parent and not node.parent.open else None
                result["parent"] = _name(node.parent.path) if node.parent and node.parent.open else None
            yield {"result": result}
            saved += node.repeated(depth - 1)


def _batches(rows: Iterator[dict], part: int) -> Iterator[pa.RecordBatch]:
    while held := [{"part": part} | row for row in islice(rows, 5000)]:
        yield pa.RecordBatch.from_pylist(held, SCHEMA)


def _partition_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of one partition of conversations, sorted by path and id."""
    ends: list[Node] = []
    for batch in batches:
        for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if not ends or ends[-1].path != path:
                ends.append(Node(path))
            ends[-1].add(conv_id, 1, 0, 0, 0)
            ends[-1].ids.append(conv_id)
    if ends:
        yield from _batches(finished(ends, ends[0]), TaskContext.get().partitionId())


def _merged_tree(last: bool):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ends: list[Node] = []
        smallest = None
        for row in sorted(table.to_pylist(), key=lambda row: (row["path"], row["part"])):
            if not ends or ends[-1].path != row["path"]:
                ends.append(Node(row["path"]))
            ends[-1].add(*[row[name] for name in ("low", "n", "children", "leaves", "saved")])
            if row["first"] and smallest is None:
                smallest = ends[-1]
        return pa.Table.from_batches(_batches(finished(ends, None if last else smallest), key[0].as_py()), SCHEMA)

    return run


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and the digest of its joined ids, which come in order, however many there are."""
    name, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == name:
                digest.update(b",")
            else:
                done.append((name, digest))
                name, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        done = [(n, d.hexdigest()) for n, d in done if n is not None]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], ["node", "ends"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["node", "ends"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path: a digest of role and text and the text's length for every turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    token = F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                     F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", token.alias("token")))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.token", "")).alias("path")))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of all conversations' turns.

    ``turns`` has conv_id, position, role and text; turns of equal position come
    in the order of their digests, and a row without position only says that the
    conversation exists. Rows without conv_id are left out; null roles and texts
    are empty. No conversations give no nodes.

    A node is a sequence of first turns (role, text) that conversations share,
    the root that of none. conv_id is the smallest of its n_convs members,
    parent_conv_id that of its parent (root: null); n_leaves and saved_tokens
    cover its subtree, itself included: the nodes without children, and the code
    points that all members but one repeat. ends_sha256 is the digest of the
    ids, ascending and joined by commas, of the conversations that end there.
    """
    ship_package(turns.sparkSession)
    paths = written(conversation_paths(turns), "conversation-paths")
    parts = 1 + paths.count() // PARTITION_PATHS
    step = written(paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_partition_tree, STEP), "partition-tries")
    ends = (step.where("ids is not null").select(F.md5("path").alias("node"), "part", F.posexplode("ids").alias("place", "ids"))
            .repartition("node").sortWithinPartitions("node", "part", "place").mapInArrow(_ends_digests, "node string, ends string"))
    results = step.where("result is not null").select("result.*")
    while (highest := step.where("path is not null").agg(F.max("part")).first()[0]) is not None:
        merged = F.floor(F.col("part") / MERGED_PARTITIONS).cast("long")
        step = written(step.where("path is not null").drop("ids", "result").groupBy(merged.alias("merged")).applyInArrow(
            _merged_tree(highest < MERGED_PARTITIONS), STEP), "merged-tries")
        results = results.unionByName(step.where("result is not null").select("result.*"))
    # Nodes that were open have ends and children in other merges; all others are complete.
    loose = "node is not null or parent is not null"
    above = results.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    joined = (results.where(loose).join(above, "parent", "left").join(ends, "node", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
              .withColumn("ends_sha256", F.coalesce("ends", "ends_sha256")).select(results.columns))
    return results.where(f"not ({loose})").unionByName(joined).drop("node", "parent")
