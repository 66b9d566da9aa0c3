"""The trie of conversations: every distinct beginning once, with who shares it.

Conversations that start alike can share their encoded prefixes. The trie has a node for each
distinct sequence of first turns and says how many conversations pass it, how many ways it
goes on, and how many bytes are saved below it when shared turns are stored once.

Each turn becomes a digest and each conversation the sequence of its digests. Sorted, the
conversations that share a beginning stand side by side, and the number of turns that two
neighbours have in common is an edge between them. Union-find joins neighbours in descending
order of these edges; every join makes the node at which the two part.

A part of the sorted conversations finds all nodes that lie inside it. What may go on in the
next part is contracted to at most two nodes for each depth, and these few are joined in the
same way across the parts' boundaries. So a beginning that all conversations share is spread
over all tasks, and no step holds more than one batch of conversations besides the open nodes.

Turns are ordered by number (null first), equal numbers by digest. Null roles and texts count
as empty, repeated rows are turns of their own, rows without a conversation id are left out.
Conversations without turns end at the root. No conversations give no nodes. The digests of
one conversation, 16 bytes a turn, must fit into one row; its texts need not. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.operators.sizing import broadcast_if_bounded
from textscreen.session import materialize

DIGEST = 16  # bytes for each turn
BUNDLE = 500  # parts whose open nodes are joined in one task

#: A finished run of nodes from depth ``above + 1`` to ``depth`` with the same conversations, or
#: (with ``place``) a node that is still open. ``upto`` are the bytes of the first turns.
_ROW = ("conv_id bigint, above int, depth int, n_convs bigint, n_leaves bigint, below bigint, n_children bigint, ends string, "
        "upto array<bigint>, parent bigint, parent_key binary, node_key binary, path binary, part bigint, place bigint")


class _Run(NamedTuple):
    conv_id: int
    above: int
    depth: int
    n_convs: int
    n_leaves: int
    below: int
    n_children: int
    ends: str | None
    upto: list[int] | None
    node_key: bytes | None

    def row(self, parent: int | None = None, parent_key: bytes | None = None) -> tuple:
        return (*self[:-1], parent, parent_key, self.node_key, None, None, None)


@dataclass(slots=True)
class _Node:
    path: bytes
    upto: list[int]
    conv_id: int
    n_convs: int
    ends: str | None = None
    n_leaves: int = 0
    below: int = 0  # bytes saved in the subtrees of the children
    n_children: int = 0
    awaited: bool = False  # children were given out before the node was complete
    children: list[_Run] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.path) // DIGEST

    @property
    def key(self) -> bytes:
        return hashlib.md5(self.path).digest()

    def finish(self, above: int, rows: list[tuple]) -> _Run:
        """The node and the chain above it; its children learn their parent."""
        rows.extend(c.row(parent=self.conv_id) for c in self.children)
        upto = [self.upto[max(d, 0)] for d in range(above, self.depth + 1)] if self.n_convs > 1 else None
        return _Run(self.conv_id, above, self.depth, self.n_convs, self.n_leaves or 1, self.below, self.n_children,
                    self.ends, upto, self.key if self.awaited else None)

    def adopt(self, child: _Node, rows: list[tuple]) -> None:
        """A deeper node goes below this one."""
        run = child.finish(self.depth, rows)
        self.children.append(run)
        self.n_children += 1
        self.n_leaves += run.n_leaves
        self.below += run.below + (run.n_convs - 1) * (child.upto[-1] - self.upto[-1])
        self._count(child)

    def absorb(self, same: _Node) -> None:
        """Another part of this very node."""
        self.n_children += same.n_children
        self.n_leaves += same.n_leaves
        self.below += same.below
        self.ends = self.ends or same.ends
        self.awaited |= same.awaited
        few, many = sorted((self.children, same.children), key=len)
        many.extend(few)
        self.children = many
        self._count(same)

    def _count(self, other: _Node) -> None:
        self.n_convs += other.n_convs
        self.conv_id = min(self.conv_id, other.conv_id)


def _common_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _join(a: _Node, b: _Node, depth: int, rows: list[tuple]) -> _Node:
    """The node at ``depth`` that holds both neighbours."""
    if a.depth == depth == b.depth:
        a.absorb(b)
        return a
    if a.depth == depth:
        node, deeper = a, [b]
    elif b.depth == depth:
        node, deeper = b, [a]
    else:
        node, deeper = _Node(a.path[:depth * DIGEST], a.upto[:depth + 1], a.conv_id, 0), [a, b]
    for child in deeper:
        node.adopt(child, rows)
    return node


def _contract(nodes: list[_Node], whole: bool) -> tuple[list[tuple], list[_Node]]:
    """Join sorted neighbours as far as they are known: finished rows, and the nodes left open.

    Unless the nodes are the ``whole`` trie, both ends may go on at any depth. Two neighbours
    join once nothing beside them shares more turns with them than they do with each other.
    """
    rows: list[tuple] = []
    edges = [_common_turns(a.path, b.path) for a, b in zip(nodes, nodes[1:])]
    outside = -1 if whole else inf
    depths = [outside, *edges, outside]  # depths[i] lies left of node i
    root, end = list(range(len(nodes))), list(range(1, len(nodes) + 1))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in sorted(range(1, len(nodes)), key=lambda i: -depths[i]):
        left = find(i - 1)  # a group is known by its first node
        if max(depths[left], depths[end[i]]) <= depths[i]:
            nodes[left] = _join(nodes[left], nodes[i], depths[i], rows)
            root[i], end[left] = left, end[i]
    left_open = [nodes[i] for i in range(len(nodes)) if root[i] == i]
    if whole:
        rows.extend(node.finish(-1, rows).row() for node in left_open)
        return rows, []
    for node in left_open:
        if node.children:
            rows.extend(c.row(parent_key=node.key) for c in node.children)
            node.children, node.awaited = [], True
    return rows, left_open


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _ROW.split(", ")], dtype=object)


def _open_rows(nodes: list[_Node], part: int) -> list[tuple]:
    return [(n.conv_id, None, None, n.n_convs, n.n_leaves, n.below, n.n_children, n.ends, n.upto, None, None,
             b"" if n.awaited else None, n.path, part, place) for place, n in enumerate(nodes)]


def _first_forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nodes: list[_Node] = []
    for batch in batches:
        for path, sizes, conv_id, n_convs, ends in zip(*(batch[c] for c in ("path", "sizes", "conv_id", "n_convs", "ends"))):
            upto = [0]
            for size in sizes:
                upto.append(upto[-1] + int(size))
            nodes.append(_Node(bytes(path), upto, conv_id, n_convs, ends))
        rows, nodes = _contract(nodes, whole=False)
        yield _frame(rows)
    yield _frame(_open_rows(nodes, TaskContext.get().partitionId()))


def _merge_forests(frame: pd.DataFrame, whole: bool) -> pd.DataFrame:
    ordered = frame.sort_values(["part", "place"])
    nodes = [_Node(bytes(r.path), [int(v) for v in r.upto], r.conv_id, r.n_convs, r.ends, r.n_leaves, r.below, r.n_children,
                   r.node_key is not None) for r in ordered.itertuples()]
    rows, nodes = _contract(nodes, whole)
    return _frame(rows + _open_rows(nodes, int(ordered["part"].iloc[0]) // BUNDLE if len(ordered) else 0))


def _merge_some(frame: pd.DataFrame) -> pd.DataFrame:
    return _merge_forests(frame, whole=False)


def _merge_whole(frame: pd.DataFrame) -> pd.DataFrame:
    return _merge_forests(frame, whole=True)


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of the ids of each sorted run of equal keys, however long the run."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in groupby(zip(batch["key"], batch["conv_id"]), key=lambda r: bytes(r[0])):
            joined = ",".join(str(i) for _, i in ids)
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(joined.encode())
            else:
                digest.update(f",{joined}".encode())
        yield pd.DataFrame(done, columns=["key", "ends"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "ends"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``path, sizes, conv_id, n_convs, ends``: each distinct sequence of turns once.

    ``conv_id`` is the least of its conversations, ``ends`` a digest of all their ids.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    each = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    listed = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    all_listed = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(listed, "conv_id", "left")
    path = F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["digest"])), ""))
    paths = all_listed.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"),
                              F.coalesce(F.col("t.size"), F.array().cast("array<bigint>")).alias("sizes"))
    keyed = materialize(paths.withColumn("key", F.unhex(F.md5("path"))), "conversation-paths")
    ends = (keyed.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInPandas(_end_digests, "key binary, ends string"))
    single = keyed.groupBy("key").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                      F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    return single.join(ends, "key").select("path", "sizes", "conv_id", "n_convs", "ends")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``conv_id, turn, role, text``.

    A node is known by ``conv_id``, its least member, and ``depth``; the root has no
    ``parent_conv_id``. ``n_leaves`` and ``saved_bytes`` include the node itself; ``ends`` is a
    digest of the ids that end here, null if none does. ``conversations`` names all
    conversations by ``conv_id``, for those that have no turns.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    single = distinct_conversations(turns, turns if conversations is None else conversations)
    forests = (single.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInPandas(_first_forests, _ROW))
    level = materialize(forests, "trie")
    finished = level.filter("place IS NULL")
    while level is not None:
        whole = parts <= BUNDLE
        still_open = level.filter("place IS NOT NULL").groupBy(F.floor(F.col("part") / BUNDLE))
        merged = still_open.applyInPandas(_merge_whole if whole else _merge_some, _ROW)
        level = materialize(merged, "trie")
        finished = finished.unionByName(level.filter("place IS NULL"))
        parts = -(-parts // BUNDLE)
        level = None if whole else level
    parents = finished.filter("node_key IS NOT NULL").select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("found"))
    runs = finished.drop("node_key", "path", "part", "place").join(broadcast_if_bounded(parents), "parent_key", "left")
    nodes = runs.withColumn("d", F.explode(F.sequence(F.col("above") + 1, "depth")))
    last, first = F.col("d") == F.col("depth"), F.col("d") == F.col("above") + 1
    shared = F.element_at("upto", -1) - F.get("upto", F.col("d") - F.col("above") - 1)
    return nodes.select(
        "conv_id", F.col("d").cast("long").alias("depth"),
        F.when(F.col("d") == 0, None).when(first, F.coalesce("parent", "found")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + F.when(F.col("n_convs") > 1, (F.col("n_convs") - 1) * shared).otherwise(0)).alias("saved_bytes"),
        F.when(last, F.col("ends")).alias("ends"))
