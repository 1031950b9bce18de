"""The tree of shared beginnings of conversations, built with adaptive radix trees.

Each turn has an id of ``WIDTH`` bytes, the digest of its role and text read as
a big-endian number, and a conversation is the string of its turns' ids.  Tasks
put the conversations they hold into adaptive radix trees: nodes with 4, 16, 48
or 256 places that grow as they fill, and one node for a stretch of bytes
without a fork.  Only depths at the end of a turn become nodes of the result.

A task knows only its own part of each node, so all that it reports is made to
add up.  The first pass counts members and finds each node's owner, its smallest
conversation.  A conversation owns the last nodes on its path, from some depth
on.  With that depth known, the second pass counts every node of a subtree where
its owner is, and nothing twice.  No node's members ever have to meet in one task.

Defined cases: null roles and texts are empty; turns without number come first,
and turns of one number are in order of role, then length of text; rows without ``conv_id`` are left
out; a conversation without turns belongs to the root alone; no conversations
give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm import frames

WIDTH = 16
ROOT = bytes(WIDTH)
TREE_TURNS = 200_000  # turns in one tree of a task
ENDS_PER_BLOCK_BITS = 16
_PART = "node binary, parent binary, depth long, n_convs long, n_longer long, conv_id long"
_SUMS = "node binary, n_children long, n_leaves long, saved_tokens long"


class _Sparse:
    """Up to 4 or 16 branches: a short string of key bytes beside the branches."""

    def __init__(self, places: int = 4):
        self.places, self.keys, self.nodes = places, bytearray(), []

    def get(self, key: int) -> Node | None:
        at = self.keys.find(key)
        return self.nodes[at] if at >= 0 else None

    def put(self, key: int, node: Node) -> None:
        at = self.keys.find(key)
        if at >= 0:
            self.nodes[at] = node
        else:
            self.keys.append(key)
            self.nodes.append(node)

    def full(self) -> bool:
        return len(self.nodes) == self.places

    def grown(self) -> _Sparse | _Indexed:
        larger = _Sparse(16) if self.places == 4 else _Indexed()
        for key, node in zip(self.keys, self.nodes):
            larger.put(key, node)
        return larger

    def branches(self) -> list[Node]:
        return self.nodes


class _Indexed:
    """Up to 48 branches: 256 key bytes name their places."""

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, key: int) -> Node | None:
        return self.nodes[self.index[key] - 1] if self.index[key] else None

    def put(self, key: int, node: Node) -> None:
        if self.index[key]:
            self.nodes[self.index[key] - 1] = node
        else:
            self.nodes.append(node)
            self.index[key] = len(self.nodes)

    def full(self) -> bool:
        return len(self.nodes) == 48

    def grown(self) -> _Direct:
        larger = _Direct()
        for key in range(256):
            if self.index[key]:
                larger.put(key, self.get(key))
        return larger

    def branches(self) -> list[Node]:
        return self.nodes


class _Direct:
    """A place for every key byte."""

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, key: int) -> Node | None:
        return self.nodes[key]

    def put(self, key: int, node: Node) -> None:
        self.nodes[key] = node

    def full(self) -> bool:
        return False

    def branches(self) -> list[Node]:
        return [x for x in self.nodes if x is not None]


class Node:
    """A stretch of key bytes without a fork, the keys that end after it, and what follows."""

    __slots__ = ("stretch", "ends", "below")

    def __init__(self, stretch: bytes):
        self.stretch, self.ends, self.below = stretch, [], _Sparse()

    def add(self, node: Node) -> None:
        key = node.stretch[0]
        if self.below.full() and self.below.get(key) is None:
            self.below = self.below.grown()
        self.below.put(key, node)


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    if a == b[:len(a)]:
        return len(a)
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    """An adaptive radix tree of byte strings, each with the values put under it."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.below.get(key[at])
            if child is None:
                child = Node(key[at:])
                node.add(child)
            else:
                same = _common(child.stretch, key[at:at + len(child.stretch)])
                if same < len(child.stretch):  # fork within the stretch
                    upper = Node(child.stretch[:same])
                    child.stretch = child.stretch[same:]
                    upper.add(child)
                    node.add(upper)
                    child = upper
            node, at = child, at + len(child.stretch)
        node.ends.append(value)

    def steps(self) -> Iterator[tuple[bytes, int, list]]:
        """Walk the tree from the top: for each node the turns that end within it, its level, and the values that end there."""
        open_nodes = [(self.root, b"", 0)]
        while open_nodes:
            node, begun, level = open_nodes.pop()
            key = begun + node.stretch
            whole = len(key) - len(key) % WIDTH
            yield key[:whole], level, node.ends
            open_nodes += [(x, key[whole:], level + 1) for x in node.below.branches()]


def _turn_nodes(tree: RadixTree) -> list[list]:
    """The nodes at the ends of turns, each before all below it: ``[place of the parent, depth, id, values]``."""
    found, open_places = [[-1, 0, ROOT, []]], [0]
    for turns, level, ends in tree.steps():
        del open_places[max(level, 1):]
        place = open_places[-1]
        for at in range(0, len(turns), WIDTH):
            node_id = hashlib.md5(found[place][2] + turns[at:at + WIDTH]).digest()
            found.append([place, found[place][1] + 1, node_id, []])
            place = len(found) - 1
        found[place][3] += ends
        if level:
            open_places.append(place)
    return found


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The turn nodes of one tree after another; values are the rows without their ids."""
    tree, held = RadixTree(), 0
    for batch in batches:
        ids = batch.column("ids")
        rows = batch.drop_columns(["ids"]).to_pylist()
        for i, row in enumerate(rows):
            key = b"".join(ids[i].as_py())
            tree.insert(key, row)
            held += 1 + len(key) // WIDTH
            if held >= TREE_TURNS:
                yield _turn_nodes(tree)
                tree, held = RadixTree(), 0
    if held:
        yield _turn_nodes(tree)


def _count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's members in this task, how many of them go on, and the smallest."""
    for nodes in _trees(batches):
        ends = [len(x[3]) for x in nodes]
        count, least = ends.copy(), [min((row["conv_id"] for row in x[3]), default=None) for x in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            up = nodes[i][0]
            count[up] += count[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
        yield pa.RecordBatch.from_arrays([
            pa.array([x[2] for x in nodes], pa.binary()),
            pa.array([None if x[0] < 0 else nodes[x[0]][2] for x in nodes], pa.binary()),
            pa.array([x[1] for x in nodes], pa.int64()), pa.array(count, pa.int64()),
            pa.array([a - b for a, b in zip(count, ends)], pa.int64()), pa.array(least, pa.int64()),
        ], names=["node", "parent", "depth", "n_convs", "n_longer", "conv_id"])


def _add_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and repeated bytes below each node, as far as this task's conversations own or repeat them."""
    for nodes in _trees(batches):
        size = [0] * len(nodes)
        shared = [0] * len(nodes)  # members that do not own the node
        children, leaves, saved = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes)
        owned = bytearray(len(nodes))
        for i, (_, _, _, rows) in enumerate(nodes):
            for row in rows:
                leaves[i] += row["leaf"]
                at, sizes = i, row["sizes"]
                while at > 0 and nodes[at][1] >= row["owns_from"]:
                    size[at], owned[at], at = sizes[nodes[at][1] - 1], 1, nodes[at][0]
                if at > 0:
                    shared[at] += 1
                    while at > 0 and not size[at]:
                        size[at], at = sizes[nodes[at][1] - 1], nodes[at][0]
        for i in range(len(nodes) - 1, 0, -1):
            up = nodes[i][0]
            saved[i] += shared[i] * size[i]
            shared[up] += shared[i]
            children[up] += owned[i]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[2] for x in nodes], pa.binary())] + [pa.array(x, pa.int64()) for x in (children, leaves, saved)],
            names=["node", "n_children", "n_leaves", "saved_tokens"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of each node one after the other, joined by commas; they come in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append(row())
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield from done
    if node is not None:
        yield row()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: for each its ``id`` and the ``bytes`` of its text.

    Texts stay where they are; only their digests are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    step = F.struct(F.col("turn"), role.alias("role"), F.octet_length(text).cast("long").alias("bytes"), digest.alias("id"))
    return (conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(step)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda x: F.struct(x["id"].alias("id"), x["bytes"].alias("bytes")))
                    .alias("turns")))


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``sequences`` (see ``turn_sequences``) as a row.

    ``node`` and ``parent`` name a beginning and the one that is a turn shorter.
    ``conv_id`` is its smallest member, ``parent_conv_id`` that of the parent,
    ``depth`` its turns, ``n_convs`` its members, ``n_children`` and
    ``n_leaves`` the beginnings that are a turn longer and those below that
    nothing continues.  ``saved_tokens`` are the bytes of text, here and
    below, that sharing the beginnings saves.  ``ends_sha256`` is the SHA-256
    of the ids of the conversations that end here, in order, joined by commas.
    """
    sequences = frames.settle(sequences.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("sizes")))
    nodes = frames.settle(
        sequences.select("conv_id", "ids").mapInArrow(_count_members, _PART).groupBy("node")
        .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
             F.sum("n_longer").alias("n_longer"), F.min("conv_id").alias("conv_id")))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owns_from"),
                                          F.max_by(F.col("n_longer") == 0, "depth").cast("int").alias("leaf"))
    sums = (sequences.join(owners, "conv_id", "left")
            .select("ids", "sizes", F.coalesce("owns_from", F.size("ids") + 1).cast("long").alias("owns_from"),
                    F.coalesce("leaf", F.lit(0)).alias("leaf"))
            .mapInArrow(_add_subtrees, _SUMS).groupBy("node")
            .agg(*(F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved_tokens"))))
    end = F.aggregate("ids", F.lit(ROOT), lambda path, turn: F.unhex(F.md5(F.concat(path, turn))))
    ends = (sequences.groupBy(end.alias("node"), F.shiftright("conv_id", ENDS_PER_BLOCK_BITS).alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
