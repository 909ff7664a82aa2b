"""Which beginnings conversations share, as a tree of their common prefixes.

A turn is a 64-bit id of its role and text, so a conversation is a string of 8-byte turns.
Conversations are dealt out by ranges of these strings.  Each task puts its range into an
adaptive radix tree, whose inner nodes change their layout as they fill and whose paths
without branches are single nodes; only byte depths between two turns are nodes of the result.

In the order of the strings all conversations below a prefix follow each other.  A task
therefore holds whole subtrees, except for the prefixes that its first or last conversation
shares with the neighbouring range.  For these it gives partial counts, which are added up.
So neither a first turn that most conversations have nor one that is repeated very often
burdens a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import ship_package
from driftlens.sources.scratch import materialize

TURN = 8
"""Bytes of a turn's id."""
TREE_TURNS = 400_000
"""About as many turns go into one tree, which keeps it in a task's memory."""


class RadixNode:
    """A node of an adaptive radix tree over byte strings.

    ``path`` are the bytes from its parent to it, ``row`` is any string below it and ``ends``
    are the strings that end here.  Up to 16 children are searched one by one, up to 48 are
    found through a table of 256 numbers, and more have 256 places of their own.
    """

    __slots__ = ("path", "row", "ends", "marks", "places")

    def __init__(self, path: bytes, row: int):
        self.path, self.row, self.ends = path, row, []
        self.marks, self.places = bytearray(), []

    def _place(self, byte: int) -> int:
        """Where the child of this first byte is or would be; -1 if the layout has no place for it yet."""
        if len(self.places) == 256:
            return byte
        return self.marks[byte] - 1 if len(self.marks) == 256 else self.marks.find(byte)

    def child(self, byte: int) -> RadixNode | None:
        at = self._place(byte)
        return self.places[at] if at >= 0 else None

    def put(self, child: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte = child.path[0]
        at = self._place(byte)
        if at >= 0:
            self.places[at] = child
            return
        if len(self.places) == 48:
            wide = [None] * 256
            for b, place in enumerate(self.marks):
                if place:
                    wide[b] = self.places[place - 1]
            self.marks, self.places = bytearray(), wide
            self.places[byte] = child
            return
        if len(self.places) == 16:
            table = bytearray(256)
            for place, b in enumerate(self.marks, 1):
                table[b] = place
            self.marks = table
        self.places.append(child)
        if len(self.marks) == 256:
            self.marks[byte] = len(self.places)
        else:
            self.marks.append(byte)

    def children(self) -> list[RadixNode]:
        return [c for c in self.places if c is not None]


def radix_tree(keys: list[bytes]) -> RadixNode:
    """The tree of all keys; equal ones end in the same node."""
    root = RadixNode(b"", 0)
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                below = RadixNode(key[at:], row)
                node.put(below)
            elif not key.startswith(below.path, at):
                shared = len(commonprefix([below.path, key[at: at + len(below.path)]]))
                upper = RadixNode(below.path[:shared], below.row)
                below.path = below.path[shared:]
                upper.put(below)
                node.put(upper)
                below = upper
            node, at = below, at + len(below.path)
        node.ends.append(row)
    return root


class _Border:
    """What a range shares with a string outside it: the common turns of each row, and a name for each prefix."""

    def __init__(self, turns: list[int] | None, keys: list[bytes]):
        self.key = None if turns is None else _key(turns)
        self.keys = keys
        self.common: dict[int, int] = {}
        digest = hashlib.blake2b(digest_size=16)
        self.names = [digest.digest()]
        for at in range(0, len(self.key or b""), TURN):
            digest.update(self.key[at: at + TURN])
            self.names.append(digest.digest())

    def name(self, row: int, depth: int) -> bytes | None:
        """The name of the row's first ``depth`` turns if the string begins with them."""
        if self.key is None:
            return None
        if row not in self.common:
            key = self.keys[row]
            self.common[row] = 0 if key[:TURN] != self.key[:TURN] else len(commonprefix([key, self.key])) // TURN
        return self.names[depth] if depth <= self.common[row] else None


def _key(turns) -> bytes:
    return np.asarray(turns, np.int64).astype(">i8").tobytes()


_NODE = ("parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint")
_PARTIAL = f"range int, node binary, {_NODE}, parent_conv_id bigint, ends string"


def _range_nodes(rows: pa.Table, borders: pa.Table) -> pa.Table:
    """Nodes of one range.  Those with a name also lie in neighbouring ranges, which have the rest of their counts."""
    convs, sizes = rows["conv_id"].to_pylist(), rows["sizes"].to_pylist()
    keys = [_key(turns) for turns in rows["ids"].to_pylist()]
    before, after = (_Border(borders[name][0].as_py(), keys) for name in ("before", "after"))
    parent, depth, size, names, saved = [], [], [], [], []
    n_children, n_leaves, n_convs, low, ends = [], [], [], [], []
    stack = [(radix_tree(keys), -1, -1, 0)]
    while stack:  # parents come before their children
        node, above, start, end = stack.pop()
        for d in range(start // TURN + 1, end // TURN + 1):
            begun = before.name(node.row, d)
            if above >= 0 and not begun:
                n_children[above] += 1
            size.append(sizes[node.row][d - 1] if d else 0)
            saved.append(0 if begun else -size[-1])  # one conversation needs the turn itself
            parent.append(above)
            depth.append(d)
            names.append(begun or after.name(node.row, d))
            above = len(parent) - 1
            for column, value in ((n_children, 0), (n_leaves, 0), (n_convs, 0), (low, None), (ends, "")):
                column.append(value)
        if node.ends:
            members = sorted(convs[row] for row in node.ends)
            n_convs[above], low[above], ends[above] = len(members), members[0], ",".join(map(str, members))
        below = node.children()
        if not below and not after.name(node.row, end // TURN):
            n_leaves[above] = 1
        stack += [(child, above, end, end + len(child.path)) for child in below]
    for i in range(len(parent) - 1, -1, -1):
        saved[i] += n_convs[i] * size[i]
        above = parent[i]
        if above >= 0:
            n_convs[above] += n_convs[i]
            n_leaves[above] += n_leaves[i]
            saved[above] += saved[i]
            low[above] = low[i] if low[above] is None else min(low[above], low[i])
    of_parent = lambda column: [column[above] if above >= 0 else None for above in parent]
    number = borders["range"][0].as_py()
    return pa.table({
        "range": pa.array([number] * len(parent), pa.int32()), "node": pa.array(names, pa.binary()),
        "parent": pa.array(of_parent(names), pa.binary()), "depth": pa.array(depth, pa.int64()),
        "conv_id": pa.array(low, pa.int64()), "n_convs": pa.array(n_convs, pa.int64()),
        "n_children": pa.array(n_children, pa.int64()), "n_leaves": pa.array(n_leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()), "parent_conv_id": pa.array(of_parent(low), pa.int64()),
        "ends": pa.array(ends, pa.string())})


def _add_up(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row for each node from the rows of its ranges, which follow each other in order."""
    row, digest = None, None
    finish = lambda: pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], schema)
    schema = None
    for batch in batches:
        schema = schema or pa.schema([*(batch.schema.field(n) for n in names[:-1]), pa.field(names[-1], pa.string())])
        for part in batch.to_pylist():
            if row is None or part["node"] != row["node"]:
                if row:
                    yield finish()
                row, digest, any_end = {n: part[n] for n in names[:-1]}, hashlib.sha256(), False
            else:
                row["conv_id"] = min(row["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    row[name] += part[name]
            if part["ends"]:
                digest.update((("," if any_end else "") + part["ends"]).encode())
                any_end = True
    if row:
        yield finish()


def conversation_turns(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as structs of ``id`` and ``size``.

    ``id`` is a hash of role and text and ``size`` the text's length in UTF-8 bytes; a null role
    or text is empty.  A turn without a number comes first, and turns with the same number are
    ordered by id.  Rows without a conversation's id are left out.  Texts are not shuffled.
    """
    own, words = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role, text))
    entry = F.struct(F.col(f"`{turn}`").alias("turn"), F.xxhash64(own, words).alias("id"), F.octet_length(words).alias("size"))
    return (conversations.where(F.col(f"`{conv_id}`").isNotNull())
            .groupBy(F.col(f"`{conv_id}`").cast("bigint").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(entry)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda x: F.struct(x["id"].alias("id"), x["size"].alias("size"))).alias("turns")))


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations ``(conv_id, turns)``, the empty one included.

    ``turns`` is as ``conversation_turns`` gives it; a null or empty one is a conversation without
    turns.  Rows with the same ``conv_id`` are conversations of their own.  An empty table has
    no nodes.  The columns of a node are:

    * ``conv_id``, the smallest id of the conversations that begin so, and ``depth``, its number of
      turns, which together name it; ``parent_conv_id``, which with ``depth - 1`` names the node one
      turn shorter (null for the empty beginning);
    * ``n_convs``, the conversations that begin so, ``n_children``, the different turns that follow,
      and ``n_leaves``, how many different conversations below it no other one continues;
    * ``saved_tokens``, the bytes of text that need not be processed again at it and below it
      if each node is processed once;
    * ``ends_sha256``, a digest of the comma-joined ascending ids of the conversations that end here.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    convs = materialize(conversations.select("conv_id", F.transform(turns, lambda x: x["id"]).alias("ids"),
                                             F.transform(turns, lambda x: x["size"]).alias("sizes")))
    total = convs.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TREE_TURNS)
    dealt = materialize(convs.repartitionByRange(ranges, "ids", "conv_id").withColumn("range", F.spark_partition_id()))
    in_order = Window.orderBy("range")  # a row for each range
    borders = dealt.groupBy("range").agg(F.min("ids").alias("low"), F.max("ids").alias("high")).select(
        "range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    parts = materialize(dealt.groupBy("range").cogroup(borders.groupBy("range")).applyInArrow(_range_nodes, _PARTIAL))
    names = ["node", *(f.split()[0] for f in _NODE.split(", ")), "ends_sha256"]
    shared = materialize(
        parts.where("node is not null").repartition("node").sortWithinPartitions("node", "range")
        .mapInArrow(lambda batches: _add_up(batches, names), f"node binary, {_NODE}, ends_sha256 string"))
    whole = parts.where("node is null").withColumn("ends_sha256", F.sha2("ends", 256)).select(*names[1:], "parent_conv_id")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (whole.unionByName(shared.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
