"""The trie of conversation prefixes: what conversations share, turn by turn.

A turn becomes a number of fixed width, written big-endian, and a conversation
the numbers of its turns in a row.  Equal conversations go on as one key.  The
sorted keys are cut into ranges, and each range is put into an adaptive radix
tree: nodes branch by single bytes, in a layout that fits the number of their
children, and bytes that all keys below share are stored once.  Only depths at
the end of a turn are nodes of the result.

All figures of a node are sums over the keys below it.  A range only has to
know how many turns its first key shares with the key before it and whether
the key after its last one continues that.  So the figures of a node whose
keys lie in several ranges simply add up, however many conversations begin alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.config import run_dir

#: Bytes of a turn's number: the size of its text, then a digest.
SIZE_BYTES, WIDTH = 4, 16
#: Keys and bytes of keys that one tree holds, about.
KEYS, KEY_BYTES = 20_000, 4_000_000
#: Bytes that tell nodes apart.
NODE_BYTES = 16


class Branches:
    """Children by their first byte; the layout grows with their number.

    Up to 16 are found by looking through their bytes, up to 48 by a table of
    256 places, and more stand in such a table themselves.
    """

    __slots__ = ("room", "keys", "nodes")

    def __init__(self) -> None:
        self.room, self.keys, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.nodes[byte]
        at = self.keys[byte] - 1 if self.room == 48 else self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if self.room < 256 and len(self.nodes) == self.room:
            self._grow()
        if self.room == 256:
            self.nodes[byte] = node
        elif self.room == 48:
            self.nodes.append(node)
            self.keys[byte] = len(self.nodes)
        else:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)

    def _grow(self) -> None:
        ordered = self.in_order()
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            table = bytearray(256)
            for i, byte in enumerate(self.keys, 1):
                table[byte] = i
            self.keys = table
        elif self.room == 256:
            self.keys, self.nodes = bytearray(), [None] * 256
            for node in ordered:
                self.nodes[node.prefix[0]] = node

    def in_order(self) -> list[Node]:
        if self.room == 48:
            return [self.nodes[at - 1] for at in self.keys if at]
        return [n for n in self.nodes if n is not None]


class Node:
    """``prefix``: the bytes from the node above to here; ``value``: what belongs to the key that ends here."""

    __slots__ = ("prefix", "branches", "value")

    def __init__(self, prefix: bytes, value: object = None) -> None:
        self.prefix, self.branches, self.value = prefix, Branches(), value

    def insert(self, key: bytes, value: object) -> None:
        node, at = self, 0
        while True:
            prefix = node.prefix
            shared = len(prefix) if key.startswith(prefix, at) else common_length(prefix, key[at: at + len(prefix)])
            if shared < len(prefix):
                rest = Node(prefix[shared:], node.value)
                rest.branches = node.branches
                node.prefix, node.value, node.branches = prefix[:shared], None, Branches()
                node.branches.add(prefix[shared], rest)
            at += shared
            if at == len(key):
                node.value = value
                return
            below = node.branches.get(key[at])
            if below is None:
                node.branches.add(key[at], Node(key[at:], value))
                return
            node = below


def common_length(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def turn_nodes(root: Node, before: int, goes_on: bool) -> Iterator[tuple]:
    """The nodes at the ends of turns, from below, with their part of all figures.

    Values are (conversations, smallest id).  ``before``: turns that the first
    key shares with the key before this tree's; ``goes_on``: whether the key
    after the last one continues it.  Yields node, parent, depth, conversations,
    smallest id, children, leaves and saved bytes.
    """
    top = sha256()
    yield_root = (top.digest()[:NODE_BYTES], None, 0)
    # Each entry: node, the digest and bytes so far, depth, whether it is on the first and the last key's way, and sums.
    stack = [[root, top, b"", 0, True, True, None, None, [0, None, 0, 0, 0]]]
    while stack:
        entry = stack[-1]
        node, state, rest, depth, first, last, ends, below, sums = entry
        if below is None:
            data, ends = rest + node.prefix, []
            for i in range(0, len(data) - WIDTH + 1, WIDTH):
                parent, state = state.digest()[:NODE_BYTES], state.copy()
                state.update(data[i: i + WIDTH])
                depth += 1
                ends.append((state.digest()[:NODE_BYTES], parent, depth, int.from_bytes(data[i: i + SIZE_BYTES])))
            rest = data[len(data) - len(data) % WIDTH:]
            ordered = node.branches.in_order()
            entry[6] = ends
            entry[7] = below = [[child, state, rest, depth, first and i == 0, last and i == len(ordered) - 1, None, None,
                                 [0, None, 0, 0, 0]] for i, child in enumerate(ordered)][::-1]
            if node.value is not None:
                sums[0], sums[1] = node.value
                sums[3] = int(not below and not (last and goes_on))
        if below:
            stack.append(below.pop())
            continue
        stack.pop()
        for name, parent, depth, size in reversed(ends):
            begun = first and depth <= before
            sums[4] += (sums[0] - (not begun)) * size
            yield name, parent, depth, *sums
            sums[2] = int(not begun)
        if stack:
            above = stack[-1][8]
            above[1] = sums[1] if above[1] is None else above[1] if sums[1] is None else min(above[1], sums[1])
            for i in (0, 2, 3, 4):
                above[i] += sums[i]
        else:
            yield *yield_root, *sums


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``key`` of each conversation: its turns' numbers in the order of ``turn``, NULL first."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    number = F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"), F.substring(digest, 1, 2 * (WIDTH - SIZE_BYTES)))
    kept = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", number.alias("number")))).alias("turns"))
    known = conversations.where("conv_id IS NOT NULL").select("conv_id").union(kept.select("conv_id")).distinct()
    key = F.unhex(F.array_join(F.coalesce(F.col("turns.number"), F.array().cast("array<string>")), ""))
    return known.join(kept, "conv_id", "left").select("conv_id", key.alias("key"))


def members_digest(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id`` values, ascending and comma-joined.

    Sorted ranges turn into text first, whatever the size of a group; one pass
    over these texts then feeds each group's digest, which no task holds whole.
    """
    kind = dict(members.dtypes)["conv_id"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id")
            names = ids.cast(pa.string()).to_pylist()
            starts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
            texts = [",".join(names[i:j]) for i, j in zip(starts, [*starts[1:], len(nodes)])]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(starts, pa.int64())), ids.take(pa.array(starts, pa.int64())),
                                              pa.array(texts, pa.string())], names=["node", "first", "names"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            for name, text in zip(batch.column("node").to_pylist(), batch.column("names").to_pylist(), strict=True):
                if name == node:
                    digest.update(b",")
                else:
                    if digest:
                        yield row()
                    node, digest = name, sha256()
                digest.update(text.encode())
        if digest:
            yield row()

    ranges = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ranges.mapInArrow(joined, f"node binary, first {kind}, names string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conversations`` names those (``conv_id``) that may have no turn at all.
    ``conv_id`` is the smallest one that begins so, ``parent_conv_id`` that of
    the beginning one turn shorter.  ``n_convs`` begin so, ``n_children`` ways
    lead on, ``n_leaves`` ends lie below.  ``saved_tokens`` are the bytes of
    text that need no second reading if shared beginnings are read once.
    ``ends_sha256`` stands for the conversations that end here.

    NULL roles and texts count as empty.  Rows without ``conv_id`` belong to no
    conversation and are left out; without any conversation there is no row.
    Turns with equal ``turn`` come in an order fixed by their content.  A
    conversation takes WIDTH bytes a turn in a task's memory.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix-trie")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored("members", conversation_keys(turns, conversations))
    keys = stored("keys", members.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("low")))
    n, size = keys.agg(F.count("*"), F.coalesce(F.sum(F.length("key")), F.lit(0))).first()
    ranges = keys.repartitionByRange(n // KEYS + size // KEY_BYTES + 1, "key")
    ranges = stored("ranges", ranges.withColumn("part", F.spark_partition_id()))

    shared = F.udf(lambda a, b: common_length(a, b) // WIDTH if a is not None else 0, "int")
    goes_on = F.udf(lambda a, b: b is not None and b.startswith(a), "boolean")
    order = Window.orderBy("part")
    borders = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    borders = borders.select("part", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    borders = stored("borders", borders.select("part", shared("before", "first").alias("before"), goes_on("last", "after").alias("goes_on")))
    kind = dict(turns.dtypes)["conv_id"]

    def grow(table: pa.Table) -> pa.Table:
        root = Node(b"")
        for key, n, low in zip(*(table.column(c).to_pylist() for c in ("key", "n", "low")), strict=True):
            root.insert(bytes(key), (n, low))
        rows = zip(*turn_nodes(root, table.column("before")[0].as_py(), table.column("goes_on")[0].as_py()), strict=True)
        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), table.schema.field("low").type, *[pa.int64()] * 3]
        return pa.table([pa.array(column, k) for column, k in zip(rows, kinds, strict=True)],
                        ["node", "parent", "depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"])

    parts = ranges.join(F.broadcast(borders), "part").groupBy("part").applyInArrow(
        grow, f"node binary, parent binary, depth long, n_convs long, conv_id {kind}, n_children long, n_leaves long, saved_tokens long")
    nodes = stored("nodes", parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    node = F.substring(F.unhex(F.sha2("key", 256)), 1, NODE_BYTES)
    ends = members_digest(members.select(node.alias("node"), "conv_id"))
    found = nodes.join(parents, "parent", "left").join(ends, "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
