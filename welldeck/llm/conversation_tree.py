"""Builds the tree of shared beginnings of conversations.

A node stands for a distinct sequence of first turns, and its members are the
conversations that start with it. A server that caches what it has read can skip the
turns of a node for all members but one, so the tree shows what is saved where.

Conversations are put in the order of their turns, so those that begin alike lie
together, and are cut into blocks. A worker peels a block from its longest conversations
up. At each depth, those that end there are merged with the nodes left from below; then
every node loses its last turn, and nodes that are now equal become their parent, which
takes over their sums. So each node is found and summed up at once.

Only nodes on the paths of a block's first and last conversation can go on in another
block. Those come back as parts, two paths a block, and are peeled once more in one task,
which streams them in order of depth.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from welldeck.operators.storage import checkpoint_dir

#: Bytes of turn keys that a worker peels at a time.
BLOCK_BYTES = 8 << 20
KEY = 16
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PART = _NODE + ", block long, key binary, parent binary, size long, ends binary"


class _Node:
    """A sequence of first turns: ``keys`` and ``sizes`` belong to a conversation that starts with it."""

    __slots__ = ("keys", "sizes", "first", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, keys: bytes, sizes: list[int], first: int):
        self.keys, self.sizes, self.first = keys, sizes, first
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []


def _joined(ids: Iterable[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def peel(convs: list[tuple[int, bytes, list[int]]], block: int) -> Iterator[tuple]:
    """All nodes of conversations (id, keys, sizes) in order; nodes that may go on in other
    blocks come as parts, which leave out what their parts below add."""
    at_edge = {path[max(0, end - KEY):end] for path in (convs[0][1], convs[-1][1]) for end in range(0, len(path) + 1, KEY)}
    ended = defaultdict(list)
    for conv in convs:
        ended[len(conv[1])].append(conv)
    level: dict[bytes, _Node] = {}
    below: list[tuple[tuple, _Node | None, bytes]] = []
    for end in range(max(ended), -1, -KEY):
        for conv_id, keys, sizes in ended.pop(end, ()):
            node = level.setdefault(keys[max(0, end - KEY):end], _Node(keys, sizes, conv_id))
            node.first = min(node.first, conv_id)
            node.convs += 1
            node.ends.append(conv_id)
        for row, parent, parent_key in below:
            yield (row[0], row[1], None if parent is None else parent.first, *row[3:], block, None, parent_key, None, None)
        below, parents = [], {}
        depth = end // KEY
        for key, node in level.items():
            parent_key = node.keys[max(0, end - 2 * KEY):max(0, end - KEY)]
            size = node.sizes[depth - 1] if depth else 0
            if end:
                parent = parents.get(parent_key)
                if parent is None:
                    parent = parents[parent_key] = _Node(node.keys, node.sizes, node.first)
                parent.first = min(parent.first, node.first)
                parent.convs += node.convs
            if key in at_edge:
                yield (node.first, depth, None, node.convs, node.children, node.leaves, node.saved, None,
                       block, key, parent_key if end else None, size, _joined(node.ends))
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * size
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved
            row = (node.first, depth, None, node.convs, node.children, leaves, saved, hashlib.sha256(_joined(node.ends)).hexdigest())
            below.append((row, None if parent_key in at_edge else parent, parent_key))
        level = parents


def join_parts(parts: Iterable[dict]) -> Iterator[tuple]:
    """Whole nodes from parts in falling order of depth, then by key and block."""
    above: dict[bytes, list[int]] = {}
    waiting: list[tuple[tuple, bytes]] = []
    for depth, level in groupby(parts, lambda p: p["depth"]):
        below, above, found, firsts = above, {}, [], {}
        for key, same in groupby(level, lambda p: p["key"]):
            children, leaves, saved = below.get(key, (0, 0, 0))
            first, convs, ends, some = None, 0, hashlib.sha256(), False
            for part in same:
                first = part["conv_id"] if first is None else min(first, part["conv_id"])
                convs += part["n_convs"]
                children += part["n_children"]
                leaves += part["n_leaves"]
                saved += part["saved_tokens"]
                if part["ends"]:
                    ends.update(b"," * some + part["ends"])
                    some = True
            saved += (convs - 1) * part["size"]
            leaves = leaves or 1
            firsts[key] = first
            if depth:
                total = above.setdefault(part["parent"], [0, 0, 0])
                for i, x in enumerate((1, leaves, saved)):
                    total[i] += x
            found.append(((first, depth, None, convs, children, leaves, saved, ends.hexdigest()), key, part["parent"]))
        for row, key, parent in waiting:
            yield (*row[:2], firsts[parent], *row[3:], key)
        waiting = found
    for row, key, _ in waiting:
        yield (*row, key)


def _batches(rows: Iterator[tuple], fields: StructType) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(fields)
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns and
    ``parent_conv_id`` the smallest member of its parent (null for the root). ``n_convs``
    counts members, ``n_children`` the nodes one turn longer and ``n_leaves`` the
    childless nodes among itself and all below. ``saved_tokens`` sums, over the same
    nodes, the UTF-8 bytes of each one's last text times its members but one.
    ``ends_sha256`` digests the ids of members that end here, in rising order with commas.

    Turns are ordered by ``turn_col``, null first, and ties by their content. Null roles
    and texts count as empty, repeated rows as turns of their own, and rows without an
    integer conversation id play no part, nor do other columns. ``conversations`` names
    further ids, for conversations that may have no turns. Without conversations there
    is no node. A task holds the turn keys of one conversation, some 40 bytes a turn.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    one = F.struct(F.col(turn_col).alias("turn"), content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(F.col(conv_col).cast("long"), F.lit(None).cast(rows.schema["one"].dataType)))
    whole = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The key of a turn digests all turns up to it, so equal keys mean equal beginnings."""
        for batch in batches:
            paths = []
            for contents in batch.column("contents").to_pylist():
                key, keys = b"", []
                for content in contents:
                    key = hashlib.md5(key + content).digest()
                    keys.append(key)
                paths.append(b"".join(keys))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("sizes")],
                                             names=["conv_id", "path", "sizes"])

    folder = f"{checkpoint_dir(spark)}/conversations/{uuid.uuid4().hex}"
    whole.select("conv_id", F.col("turns.content").alias("contents"), F.col("turns.size").alias("sizes")).mapInArrow(
        chain, "conv_id long, path binary, sizes array<long>").write.parquet(f"{folder}/paths")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for conv in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(conv)
                size += KEY + len(conv[1])
                if size > BLOCK_BYTES:
                    yield from peel(held, block)
                    block, held, size = block + 1, [], 0
        if held:
            yield from peel(held, block)

    part, node = StructType.fromDDL(_PART), StructType.fromDDL(f"{_NODE}, key binary")
    paths = spark.read.parquet(f"{folder}/paths")
    paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: _batches(blocks(batches), part), part).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(join_parts(row for batch in batches for row in batch.to_pylist()), node)

    parts = nodes.where(F.col("key").isNotNull())
    joined = parts.repartition(1).sortWithinPartitions(F.desc("depth"), "key", "block").mapInArrow(join, node)
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")

    columns = joined.drop("key").columns
    done = nodes.where(F.col("key").isNull())
    # Parents are looked up by block, since one parent can have most of all nodes below it.
    parents = parts.select("block", "key").join(joined.select("key", F.col("conv_id").alias("parent_first")), "key").select(
        "block", F.col("key").alias("parent"), "parent_first")
    placed = done.where(F.col("parent_conv_id").isNull()).join(parents, ["block", "parent"]).withColumn("parent_conv_id", F.col("parent_first"))
    return done.where(F.col("parent_conv_id").isNotNull()).select(columns).unionAll(placed.select(columns)).unionAll(joined.select(columns))
