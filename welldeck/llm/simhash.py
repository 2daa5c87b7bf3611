"""SimHash fingerprints, and groups of near-copies whose fingerprints differ in two bits at most.

A fingerprint maps to a point on a grid: the number of set bits in each of its 16
segments of four bits. Flipping a bit moves the point by one step, so the Manhattan
distance of two points never exceeds the number of bits in which the fingerprints
differ. Two points at most two steps apart share a cell that each reaches with one
step. Every distinct fingerprint is sent to its own cell and those one step away, and
what meets in a cell is compared bit by bit.

Equal fingerprints are merged first, so copies cost nothing. A small cell compares
all its members. In a large one, each fingerprint is filed under all values that it
reaches by flipping one bit; two that differ in two bits at most share such a value,
and all that share one are linked to one of them, so the links grow with the cell's
size and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import LOWER, map_texts
from welldeck.operators.graph import linked_components
from welldeck.operators.storage import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
SEGMENTS = 16
_STEPS = 5 ** np.arange(SEGMENTS, dtype=np.int64)
#: Cells with more fingerprints than this link them through shared one-bit neighbours.
SMALL_CELL = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's shingles."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    def start() -> Callable[[list[bytes]], list]:
        return lambda texts: [pa.array(np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64))]

    return map_texts(docs, text_col, "fingerprint long", start, keep=[id_col])


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint, its cell and all cells one step away: (index of the fingerprint, cell)."""
    nibbles = (prints[:, None] >> (4 * np.arange(SEGMENTS, dtype=np.uint64))) & np.uint64(15)
    counts = np.bitwise_count(nibbles).astype(np.int64)
    own = counts @ _STEPS
    every = np.arange(len(prints))
    up, down = np.nonzero(counts < 4), np.nonzero(counts > 0)
    return (np.concatenate([every, up[0], down[0]]),
            np.concatenate([own, own[up[0]] + _STEPS[up[1]], own[down[0]] - _STEPS[down[1]]]))


def _links(cell: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints in the same cell; ``cell`` is sorted and holds whole cells."""
    left, right = [], []
    new = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    sizes = np.diff(np.append(new, len(cell)))
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for apart in range(1, min(SMALL_CELL, int(sizes.max()))):
        near = (cell[apart:] == cell[:-apart]) & small[apart:]
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= MAX_BITS]
        left.append(prints[at])
        right.append(prints[at + apart])
    for k in np.flatnonzero(sizes > SMALL_CELL):
        members = prints[new[k]:new[k] + sizes[k]]
        parts = np.uint64(1 + len(members) // 50_000)  # the neighbours of so many at a time are held
        for part in range(int(parts)):
            values, owners = [], []
            for flip in (0, *(1 << b for b in range(64))):
                value = members ^ np.uint64(flip)
                mine = value % parts == part
                values.append(value[mine])
                owners.append(members[mine])
            value, owner = np.concatenate(values), np.concatenate(owners)
            order = np.argsort(value, kind="stable")
            value, owner = value[order], owner[order]
            first = np.flatnonzero(np.diff(value, prepend=~value[:1]))
            hub = np.repeat(owner[first], np.diff(np.append(first, len(value))))
            linked = np.unique(np.stack([hub[hub != owner], owner[hub != owner]]), axis=1)
            left.append(linked[0])
            right.append(linked[1])
    return np.concatenate(left or [prints[:0]]), np.concatenate(right or [prints[:0]])


def near_links(prints: DataFrame) -> DataFrame:
    """``prints(fingerprint)``, distinct -> links (a, b) that join all fingerprints
    which differ in two bits at most, directly or through others that do as well."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                own = batch.column(0).slice(at, 5000).to_numpy()
                of, cell = cells(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(own[of])], names=["cell", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 2  # the last cell of a batch may go on in the next
        for batch in batches:
            cell, own = (np.concatenate([r, batch.column(i).to_numpy()]) for i, r in enumerate(rest))
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            rest = [cell[whole:], own[whole:]]
            if whole:
                yield linked(cell[:whole], own[:whole])
        if len(rest[0]):
            yield linked(*rest)

    def linked(cell: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in _links(cell, own.view(np.uint64))], names=["a", "b"])

    met = prints.select("fingerprint").mapInArrow(deal, "cell long, fingerprint long")
    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id reachable over links of two bits at most.

    Texts without words, null ones included, have fingerprint zero and are linked
    like others; a text with fewer words than a shingle is one shingle. A group whose
    ids are all null has a null ``component_id``.
    """
    marked = cut_lineage(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    linked = linked_components(near_links(prints))
    joined = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = cut_lineage(joined.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-copies among ``documents``: three-word shingles, two bits at most."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
