"""Finds and removes long passages that repeat anywhere in a corpus.

Every string of ``length`` bytes names an anchor: its 64-byte piece with the smallest
hash. Equal strings name equal anchors, so a string can only repeat where its anchor
does. Anchors are counted first; only the text around repeated ones moves on, as
contexts that hold all strings which name the anchor, grouped by it. Equal contexts are
merged, so that a passage with many copies stays small.

Within a group, the suffixes of the contexts are put in order. For each suffix, the
nearest entries before and after it in that order which stand earlier in the corpus
share the longest prefixes with it (the longest previous factor); if either shares
``length`` bytes, the passage is a later copy. The same search with the corpus order
turned round finds later matches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import text_slices
from welldeck.operators.storage import checkpoint_dir, numbered_rows

LENGTH = 400
ANCHOR = 64
#: Anchors with more occurrences are told apart by more of the text around them.
COMMON = 2_000
#: Strings of a common anchor that share one context; they have all but so many bytes in common.
STRIDE = 16
#: At most so many common keys are treated apart. Each one beyond them holds less than that part of all rows, so its task stays small.
SPLIT_KEYS = 10_000
SORTED_BYTES = 1 << 20
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> np.uint64(32)
    x *= _MIX
    return x ^ (x >> np.uint64(29))


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def find_anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text: its hash and position, and the first and last start of
    the strings that name it."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    words = _words(np.frombuffer(text, np.uint8))
    width, found = length - ANCHOR + 1, []
    for at in range(0, n, 1 << 17):  # pieces that fit in the processor's cache
        part = words[at:min(n, at + (1 << 17)) + width - 1]
        # The hash of eight bytes orders the pieces; the position in the low bits settles ties for the first.
        order = (_mixed(part) & ~np.uint64((1 << 20) - 1)) | np.arange(len(part), dtype=np.uint64)
        rows = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(behind[:len(order) - width + 1], ahead[width - 1:len(order)])
        found.append((least & np.uint64((1 << 20) - 1)).astype(np.int64) + at)
    place = np.concatenate(found)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    place, last = place[first], np.append(first[1:], n) - 1
    digest = np.zeros(len(place), np.uint64)
    for at in range(0, ANCHOR, 8):
        digest = _mixed(digest ^ words[place + at])
    return digest.view(np.int64), place, first, last


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Order of all suffixes by their first ``length`` bytes; equal ones share a rank."""
    ranks, known = _dense_rank(_words(text)), 8
    while known < length:
        steps = [min(known, length - known), min(2 * known, length - known)]
        key = ranks
        for step in steps[:1 + (steps[1] > steps[0])]:
            key = key * (len(text) + 1) + np.concatenate([ranks[step:] + 1, np.zeros(min(step, len(text)), np.int64)])
        ranks, known = _dense_rank(key), known + steps[1]
    return ranks


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value on the left of each, -1 for none."""
    left = np.arange(-1, len(values) - 1)
    wrong = np.flatnonzero((left >= 0) & (values[left] > values))
    while len(wrong):
        left[wrong] = left[left[wrong]]
        wrong = wrong[(left[wrong] >= 0) & (values[left[wrong]] > values[wrong])]
    return left


def has_earlier_match(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its rank with one at an earlier place: a previous
    factor of full length. ``places`` are distinct."""
    order = np.lexsort((places, ranks))
    rank, place = ranks[order], places[order]
    before = _previous_smaller(place)
    behind = len(place) - 1 - _previous_smaller(place[::-1])[::-1]
    match = (before >= 0) & (rank[before] == rank)
    match |= (behind < len(place)) & (rank[np.minimum(behind, len(place) - 1)] == rank)
    out = np.empty(len(match), bool)
    out[order] = match
    return out


def _spans(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _match_contexts(rows: list[dict], length: int, keep_first: bool) -> list[list[dict[str, int]]]:
    """Starts within each context at which a repeated string begins."""
    texts = [r["context"] for r in rows]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)
    ends = np.cumsum(sizes)
    starts = np.concatenate([np.arange(e - s, e - length + 1) for e, s in zip(ends, sizes)])
    owner = np.repeat(np.arange(len(rows)), sizes - length + 1)
    # Contexts are in corpus order, and so are the strings of a context.
    corpus = np.lexsort(([r["start"] for r in rows], [r["row"] for r in rows]))
    place = np.empty(len(rows), np.int64)
    place[corpus] = np.arange(len(rows))
    places = place[owner] * (int(sizes.max()) + 1) + starts - (ends - sizes)[owner]
    found = has_earlier_match(ranks[starts], places)
    if not keep_first:
        found |= has_earlier_match(ranks[starts], -places)
    return [_spans(x) for x in np.split(found, np.cumsum(sizes - length + 1)[:-1])]


def _store(df: DataFrame, name: str) -> DataFrame:
    path = f"{checkpoint_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Common keys of ``counts(anchor, n)``: few enough to send to every task."""
    return counts.where(F.col("n") > COMMON).orderBy(F.desc("n")).limit(SPLIT_KEYS)


def _split_edges(around: DataFrame, length: int) -> DataFrame:
    """Spreads the contexts at the edges of very common passages.

    There, each document adds a few bytes of its own to what all share, so one key
    holds a different context for each document. The contexts of such keys are cut
    into their strings, and the digest of a string is its key and its context."""
    edges = _store(_most_frequent(around.where("common").groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("context")).alias("n"))).select("anchor", F.lit(True).alias("split")), "edges")
    if edges.isEmpty():
        return around

    def string(at: Column) -> Column:
        digest = F.unhex(F.md5(F.substring("context", at + 1, length)))
        return F.struct((F.col("start") + at).alias("start"), F.xxhash64(digest).alias("anchor"), digest.alias("context"))

    strings = F.transform(F.sequence(F.lit(0), F.octet_length("context") - length), string)
    return around.join(F.broadcast(edges), "anchor", "left").select(
        "row", F.inline(F.when(F.col("split"), strings).otherwise(F.array(F.struct("start", "anchor", "context")))))


def repeated_starts(rows: DataFrame, *, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``rows(row, text)`` -> row, ``first`` and ``last``: ranges of byte positions at
    which strings of ``length`` bytes begin that stand earlier in the corpus too, or
    anywhere else unless ``keep_first``."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            found = [find_anchors(x, length) for x in texts]
            numbers = np.repeat(batch.column("row").to_numpy(), [len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                             names=["row", "anchor", "place", "first", "last"])

    named = _store(rows.mapInArrow(anchors, "row long, anchor long, place long, first long, last long"), "anchors")
    counts = _store(named.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "counts")
    # The most frequent anchors are joined where they stand, so that none fills a task.
    frequent = _most_frequent(counts).select("anchor", F.lit(True).alias("common"))
    placed = named.join(F.broadcast(frequent), "anchor", "left")
    others = placed.where("common IS NULL").drop("common").join(counts, "anchor").withColumn("common", F.col("n") > COMMON).drop("n")
    wanted = placed.where("common").unionByName(others).groupBy("row").agg(
        F.collect_list(F.struct("anchor", "place", "first", "last", "common")).alias("anchors"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            out = []
            for row, text, found in zip(batch.column("row").to_pylist(), texts, batch.column("anchors").to_pylist()):
                for a in found:
                    if not a["common"]:
                        out.append((row, a["first"], a["anchor"], text[a["first"]:a["last"] + length], False))
                        continue
                    # Strings whose distance from the anchor falls in the same stride share these bytes; so they are the key.
                    at = a["first"]
                    while at <= a["last"]:
                        stride = (a["place"] - at) // STRIDE
                        top = min(a["last"], a["place"] - stride * STRIDE)
                        low = a["place"] - stride * STRIDE - STRIDE + 1
                        shared = hashlib.md5(text[low + STRIDE - 1:low + length] + stride.to_bytes(2, "little")).digest()
                        out.append((row, at, int.from_bytes(shared[:8], "little", signed=True), text[at:top + length], True))
                        at = top + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()))],
                names=["row", "start", "anchor", "context", "common"])

    around = _split_edges(_store(rows.join(wanted, "row").mapInArrow(
        contexts, "row long, start long, anchor long, context binary, common boolean"), "contexts"), length)
    distinct = around.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start")).alias("at"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield matched(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["context"])
        if held:
            yield matched(held)

    def matched(held: list[dict]) -> pa.RecordBatch:
        names = [r["anchor"] for r in held]
        # A context shorter than a string is the digest of one, and equals no other.
        alone = [len(held[i]["context"]) < length or (i == 0 or names[i - 1] != x) and (i + 1 == len(names) or names[i + 1] != x)
                 for i, x in enumerate(names)]
        several = [r for r, single in zip(held, alone) if not single]
        spans = iter(_match_contexts(several, length, keep_first) if several else ())
        found = [[] if single else next(spans) for single in alone]
        whole = [[{"first": 0, "last": max(0, len(r["context"]) - length)}] for r in held]
        first = [w if r["n"] > 1 and not keep_first else f for r, f, w in zip(held, found, whole)]
        return pa.RecordBatch.from_arrays([
            pa.array(names), pa.array([hashlib.md5(r["context"]).hexdigest() for r in held]), pa.array([r["row"] for r in held]),
            pa.array([r["start"] for r in held]), pa.array(first, spans_type), pa.array(whole, spans_type)],
            names=["anchor", "digest", "first_row", "first_start", "in_first", "in_others"])

    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    spans_sql = "array<struct<first:long,last:long>>"
    found = distinct.select("anchor", "context", "n", "at.*").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        match, f"anchor long, digest string, first_row long, first_start long, in_first {spans_sql}, in_others {spans_sql}")
    is_first = (F.col("row") == F.col("first_row")) & (F.col("start") == F.col("first_start"))
    return around.select("row", "start", "anchor", F.md5("context").alias("digest")).join(found, ["anchor", "digest"]).select(
        "row", "start", F.inline(F.when(is_first, F.col("in_first")).otherwise(F.col("in_others")))).select(
        "row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   keep_first: bool = True, row_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, the text ``kept`` (UTF-8 bytes) and the
    ``spans`` removed (first byte, end).

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier in
    the corpus (``keep_first``), or anywhere else; overlapping strings count. Nulls
    count as empty, and matches never cross documents. ``docs`` is read three times.
    ``row_col`` numbers its rows in corpus order, the same in every read, as
    ``numbered_rows`` does; without it the texts are stored first and numbered there.
    """
    rows = docs.select(*([F.col(row_col).alias("row")] if row_col else []), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    if not row_col:
        rows = numbered_rows(_store(rows, "texts"), "row")
    repeats = repeated_starts(rows.select("row", "text"), length=length, keep_first=keep_first).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            kept, spans = [], []
            for text, repeats in zip(texts, batch.column("repeats").to_pylist()):
                gone: list[list[int]] = []
                for r in repeats or ():
                    if gone and r["first"] <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], r["last"] + length)
                    else:
                        gone.append([r["first"], r["last"] + length])
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=[id_col, "kept", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(repeats, "row", "left").mapInArrow(
        cut, f"`{id_col}` {id_type}, kept binary, spans array<struct<start:long,end:long>>")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes from ``documents`` every byte of a 400-byte string that occurs more than once."""
    docs = numbered_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"), "__row")
    cut = remove_repeats(docs, keep_first=False, row_col="__row")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
