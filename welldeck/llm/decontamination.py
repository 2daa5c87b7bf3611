"""Finds passages of test items in training documents with a positional inverted index.

The index is a table of segments. A segment covers a few megabytes of documents and
holds, for each of their terms, the sorted list of positions at which it stands.
Documents lie end to end in a segment's positions, with gaps that no match can cross.

A search looks up the terms of each test phrase, starts from the phrase's rarest term
in that segment, shifts its positions back by the term's offset in the phrase, and
keeps the starts that the shifted lists of the other terms confirm, from rare to
frequent. With a slack, terms may stand a few words away from their place, which
finds passages with words added, dropped or moved.

Segments are searched where they lie; nothing is shuffled. Test items are dealt with
in blocks of bounded size, so that a test set of any size fits in memory.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from welldeck.llm.text_batches import WORDS_ONLY, text_slices
from welldeck.operators.storage import checkpoint_dir

WINDOW = 13
#: Free positions between two documents of a segment; windows and slack must be shorter.
GAP = 1024
ITEM_BLOCK_BYTES = 8 << 20
SEGMENT_GROUP_BYTES = 16 << 20

_SEGMENT = "first_row long, docs array<{id}>, starts binary, lengths binary, terms array<binary>, ends binary, positions binary"


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stores the postings of every word of ``docs`` in the shared checkpoint folder
    and returns the table of segments. Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. Null texts have no words."""
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType.fromDDL(_SEGMENT.format(id=id_type.simpleString()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32  # numbers the rows of the table
        for batch, texts in text_slices(batches, "text", 4 << 20):
            vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
            codes = [np.fromiter(map(vocabulary.__getitem__, w), np.int32, len(w))
                     for w in (x.translate(WORDS_ONLY).split() for x in texts)]
            lengths = np.fromiter(map(len, codes), np.int32, len(codes))
            starts = np.cumsum(np.concatenate([[0], lengths[:-1] + GAP])).astype(np.int32)
            flat = np.concatenate(codes)
            places = np.arange(len(flat), dtype=np.int32) + np.repeat(np.arange(len(codes), dtype=np.int32) * GAP, lengths)
            order = np.argsort(flat, kind="stable")
            ends = np.cumsum(np.bincount(flat, minlength=len(vocabulary))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([row]), pa.array([batch.column("id").to_pylist()], pa.list_(batch.schema.field("id").type)),
                *(pa.array([x.tobytes()]) for x in (starts, lengths)), pa.array([list(vocabulary)], pa.list_(pa.binary())),
                *(pa.array([x.tobytes()]) for x in (ends, places[order]))], names=schema.names)
            row += len(texts)

    path = f"{checkpoint_dir(docs.sparkSession)}/postings/{uuid.uuid4().hex}"
    # A row holds megabytes, so row groups close after a few of them. Left alone, a task would gather a hundred
    # rows before it first looks at their size, and a search would load as many at once.
    small_groups = {"parquet.block.size": SEGMENT_GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
    rows.mapInArrow(index, schema).write.options(compression="zstd", **small_groups).parquet(path)
    return docs.sparkSession.read.parquet(path)


class Segment:
    """Postings of one segment by term."""

    def __init__(self, row: dict):
        self.starts, self.lengths, self.ends, self.positions = (
            np.frombuffer(row[c], np.int32) for c in ("starts", "lengths", "ends", "positions"))
        self.terms = {t: i for i, t in enumerate(row["terms"])}
        self.docs, self.first_row = row["docs"], row["first_row"]

    def postings(self, term: bytes) -> np.ndarray:
        i = self.terms.get(term)
        return self.positions[:0] if i is None else self.positions[self.ends[i - 1] if i else 0:self.ends[i]]

    def find(self, lists: list[np.ndarray], slack: int) -> np.ndarray:
        """Starts of a phrase whose words have these lists, each word within ``slack`` of its place."""
        rare_first = sorted(range(len(lists)), key=lambda i: len(lists[i]))
        first = rare_first[0]
        starts = lists[first] - first
        for i in rare_first[1:]:
            if not len(starts):
                break
            at = np.searchsorted(lists[i], starts + (i - slack))
            near = lists[i][np.minimum(at, len(lists[i]) - 1)]
            starts = starts[(at < len(lists[i])) & (near <= starts + (i + slack))]
        return starts


def _runs(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins overlapping or adjacent windows at sorted starts."""
    new = np.flatnonzero(np.diff(starts, prepend=starts[0] - width - 1) > width)
    return starts[new], np.append(starts[new[1:] - 1], starts[-1]) + width


def find_passages(index: DataFrame, items: DataFrame, *, item_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Passages that documents of ``index`` share with ``items``: ``row`` (the
    document's number in the index), doc_id, item_id, ``start`` and ``end`` in words.

    A passage joins all windows of ``window`` consecutive item words that occur in
    the document; a shorter item is one window, an item without words matches
    nothing. With ``slack`` 0 the words must follow each other exactly; otherwise
    each may stand up to ``slack`` words off its place.
    """
    if window + 2 * slack >= GAP:
        raise ValueError(f"window and slack must stay below {GAP} words")
    spark = index.sparkSession
    id_type, item_type = index.schema["docs"].dataType.elementType, items.schema[item_col].dataType
    schema = StructType([StructField("row", LongType()), StructField("doc_id", id_type), StructField("item_id", item_type),
                         StructField("start", LongType()), StructField("end", LongType())])
    asked = items.select(F.col(item_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else asked
        queries = spark.sparkContext.broadcast([(r["id"], r["text"].encode()) for r in part.collect()])
        found = found.unionAll(index.mapInArrow(_searcher(queries, window, slack, schema), schema))
    return found


def _searcher(queries, window: int, slack: int, schema: StructType) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        phrases = [(item, words) for item, text in queries.value if (words := text.translate(WORDS_ONLY).split())]
        into = to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1).to_pylist()[0])
                hits: list[tuple] = []
                for item, words in phrases:
                    lists = [segment.postings(w) for w in words]
                    width = min(window, len(words))
                    starts = [segment.find(lists[k:k + width], slack) for k in range(len(words) - width + 1)
                              if all(map(len, lists[k:k + width]))]
                    if not starts or not len(starts := np.unique(np.concatenate(starts))):
                        continue
                    for a, b in zip(*_runs(starts, width)):
                        doc = int(np.searchsorted(segment.starts, a + slack, "right")) - 1
                        base = int(segment.starts[doc])
                        hits.append((segment.first_row + doc, segment.docs[doc], item, max(0, int(a) - base),
                                     min(int(b) - base, int(segment.lengths[doc]))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                    zip(*hits) if hits else [[]] * 5, into)], schema=into)

    return search


def judge_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW, least_share: int = 20) -> DataFrame:
    """For each row of ``docs``: ``n_words``, ``n_hit`` (words inside any shared window),
    ``n_items`` and ``items_sha256`` (items with shared windows: their number, and the
    digest of their ids, sorted as text and joined by commas), and ``contaminated``:
    at least one word in ``least_share`` is hit.

    Items without an id hit words but aren't counted or named.
    """
    index = build_index(docs, id_col=id_col, text_col=text_col)
    # The words of a document that several items hit are counted once: a passage adds what lies behind the furthest end so far.
    passages = find_passages(index, items, window=window).distinct().selectExpr(
        "row", "item_id", "start", "end",
        "max(end) OVER (PARTITION BY row ORDER BY start, end, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached")
    hits = passages.groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0))))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(row["first_row"], row["first_row"] + len(row["docs"])), pa.int64()),
                    pa.array(row["docs"], batch.schema.field("docs").type.value_type),
                    pa.array(np.frombuffer(row["lengths"], np.int32).astype(np.int64))], names=["row", "id", "n_words"])

    words = index.select("first_row", "docs", "lengths").mapInArrow(lengths, StructType([
        StructField("row", LongType()), StructField("id", index.schema["docs"].dataType.elementType), StructField("n_words", LongType())]))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return words.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) * least_share >= F.greatest("n_words", F.lit(1))).alias("contaminated"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
