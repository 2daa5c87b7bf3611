"""Nearest neighbours by inner product, found through an inverted multi-index.

Each vector is cut into two halves, and each half is put to the nearest of 64 centroids.
A pair of centroids names a cell, so 128 centroids make 4,096 cells. A query adds up its
inner products with the centroids of both halves and visits the cells from the best sum
down, with a heap, until the visited cells hold a given share of all vectors. The vectors
in them are compared exactly.

The centroids come from a bounded sample. So does the share: it is the smallest that finds
``recall`` of the sample's own neighbours. A larger table only brings the neighbours
nearer, so the share found on a sample is enough for the whole.

Vectors are dealt into blocks in the order of their cells; a cell with many vectors is
spread over several blocks. A query goes to the blocks that hold cells it visits, and
carries nothing but its vector and the sum at which it stopped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CENTROIDS = 64
#: Vectors from which centroids and the visited share are learned, and queries among them.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 400
RECALL = 0.95
#: A task holds so many vectors at most; small tables are cut into this many blocks.
BLOCK_ROWS = 500_000
LEAST_BLOCKS = 8
#: Scores that a task holds at a time.
HELD_SCORES = 4_000_000


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from ``count`` distinct points; fewer if there are fewer."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids ** 2).sum(1) / 2, 1)


@dataclass
class HalfCentroids:
    """Centroids of the first and second halves of vectors."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        cut = self.first.shape[1]
        return nearest_centroid(vectors[:, :cut], self.first) * len(self.second) + nearest_centroid(vectors[:, cut:], self.second)

    def sums(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query's halves with the centroids."""
        cut = self.first.shape[1]
        return queries[:, :cut] @ self.first.T, queries[:, cut:] @ self.second.T


def last_visited_sum(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> float:
    """Visits pairs of centroids from the largest sum of ``first`` and ``second`` down until
    their cells hold ``wanted`` vectors; returns the sum of the last pair."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    held = sizes.reshape(len(first), len(second))[np.ix_(rows, columns)].tolist()
    a, b = (-first[rows]).tolist(), (-second[columns]).tolist()
    heap, found, far = [(a[0] + b[0], 0, 0)], 0, -np.inf
    while heap and found < wanted:
        far, i, j = heap[0]
        found += held[i][j]
        if j + 1 < len(b):
            heapq.heapreplace(heap, (a[i] + b[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return -far


def share_to_visit(centroids: HalfCentroids, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of the vectors to visit so that ``recall`` of the sample's neighbours are found."""
    queries = np.linspace(0, len(sample) - 1, min(len(sample), SAMPLE_QUERIES)).astype(int)
    cells = centroids.cells(sample)
    ranks = []
    for part in np.array_split(queries, 1 + len(queries) // 50):
        first, second = centroids.sums(sample[part])
        ahead = np.argsort(np.argsort(-(first[:, :, None] + second[:, None, :]).reshape(len(part), -1)[:, cells], 1, "stable"), 1)
        exact = sample[part] @ sample.T
        exact[np.arange(len(part)), part] = -np.inf
        nearest = np.argsort(-exact, 1)[:, :min(k, len(sample) - 1)]
        ranks.append(np.take_along_axis(ahead, nearest, 1).ravel())
    ranks = np.concatenate(ranks)
    return (float(np.quantile(ranks, recall)) + 1) / len(sample) if len(ranks) else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_in_block(queries: np.ndarray, ids: np.ndarray, visits: np.ndarray, edges: np.ndarray,
                      vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` nearest vectors in the cells it visits.
    ``edges`` are the cells' bounds among ``vectors``."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for cell in range(len(edges) - 1):
        rows, inside = np.flatnonzero(visits[:, cell]), slice(edges[cell], edges[cell + 1])
        if len(rows):
            scores[rows, inside] = queries[rows] @ vectors[inside].astype(np.float64).T
    scores[vector_ids == ids[:, None]] = -np.inf
    for query, row in zip(queries, scores):
        near = np.flatnonzero(row > -np.inf)
        if len(near) > k:
            # Sums made in another order differ in their last digits, so what is as good as the k-th stays in.
            bar = np.partition(row, len(row) - k)[len(row) - k]
            near = near[row[near] >= bar - 1e-9 * max(1.0, abs(bar))]
        exact = (vectors[near].astype(np.float64) * query).sum(1)
        best = np.lexsort((vector_ids[near], -exact))[:k]
        yield vector_ids[near][best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.

    Both tables hold an integer id and a vector; other columns play no part. A query is
    not compared with vectors under its own id. Left out are rows without an id, vectors
    that are null, zero or hold null or non-finite numbers, and those of another length
    than most in the sample. Repeated rows of ``vectors`` are separate candidates; of a
    repeated query id, the smallest vector asks. With fewer than ``k`` candidates all are
    returned, and with none no row. ``recall`` is the share of neighbours that the search
    aims to find; at 1 and above every vector is compared.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    result = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"))
    drawn = [r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()]
    if not drawn:
        return spark.createDataFrame([], result)
    lengths = np.bincount([len(x) for x in drawn])
    length = int(lengths.argmax())
    sample = np.array([x for x in drawn if len(x) == length], np.float64)
    rows = rows.where(F.size("vector") == length)
    asked = queries.where(usable & (F.size(value) == length)).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(vector_col).alias("vector"))

    cut = length // 2
    centroids = HalfCentroids(fit_centroids(sample[:, :cut], CENTROIDS), fit_centroids(sample[:, cut:], CENTROIDS))
    share = share_to_visit(centroids, sample, k, recall) if recall < 1 else 2.0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(centroids.first) * len(centroids.second), np.int64)
        for batch in batches:
            held += np.bincount(centroids.cells(_matrix(batch.column("vector"))), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], names=["cell", "n"])

    sizes = np.zeros(len(centroids.first) * len(centroids.second), np.int64)
    for cell, n in rows.select("vector").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sizes[cell] = n
    total = int(sizes.sum())
    in_block = min(BLOCK_ROWS, -(-total // LEAST_BLOCKS))
    before = np.cumsum(sizes) - sizes
    filled = np.flatnonzero(sizes)
    first_block, last_block = before[filled] // in_block, (before[filled] + sizes[filled] - 1) // in_block

    def deal_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = centroids.cells(_matrix(batch.column("vector")))
            block = (before[cell] + batch.column("spread").to_numpy() % sizes[cell]) // in_block
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(cell), pa.nulls(len(cell), pa.float64()),
                                              batch.column("id"), batch.column("vector")], names=names)

    def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                first, second = centroids.sums(_matrix(batch.column("vector")).astype(np.float64))
                ends, of, to = [], [], []
                for i, (a, b) in enumerate(zip(first, second)):
                    ends.append(last_visited_sum(a, b, sizes, share * total))
                    visited = (a[:, None] + b).ravel()[filled] >= ends[-1]
                    steps = np.zeros(int(last_block[-1]) + 2, np.int64)
                    np.add.at(steps, first_block[visited], 1)
                    np.add.at(steps, last_block[visited] + 1, -1)
                    to.append(np.flatnonzero(np.cumsum(steps)))
                    of.append(np.full(len(to[-1]), i))
                of = np.concatenate(of)
                sent = batch.take(pa.array(of))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(to)), pa.array(np.full(len(of), len(sizes))), pa.array(np.array(ends)[of]),
                    sent.column("id"), sent.column("vector")], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = -1, [], None
        for whole in batches:
            if not whole.num_rows:
                continue
            blocks, cells = whole.column("block").to_numpy(), whole.column("cell").to_numpy()
            turns = np.flatnonzero((np.diff(blocks, prepend=block) != 0) | (np.diff(cells == len(sizes), prepend=False) != 0))
            for start, stop in zip([0, *turns], [*turns, whole.num_rows]):
                if start == stop:
                    continue
                part = whole.slice(start, stop - start)
                if blocks[start] != block:
                    block, held, index = blocks[start], [], None
                if cells[start] < len(sizes):
                    held.append((cells[start:stop], part.column("id").to_numpy(), _matrix(part.column("vector"))))
                    continue
                if index is None and held:
                    own, ids, points = (np.concatenate(x) for x in zip(*held))
                    held = []
                    present, edges = np.unique(own, return_index=True)
                    index = present, np.append(edges, len(own)), points, ids
                if index is not None:  # vectors are spread by chance, so a block can be empty
                    yield from answers(part, *index)

    def answers(part: pa.RecordBatch, present: np.ndarray, edges: np.ndarray, points: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        step = max(8, HELD_SCORES // len(points))
        for at in range(0, part.num_rows, step):
            some = part.slice(at, step)
            asking = _matrix(some.column("vector")).astype(np.float64)
            first, second = centroids.sums(asking)
            a, b = np.divmod(present, len(centroids.second))
            visits = first[:, a] + second[:, b] >= some.column("end").to_numpy()[:, None] - 1e-12
            found = list(_nearest_in_block(asking, some.column("id").to_numpy(), visits, edges, points, ids, k))
            near = pa.StructArray.from_arrays([pa.array(-np.concatenate([x[1] for x in found])),
                                               pa.array(np.concatenate([x[0] for x in found]))], ["far", "vec_id"])
            offsets = pa.array(np.cumsum([0, *(len(x[0]) for x in found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([some.column("id"), pa.ListArray.from_arrays(offsets, near)], names=["query_id", "near"])

    names = ["block", "cell", "end", "id", "vector"]
    dealt = f"block long, cell long, end double, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    met = rows.withColumn("spread", F.abs(F.xxhash64("id") % (1 << 40))).mapInArrow(deal_vectors, dealt).unionAll(
        asked.mapInArrow(deal_queries, dealt))
    found = met.repartition("block").sortWithinPartitions("block", "cell", "id").mapInArrow(
        search, "query_id long, near array<struct<far:double,vec_id:long>>")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return best.select("query_id", F.posexplode("near")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (0 - F.col("col.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
