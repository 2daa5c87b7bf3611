import numpy as np
import pytest

from welldeck.llm.nearest_vectors import last_visited_sum, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score double, block long"


@pytest.fixture(scope="module")
def points():
    """Made-up vectors: loose groups, copies and ties."""
    rng = np.random.default_rng(3)
    near = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + rng.normal(scale=0.3, size=(900, 8))
    return np.concatenate([near, near[:40], np.eye(8), np.eye(8)]).astype(np.float32)


def _exact(points, query, k):
    scores = (points.astype(np.float64) * points[query].astype(np.float64)).sum(1)
    scores[query] = -np.inf
    return [(int(i), scores[i]) for i in np.lexsort((np.arange(len(points)), -scores))[:k]]


@pytest.mark.parametrize("recall", [1.0, 0.95])
def test_neighbours_match_a_full_comparison(spark, points, recall):
    vectors = spark.createDataFrame([(i, p.tolist(), 0.0, 1) for i, p in enumerate(points)], SCHEMA)
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=5, recall=recall).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, len(points), 20))
    exact = {q: _exact(points, q, 5) for q in found}
    if recall == 1:
        assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in exact.items()}
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in found)
    assert hits >= 0.9 * 5 * len(found)


def test_cells_are_visited_from_the_best_sum_down():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b, sizes = rng.normal(size=6), rng.normal(size=5), rng.integers(0, 4, 30)
        order = np.argsort(-(a[:, None] + b).ravel())
        wanted = int(rng.integers(1, max(2, sizes.sum())))
        last = order[min(len(order) - 1, int(np.searchsorted(np.cumsum(sizes[order]), wanted)))]
        assert last_visited_sum(a, b, sizes, wanted) == pytest.approx((a[:, None] + b).ravel()[last])


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
           (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5])]
    vectors = spark.createDataFrame([(i, x, None, None) for i, x in odd], SCHEMA)
    found = [tuple(r) for r in nearest_vectors(vectors, vectors).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 0.5), (0, 2, 1, 0.5), (1, 1, 0, 0.5)]
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0
