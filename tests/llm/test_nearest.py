import numpy as np
import pytest

from quadmart.llm.nearest import (
    INNER_PRODUCT,
    NEGATIVE_SQUARED_DISTANCE,
    KDTree,
    Metric,
    top_k,
)
from quadmart.llm.queries import nearest_embeddings
from tests.llm.corpus import assert_query_matches_sql
from tests.support import create_df, values

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


@pytest.mark.parametrize("metric", [INNER_PRODUCT, NEGATIVE_SQUARED_DISTANCE])
def test_sharded_top_k_with_ties_matches_brute_force(spark, metric):
    points = np.random.default_rng(3).integers(-3, 4, (400, 3))
    points[::3] = points[0]
    vectors_df = create_df(spark, enumerate(points.tolist()), INTEGER_VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    neighbors_df = top_k(
        vectors_df, queries_df, k=7, metric=metric, shard_size=24, leaf_size=3
    )

    expected = []
    for query_id in range(0, 400, 5):
        scores = metric.score(points, points[query_id]).tolist()
        neighbor_ids = sorted(
            (n for n in range(400) if n != query_id), key=lambda n: (-scores[n], n)
        )[:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids, 1)
        ]
    assert values(neighbors_df) == expected


def test_bounds_and_initial_score_threshold_prune_most_points():
    points = np.random.default_rng(4).normal(size=(8_000, 3))
    tree = KDTree(np.arange(len(points)), points, leaf_size=16)
    batch_sizes = []

    def score_spy(batch: np.ndarray, query: np.ndarray) -> np.ndarray:
        batch_sizes.append(len(batch))
        return NEGATIVE_SQUARED_DISTANCE.score(batch, query)

    metric = Metric(score_spy, NEGATIVE_SQUARED_DISTANCE.best_corner)
    neighbors = tree.search(points[0], metric, 5, (-np.inf, 0), None)
    distances = ((points - points[0]) ** 2).sum(axis=1)
    assert [-n for _, n in neighbors] == np.argsort(distances)[:5].tolist()
    assert sum(batch_sizes) < 400

    batch_sizes.clear()
    assert tree.search(points[0] + 50, metric, 5, neighbors[-1], None) == []
    assert sum(batch_sizes) == 2


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
        (5, [3.0]),
        (5, [3.0]),
        (6, []),
        (7, [1.0, 1.0, 8.0]),
        (7, [2.0, 2.0]),
    ]
    schema = "vec_id long, embedding array<float>, score string, shard string"
    vectors_df = create_df(spark, [(*row, "x", "y") for row in rows], schema)
    empty_df = vectors_df.limit(0)

    neighbors_df = top_k(vectors_df, vectors_df.filter("vec_id < 5"))
    assert values(neighbors_df) == [(0, 1, 5, 3.0), (0, 2, 7, 3.0), (0, 3, 6, 0.0)]
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    large_int = 2**31
    rows = [
        (0, [large_int, 1]),
        (1, [large_int, 0]),
        (2, [large_int, 1]),
        (3, [2**40, 0]),
        (4, [-(2**40), 0]),
    ]
    vectors_df = create_df(spark, rows, INTEGER_VECTOR_SCHEMA)

    assert values(
        top_k(vectors_df, vectors_df.filter("vec_id = 0")), "vec_id", "score"
    ) == [
        (3, 2**63 - 1),
        (2, large_int * large_int + 1),
        (1, large_int * large_int),
        (4, -(2**63)),
    ]


def test_query_matches_sql(spark, large_data):
    assert_query_matches_sql(spark, nearest_embeddings, large_data)
