import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtide.llm.neighbours import build_index, measure_recall, search_index
from reviewtide.llm.pruned_graph import robust_prune
from tests.llm.corpora import make_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def scattered(rng):
    return rng.normal(size=(3000, 48))


def clustered(rng):
    return rng.normal(size=(10, 48)).repeat(300, axis=0) + 0.1 * scattered(rng)


def of_uneven_length(rng):
    return (scattered(rng) + 0.5) * rng.lognormal(size=(3000, 1))


@pytest.mark.parametrize("make", [scattered, clustered, of_uneven_length])
def test_recall_against_brute_force(spark, make):
    vectors = make(np.random.default_rng(0)).astype(np.float32).astype(np.float64)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_vectors=1500)
    result = search_index(
        index, vectors_df.where("vec_id % 20 = 0"), 20, block_queries=80
    )
    result = result.orderBy("query_id", "rank").toPandas()
    exact_scores = vectors[::20] @ vectors.T
    exact_scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf

    assert result["rank"].tolist() == list(range(1, 21)) * 150
    np.testing.assert_allclose(
        result.score, exact_scores[result.query_id // 20, result.vec_id], rtol=1e-12
    )
    ground_truth = np.argsort(-exact_scores, axis=1)[:, :20]
    assert (
        ground_truth[result.query_id // 20] == result.vec_id.to_numpy()[:, None]
    ).any(axis=1).mean() >= 0.95
    assert sorted(
        vec_id for node in index.collect() for vec_id in node.vec_ids
    ) == list(range(3000))


def test_measure_recall_detects_degraded_index(spark):
    vectors = (
        scattered(np.random.default_rng(1))[:400].astype(np.float32).astype(np.float64)
    )
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_vectors=200)
    queries_df = vectors_df.where("vec_id < 30")
    exact_scores = vectors[:30] @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    entry_point_ids = [node.vec_ids[0] for node in index.where("is_entry").collect()]
    expected_recall = np.isin(
        np.argsort(-exact_scores, axis=1)[:, :5], entry_point_ids
    ).mean()

    assert 0 < expected_recall < 0.5
    assert measure_recall(
        index.withColumn("edges", F.lit([-1])), queries_df, 5
    ) == pytest.approx(expected_recall)
    assert measure_recall(index, make_df(spark, [], VECTORS_SCHEMA), 5) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (7, [2.0]),
        (7, [2.0]),
        (8, [0.0, -1.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            rows + [(vec_id, [1.0, 1.0]) for vec_id in range(10, 400)],
            VECTORS_SCHEMA,
        )
    )
    result = search_index(
        build_index(vectors_df, shard_vectors=100), vectors_df.where("vec_id <= 10"), 3
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(7, 1, 10, 2.0), (7, 2, 11, 2.0), (7, 3, 12, 2.0)],
        *[(8, 1, 7, 0.0), (8, 2, 10, -1.0), (8, 3, 11, -1.0)],
        *[(10, 1, 7, 2.0), (10, 2, 11, 2.0), (10, 3, 12, 2.0)],
    ]


def test_search_without_candidates_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search_index(build_index(vectors_df), queries_df, 5).collect() == []


def test_robust_prune_keeps_one_edge_per_direction_and_long_edges_when_relaxed():
    points = np.array([[0], [1], [2], [-3], [40]], np.float32)
    nodes = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, -1]])
    assert robust_prune(points, nodes, candidates, 4, 1.0).tolist() == [[1, 3, -1, -1]]
    assert robust_prune(points, nodes, candidates, 4, 1.2).tolist() == [[1, 3, 4, -1]]
