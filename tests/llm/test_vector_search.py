"""Tests that k-d tree search matches brute force and prunes candidates in low dimensions."""

import math

import numpy as np
import pytest

from tests.llm.support import assert_matches_reference_sql, with_dirty_rows
from tests.support import assert_same_rows, collect_rows
from tillworks.llm.kd_tree import Euclidean, InnerProduct, KdTree
from tillworks.llm.queries import nearest_embeddings
from tillworks.llm.vector_search import SearchSizes, top_k_search


def create_vectors_df(spark, rows, element_type: str = "bigint"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def test_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(spark, nearest_embeddings, corpus_dir, "embeddings")


@pytest.mark.parametrize(
    "metric, score",
    [(InnerProduct(), np.dot), (Euclidean(), lambda a, b: -np.dot(a - b, a - b))],
    ids=["inner", "euclidean"],
)
def test_matches_brute_force_with_many_shards_blocks_and_ties(spark, metric, score):
    points = np.random.default_rng(0).integers(-2, 3, (400, 4))
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    neighbors_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        6,
        metric,
        sizes=SearchSizes(40, 15, 3),
    )
    expected = []
    for query_id in range(0, 400, 10):
        ranked = sorted(
            (-int(score(points[query_id], points[vec_id])), vec_id)
            for vec_id in range(400)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:6], 1)
        ]
    assert_same_rows(collect_rows(neighbors_df), expected)


def test_bounding_boxes_and_score_threshold_prune_most_leaves():
    class CountingEuclidean(Euclidean):
        scored = 0

        def scores(self, queries, points):
            self.scored += len(queries) * len(points)
            return super().scores(queries, points)

    points = np.random.default_rng(0).random((4096, 3))
    tree = KdTree(np.arange(4096), points, 16)
    without_threshold = CountingEuclidean()
    with_threshold = CountingEuclidean()
    ids, _ = tree.search(points[:50], None, np.full(50, -np.inf), 5, without_threshold)
    tree.search(points[:50], None, np.full(50, -1e-6), 5, with_threshold)
    assert (ids == np.argsort(-Euclidean().scores(points[:50], points))[:, :5]).all()
    assert with_threshold.scored < without_threshold.scored < 0.03 * 50 * 4096


@pytest.mark.parametrize("count", range(1, 10))
def test_small_tree_retains_all_points(count):
    tree = KdTree(np.arange(count), np.zeros((count, 2)), leaf_rows=1)
    assert sorted(np.concatenate([ids for ids, _ in tree.leaves.values()])) == list(
        range(count)
    )


def test_handles_edge_case_vectors_and_empty_input(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 9.0])]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    with_dirty_rows(create_vectors_df(spark, rows, "float"), "vec_id").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    neighbors_df = nearest_embeddings(spark, str(tmp_path))
    assert sorted(collect_rows(neighbors_df)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
    doubles_df = create_vectors_df(spark, [(1, [0.5]), (2, [math.nan])], "double")
    assert collect_rows(
        top_k_search(doubles_df, doubles_df, 2, exclude_self=False)
    ) == [(1, 1, 1, 0.25)]
    assert top_k_search(doubles_df, doubles_df.limit(0), 2).count() == 0
    assert top_k_search(doubles_df.limit(0), doubles_df, 2).count() == 0


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    )
    neighbors_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    assert sorted(collect_rows(neighbors_df)) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
    ]
