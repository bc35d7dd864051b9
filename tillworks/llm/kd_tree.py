"""Per-shard KD-tree with batched best-first nearest neighbor search. Higher scores are better."""

import math

import numpy as np


class InnerProduct:
    """Scores a candidate by its inner product with the query."""

    def scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    def best_in_boxes(
        self, queries: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
    ) -> np.ndarray:
        return np.maximum(queries * box_mins, queries * box_maxs).sum(axis=1)


class Euclidean:
    """Scores a candidate by its negative squared distance from the query."""

    def scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    def best_in_boxes(
        self, queries: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
    ) -> np.ndarray:
        return -((queries - queries.clip(box_mins, box_maxs)) ** 2).sum(axis=1)


Metric = InnerProduct | Euclidean


class KdTree:
    """A complete binary tree, indexed from 1, that splits its points at the median of their widest dimension.

    Each node stores the tight bounding box of its points rather than the cell defined by the splitting planes.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        depth = min(
            math.ceil(len(points) / leaf_rows) - 1, len(points) // 2
        ).bit_length()
        self.first_leaf = 2**depth
        self.lows, self.highs = np.zeros(
            (2, 2 * self.first_leaf, points.shape[1]), points.dtype
        )
        self.leaves, pending = {}, {1: (ids, points)}
        for node in range(1, 2 * self.first_leaf):
            ids, points = pending.pop(node)
            self.lows[node], self.highs[node] = points.min(axis=0), points.max(axis=0)
            if node >= self.first_leaf:
                self.leaves[node] = ids, points
                continue
            split_dim = np.argmax(self.highs[node] - self.lows[node])
            median_index = len(points) // 2
            for child, rows in enumerate(
                np.split(
                    np.argpartition(points[:, split_dim], median_index), [median_index]
                ),
                2 * node,
            ):
                pending[child] = ids[rows], points[rows]

    def search(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` points that score at least its ``min_scores`` entry.

        Unfilled slots have a score of -inf. Each query keeps its own frontier and expands the node with the highest
        score upper bound, stopping once that bound falls below its k-th best score. All queries advance in lockstep
        so that NumPy can vectorize the work.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        frontier = np.full((len(queries), 2 * self.first_leaf), -np.inf, queries.dtype)
        frontier[:, 1] = metric.best_in_boxes(queries, self.lows[1], self.highs[1])
        min_scores = np.maximum(min_scores, np.finfo(queries.dtype).min)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= min_scores[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf

            rows = active[nodes < self.first_leaf]
            parents = nodes[nodes < self.first_leaf]
            for children in (2 * parents, 2 * parents + 1):
                bounds = self.lows[children], self.highs[children]
                frontier[rows, children] = metric.best_in_boxes(queries[rows], *bounds)

            for leaf in np.unique(nodes[nodes >= self.first_leaf]):
                rows, (ids, points) = active[nodes == leaf], self.leaves[leaf]
                scores = metric.scores(queries[rows], points)
                if exclude_ids is not None:
                    scores[exclude_ids[rows, None] == ids] = -np.inf
                meets_min_score = scores >= min_scores[rows, None]
                if (has_candidates := meets_min_score.any(axis=1)).any():
                    rows = rows[has_candidates]
                    scores = np.where(meets_min_score, scores, -np.inf)[has_candidates]
                    best_ids[rows], best_scores[rows] = _merge_top_k(
                        best_ids[rows], best_scores[rows], ids, scores
                    )
                    min_scores[rows] = np.maximum(
                        min_scores[rows], best_scores[rows, -1]
                    )
        return best_ids, best_scores


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
) -> list[np.ndarray]:
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    all_scores = np.hstack([scores, new_scores])
    top_k_indices = np.lexsort((all_ids, -all_scores))[:, : ids.shape[1]]
    return [
        np.take_along_axis(values, top_k_indices, axis=1)
        for values in (all_ids, all_scores)
    ]
