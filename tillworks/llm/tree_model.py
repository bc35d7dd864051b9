"""A conditional random field with one binary label per node of a forest, and exact sum-product inference.

The score of a labelling is the sum of the weighted features of each node labelled 1, plus a pairwise potential
for each parent-child edge. Message passing runs level by level, vectorized across all trees with numpy.
"""

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 80
FIRST_STEP = 0.1
STEP_GROWTH = 1.2
STEP_SHRINKAGE = 0.5


class Forest:
    """A set of trees defined by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(
            depth_order, np.flatnonzero(np.diff(depths[depth_order])) + 1
        )[1:]

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def passed_down(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors (logical OR for booleans)."""
        values = values.copy()
        for nodes in self.levels:
            values[nodes] = np.maximum(values[nodes], values[self.parents[nodes]])
        return values


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: ``weights`` has one entry per feature, and ``potentials`` one per (parent, child) label pair."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal probability of label 1, and the expected edge count for each label pair."""
        subtree_scores = np.stack(
            [np.zeros(len(features)), features @ self.weights], axis=1
        )
        messages = np.zeros_like(subtree_scores)
        for nodes in reversed(forest.levels):
            messages[nodes] = np.logaddexp.reduce(
                self.potentials + subtree_scores[nodes, None, :], axis=2
            )
            np.add.at(subtree_scores, forest.parents[nodes], messages[nodes])

        beliefs = subtree_scores - np.logaddexp.reduce(
            subtree_scores, axis=1, keepdims=True
        )
        edge_counts = np.zeros((2, 2))
        for nodes in forest.levels:
            parent_messages = beliefs[forest.parents[nodes]] - messages[nodes]
            log_joint = (
                parent_messages[:, :, None]
                + self.potentials
                + subtree_scores[nodes, None, :]
            )
            beliefs[nodes] = np.logaddexp.reduce(log_joint, axis=1)
            edge_counts += np.exp(log_joint).sum(axis=0)
        return np.exp(beliefs[:, 1]).clip(max=1), edge_counts

    def trained(
        self,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        prior_strength: float,
    ) -> "TreeModel":
        """Return the MAP estimate for ``labels`` under a Gaussian prior centred on this model's parameters.

        Optimized with Rprop: a parameter's step size grows while its gradient keeps its sign and shrinks when it flips.
        """
        children = np.flatnonzero(forest.parents >= 0)
        observed_edge_counts = np.bincount(
            2 * labels[forest.parents[children]] + labels[children], minlength=4
        )
        prior_mean = np.append(self.weights, self.potentials)
        model = self
        parameters = prior_mean
        step_sizes = FIRST_STEP
        directions = 0
        for _ in range(TRAINING_STEPS):
            marginals, expected_edge_counts = model.marginals(forest, features)
            gradient = np.append(
                (labels - marginals) @ features,
                observed_edge_counts - expected_edge_counts.ravel(),
            )
            gradient -= prior_strength * (parameters - prior_mean)
            step_sizes = step_sizes * np.where(
                gradient * directions < 0, STEP_SHRINKAGE, STEP_GROWTH
            )
            directions = np.sign(gradient)
            parameters = parameters + step_sizes * directions
            model = TreeModel(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model
