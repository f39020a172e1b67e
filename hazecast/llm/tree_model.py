"""Tree-structured conditional random field (CRF) with exact inference by sum-product message passing.

Node potentials are log-linear in the node's categorical features. Each parent-child edge has a table of pairwise
potentials selected by its edge type. Message passing is vectorized over all nodes at the same depth, across all trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazecast.llm.arrays import find_run_starts


@dataclass(frozen=True)
class Trees:
    """A batch of trees as per-node arrays: parent index (-1 for a root), depth, feature ids and parent edge type."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    edge_kinds: np.ndarray


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: ``node_weights[feature, state]`` and ``edge_weights[edge type, parent state, child state]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state distribution and its joint distribution with its parent (0 for a root)."""
        depth_order = np.argsort(trees.depths, kind="stable")
        levels = np.split(depth_order, find_run_starts(trees.depths[depth_order]))[2:]
        log_beliefs = self.node_weights[trees.features].sum(axis=1)
        potentials = np.exp(self.edge_weights)
        edge_marginals = np.zeros((len(log_beliefs), *potentials.shape[1:]))

        # Upward pass: marginalize out each subtree, leaving the node's state distribution conditional on its parent's.
        for nodes in reversed(levels):
            joint = (
                potentials[trees.edge_kinds[nodes]]
                * _softmax(log_beliefs[nodes])[:, None, :]
            )
            message = joint.sum(axis=2)
            edge_marginals[nodes] = joint / message[:, :, None]
            np.add.at(log_beliefs, trees.parents[nodes], np.log(message))

        # Downward pass: multiply by the parent's final marginal to account for the rest of the tree.
        node_marginals = _softmax(log_beliefs)
        for nodes in levels:
            edge_marginals[nodes] *= node_marginals[trees.parents[nodes], :, None]
            node_marginals[nodes] = edge_marginals[nodes].sum(axis=1)
        return node_marginals, edge_marginals

    def gradients(
        self, trees: Trees, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the node and edge weights: observed minus expected counts."""
        node_residuals, edge_residuals = self.marginals(trees)
        children = np.flatnonzero(trees.parents >= 0)
        node_residuals[np.arange(len(labels)), labels] -= 1
        edge_residuals[children, labels[trees.parents[children]], labels[children]] -= 1
        features = trees.features.ravel()
        features_per_node = trees.features.shape[1]
        node_grads = [
            np.bincount(
                features, np.repeat(residual, features_per_node), len(self.node_weights)
            )
            for residual in node_residuals.T
        ]
        edge_grads = np.zeros_like(self.edge_weights)
        np.add.at(edge_grads, trees.edge_kinds, edge_residuals)
        return -np.column_stack(node_grads), -edge_grads

    def fitted(
        self,
        batches: Sequence[tuple[Trees, np.ndarray]],
        n_steps: int = 400,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.02,
    ) -> "TreeModel":
        """Return a copy trained with AdaGrad on the L2-penalised log-likelihood, cycling through the labelled batches."""
        model = TreeModel(self.node_weights.copy(), self.edge_weights.copy())
        params = (model.node_weights, model.edge_weights)
        accumulators = [np.ones_like(param) for param in params]
        for step in range(n_steps):
            for param, accumulator, gradient in zip(
                params, accumulators, model.gradients(*batches[step % len(batches)])
            ):
                gradient -= l2_penalty * param
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)
        return model
