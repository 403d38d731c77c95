"""A tree-structured conditional random field with exact inference by sum-product message passing.

Every node has a state. A node's features define a unary potential for each state, and a pairwise
potential links the states of each parent and child. Trees are processed in batches, one level
at a time.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import offsets_to_row_indices

# Learning rate and first- and second-moment decay rates of the Adam optimiser.
_STEP = 0.25
_MOMENTUM_DECAY = 0.8
_SCALE_DECAY = 0.99


class Trees(NamedTuple):
    """A forest. Node ``i`` has a parent, a depth and non-empty ``features[offsets[i]:offsets[i + 1]]``."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    offsets: np.ndarray


class TreeModel(NamedTuple):
    """CRF log potentials, indexed by (feature, state) and by (parent state, child state)."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected parent-child state pair counts."""
        depth_order = np.argsort(trees.depths, kind="stable")
        roots, *levels = np.split(
            depth_order, np.cumsum(np.bincount(trees.depths))[:-1]
        )
        edge_potentials = np.exp(self.edge_weights)
        log_inside = np.add.reduceat(
            self.feature_weights.take(trees.features, 0), trees.offsets[:-1]
        )

        # Upward pass: each node sends the likelihood of its subtree for each parent state.
        evidence = np.empty_like(log_inside)
        up_messages = np.empty_like(log_inside)
        for nodes in reversed(levels):
            evidence[nodes] = _softmax(log_inside[nodes])
            up_messages[nodes] = evidence[nodes] @ edge_potentials.T
            np.add.at(log_inside, trees.parents[nodes], np.log(up_messages[nodes]))

        # Downward pass: each parent sends its belief with the child's own message divided out.
        beliefs = np.empty_like(log_inside)
        pair_counts = np.zeros_like(edge_potentials)
        beliefs[roots] = _softmax(log_inside[roots])
        for nodes in levels:
            down_messages = beliefs[trees.parents[nodes]] / up_messages[nodes]
            beliefs[nodes] = down_messages @ edge_potentials * evidence[nodes]
            pair_counts += down_messages.T @ evidence[nodes] * edge_potentials
        return beliefs, pair_counts


def fit_tree_model(
    trees: Trees,
    states: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.2,
    n_steps: int = 60,
) -> TreeModel:
    """Maximise the L2-penalised likelihood of ``states``. ``shape`` is ``(n_features, n_states)``."""
    n_features, n_states = shape
    one_hot = np.eye(n_states)[states]
    children = np.flatnonzero(trees.depths > 0)
    observed_pairs = one_hot[trees.parents[children]].T @ one_hot[children]
    node_idx = offsets_to_row_indices(trees.offsets)

    weights, first_moment, second_moment = np.zeros(
        (3, n_features + n_states, n_states)
    )
    model = TreeModel(weights[:n_features], weights[n_features:])
    for step in range(1, n_steps + 1):
        beliefs, expected_pairs = model.marginals(trees)
        feature_grads = [
            np.bincount(trees.features, residuals[node_idx], n_features)
            for residuals in (beliefs - one_hot).T
        ]
        gradient = (
            np.vstack([np.transpose(feature_grads), expected_pairs - observed_pairs])
            + l2_penalty * weights
        )
        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
        weights -= _STEP * first_moment / (1 - _MOMENTUM_DECAY**step) / denominator
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
