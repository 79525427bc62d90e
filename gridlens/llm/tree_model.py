"""A tree-structured conditional random field (CRF) over the DOM, with exact sum-product inference.

Each node is labelled as boilerplate, content, or a wrapper (an ancestor of the content subtree).
Node log-potentials are linear in the features, and pairwise potentials link parent and child.
"""

from dataclasses import dataclass

import numpy as np

from gridlens.llm.dom_features import Forest

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)
RIDGE = 0.1
TRAINING_STEPS = 120
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True, eq=False)
class TreeModel:
    """CRF weights, indexed by (feature, state) for nodes and (parent, child) state for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, expected edge counts per state pair, and log normaliser."""
        edge_potentials = np.exp(self.edge_weights)
        beliefs = features @ self.node_weights
        upward_pass = []
        for level in reversed(forest.levels):
            inside, log_scale = _softmax_with_logsumexp(beliefs[level])
            messages = inside @ edge_potentials.T
            for state, log_messages in enumerate(np.log(messages.T) + log_scale):
                np.add.at(beliefs[:, state], forest.parent[level], log_messages)
            upward_pass.append((inside, messages))

        marginals = np.empty_like(beliefs)
        edge_counts = np.zeros_like(edge_potentials)
        roots = forest.bounds[:-1]
        marginals[roots], log_normalisers = _softmax_with_logsumexp(beliefs[roots])
        for level, (inside, messages) in zip(forest.levels, reversed(upward_pass)):
            outside = marginals[forest.parent[level]] / messages
            marginals[level] = inside * (outside @ edge_potentials)
            edge_counts += edge_potentials * (outside.T @ inside)
        return marginals, edge_counts, log_normalisers.sum()


def _softmax_with_logsumexp(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each row."""
    row_max = np.maximum.reduce(list(log_values.T))
    exp_values = np.exp(log_values - row_max[:, None])
    row_sum = sum(exp_values.T)
    return exp_values / row_sum[:, None], row_max + np.log(row_sum)


def derive_node_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Derive each node's state from the content labels of the text blocks.

    The content subtree is rooted at the lowest common ancestor of all content blocks.
    """
    subtree_content = forest.below(is_content)
    has_all_content = (subtree_content > 0) & (
        subtree_content == subtree_content[forest.root]
    )
    is_wrapped = (
        has_all_content & (forest.chars == 0) & (forest.root != np.arange(forest.size))
    )
    states = np.where(subtree_content > 0, CONTENT, BOILERPLATE)
    states[forest.parent[is_wrapped]] = WRAPPER
    return states


def fit(forest: Forest, states: np.ndarray) -> TreeModel:
    """Fit the CRF by maximum likelihood with L2 (ridge) regularisation."""
    features = forest.features().astype(float)
    labels = np.eye(len(STATES))[states]
    children = np.flatnonzero(forest.root != np.arange(forest.size))
    observed = np.vstack(
        [features.T @ labels, labels[forest.parent[children]].T @ labels[children]]
    )

    # Many features are highly correlated, so optimise in a whitened basis that decorrelates them.
    gram = np.eye(len(observed)) / 10
    gram[: -len(STATES), : -len(STATES)] = features.T @ features / forest.size
    basis = np.linalg.inv(np.linalg.cholesky(gram + np.eye(len(observed)) / 1000)).T

    def build_model(params: np.ndarray) -> TreeModel:
        return TreeModel(*np.split(basis @ params, [-len(STATES)]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, edge_counts, log_normaliser = build_model(params).infer(
            forest, features
        )
        weights = basis @ params
        expected = np.vstack([features.T @ marginals, edge_counts])
        loss = log_normaliser + np.vdot(RIDGE / 2 * weights - observed, weights)
        return loss, basis.T @ (expected - observed + RIDGE * weights)

    return build_model(_minimise(loss_and_gradient, np.zeros_like(observed)))


def _minimise(loss_and_gradient, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS, halving each step until the loss decreases."""
    (loss, gradient), history = loss_and_gradient(params), []
    for _ in range(TRAINING_STEPS):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(np.vdot(s, step) / np.vdot(s, y))
            step = step - alphas[-1] * y
        if history:
            step *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + s * (alpha - np.vdot(y, step) / np.vdot(s, y))
        step /= max(1, np.abs(step).max())
        while (trial := loss_and_gradient(params + step))[0] >= loss:
            if np.abs(step := step / 2).max() < 1e-6:
                return params
        history = [*history, (step, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params
