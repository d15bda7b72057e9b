"""Gradient-boosted trees with logistic loss, fitted on a bounded sample and evaluated as a single SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    penalty: float = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with `feature` <= `limit` to `low` and the rest to `high`. Leaves are floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> list[Split | float]:
    """Fit trees whose leaf values sum to the label's log odds. Features must be small non-negative integers."""
    margins, trees = np.zeros(len(labels)), []

    def build_tree(
        rows: np.ndarray, depth: int, gradient: np.ndarray, hessian: np.ndarray
    ) -> Split | float:
        split = depth and _best_split(
            features[rows], gradient[rows], hessian[rows], settings.penalty
        )
        if not split:
            leaf_value = (
                -settings.learning_rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + settings.penalty)
            )
            margins[rows] += leaf_value
            return float(leaf_value)
        is_low = features[rows, split[0]] <= split[1]
        return Split(
            *split,
            *(
                build_tree(child_rows, depth - 1, gradient, hessian)
                for child_rows in (rows[is_low], rows[~is_low])
            ),
        )

    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(
            build_tree(
                np.arange(len(labels)),
                settings.depth,
                probs - labels,
                probs * (1 - probs),
            )
        )
    return trees


def margin_sql(trees: list[Split | float], features_sql: str) -> str:
    """Build a SQL expression that sums the tree outputs. `features_sql` must evaluate to the feature array."""

    def tree_to_sql(tree: Split | float) -> str:
        if isinstance(tree, Split):
            return f"if({features_sql}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
        return f"{tree:.6f}D"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def _best_split(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l2_penalty: float
) -> tuple[int, int] | None:
    """Return the highest-gain (feature, threshold) from one histogram of all features, or None if there is no gain."""
    num_features = features.shape[1]
    num_bins = int(features.max(initial=0)) + 1
    flat_indices = (features + np.arange(num_features) * num_bins).ravel()
    cum_grad, cum_hess = (
        np.bincount(
            flat_indices, np.repeat(values, num_features), num_features * num_bins
        )
        .reshape(num_features, num_bins)
        .cumsum(axis=1)
        for values in (gradient, hessian)
    )
    scores = cum_grad**2 / (cum_hess + l2_penalty) + (
        cum_grad[:, -1:] - cum_grad
    ) ** 2 / (cum_hess[:, -1:] - cum_hess + l2_penalty)
    gains = np.round(scores - scores[:, -1:], 6)
    return divmod(int(gains.argmax()), num_bins) if gains.max() > 0 else None
