"""Select regression tree splits from per-node histograms aggregated by Spark.

Each node uses the split with the largest reduction in squared error. Only the child with the lower weight is
aggregated: its sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from slotcast.models.routing import Splits, Tree
from slotcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps (splits, leaf IDs, per-feature bin offsets) to each leaf's histograms of weights and weighted sums.
HistogramFn = Callable[[Splits, Sequence[int], np.ndarray], np.ndarray]

# Floating-point tolerance: absolute when comparing means, relative when comparing gains.
_ROUNDING_TOLERANCE = 1e-9


class TreeBuilder:
    """Builds a tree incrementally. Call ``extend`` with the histograms of the ``wanted`` leaves until none remain.

    Attributes:
        leaves: the weight and mean of each leaf.
        removed: the total reduction in squared error from the splits on each feature.
    """

    def __init__(self, bounds: np.ndarray, depth: int, nodes_per_pass: int) -> None:
        self._bounds = bounds
        self._depth = depth
        self._nodes_per_pass = nodes_per_pass
        self._pending, self._parents = [], []
        self.splits = {}
        self.leaves = {}
        self.wanted = [1]
        self.removed = np.zeros(len(bounds) - 1)

    def extend(self, histograms: np.ndarray) -> None:
        """Split the ``wanted`` leaves and their siblings wherever the gain is positive."""
        nodes = self.wanted
        if self._parents:
            nodes, histograms = [*nodes, *(node ^ 1 for node in nodes)], np.concatenate(
                [histograms, self._parents - histograms]
            )
        else:
            weight, total = histograms[0, :, : self._bounds[1]].sum(axis=1).tolist()
            self.leaves[1] = weight, total / max(weight, 1)
        for node, histogram, best_split in zip(
            nodes, histograms, _find_best_splits(histograms, self._bounds)
        ):
            if best_split:
                self.splits[node], weights, means = best_split
                del self.leaves[node]
                self.leaves[2 * node], self.leaves[2 * node + 1] = zip(weights, means)
                self.removed[best_split[0][0]] += (
                    weights[0] * weights[1] / sum(weights) * (means[0] - means[1]) ** 2
                )
                if node.bit_length() < self._depth:
                    self._pending.append(
                        (2 * node + (weights[1] < weights[0]), histogram)
                    )
        next_batch = self._pending[-self._nodes_per_pass :]
        del self._pending[-self._nodes_per_pass :]
        self.wanted, self._parents = [node for node, _ in next_batch], [
            parent for _, parent in next_batch
        ]


def boosted_tree(
    bounds: np.ndarray,
    depth: int,
    nodes_per_pass: int,
    rate: float,
    histograms: HistogramFn,
) -> tuple[Tree, float]:
    """Fit one boosting tree and return it with its reduction in squared error.

    Each leaf value is the leaf's mean residual scaled by the learning rate.
    """
    builder = TreeBuilder(bounds, depth, nodes_per_pass)
    while builder.wanted:
        builder.extend(histograms(builder.splits, builder.wanted, bounds))
    if not builder.splits:
        return ({}, {1: 0.0}), 0.0
    gain = (
        rate
        * (2 - rate)
        * sum(weight * mean**2 for weight, mean in builder.leaves.values())
    )
    return (
        builder.splits,
        {leaf: rate * mean for leaf, (_, mean) in builder.leaves.items()},
    ), gain


def _find_best_splits(
    histograms: np.ndarray, bounds: np.ndarray
) -> list[tuple[tuple[int, int], list, list] | None]:
    """Return each node's best split with its children's weights and means, or None if no split has positive gain.

    Ties are broken in favour of the first split.
    """
    left = np.concatenate(
        [histograms[..., start:end].cumsum(axis=-1) for start, end in pairwise(bounds)],
        axis=-1,
    )
    weights, totals = np.stack([left, left[..., -1:] - left], axis=-1).swapaxes(0, 1)
    means = totals / np.maximum(weights, 1)
    mean_diffs = np.abs(means[..., 0] - means[..., 1])
    gains = (
        weights[..., 0]
        * weights[..., 1]
        * mean_diffs**2
        * (mean_diffs > _ROUNDING_TOLERANCE)
    )
    best_bins = (
        gains >= gains.max(axis=1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
    ).argmax(axis=1)
    features = np.searchsorted(bounds, best_bins, "right") - 1
    splits = zip(features.tolist(), (best_bins - bounds[features]).tolist())
    return [
        (
            (split, weights[node, bin_index].tolist(), means[node, bin_index].tolist())
            if gains[node, bin_index] > 0
            else None
        )
        for node, (bin_index, split) in enumerate(zip(best_bins, splits))
    ]
