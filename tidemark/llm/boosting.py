"""Small gradient-boosted trees for a yes-or-no question, on numeric features."""

from __future__ import annotations

import numpy as np

BINS = 24


class BoostedTrees:
    """Trees of a fixed depth, each a table of split features, thresholds and leaf values."""

    def __init__(self, depth: int = 4, trees: int = 30, rate: float = 0.3):
        self.depth, self.trees, self.rate = depth, trees, rate
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Minimise the logistic loss; splits are sought among quantiles of each feature."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
        margin = np.zeros(len(x))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            feature, threshold = np.zeros(2**self.depth, int), np.full(2**self.depth, np.inf)
            node = np.ones(len(x), int)
            for at in range(1, 2**self.depth):
                rows = np.flatnonzero(node == at)
                best = self._split(binned[rows], slope[rows], weight[rows], cuts)
                if best:
                    feature[at], threshold[at] = best[0], cuts[best[0]][best[1]]
                node[rows] = 2 * at + (x[rows, feature[at]] > threshold[at])
            leaf = node - 2**self.depth
            total = np.bincount(leaf, slope, 2**self.depth)
            value = self.rate * total / (np.bincount(leaf, weight, 2**self.depth) + 1.0)
            self.splits.append((feature, threshold, value))
            margin += value[leaf]
        return self

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, int] | None:
        best, found = 1e-6, None
        whole = slope.sum() ** 2 / (weight.sum() + 1.0)
        for feature, thresholds in enumerate(cuts):
            if not len(thresholds) or not len(binned):
                continue
            left = np.cumsum(np.bincount(binned[:, feature], slope, len(thresholds) + 1))
            heavy = np.cumsum(np.bincount(binned[:, feature], weight, len(thresholds) + 1))
            gain = left**2 / (heavy + 1.0) + (left[-1] - left) ** 2 / (heavy[-1] - heavy + 1.0) - whole
            at = int(gain[:-1].argmax())
            if gain[at] > best:
                best, found = gain[at], (feature, at)
        return found

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of yes."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, value in self.splits:
            node = np.ones(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + (x[rows, feature[node]] > threshold[node])
            total += value[node - 2**self.depth]
        return total
