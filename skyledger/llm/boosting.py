"""Gradient-boosted trees on histograms, with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Trees as arrays of shape (trees, nodes); node i's children are 2i + 1 and 2i + 2, leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row, all trees walked one level at a time."""
        out = np.full(len(x), self.bias)
        for at in range(0, len(x), 4_096):
            rows = x[at:at + 4_096]
            trees = np.arange(len(self.feature))[:, None]
            node = np.zeros((len(self.feature), len(rows)), np.int64)
            for _ in range(int(np.log2(self.feature.shape[1] + 1)) - 1):
                f = self.feature[trees, node]
                right = rows[np.arange(len(rows)), np.maximum(f, 0)] > self.threshold[trees, node]
                node = np.where(f < 0, node, 2 * node + 1 + right)
            out[at:at + 4_096] += self.value[trees, node].sum(0)
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 32, least: float = 2.0, ridge: float = 1.0) -> Trees:
    """Fit log odds of ``y`` (0 or 1) on the columns of ``x``.

    ``monotone`` is -1, 0 or 1 for each column: with 1 the score never falls as
    the column grows, with -1 it never rises.  ``least`` is the smallest
    Hessian sum of a leaf.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T, strict=True)])
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    threshold, value = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    score = np.full(len(y), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        work = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while work:
            node, rows, low, high = work.pop()
            total_g, total_h = g[rows].sum(), h[rows].sum()
            leaf = np.clip(total_g / (total_h + ridge), low, high)
            best = (1e-6, None)
            for f in range(len(binned)) if node < nodes // 2 else ():
                gl = np.cumsum(np.bincount(binned[f, rows], g[rows], bins))[:len(cuts[f])]
                hl = np.cumsum(np.bincount(binned[f, rows], h[rows], bins))[:len(cuts[f])]
                gr, hr = total_g - gl, total_h - hl
                left, right = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
                gain = gl * left + gr * right - (left**2 * (hl + ridge) + right**2 * (hr + ridge)) / 2
                gain -= total_g * leaf - leaf**2 * (total_h + ridge) / 2
                gain[(hl < least) | (hr < least) | (monotone[f] * (right - left) < 0)] = 0
                if gain.size and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, left[k], right[k]))
            if best[1] is None:
                value[t, node] = rate * leaf
                score[rows] += rate * leaf
                continue
            f, k, left, right = best[1]
            feature[t, node], threshold[t, node] = f, cuts[f][k]
            goes_right = binned[f, rows] > k
            middle = (left + right) / 2
            lo, hi = ((low, middle), (middle, high)) if monotone[f] > 0 else ((middle, high), (low, middle))
            if monotone[f] == 0:
                lo = hi = (low, high)
            work += [(2 * node + 1, rows[~goes_right], *lo), (2 * node + 2, rows[goes_right], *hi)]
    return Trees(feature, threshold, value, bias)
