"""An isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1]."""

from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as arrays indexed by (tree, node), where node ``n`` has children ``2n`` and ``2n + 1``.

    Split thresholds are drawn from the node's full bounds rather than the range observed in the sample. A row can
    therefore be isolated early by a feature value unseen in training, such as symbols when no sampled text had any.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    mean_path_length: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, trees: int = 256, rows_per_tree: int = 256, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of ``rows``. Requires at least two rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        max_depth = (rows_per_tree - 1).bit_length()
        fitted_trees = [
            _build_tree(rng.choice(rows, sample_size, replace=False), max_depth, rng)
            for _ in range(trees)
        ]
        return cls(
            *map(np.stack, zip(*fitted_trees, strict=True)),
            float(_expected_path_length(np.array(sample_size)))
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Rows isolated in fewer splits score higher."""
        path_lengths = [
            self._mean_paths(rows[start : start + _ROW_BATCH_SIZE])
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        ]
        return 2 ** -(np.concatenate([[], *path_lengths]) / self.mean_path_length)

    def _mean_paths(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.path_length.shape
        tree = np.arange(n_trees)
        node = np.ones((len(rows), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(rows, self.feature[tree, node], axis=1)
                > self.cut[tree, node]
            )
        return self.path_length[tree, node - n_leaves].mean(axis=1)


def _build_tree(
    rows: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree level by level. Path lengths stop increasing once a node has fewer than two rows."""
    feature = rng.integers(rows.shape[1], size=2**max_depth)
    threshold = np.zeros(2**max_depth)
    low = np.zeros((1, rows.shape[1]))
    high = np.ones((1, rows.shape[1]))
    node = np.ones(len(rows), np.int64)
    path_length = np.zeros(1)
    for width in 2 ** np.arange(max_depth):
        offsets = np.arange(width)
        level = slice(width, 2 * width)
        path_length = np.repeat(
            path_length + (np.bincount(node - width, minlength=width) > 1), 2
        )
        threshold[level] = rng.uniform(
            low[offsets, feature[level]], high[offsets, feature[level]]
        )
        low = np.repeat(low, 2, axis=0)
        high = np.repeat(high, 2, axis=0)
        high[2 * offsets, feature[level]] = low[2 * offsets + 1, feature[level]] = (
            threshold[level]
        )
        node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
    return (
        feature,
        threshold,
        path_length
        + _expected_path_length(
            np.bincount(node - 2**max_depth, minlength=2**max_depth)
        ),
    )


def _expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected leaf depth in a random binary tree built from ``n_rows`` rows."""
    clamped = np.maximum(n_rows, 3)
    return np.where(
        n_rows > 2,
        2 * (np.log(clamped - 1) + np.euler_gamma) - 2 * (clamped - 1) / clamped,
        n_rows == 2,
    )
