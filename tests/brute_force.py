"""Brute-force, single-machine reference implementations of algorithms that cannot be expressed in SQL."""

import ast

import numpy as np


def literal_eval_or_none(text: str):
    """Parse `text` as a Python literal, returning None if it is invalid."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError, TypeError):
        return None


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def logistic_probabilities(
    x, y, x_new, penalty: float = 1.0, weights=1.0
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return predicted probabilities for `x_new`.

    The objective is the weighted sum of log losses plus `penalty` times half the squared coefficients.
    """
    x, x_new = (
        np.column_stack([matrix, np.ones(len(matrix))]) for matrix in (x, x_new)
    )
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0.0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * (weights * p * (1 - p))) @ x + ridge
        coefficients -= np.linalg.lstsq(
            hessian, x.T @ (weights * (p - np.asarray(y))) + ridge @ coefficients
        )[0]
    return 1 / (1 + np.exp(-x_new @ coefficients))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, ordered by label."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest inertia over `n_runs` runs of k-means with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(60):
            centroids = cluster_means(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        inertias.append(np.sum(pairwise_distances(points, centroids).min(axis=1) ** 2))
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    scores = []
    for point_label, distances in zip(labels, pairwise_distances(points, points)):
        n_peers = np.sum(labels == point_label) - 1
        intra_dist = distances[labels == point_label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == label].mean()
            for label in np.unique(labels)
            if label != point_label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)
