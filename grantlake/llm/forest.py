"""Union-find that reduces a task's edges to a spanning forest, to avoid emitting every pair."""

import numpy as np


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after adding the given edges.

    Pass ``arange(num_nodes)`` as the initial ``roots``.
    """
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
