"""Reduce the links found within one task to a spanning forest."""

import numpy as np


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        endpoints = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        unmerged = labels[src] != labels[dst]
        src, dst = src[unmerged], dst[unmerged]
    return labels
