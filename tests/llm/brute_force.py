"""Brute-force reference implementations of the LLM operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def flag_repeated_windows(sequences, width: int) -> list[list[bool]]:
    """Flag the elements of each sequence (bytes or tuple) that fall within a repeated window."""
    window_counts = Counter(
        s[start : start + width]
        for s in sequences
        for start in range(len(s) - width + 1)
    )
    flags = [[False] * len(sequence) for sequence in sequences]
    for sequence, covered in zip(sequences, flags):
        for start in range(len(sequence) - width + 1):
            if window_counts[sequence[start : start + width]] > 1:
                covered[start : start + width] = [True] * width
    return flags


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def drop_flagged(sequence, flags: list[bool]) -> list:
    return [element for element, flag in zip(sequence, flags) if not flag]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = tuple(word.lower() for word in split_words(text))
    return {
        tokens[start : start + width]
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_similarity(sets: list[set], threshold_percent: int) -> list[int]:
    def is_similar(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= threshold_percent * (
            len(a) + len(b) - n_shared
        )

    pairs = combinations(range(len(sets)), 2)
    return connected_components(
        len(sets), [(a, b) for a, b in pairs if is_similar(sets[a], sets[b])]
    )


def cluster_vectors(vectors: np.ndarray, labels: np.ndarray) -> dict[int, tuple]:
    """Return each vector's ID, degree, component and kept flag at a cosine threshold of 0.98."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return {
        n: (n, adjacency[n].sum(), component, component == n)
        for n, component in enumerate(components)
    }
