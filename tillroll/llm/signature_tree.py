"""An exact Jaccard self-join of a bounded number of sets, by dual traversal of a signature tree.

Each set is a leaf, with one bit per token that also occurs in another set. An internal node stores the OR of its
children's bitmaps and their minimum and maximum set sizes. The overlap of any two sets under a pair of nodes is bounded
by the nodes' common bits and maximum sizes, so the pair is pruned unless that bound would meet the threshold for their
smallest sets. At the leaves, the bound is the exact overlap.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

# Number of 64-bit bitmap words compared per batch.
WORDS_PER_BATCH = 1 << 18

# One level of the tree: the bitmap, minimum set size and maximum set size of each node.
TreeLevel = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return (left index, right index, overlap) for all set pairs with a Jaccard similarity of at least ``threshold``.

    ``tokens`` concatenates the distinct tokens of each set, and ``sizes`` gives the set sizes. Sets must be non-empty.
    """
    bitmaps = _build_bitmaps(tokens, sizes)
    # Sets with the same first shared token are likely similar, so sorting them together keeps the bitmaps sparse.
    first_nonzero = (bitmaps != 0).argmax(axis=1)
    leading_words = bitmaps[np.arange(len(sizes)), first_nonzero]
    leaf_order = np.lexsort((sizes, leading_words & -leading_words, first_nonzero))
    matches = [np.empty((0, 3), np.int64)]
    for left, right, overlaps in _traverse(
        _build_tree_levels(bitmaps[leaf_order], sizes[leaf_order]), threshold
    ):
        matches.append(np.column_stack((leaf_order[left], leaf_order[right], overlaps)))
    return np.concatenate(matches)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    mask = is_shared[token_ids]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[mask]
    bits = (np.cumsum(is_shared) - 1)[token_ids[mask]]
    bitmaps = np.zeros((len(sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def _build_tree_levels(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the tree levels from leaves to root. The children of node i are 2i and 2i + 1 in the level below."""
    levels = [(bitmaps, sizes, sizes)]
    while len(levels[-1][0]) > 1:
        left_children = np.arange(0, len(levels[-1][0]), 2)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum), levels[-1], strict=True
        )
        levels.append(
            tuple(
                combine.reduceat(values, left_children)
                for combine, values in reductions
            )
        )
    return levels


def _traverse(
    levels: list[TreeLevel], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the leaf pairs that meet ``threshold`` and their overlaps, traversing depth first in bounded batches."""
    p, q = threshold.as_integer_ratio()
    batch_size = max(1, WORDS_PER_BATCH // levels[0][0].shape[1])
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left, right = stack.pop()
        bitmaps, min_sizes, max_sizes = levels[height]
        n_common_bits = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            n_common_bits, np.minimum(max_sizes[left], max_sizes[right])
        )
        is_candidate = (
            max_overlap * (p + q) >= p * (min_sizes[left] + min_sizes[right])
        ) & ((height > 0) | (left != right))
        if height == 0:
            yield left[is_candidate], right[is_candidate], max_overlap[is_candidate]
            continue
        left = (2 * left[is_candidate, None] + (0, 0, 1, 1)).ravel()
        right = (2 * right[is_candidate, None] + (0, 1, 0, 1)).ravel()
        is_valid = (left <= right) & (right < len(levels[height - 1][0]))
        left, right = left[is_valid], right[is_valid]
        for start in range(0, len(left), batch_size):
            stack.append(
                (
                    height - 1,
                    left[start : start + batch_size],
                    right[start : start + batch_size],
                )
            )
