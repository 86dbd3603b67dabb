"""What a task does with a tree and a batch of encoded rows: predict, and explain the prediction.

This module is self-contained and travels with the tasks, so executors need not install the package.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_DEPTH = 62

# Leaves and rows are explained in blocks of this many numbers, which stay in the CPU's cache.
ELEMENTS_PER_BLOCK = 1 << 16
ROWS_PER_BLOCK = 256

# From this many rows on, those that a subtree cannot tell apart share its part of the work. A
# subtree and the way to it have at most ``PATTERN_BITS`` splits.
MIN_ROWS_FOR_SUBTREE_SHAP = 300
PATTERN_BITS = 18

# The more rows are explained together, the more they share. Batches are joined to this size.
BATCH_NUMBERS = 1 << 21

# Gauss-Legendre points and weights on [0, 1]. Entry n is exact for polynomials up to degree 2n + 1.
_QUADRATURE = [
    ((points + 1) / 2, weights / 2)
    for points, weights in map(
        np.polynomial.legendre.leggauss, range(1, MAX_DEPTH // 2 + 1)
    )
]


class Tree(NamedTuple):
    """One array per node attribute. Node 0 is the root, and leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: np.ndarray


def as_columns(rows: pa.ListArray) -> np.ndarray:
    """A batch of equally long arrays as a matrix with one line per feature."""
    return np.ascontiguousarray(rows.flatten().to_numpy().reshape(len(rows), -1).T)


def coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The same columns in the same order, in batches of ``BATCH_NUMBERS`` or a little more."""
    waiting = []
    for columns in batches:
        waiting.append(columns)
        if sum(part.size for part in waiting) >= BATCH_NUMBERS:
            yield np.hstack(waiting)
            waiting = []
    if waiting:
        yield np.hstack(waiting)


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places known to exist. Skipping the check makes it much faster."""
    return values.take(places, axis=0, mode="wrap")


def predict(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row ends in."""
    n_rows = columns.shape[1]
    cells, row = columns.ravel(), np.arange(n_rows)
    line_start = tree.feature * n_rows
    children = np.column_stack([tree.left, tree.right]).ravel()
    node = np.zeros(n_rows, np.intp)
    for _ in range(tree.depth.max()):
        goes_right = take_unchecked(
            cells, take_unchecked(line_start, node) + row
        ) > take_unchecked(tree.threshold, node)
        node = take_unchecked(children, 2 * node + goes_right)
    return take_unchecked(tree.value, node)


def expected_value(tree: Tree) -> float:
    """The prediction when nothing is known about a row: the leaves' mean, weighted by cover."""
    leaf = tree.left == tree.right
    return float(tree.value[leaf] @ tree.cover[leaf] / tree.cover[0])


class _LeafPaths(NamedTuple):
    """An entry for each leaf and each feature that its path splits on, ordered by leaf.

    A row follows a path on a feature if its value is above ``low`` and at most ``high``, as the
    ``share`` of the cover does. The path's last split on the feature leads to ``node``.
    """

    leaf: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def _build_leaf_paths(tree: Tree) -> _LeafPaths:
    inner = np.flatnonzero(tree.left != tree.right)
    leaves = np.flatnonzero(tree.left == tree.right)
    parent = np.zeros(len(tree.left), np.intp)
    parent[tree.left[inner]] = parent[tree.right[inner]] = inner
    ancestors = [leaves]
    while ancestors[-1].any():
        ancestors.append(parent[ancestors[-1]])
    child = np.concatenate(ancestors)
    leaf = np.tile(leaves, len(ancestors))[child > 0]
    child = child[child > 0]

    pair = leaf * (tree.feature.max() + 1) + tree.feature[parent[child]]
    order = np.argsort(pair, kind="stable")
    leaf, child = leaf[order], child[order]
    firsts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    split = parent[child]
    is_left = tree.left[split] == child
    threshold = tree.threshold[split]
    return _LeafPaths(
        leaf[firsts],
        child[firsts],
        tree.feature[split[firsts]],
        np.maximum.reduceat(np.where(is_left, -np.inf, threshold), firsts),
        np.minimum.reduceat(np.where(is_left, threshold, np.inf), firsts),
        np.multiply.reduceat(tree.cover[child] / tree.cover[split], firsts),
    )


def _add_leaf_contributions(
    tree: Tree, paths: _LeafPaths, columns: np.ndarray, totals: np.ndarray
) -> None:
    """Add some leaves' parts of the Shapley values. Their paths are equally long, a line for each.

    If every feature is known with probability ``t``, the chance of reaching a leaf is a product
    with one factor per feature. A feature's Shapley value is the integral over ``t`` of the slope
    of that product (Owen, "Multilinear Extensions of Games", 1972).
    """
    known, weights = _QUADRATURE[(paths.share.shape[1] - 1) // 2]
    low, high, share = (
        values[:, :, None] for values in (paths.low, paths.high, paths.share)
    )
    off_path = share * (1 - known)
    on_path = off_path + known
    gain = np.log(on_path / off_path).transpose(0, 2, 1).copy()
    value = tree.value[paths.leaf[:, :1, None]]
    weights = value * weights * off_path.prod(axis=1, keepdims=True)
    if_strays = weights / (known - 1)
    more_if_follows = weights * (1 - share) / on_path - if_strays

    features = np.unique(paths.feature)
    is_at = (features[:, None, None] == paths.feature).astype(float)
    is_on_path = is_at.sum(axis=2)
    is_at = is_at.reshape(len(features), -1)
    for start in range(0, columns.shape[1], ROWS_PER_BLOCK):
        rows = slice(start, start + ROWS_PER_BLOCK)
        values = columns[paths.feature, rows]
        follows = ((values > low) & (values <= high)).astype(float)
        reach = np.exp(gain @ follows)
        follows *= more_if_follows @ reach
        totals[features, rows] += is_at @ follows.reshape(paths.feature.size, -1) + (
            is_on_path @ (if_strays @ reach)[:, 0]
        )


def _find_subtree_roots(tree: Tree) -> np.ndarray:
    """For each node, the root of the largest small enough subtree that holds it, or else -1."""
    inner = np.flatnonzero(tree.left != tree.right)
    levels = [inner[tree.depth[inner] == depth] for depth in range(tree.depth.max())]
    n_splits = np.zeros(len(tree.left), np.intp)
    for level in reversed(levels):
        n_splits[level] = 1 + n_splits[tree.left[level]] + n_splits[tree.right[level]]
    root = np.where(tree.depth + n_splits <= PATTERN_BITS, np.arange(len(n_splits)), -1)
    for level in levels:
        level = level[root[level] >= 0]
        root[tree.left[level]] = root[tree.right[level]] = root[level]
    return root


def _iter_decision_patterns(
    tree: Tree, root: np.ndarray, columns: np.ndarray
) -> Iterator[tuple]:
    """Each subtree's root, and per row a number that is equal only for rows that it treats alike.

    The bits say on which features a row strays from the way there, and how it turns at each split.
    """
    waiting = [(0, (), np.zeros(columns.shape[1], np.int32))]
    while waiting:
        node, above, pattern = waiting.pop()
        if root[node] == node:
            for split in np.flatnonzero((root == node) & (tree.left != tree.right)):
                pattern += pattern
                pattern += columns[tree.feature[split]] > tree.threshold[split]
            yield node, pattern.astype(np.intp)
            continue
        above = (*above, tree.feature[node])
        bit = np.int32(1 << above.index(above[-1]))
        goes_right = (columns[above[-1]] > tree.threshold[node]) * bit
        waiting.append((tree.left[node], above, pattern | goes_right))
        waiting.append((tree.right[node], above, pattern | (goes_right ^ bit)))


def _factorize_by_group(group: np.ndarray, item: np.ndarray, n_groups: int) -> tuple:
    """Number each group's distinct items: every entry's number, an entry per item, group starts."""
    pair = group * (item.max() + 1) + item
    _, examples, number = np.unique(pair, return_index=True, return_inverse=True)
    starts = np.searchsorted(group[examples], np.arange(n_groups + 1))
    return number - starts[group], examples, starts.tolist()


def _add_subtree_contributions(
    tree: Tree, paths: _LeafPaths, columns: np.ndarray, totals: np.ndarray
) -> None:
    """Add what ``_add_leaves`` does, subtree by subtree and once per distinct pattern of turns.

    The leaves of a subtree share most of their tests, so they are summed by matrix products.
    """
    root = _find_subtree_roots(tree)
    subtree, n_nodes = root[paths.leaf], len(root)
    leaf_no, leaves, leaf_starts = _factorize_by_group(subtree, paths.leaf, n_nodes)
    test_no, tests, test_starts = _factorize_by_group(subtree, paths.node, n_nodes)
    feature_no, features, feature_starts = _factorize_by_group(
        subtree, paths.feature, n_nodes
    )

    _, firsts, lengths = np.unique(paths.leaf, return_index=True, return_counts=True)
    known, weights = _QUADRATURE[(lengths.max() - 1) // 2]
    off_path = paths.share[:, None] * (1 - known)
    on_path = off_path + known
    all_off = np.repeat(np.multiply.reduceat(off_path, firsts), lengths, axis=0)
    weights = tree.value[paths.leaf, None] * weights * all_off
    if_strays = weights / (known - 1)
    line = leaf_no + np.take(leaf_starts, subtree)
    gains, slopes = np.zeros(
        (2, len(leaves), len(known), test_no.max() + feature_no.max() + 2)
    )
    gains[line, :, test_no] = np.log(on_path / off_path)
    slopes[line, :, test_no] = (
        weights * (1 - paths.share[:, None]) / on_path - if_strays
    )
    slopes[line, :, np.diff(test_starts)[subtree] + feature_no] = if_strays

    row = np.arange(columns.shape[1])
    row_with = np.empty(1 << PATTERN_BITS, np.intp)
    cells, place = columns.ravel(), np.empty_like(row)
    line_start = paths.feature[tests, None] * len(row)
    low = paths.low[tests, None]
    high = paths.high[tests, None]
    is_at = (np.arange(feature_no.max() + 1)[:, None] == feature_no[tests]).astype(
        float
    )
    for node, pattern in _iter_decision_patterns(tree, root, columns):
        row_with[pattern] = row
        stand_in = take_unchecked(row_with, pattern)
        distinct = np.flatnonzero(stand_in == row)
        place[distinct] = row[: len(distinct)]

        own = slice(*test_starts[node : node + 2])
        own_leaves = slice(*leaf_starts[node : node + 2])
        own_features = paths.feature[features[slice(*feature_starts[node : node + 2])]]
        n_tests = own.stop - own.start
        n_features = len(own_features)
        gain = gains[own_leaves].reshape(-1, gains.shape[2])[:, :n_tests]
        slope = (
            slopes[own_leaves].reshape(-1, slopes.shape[2])[:, : n_tests + n_features].T
        )
        parts = np.empty((n_features, len(distinct)))
        for start in range(0, len(distinct), ROWS_PER_BLOCK):
            rows = slice(start, start + ROWS_PER_BLOCK)
            values = take_unchecked(cells, line_start[own] + distinct[rows])
            follows = ((values > low[own]) & (values <= high[own])).astype(float)
            terms = slope @ np.exp(gain @ follows)
            parts[:, rows] = (
                is_at[:n_features, own] @ (follows * terms[:n_tests]) + terms[n_tests:]
            )
        shared = take_unchecked(place, stand_in)
        for feature, part in zip(own_features.tolist(), parts):
            totals[feature] += take_unchecked(part, shared)


def add_shapley_values(tree: Tree, columns: np.ndarray, totals: np.ndarray) -> None:
    """Add the tree's exact path-dependent Shapley values to ``totals``, shaped like ``columns``.

    Many rows are explained subtree by subtree. For a few, leaves with paths of one length are
    evaluated together, so the cost follows the number of rows even for a single student.
    """
    if len(tree.left) == 1:
        return
    paths = _build_leaf_paths(tree)
    if (
        columns.shape[1] >= MIN_ROWS_FOR_SUBTREE_SHAP
        and tree.depth.max() <= PATTERN_BITS
    ):
        _add_subtree_contributions(tree, paths, columns, totals)
        return
    n_rows = min(columns.shape[1], ROWS_PER_BLOCK)
    lengths = np.bincount(paths.leaf)[paths.leaf]
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length).reshape(-1, length)
        step = max(ELEMENTS_PER_BLOCK // (n_rows * length), 1)
        for start in range(0, len(own), step):
            some = _LeafPaths(*(part[own[start : start + step]] for part in paths))
            _add_leaf_contributions(tree, some, columns, totals)
