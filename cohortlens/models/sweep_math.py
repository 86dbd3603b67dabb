"""What a task does to follow the trees' output while one feature moves through its whole range.

This module travels with the tasks, so executors need not install the package.
"""

from collections.abc import Sequence

import numpy as np

from cohortlens.models.tree_math import Tree, take_unchecked, predict

# Rows are swept in blocks of about this many outputs.
OUTPUTS_PER_BLOCK = 1 << 17
MAX_BLOCK_ROWS = 2048

# In a tree of up to this many nodes it is cheaper to put every split to all rows than to walk it.
SMALL_TREE_NODES = 255


def _sweep_small_tree(
    tree: Tree, columns: np.ndarray, is_cut: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Match the leaves that a row allows with those that a value allows. Exactly one fits both."""
    inner = np.flatnonzero(tree.left != tree.right)
    is_leaf = tree.left == tree.right
    by_row = np.ones((len(is_leaf), columns.shape[1]), bool)
    by_value = np.ones((len(is_leaf), len(values)), bool)
    for node in inner[np.argsort(tree.depth[inner])].tolist():
        left, right = tree.left[node], tree.right[node]
        narrowed, kept = (by_value, by_row) if is_cut[node] else (by_row, by_value)
        tested = values if is_cut[node] else columns[tree.feature[node]]
        narrowed[right] = narrowed[node] & (tested > tree.threshold[node])
        narrowed[left] = narrowed[node] ^ narrowed[right]
        kept[left] = kept[right] = kept[node]
    return by_row[is_leaf].astype(float).T @ (
        by_value[is_leaf] * tree.value[is_leaf, None]
    )


def predict_sweep(
    tree: Tree, columns: np.ndarray, moved: Sequence[int], values: np.ndarray
) -> np.ndarray:
    """Each row's prediction with the ``moved`` inputs set to each of the ascending ``values``.

    A row walks the tree once with its whole run of values, which divides where a split cuts it.
    """
    n_rows = columns.shape[1]
    is_cut = (tree.feature[:, None] == moved).any(axis=1) & (tree.left != tree.right)
    if not is_cut.any():
        return np.broadcast_to(predict(tree, columns)[:, None], (n_rows, len(values)))
    if len(is_cut) <= SMALL_TREE_NODES:
        return _sweep_small_tree(tree, columns, is_cut, values)
    cuts = np.searchsorted(values, tree.threshold, "right")
    cells = columns.ravel()
    line_start = tree.feature * n_rows
    children = np.column_stack([tree.left, tree.right]).ravel()
    row = np.arange(n_rows)
    node = np.zeros(n_rows, np.intp)
    first = np.zeros(n_rows, np.intp)
    end = np.full(n_rows, len(values))
    for _ in range(tree.depth.max()):
        goes_right = take_unchecked(
            cells, take_unchecked(line_start, node) + row
        ) > take_unchecked(tree.threshold, node)
        at_cut = np.flatnonzero(take_unchecked(is_cut, node))
        cut = take_unchecked(cuts, take_unchecked(node, at_cut))
        goes_right[at_cut] = is_above = cut <= take_unchecked(first, at_cut)
        is_inside = ~is_above & (cut < take_unchecked(end, at_cut))
        divided, cut = at_cut[is_inside], cut[is_inside]
        node = np.append(
            take_unchecked(children, 2 * node + goes_right), tree.right[node[divided]]
        )
        row = np.append(row, take_unchecked(row, divided))
        first = np.append(first, cut)
        end = np.append(end, take_unchecked(end, divided))
        end[divided] = cut
    order = np.argsort(row * len(values) + first, kind="stable")
    return np.repeat(
        take_unchecked(tree.value, take_unchecked(node, order)), (end - first)[order]
    ).reshape(n_rows, -1)


def best_changes(
    trees: Sequence[Tree],
    divisor: int,
    columns: np.ndarray,
    moved: Sequence[int],
    stretches: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Per row: the nearest value with an output below the limit, that output, and the least output.

    ``stretches`` has the first and last value of each run over which the output is level. Ties go
    to the lower output, then the lower value. If none is below the limit, the least is given twice.
    """
    found = np.empty((columns.shape[1], 3))
    step = min(OUTPUTS_PER_BLOCK // len(stretches) + 1, MAX_BLOCK_ROWS)
    for start in range(0, len(found), step):
        block = np.ascontiguousarray(columns[:, start : start + step])
        outputs = np.zeros((block.shape[1], len(stretches)))
        for tree in trees:
            outputs += predict_sweep(tree, block, moved, stretches[:, 0])
        outputs /= divisor
        current = block[moved[0], :, None] if moved else np.zeros((len(outputs), 1))
        nearest = np.clip(current, *stretches.T)
        distance = np.where(outputs < limit, np.abs(nearest - current), np.inf)
        is_closest = distance == distance.min(axis=1, keepdims=True)
        best = np.arange(len(outputs)), np.where(is_closest, outputs, np.inf).argmin(
            axis=1
        )
        found[start : start + step] = np.transpose(
            [nearest[best], outputs[best], outputs.min(1)]
        )
    return found
