"""What a task does to score a batch with many trees that keep asking the same few questions.

Trees grown on binned inputs have only some hundred distinct splits. Each is put to all rows once,
as a bitmap that every tree then reads. This module travels with the tasks, like ``tree_math``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cohortlens.models.split_math import TOP_LEVELS, select_path_bits
from cohortlens.models.tree_math import Tree, take_unchecked

# Trees are written out as if they were full, up to this many leaves in all.
MAX_PATHS = 1 << 22

# Putting this many splits to all rows costs less than walking them down one level of one tree.
MAX_SPLITS_PER_LEVEL = 4


class UnrolledForest(NamedTuple):
    """The distinct splits, and per tree the one that each way meets at each level, and its value.

    A way is a row's turns so far as the bits of a number.
    """

    feature: np.ndarray
    threshold: np.ndarray
    splits: list[list[np.ndarray]]
    values: list[np.ndarray]


def unroll_trees(trees: Sequence[Tree]) -> UnrolledForest | None:
    """The trees by their ways, or nothing if they are too deep or share too few splits."""
    depths = [int(tree.depth.max()) for tree in trees]
    if not any(depths) or sum(1 << depth for depth in depths) > MAX_PATHS:
        return None
    thresholds, rank = np.unique(
        np.concatenate([t.threshold for t in trees]), return_inverse=True
    )
    features = np.concatenate([tree.feature for tree in trees], dtype=np.int64)
    distinct, numbers = np.unique(
        features * len(thresholds) + rank, return_inverse=True
    )
    if len(distinct) > MAX_SPLITS_PER_LEVEL * sum(depths):
        return None
    feature, rank = np.divmod(distinct, len(thresholds))
    forest = UnrolledForest(feature, thresholds[rank], [], [])
    numbers = np.split(numbers, np.cumsum([len(tree.left) for tree in trees]))
    for tree, depth, own in zip(trees, depths, numbers):
        reached, levels = np.zeros(1, np.intp), []
        for _ in range(depth):
            levels.append(own[reached])
            reached = np.column_stack([tree.left[reached], tree.right[reached]]).ravel()
        forest.splits.append(levels)
        forest.values.append(tree.value[reached])
    return forest


def sum_tree_predictions(forest: UnrolledForest, columns: np.ndarray) -> np.ndarray:
    """For each row, the sum over the trees of the value of the leaf that it ends in."""
    questions = zip(forest.feature, forest.threshold)
    n_rows = columns.shape[1]
    above = np.stack(
        [np.packbits(columns[feature] > limit) for feature, limit in questions]
    )
    rows, total = np.arange(n_rows), np.zeros(n_rows)
    cells = above.ravel()
    byte = rows >> 3
    bit = (0x80 >> (rows & 7)).astype(np.uint8)
    for levels, values in zip(forest.splits, forest.values):
        turns, taken = np.zeros(n_rows, np.uint8), []
        for splits in levels[:TOP_LEVELS]:
            taken.append(select_path_bits(take_unchecked(above, splits), taken))
            turns += turns
            turns += np.unpackbits(taken[-1], count=n_rows)
        way = turns.astype(np.intp)
        for splits in levels[TOP_LEVELS:]:
            where = take_unchecked(splits * above.shape[1], way)
            where += byte
            way += way
            way += (take_unchecked(cells, where) & bit) != 0
        total += take_unchecked(values, way)
    return total
