"""Tests that scoring with shared bitmaps matches traversing each tree."""

import numpy as np
import pytest

from cohortlens.models.scoring_math import sum_tree_predictions, unroll_trees
from cohortlens.models.tree_math import Tree, predict

THRESHOLDS = [-np.inf, -1.0, 0.0, 0.5, 2.0, np.inf]


def make_random_tree(
    rng, max_depth: int, thresholds=THRESHOLDS, split_share: float = 0.7
) -> Tree:
    depths, left = [0], []
    for node, depth in enumerate(depths):
        is_split = depth < max_depth and (
            depths[-1] == depth or rng.random() < split_share
        )
        left.append(len(depths) if is_split else node)
        depths += [depth + 1] * 2 * is_split
    left, n = np.array(left), len(left)
    feature = rng.integers(4, size=n)
    threshold = rng.choice(thresholds, n)
    right = left + (left != np.arange(n))
    return Tree(
        feature,
        threshold,
        left,
        right,
        np.ones(n),
        rng.normal(size=n),
        np.array(depths),
    )


@pytest.mark.parametrize("n_rows", [1, 1003])
def test_bitmap_scoring_equals_sum_of_tree_predictions(n_rows):
    rng = np.random.default_rng(0)
    trees = [make_random_tree(rng, depth) for depth in (12, 0, 1, 7, 8, 12)]
    columns = rng.choice([*THRESHOLDS, -0.0, 0.7, np.nan], (4, n_rows))
    expected = sum(predict(tree, columns) for tree in trees)
    assert np.array_equal(sum_tree_predictions(unroll_trees(trees), columns), expected)


def test_unroll_skips_very_deep_trees_and_trees_without_shared_splits():
    rng = np.random.default_rng(0)
    assert unroll_trees([make_random_tree(rng, 40, split_share=0)]) is None
    assert unroll_trees([make_random_tree(rng, 8, rng.random(1000))]) is None
    assert unroll_trees([make_random_tree(rng, 0)]) is None
