"""Tests that sweeping a feature over its range matches scoring each value separately."""

import numpy as np
import pytest

from cohortlens.models import sweep_math
from cohortlens.models.tree_math import predict
from tests.test_tree_math import N_FEATURES, make_random_tree


@pytest.mark.parametrize("feature", range(N_FEATURES))
@pytest.mark.parametrize("small_tree_nodes", [0, 255])
def test_single_pass_sweep_matches_brute_force_scoring(
    feature, small_tree_nodes, monkeypatch
):
    monkeypatch.setattr(sweep_math, "SMALL_TREE_NODES", small_tree_nodes)
    monkeypatch.setattr(sweep_math, "MAX_BLOCK_ROWS", 25)
    rng = np.random.default_rng(feature)
    values = np.arange(8) / 2
    trees = [make_random_tree(rng, depth) for depth in range(8)]
    columns = rng.choice(values, (N_FEATURES, 60))
    candidates = np.repeat(columns, len(values), axis=1)
    candidates[feature] = np.tile(values, 60)
    for tree in trees:
        predictions = sweep_math.predict_sweep(tree, columns, [feature], values)
        assert np.array_equal(predictions.ravel(), predict(tree, candidates))

    scores = (sum(predict(tree, candidates) for tree in trees) / len(trees)).reshape(
        60, -1
    )
    intervals = np.array([[0, 0], [0.5, 1], [1.5, 2], [2.5, 3.5]])
    threshold = np.median(scores)
    actual = sweep_math.best_changes(
        trees, len(trees), columns, [feature], intervals, threshold
    )
    for current, row_scores, (value, score, min_score) in zip(
        columns[feature], scores, actual
    ):
        feasible = [
            (abs(v - current), s, v)
            for v, s in zip(values, row_scores)
            if s < threshold
        ]
        assert (score, value) == min(feasible)[1:] if feasible else score == min_score
        assert min_score == row_scores.min()
