"""Tests that the tree kernels match recursive traversal and brute-force Shapley values."""

from itertools import combinations
from math import comb

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.models import tree_math

N_FEATURES = 5


def make_random_tree(rng: np.random.Generator, max_depth: int) -> tree_math.Tree:
    nodes = []

    def build_subtree(cover: float, depth: int) -> int:
        node = len(nodes)
        nodes.append((0, 0.0, node, node, cover, rng.normal(), depth))
        if depth < max_depth and rng.random() < 0.75:
            left_frac = rng.choice([1e-6, rng.uniform(0.05, 0.95)], p=[0.1, 0.9])
            left = build_subtree(cover * left_frac, depth + 1)
            right = build_subtree(cover * (1 - left_frac), depth + 1)
            split = rng.integers(N_FEATURES), float(rng.integers(3))
            nodes[node] = (*split, left, right, cover, 0.0, depth)
        return node

    build_subtree(1000.0, 0)
    return tree_math.Tree(*map(np.array, zip(*nodes)))


def conditional_expectation(
    tree: tree_math.Tree, row: np.ndarray, coalition, node: int = 0
) -> float:
    left = tree.left[node]
    right = tree.right[node]
    feature = tree.feature[node]
    if left == node:
        return tree.value[node]
    if feature in coalition:
        child = left if row[feature] <= tree.threshold[node] else right
        return conditional_expectation(tree, row, coalition, child)
    weighted = (
        tree.cover[c] * conditional_expectation(tree, row, coalition, c)
        for c in (left, right)
    )
    return sum(weighted) / tree.cover[node]


def shapley_value(tree: tree_math.Tree, row: np.ndarray, feature: int) -> float:
    other_features = [other for other in range(N_FEATURES) if other != feature]
    return sum(
        (
            conditional_expectation(tree, row, (*coalition, feature))
            - conditional_expectation(tree, row, coalition)
        )
        / (N_FEATURES * comb(N_FEATURES - 1, size))
        for size in range(N_FEATURES)
        for coalition in combinations(other_features, size)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    max_depth=st.integers(0, 8),
    n_rows=st.sampled_from([1, 3, 400]),
)
def test_predictions_and_shapley_values_are_exact(seed, max_depth, n_rows):
    rng = np.random.default_rng(seed)
    tree = make_random_tree(rng, max_depth)
    columns = rng.integers(4, size=(N_FEATURES, n_rows)).astype(float)
    shap_values = np.zeros_like(columns)
    tree_math.add_shapley_values(tree, columns, shap_values)

    predictions = [
        conditional_expectation(tree, row, range(N_FEATURES)) for row in columns.T
    ]
    assert tree_math.predict(tree, columns).tolist() == predictions
    assert np.allclose(
        tree_math.expected_value(tree) + shap_values.sum(axis=0), predictions, 0, 1e-12
    )
    for row, actual in zip(columns.T[:2], shap_values.T):
        expected = [shapley_value(tree, row, feature) for feature in range(N_FEATURES)]
        assert np.allclose(actual, expected, 0, 1e-12)


def test_shapley_values_are_independent_of_batch_size():
    rng = np.random.default_rng(1)
    tree = max(
        (make_random_tree(rng, 12) for _ in range(5)), key=lambda tree: len(tree.left)
    )
    columns = rng.integers(4, size=(N_FEATURES, 700)).astype(float)
    batch_shap = np.zeros_like(columns)
    single_row_shap = np.zeros((N_FEATURES, 1))
    tree_math.add_shapley_values(tree, columns, batch_shap)
    tree_math.add_shapley_values(tree, columns[:, -1:], single_row_shap)
    assert np.allclose(batch_shap[:, -1:], single_row_shap, 0, 1e-12)


def test_large_batch_reuses_computation_without_changing_shapley_values(monkeypatch):
    rng = np.random.default_rng(2)
    tree = max(
        (make_random_tree(rng, 12) for _ in range(5)), key=lambda tree: len(tree.left)
    )
    columns = rng.uniform(-1, 3, (N_FEATURES, 5000))
    full_batch_shap = np.zeros_like(columns)
    chunked_shap = np.zeros_like(columns)
    exp_sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x: exp_sizes.append(x.size) or original_exp(x)
    )
    tree_math.add_shapley_values(tree, columns, full_batch_shap)
    full_batch_cost = sum(exp_sizes)
    for chunk, chunk_output in zip(np.hsplit(columns, 25), np.hsplit(chunked_shap, 25)):
        tree_math.add_shapley_values(tree, chunk, chunk_output)
    assert np.allclose(full_batch_shap, chunked_shap, 0, 1e-12)
    assert full_batch_cost < (sum(exp_sizes) - full_batch_cost) / 5


def test_coalesce_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(tree_math, "BATCH_NUMBERS", 10)
    columns = np.arange(28.0).reshape(2, 14)
    batches = list(tree_math.coalesce_batches(np.hsplit(columns, 7)))
    assert [batch.shape[1] for batch in batches] == [6, 6, 2]
    assert np.array_equal(np.hstack(batches), columns)
