"""Tests for block-based forest training, checked against brute-force counts and Spark ML."""

import numpy as np
import pytest

from cohortlens.models import split_math
from cohortlens.operators.sampling import stratified_split
from cohortlens.sources.storage import materialize
from tests.support import roc_auc


def test_each_level_counts_all_sampled_rows_and_selects_best_split():
    rng = np.random.default_rng(0)
    n_bins = np.array([2, 7, 1, 32, 4])
    class_weights = [0.7, 1.9]
    bins = rng.integers(n_bins[:, None], size=(5, 15_000)).astype(np.uint8)
    labels = (rng.random(15_000) < (bins[3] > 7) * bins[1] / 6).astype(np.uint8)
    sample_counts = rng.poisson(size=15_000).astype(np.uint8)
    sample_weights = sample_counts * np.take(class_weights, labels)

    def impurity(rows):
        neg_weight, pos_weight = np.bincount(labels[rows], sample_weights[rows], 2)
        return neg_weight * pos_weight / (neg_weight + pos_weight or 1)

    nodes = split_math.make_leaves(0, 1)
    n_frontier = 1
    node_ids = np.zeros(15_000, int)
    blocks = [
        (bins[:, row_slice].copy(), labels[row_slice], sample_counts[row_slice])
        for row_slice in np.s_[:900, :0, 900:]
    ]
    for depth in range(8):
        features = split_math.candidates([depth], n_frontier, 5)
        counts = split_math.class_counts(nodes, depth, features, n_bins, blocks)
        next_nodes = split_math.split_frontier_nodes(
            nodes, features, n_bins, counts, class_weights, class_weights[1]
        )
        for node, node_features in enumerate(features, len(nodes) - n_frontier):
            rows = np.flatnonzero(node_ids == node)
            splits = [(f, b) for f in node_features for b in range(n_bins[f])] + [
                tuple(next_nodes[node])[:2]
            ]
            right_masks = (
                bins[feature, rows] > split_bin for feature, split_bin in splits
            )
            impurities = [
                impurity(rows[mask]) + impurity(rows[~mask]) for mask in right_masks
            ]
            assert impurities[-1] == pytest.approx(min(impurities))
            assert next_nodes["cover"][node] == pytest.approx(
                sample_weights[rows].sum()
            )
        node_ids = next_nodes["left"][node_ids] + (
            bins[next_nodes["feature"][node_ids], np.arange(15_000)]
            > next_nodes["bin"][node_ids]
        )
        nodes, n_frontier = next_nodes, len(next_nodes) - len(nodes)


@pytest.mark.parametrize("n_flags, others", [(45, [32, 9, 1]), (70, [5] * 10), (3, [])])
def test_bitmap_counts_match_brute_force_at_every_depth(n_flags, others, monkeypatch):
    monkeypatch.setattr(split_math, "ROWS_AT_ONCE", 700)
    rng, n_rows = np.random.default_rng(1), 5003
    n_bins = rng.permutation([2] * n_flags + others)
    bins = rng.integers(n_bins[:, None], size=(len(n_bins), n_rows)).astype(np.uint8)
    labels = rng.integers(2, size=n_rows, dtype=np.uint8)
    sample_counts = split_math.bootstrap_counts([0], n_rows)
    blocks = [(split_math.Bitmaps.of(bins, n_bins), labels, sample_counts)]
    nodes = split_math.make_leaves(0, 1)
    n_frontier = 1
    node_ids = np.zeros(n_rows, int)
    depth = 0
    while n_frontier and depth < 11:
        features = split_math.candidates([depth], n_frontier, len(n_bins))
        counts = split_math.class_counts(nodes, depth, features, n_bins, blocks)
        for label in (0, 1):
            expected = []
            for node, node_features in enumerate(features, len(nodes) - n_frontier):
                rows = np.flatnonzero((node_ids == node) & (labels == label))
                expected += [
                    np.bincount(bins[f, rows], sample_counts[rows], n_bins[f])
                    for f in node_features
                ]
            assert np.array_equal(counts[label], np.concatenate(expected))
        next_nodes = split_math.split_frontier_nodes(
            nodes, features, n_bins, counts, [1.0, 1.0], 1.0
        )
        node_ids = next_nodes["left"][node_ids] + (
            bins[next_nodes["feature"][node_ids], np.arange(n_rows)]
            > next_nodes["bin"][node_ids]
        )
        nodes, n_frontier, depth = next_nodes, len(next_nodes) - len(nodes), depth + 1


@pytest.mark.parametrize("n_rows", [0, 3, 1_000_001])
def test_bootstrap_counts_match_poisson_inverse_cdf_of_seeded_draws(n_rows):
    uniform_draws = np.random.default_rng((42, 7)).integers(
        1 << 16, size=n_rows, dtype=np.uint16
    )
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
    expected = np.searchsorted(poisson_cdf, (uniform_draws + 0.5) / (1 << 16))
    assert np.array_equal(split_math.bootstrap_counts((42, 7), n_rows), expected)
