"""Test source mixing targets against an iterative reference, and the resulting copy counts."""

import math
from collections import Counter
from itertools import cycle

import pytest

from cohortlens.llm import mixing, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted

DOCUMENTS_PER_SOURCE = {
    "web": 3000,
    "Zeit": 20,
    "books": 900,
    "é": 1500,
    "": 700,
    "code": 2500,
}
SOURCES = [source for source, n in DOCUMENTS_PER_SOURCE.items() for _ in range(n)]
ROWS = [(i, "word " * (20 + i % 50), "en", source) for i, source in enumerate(SOURCES)]
ROWS += [(-1, None, "en", "silent"), *make_edge_case_rows(100_000)]


def reference_targets(sizes: dict, weights: dict, budget: float = 1.5) -> dict:
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source: 2 * sizes[source]
            for source, n in shares.items()
            if n > 2 * sizes[source]
        }
        if not over_cap:
            return shares | capped
        capped |= over_cap


def test_sampled_size_approximates_target_per_source(spark, folder):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "size", "rate", "draw", "target"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))

    result = queries.source_mix(spark, folder)
    assert not any(
        keyword in get_query_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = result.collect()
    sampled_sizes = Counter()
    variance = Counter()
    assert len(rows) == len(ROWS)
    for row in rows:
        rate = targets[row.source] / max(sizes[row.source], 1)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (math.floor(rate), math.ceil(rate))
        assert row.taken == row.copies * row.size
        sampled_sizes[row.source] += row.taken
        variance[row.source] += row.size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= 4 * math.sqrt(variance[s]) + 1e-6
        for s in sizes
    )


def test_mix_replicates_rows_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, ROWS[::40]), "copies", "col")
    targets = mixing.compute_source_targets(docs)
    mixed = mixing.mix(docs.repartition(5), targets)
    assert mixed.dtypes == docs.dtypes
    copies = dict(
        collect_sorted(mixing.count_copies(docs, targets), "doc_id", "copies")
    )
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(copies)
    assert copies != dict(
        collect_sorted(mixing.count_copies(docs, targets, seed=1), "doc_id", "copies")
    )


def test_named_weights_with_unreachable_budget(spark):
    rows = [(1, "a b", "en", "x"), (2, "a b c", "en", None), (3, "a " * 9, "en", "y")]
    docs = documents(spark, rows)
    targets = mixing.compute_source_targets(docs, {"x": 1, None: 3, "absent": 9})
    assert collect_sorted(targets, "source", "target", "rate") == [
        ("x", 4, 2),
        ("y", 0, 0),
        (None, 6, 2),
    ]
    with pytest.raises(ValueError):
        mixing.compute_source_targets(docs, [1, -1])


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mixing.count_copies(docs, mixing.compute_source_targets(docs)).collect() == []
    )
