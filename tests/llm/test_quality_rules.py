"""Test text statistics against reference counts, and robust estimates with injected outliers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import quality_rules, queries, robust_covariance
from tests.llm.support import (
    documents,
    sort_rows,
    junk,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import collect_sorted

JUNK, TABLES, ODD = 1000, 2000, 5000
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

ROWS = [(i, prose(i, 50 + 3 * i), "en", "web") for i in range(120)]
ROWS += [(200 + i, prose(i, 90, "de"), "de", f"small{i}") for i in range(10)]
ROWS += [(300, f"{prose(1, 9)}\n{prose(2, 90)} 4711\n{prose(1, 9)}", "en", "web")]
ROWS += [(JUNK + i, junk(i, 80), "en", "web") for i in range(60)]
ROWS += [(JUNK + 100 + i, junk(1, 200), "en", "web") for i in range(500)]
ROWS += [
    (JUNK + 900, junk(1, 80, "de"), "de", "alone"),
    (JUNK + 901, junk(0, 80), None, None),
]
ROWS += [(TABLES + i, junk(3 * i + 2, 60 + i), "en", "tables") for i in range(55)]
ROWS += make_edge_case_rows(ODD)


def reference_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, ROWS), "kept", "vector", "statistics", "n_words"
    )


@pytest.fixture(scope="module")
def verdicts(spark, docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    return queries.quality_verdicts(spark, str(folder))


def test_statistics_match_reference_counts(verdicts):
    expected = sort_rows((row[0], *reference_counts(row[1])) for row in ROWS)
    assert collect_sorted(verdicts, "doc_id", *COUNT_COLUMNS) == expected


def test_rejects_junk_even_if_duplicated_unless_typical_of_source(verdicts):
    for row in verdicts.collect():
        assert row.kept == (
            not row.base_failed and not JUNK <= (row.doc_id or 0) < TABLES
        ), row
        assert (row.distance is None) == row.base_failed


def test_filter_returns_kept_rows_with_input_schema(docs, verdicts):
    filtered_df = quality_rules.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df, "doc_id") == collect_sorted(
        verdicts.filter("kept"), "doc_id"
    )


def test_estimates_match_reference_concentration_steps(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([10, -3], covariance, 6000)
    groups = {
        "clean": inliers,
        "mixed": np.vstack([inliers, rng.normal([5, 6], 0.5, (2500, 2))]),
    }
    rows = [
        {"group": name, "vector": list(v)}
        for name, samples in groups.items()
        for v in samples
    ]
    estimates = robust_covariance.estimate(
        spark.createDataFrame(pa.Table.from_pylist(rows)), 2, 1e-3
    )
    for row in estimates.collect():
        vectors = groups[row.group]
        location = np.array(row.location)
        precision = np.reshape(row.precision, (2, 2))
        determinants = []
        for _ in range(30):
            distance = np.einsum(
                "ni,ij,nj->n", vectors - location, precision, vectors - location
            )
            subset = vectors[np.argsort(distance)[: len(vectors) // 2]]
            location = subset.mean(axis=0)
            precision = np.linalg.inv(np.cov(subset.T))
            determinants.append(np.linalg.det(np.cov(subset.T)))
        assert row.n == len(vectors) and determinants[0] < 1.02 * determinants[-1]
        assert row.location == pytest.approx([10, -3], abs=0.2)
        if row.group == "clean":
            estimated_covariance = np.linalg.inv(np.reshape(row.precision, (2, 2)))
            assert estimated_covariance == pytest.approx(covariance, rel=0.15)


def test_chi_squared_quantiles_match_tabulated_values():
    assert robust_covariance.chi_squared_quantile(0.5, 6) == pytest.approx(
        5.348, abs=1e-3
    )
    assert robust_covariance.chi_squared_quantile(0.999, 5) == pytest.approx(
        20.515, abs=1e-3
    )


def test_empty_input_and_single_document(spark):
    assert quality_rules.assess_quality(documents(spark, [])).collect() == []
    assert quality_rules.assess_quality(documents(spark, ROWS[:1])).first().kept
