"""Boundary-value tests for column expressions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortlens.functions import numeric, risk, text
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, data_type, values):
        df = make_df(spark, {"x": data_type}, [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(col("x"))).collect()]

    return apply_to_values


def test_risk_tiers_include_lower_bound(apply):
    risks = [0.6, 0.5999, 0.4, 0.3999, float("nan"), None]
    tiers = apply(risk.risk_tier, "double", risks)
    assert tiers == ["High", "Medium", "Medium", "Low", "Low", "Low"]


def test_risk_at_threshold_is_flagged_and_missing_risk_is_not(apply):
    assert apply(risk.flagged, "double", [0.5, 0.4999, float("nan"), None]) == [
        1,
        0,
        0,
        0,
    ]


def test_trajectory_bands_include_upper_bound(apply):
    directions = apply(
        risk.trajectory_direction, "double", [-0.05, -0.0499, 0.05, 0.0501, None]
    )
    assert directions == ["falling", "stable", "stable", "rising", None]


def test_weeks_end_on_multiples_of_seven(apply):
    assert apply(risk.week_of, "int", [-7, -6, 0, 1, 7, 8]) == [-1, 0, 0, 1, 1, 2]


def test_rounding_matches_numpy_near_ties(apply):
    values = [0.0625, 0.5015, 0.1875, -0.0625, 1 / 3]
    rounded = apply(lambda x: numeric.round_half_even(x, 3), "double", values)
    assert rounded == np.round(values, 3).tolist()


@pytest.mark.parametrize(
    "low, high, bins", [(0.0, 1.0, 10), (-1.0, 110.0, 40), (0.1, 0.7, 30)]
)
def test_bin_index_matches_numpy_at_and_near_edges(apply, low, high, bins):
    edges = np.linspace(low, high, bins + 1)
    values = np.concatenate(
        [edges, np.nextafter(edges, low), np.nextafter(edges, high)]
    )
    bin_args = lit(low), lit(high), lit(bins)
    actual = apply(lambda x: numeric.bin_index(x, *bin_args), "double", values.tolist())
    assert actual == np.digitize(values, edges[1:-1]).tolist()


def test_title_case_capitalizes_after_any_non_letter(apply):
    names = ["region north-by-WEST", "kel'varro 65+x", "île ÆVENMARK", "a1b", ""]
    assert apply(text.title_case, "string", names) == [name.title() for name in names]


def test_array_literals_preserve_special_characters_and_extreme_values(spark):
    texts = ["it's", 'a\\"b', "${env:HOME}", "\n\U0001f393", "", None]
    numbers = [0.1, -1e-300, 1e300]
    row = (
        spark.range(1)
        .select(text.string_array(texts), numeric.double_array(numbers))
        .first()
    )
    assert list(row) == [texts, numbers]
