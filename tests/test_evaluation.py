"""Tests for ranking metrics, calibration bins, thresholds and fairness on synthetic scores."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortlens.operators import (
    calibration,
    dashboard,
    evaluation,
    fairness,
    thresholds,
)
from cohortlens.sources.schemas import SCORED_COHORT
from tests.support import average_precision, make_df, roc_auc, scores, collect_sorted


def test_average_precision_uses_step_sum_not_trapezoidal_rule(spark):
    row = evaluation.evaluate(
        scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert tuple(row) == pytest.approx((0.75, 5 / 6, 1.0, 0.5))


def test_roc_auc_is_null_for_single_class(spark):
    assert collect_sorted(evaluation.evaluate(scores(spark, [0, 0], [0.1, 0.4]))) == [
        (None, 0, 0, 0)
    ]


def test_report_includes_class_with_zero_support(spark):
    report_df = evaluation.risk_classification_report(scores(spark, [0, 0], [0.1, 0.2]))
    assert collect_sorted(report_df, "label", "f1", "support") == [
        ("at_risk", 0.0, 0),
        ("macro avg", 0.5, 2),
        ("not_at_risk", 1.0, 2),
        ("weighted avg", 1.0, 2),
    ]


def test_reports_are_empty_without_ground_truth_labels(spark):
    df = make_df(spark, {"truth": "string", "guess": "string"}, [(None, "pacing")])
    assert evaluation.classification_report(df, "truth", "guess").isEmpty()
    assert evaluation.label_crosstab(df, "truth", "guess").isEmpty()


@pytest.mark.parametrize("spread", [1.0, 1e-9], ids=["wide", "within_one_bin"])
def test_approximate_auc_is_within_tolerance(spark, spread):
    rng = np.random.default_rng(3)
    probabilities = rng.random(1500)
    labels = (rng.random(1500) < probabilities).astype(int)
    risks = probabilities * spread
    scored_df = scores(spark, labels, risks).withColumn("model_name", lit("m"))
    row = evaluation.approximate_auc(scored_df, ["model_name"]).first()
    assert (row.n, row.n_at_risk) == (1500, labels.sum())
    assert row.roc_auc == pytest.approx(roc_auc(labels, risks), abs=0.005)
    assert row.pr_auc == pytest.approx(average_precision(labels, risks), abs=0.005)


def test_reliability_bins_use_floating_point_edges(spark):
    curve_df = calibration.reliability_curve(
        scores(spark, [0] * 6, [0, 0.3, 0.5, 0.6, 0.7, 1])
    )
    assert collect_sorted(curve_df, "bin", "n") == [
        (0, 1),
        (2, 1),
        (5, 2),
        (6, 1),
        (9, 1),
    ]


def test_cost_ties_resolve_to_lowest_threshold(spark):
    curve_df = thresholds.cost_curve(scores(spark, [0, 1], [0.2, 0.8]))
    zero_cost_thresholds = [
        threshold
        for threshold, cost in collect_sorted(curve_df, "threshold", "total_cost")
        if not cost
    ]
    assert (curve_df.count(), zero_cost_thresholds[0], zero_cost_thresholds[-1]) == (
        91,
        0.21,
        0.8,
    )
    for objective in ("total_cost", "f1"):
        assert (
            thresholds.optimal_threshold(curve_df, objective=objective)
            .first()
            .threshold
            == 0.21
        )
    with pytest.raises(ValueError, match="objective"):
        thresholds.optimal_threshold(curve_df, objective="accuracy")


@pytest.mark.parametrize("step", [0.3, 1 / 300])
def test_cost_curve_accepts_custom_costs_and_step(spark, step):
    grid = np.arange(0.05, 0.96 - 1e-9, step).round(4)
    risks = np.concatenate([grid, np.nextafter(grid, 0), [0, 1]])
    labels = np.arange(len(risks)) % 3 == 0
    curve_df = thresholds.cost_curve(scores(spark, labels, risks), (), 5, 0.5, step)
    expected_costs = [
        5 * sum(labels & (risks < t)) + 0.5 * sum(~labels & (risks >= t)) for t in grid
    ]
    assert collect_sorted(curve_df, "threshold", "total_cost") == list(
        zip(grid, expected_costs)
    )


@pytest.fixture(scope="module")
def group_metrics(spark):
    rows = [
        *[("small", 1, 0.9)] * 29,
        *[("A", 1, 0.9)] * 32 + [("A", 1, 0.1)] * 8,
        *[("B", 1, 0.9)] * 18 + [("B", 1, 0.1)] * 12,
        *[(None, 0, 0.1)] * 30,
    ]
    schema = {"band": "string", "at_risk": "int", "risk_probability": "double"}
    return fairness.group_metrics(make_df(spark, schema, rows), ["band"])


def test_small_groups_are_dropped_and_nulls_form_own_group(group_metrics):
    expected = [("(missing)", 30, None), ("A", 40, 0.2), ("B", 30, 0.4)]
    assert collect_sorted(group_metrics, "group_name", "n", "fnr_missed") == expected


def test_worst_group_has_highest_false_negative_rate(group_metrics):
    row = (
        fairness.compute_metric_gaps(group_metrics)
        .filter("metric = 'fnr_missed'")
        .first()
    )
    assert (row.gap, row.worst_group) == (0.2, "B")


@pytest.mark.parametrize(
    "named, chosen, ratio", [("B", "B", 0.5), ("absent", "A", 1.0)]
)
def test_disparity_ratios_use_given_reference_or_largest_group(
    group_metrics, named, chosen, ratio
):
    ratios_df = fairness.disparity_ratios(group_metrics, {"band": named})
    row = ratios_df.filter("metric = 'fnr_missed'").first()
    assert (row.reference_group, row.ratio_to_reference, row.ratio_to_best) == (
        chosen,
        ratio,
        1,
    )


def test_dashboard_does_not_flag_risk_equal_to_threshold(spark):
    scored_df = make_df(
        spark, SCORED_COHORT, [{"risk_probability": p} for p in (0.5, 0.5001)]
    )
    assert collect_sorted(dashboard.student_risk(scored_df), "predicted_at_risk") == [
        (0,),
        (1,),
    ]
