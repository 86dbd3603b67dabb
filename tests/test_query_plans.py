"""Tests for the physical plan properties needed to scale to large inputs.

Automatic broadcast joins are disabled, since production-sized tables would exceed the threshold.
"""

import re

import pytest

from cohortlens.jobs.scoring import explain_student
from cohortlens.operators import distributions, joins
from cohortlens.operators.sampling import seeded_sample
from cohortlens.plans import (
    dashboard,
    evaluation,
    exploration,
    fairness,
    features,
    loading,
    training,
    trajectories,
    what_if,
)
from cohortlens.sources.tables import read_raw_tables
from tests.support import get_query_plan, setting, collect_sorted


@pytest.fixture(autouse=True)
def nothing_looks_small(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def find_plan_nodes(plan: str, operator: str) -> list[str]:
    """Return the descriptions of the nodes in a formatted plan that match the operator regex."""
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


def find_click_scans(plan: str) -> list[str]:
    return [
        scan for scan in find_plan_nodes(plan, "Scan parquet") if "sum_click" in scan
    ]


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (features.weekly_feature_snapshots, 0),
        (dashboard.risk_by_module, 1),
        (dashboard.outreach_pools, 1),
        (evaluation.threshold_comparison, 1),
        (evaluation.risk_classification_report, 1),
        (fairness.fairness_disparities, 1),
        (trajectories.trajectory_mix, 1),
    ],
)
def test_click_log_is_scanned_once_and_model_udfs_run_once(
    spark, tiny_dir, query, python_steps
):
    plan = get_query_plan(query(spark, tiny_dir))
    (scan,) = find_click_scans(plan)
    assert "LessThanOrEqual(date,21)" in scan and "load_day" not in scan
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == python_steps
    assert not find_plan_nodes(
        plan, "(?:BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin)"
    )


def test_features_broadcast_only_lookups_and_avoid_object_and_sort_aggregates(
    spark, tiny_dir
):
    plan = get_query_plan(features.weekly_feature_snapshots(spark, tiny_dir))
    broadcasts = find_plan_nodes(plan, "BroadcastExchange")
    assert len(broadcasts) == 2 and not any("id_student" in node for node in broadcasts)
    assert not find_plan_nodes(plan, "(?:ObjectHashAggregate|SortAggregate)")


def test_integrity_checks_scan_click_log_once(spark, tiny_dir):
    assert (
        len(
            find_click_scans(
                get_query_plan(loading.raw_integrity_report(spark, tiny_dir))
            )
        )
        == 1
    )


def test_term_and_early_measures_scan_each_table_once(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(distributions, "summary_by_class", lambda df, _: df)
    plan = get_query_plan(exploration.summary_by_outcome(spark, tiny_dir))
    assert (
        len(find_click_scans(plan)) == 1
        and len(find_plan_nodes(plan, "Scan parquet")) == 5
    )


def test_sampling_is_applied_before_building_trajectories(spark, odd_dir):
    sample = trajectories.trajectory_sample(spark, odd_dir)
    assert "LeftSemi" in get_query_plan(sample) and not find_plan_nodes(
        get_query_plan(sample), "TakeOrderedAndProject"
    )
    assert collect_sorted(sample) == collect_sorted(
        seeded_sample(trajectories.trajectory_wide(spark, odd_dir), 40)
    )


def test_student_prefilter_is_skipped_above_broadcast_limit(
    spark, tiny_dir, monkeypatch
):
    raw = read_raw_tables(spark, tiny_dir)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    assert joins.prefilter_by_students(raw, raw.student_info) is raw
    assert joins.prefilter_by_students(raw, raw.student_info.limit(10)) is not raw


def test_student_filter_is_pushed_down_to_scan(spark, odd_dir):
    (scan,) = find_click_scans(get_query_plan(explain_student(spark, odd_dir, 4)))
    assert "EqualTo(id_student,4)" in scan


def test_what_if_drivers_evaluates_shapley_udf_once(spark, tiny_dir):
    plan = get_query_plan(what_if.what_if_drivers(spark, tiny_dir))
    assert (
        sum(
            "tree_shapley_values" in node
            for node in find_plan_nodes(plan, "ArrowEvalPython")
        )
        == 1
    )


@pytest.mark.parametrize(
    "query, row_column, finer_key",
    [
        (training.stratified_split, "id_student", "_bucket"),
        (evaluation.roc_curve, "threshold", "_place"),
    ],
)
def test_windows_partition_finer_than_class_or_model(
    spark, tiny_dir, query, row_column, finer_key
):
    plan = get_query_plan(query(spark, tiny_dir))
    (row_window,) = [
        window for window in find_plan_nodes(plan, "Window") if row_column in window
    ]
    assert f"windowspecdefinition({finer_key}" in row_window
    assert "SinglePartition" not in plan
