"""Check queries against hand-computed results for five enrollments and a two-stump forest.

Predicted risk is the mean of two decision stumps. The first returns 1 if early clicks <= 9.5, else
1/4. The second returns 3/4 if the mean score <= 49.5, else 0. Missing scores are imputed as 40.

    student  module  result     clicks by day 7, 14, 21  score  risk
    1        ALG101  Fail       2, 2, 2                  30     0.875
    2        ALG101  Pass       4, 12, 12                80     0.125
    3        ALG101  Withdrawn  none                     none   0.875
    4        ALG101  Pass       0, 0, 0                  60     0.5
    5        BIO202  (null)     0, 0, 62                 none   0.5
"""

import pyarrow.parquet as pq
import pytest

from cohortlens.operators.what_if import COMPARISON_COLUMNS
from cohortlens.plans import (
    dashboard,
    exploration,
    loading,
    serving,
    trajectories,
    what_if,
)
from cohortlens.sources.schemas import INPUT_TABLES
from tests.support import (
    make_arrow_table,
    make_assessment,
    click,
    make_enrollment,
    make_submission,
    collect_sorted,
)

CLICKS, SCORE = "early_clicks", "early_mean_score"


def make_stump_rows(
    root_id: int, feature: str, threshold: float, left_value: float, right_value: float
) -> list[tuple]:
    leaves = [
        (node_id, "deployed", root_id, 1, True, "", 0.0, node_id, node_id, 1.0, value)
        for node_id, value in ((root_id + 1, left_value), (root_id + 2, right_value))
    ]
    split = (feature, threshold, root_id + 1, root_id + 2)
    return [(root_id, "deployed", root_id, 0, False, *split, 2.0, 0.0), *leaves]


TABLES = {
    "student_info": [
        *(
            make_enrollment(n, final_result=r)
            for n, r in enumerate(["Fail", "Pass", "Withdrawn"], 1)
        ),
        make_enrollment(4, final_result="Pass", gender=""),
        make_enrollment(5, code_module="BIO202"),
    ],
    "student_vle": [
        *[click(1, 3)] * 2,
        click(2, -2, 4),
        click(2, 10, 8, site=2),
        click(4, 5, None, site=None),
        click(4, 30, 7),
        click(5, 21, 62, site=9, code_module="BIO202"),
        click(99, 1),
    ],
    "vle": [(1, "video"), (2, "video"), (2, "quiz")],
    "assessments": [make_assessment(1, 10)],
    "student_assessment": [
        make_submission(1, 1, 12, 30.0),
        make_submission(2, 1, 9, 40.0),
        make_submission(2, 1, 10, 120.0),
        make_submission(4, 1, 9, 60.0),
        make_submission(5, 1, 9, 70.0),
        make_submission(3, 7, 9, 50.0),
    ],
    "model_inputs": [
        (CLICKS, CLICKS, False, None, 0.0),
        (SCORE, SCORE, False, None, 40.0),
    ],
    "model_nodes": make_stump_rows(0, CLICKS, 9.5, 1.0, 0.25)
    + make_stump_rows(3, SCORE, 49.5, 0.75, 0.0),
    "scenarios": [
        ("click", CLICKS, 500.0),
        ("slip", SCORE, -5.0),
        ("void", "gender", 1.0),
    ],
    "advisor_requests": [
        (1, 1, None, None, "click"),
        (2, 1, None, None, "void"),
        (3, 8),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return lambda query: query(spark, str(data_dir))


def test_raw_integrity_report(run):
    assert collect_sorted(run(loading.raw_integrity_report)) == [
        ("student_assessment", "no_enrollment", 1, 6),
        ("student_assessment", "repeated_key", 1, 6),
        ("student_assessment", "score_out_of_range", 1, 6),
        ("student_assessment", "unknown_assessment", 1, 6),
        ("student_info", "unknown_result", 1, 5),
        ("student_vle", "late_row", 1, 8),
        ("student_vle", "no_enrollment", 1, 8),
        ("student_vle", "repeated_row", 1, 8),
        ("student_vle", "unknown_site", 2, 8),
        ("vle", "repeated_key", 1, 3),
    ]


def test_missing_value_profile(run):
    assert collect_sorted(run(loading.missing_profile).where("n_null < 5")) == [
        ("student_info", "final_result", 1, 20.0, 9),
        ("student_info", "gender", 4, 80.0, 8),
        ("student_vle", "id_site", 1, 12.5, 1),
        ("student_vle", "sum_click", 1, 12.5, 2),
    ]


def test_cohort_coverage(run):
    assert collect_sorted(run(exploration.cohort_coverage)) == [(5, 5, 0.4, 0.4, 0.2)]


def test_early_activity_by_type(run):
    assert collect_sorted(run(exploration.early_activity_by_type)) == [
        ("(unknown)", 0, 2, 62, 2),
        ("quiz", 0, 1, 8, 1),
        ("video", 0, 2, 12, 1),
        ("video", 1, 2, 2, 1),
    ]


def test_early_warning_by_week(run):
    # No assessments are due in the first week, so every student has risk 0.875 on day 7.
    expected = [
        (7, 0.5, 0.4, 0.4, 1, 5, 2),
        (14, 5 / 6, 2 / 3, 0.5, 1, 4, 0),
        (21, 1, 1, 0.5, 1, 4, 0),
    ]
    assert collect_sorted(run(trajectories.early_warning_by_week)) == list(
        map(pytest.approx, expected)
    )


def test_outreach_pools(run):
    pools_pdf = run(dashboard.outreach_pools).toPandas().sort_values("risk_rank")
    assert pools_pdf.groupby(["pool_module", "pool_tier"]).id_student.agg(
        list
    ).to_dict() == {
        ("(any)", "(any)"): [1, 3, 4, 5, 2],
        ("(any)", "High"): [1, 3],
        ("(any)", "Medium"): [4, 5],
        ("(any)", "Low"): [2],
        ("ALG101", "(any)"): [1, 3, 4, 2],
        ("ALG101", "High"): [1, 3],
        ("ALG101", "Medium"): [4],
        ("ALG101", "Low"): [2],
        ("BIO202", "(any)"): [5],
        ("BIO202", "Medium"): [5],
    }


def test_feature_ranges_and_scenario_baseline(run):
    ranges = {
        feature: values
        for feature, *values in collect_sorted(run(what_if.feature_ranges))
    }
    assert ranges[CLICKS] == [0, 12 + 0.96 * (62 - 12), 1]
    assert ranges["early_active_days"] == [0, 2, 0.5]
    assert (ranges[SCORE], ranges["days_since_last_login"]) == ([0, 100, 1], [0, 21, 1])
    baseline = collect_sorted(
        run(what_if.scenario_baseline), "id_student", CLICKS, SCORE
    )
    assert baseline == [(1, 2, 30), (2, 12, 80), (3, 0, 60), (4, 0, 60), (5, 60, 60)]


def test_what_if_scores_impact_and_drivers(run):
    scores_pdf = run(what_if.what_if_scores).toPandas().sort_values("id_student")
    assert scores_pdf.groupby("scenario_name").new_risk.agg(list).to_dict() == {
        "click": [0.5, 0.125, 0.125, 0.125, 0.125],
        "slip": [0.875, 0.5, 0.875, 0.875, 0.5],
    }
    assert scores_pdf.tier_changed.sum() == 6
    assert collect_sorted(run(what_if.what_if_impact_by_module)) == [
        ("ALG101", "click", 4, -0.375, 2, 0, 1),
        ("ALG101", "slip", 4, 0.1875, 0, 1, 2),
        ("BIO202", "click", 1, -0.375, 0, 0, 1),
        ("BIO202", "slip", 1, 0.0, 0, 0, 2),
    ]
    assert collect_sorted(
        run(what_if.what_if_drivers).drop("code_module", "code_presentation")
    ) == [
        (1, 1, "click", 0.5, 1, CLICKS, pytest.approx(-3 / 16), "lowers risk"),
        (1, 1, "click", 0.5, 2, SCORE, pytest.approx(3 / 16), "increases risk"),
    ]


def test_smallest_interventions(run):
    # Median imputation of the missing score is enough to move student 3 out of the High tier.
    interventions_df = run(what_if.smallest_interventions).drop(
        "code_module", "code_presentation"
    )
    actual = {
        (student_id, feature): values
        for student_id, feature, *values in interventions_df.collect()
    }
    assert len(actual) == 2 * 9
    assert actual[1, CLICKS] == [0.875, 2, 10, 0.5, 0.5]
    assert actual[1, SCORE] == [0.875, 30, 50, 0.5, 0.5]
    assert actual[1, "vle_diversity"] == [0.875, 1, None, None, 0.875]
    assert actual[3, CLICKS] == [0.875, 0, 0, 0.5, 0.125]


def test_calibration_without_prior_presentation(run):
    explanations_df = run(serving.explain_requested_students_calibrated)
    assert (
        collect_sorted(explanations_df, "risk_probability", "risk_tier")
        == [(None, None)] * 4
    )
    comparison_rows = collect_sorted(
        run(serving.what_if_drivers_calibrated), *COMPARISON_COLUMNS
    )
    assert comparison_rows == [(0.875, 0.5, -0.375, "High", "Medium", True)] * 2
