"""Tests for the tables published by the scoring and dashboard jobs, and for the CLI."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, raise_error

from cohortlens import cli
from cohortlens.errors import MissingInputError
from cohortlens.jobs import dashboard, feedback, preparation, scoring
from cohortlens.jobs.workspace import EARLY_FEATURES, Workspace
from cohortlens.operators.features import early_features
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import read_raw_tables
from tests.support import make_df, get_query_plan, published, collect_sorted


@pytest.fixture
def read(spark, folder):
    return partial(published, spark, folder)


def test_features_overwrite_previous_output_and_round_trip(spark, odd_dir, folder):
    for cutoff in (21, 10):
        preparation.build_early_features(spark, odd_dir, folder, cutoff)
    stored_df = Workspace(spark, folder).read(EARLY_FEATURES)
    expected_df = early_features(read_raw_tables(spark, odd_dir), 10)
    path = f"{folder}/{EARLY_FEATURES}"
    for df in (
        stored_df,
        read_csv(spark, path, dict(expected_df.dtypes), keep_empty_text=True),
    ):
        assert (df.dtypes, collect_sorted(df)) == (
            expected_df.dtypes,
            collect_sorted(expected_df),
        )


def test_failed_publish_preserves_previous_table(spark, small_features, folder, read):
    workspace = Workspace(spark, folder)
    failing_df = small_features.withColumn(
        "region", raise_error(lit("lost")).cast("string")
    )
    for name in (EARLY_FEATURES, "report"):
        workspace.publish(name, small_features)
        with pytest.raises(Exception, match="lost"):
            workspace.publish(name, failing_df)
        assert len(read(name)) == small_features.count()
    assert collect_sorted(workspace.read(EARLY_FEATURES)) == collect_sorted(
        small_features
    )
    assert "Scan parquet" in get_query_plan(workspace.read(EARLY_FEATURES))


def test_trajectory_job_publishes_both_summaries(spark, tiny_dir, folder, read):
    n_rows = scoring.track_risk(spark, tiny_dir, folder, "compact").count()
    assert len(read("risk_trajectory")) == n_rows
    assert read("risk_trajectory_summary").n.sum() == n_rows
    assert read("risk_trajectory_tiers").n.sum() == n_rows


def test_fairness_audit_publishes_rounded_tables_and_headline(
    spark, small_dir, folder, read
):
    gaps = scoring.audit_fairness(spark, small_dir, folder).toPandas()
    assert sorted(read("fairness_summary").gap) == sorted(gaps.gap.round(4))
    headline = read("fairness_headline").set_index("attribute")
    assert sorted(headline.index) == ["disability", "imd_band"]
    miss_rates = read("fairness_by_imd_band").set_index("group_name").fnr_missed
    assert headline.worst_group["imd_band"] == miss_rates.idxmax()
    assert headline.worst_miss_rate["imd_band"] == miss_rates.max()


def test_requests_are_explained_or_reported_as_unmatched(spark, odd_dir, folder, read):
    requests = make_df(
        spark, "advisor_requests", [(1, 4), (2, 4, "ALG101"), (3, 4, "X"), (4, 404)]
    )
    options = {"n_drivers": 2, "scoring_model_name": "compact"}
    drivers_df = scoring.explain_requests(
        spark, odd_dir, folder, requests=requests, **options
    )
    assert collect_sorted(drivers_df, "request_id", "driver_rank") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert sorted(read("unmatched_requests").request_id) == [3, 4]
    single_result = collect_sorted(
        scoring.explain_student(spark, odd_dir, 4, **options)
    )
    batch_result = collect_sorted(drivers_df.where("request_id = 2").drop("request_id"))
    assert batch_result == list(map(pytest.approx, single_result))


def test_explain_student_matches_top_risk_score_and_rejects_unknown_enrollment(
    spark, tiny_dir
):
    (top_row,) = scoring.list_high_risk(spark, tiny_dir, n_students=1).collect()
    enrollment_key = top_row.id_student, top_row.code_module, top_row.code_presentation
    drivers_df = scoring.explain_student(spark, tiny_dir, *enrollment_key)
    assert (
        collect_sorted(drivers_df, "risk_probability")
        == [(top_row.risk_probability,)] * 6
    )
    with pytest.raises(ValueError, match="no such enrollment"):
        scoring.explain_student(spark, tiny_dir, top_row.id_student, module="unknown")


def test_scenarios_changing_immutable_features_are_rejected(
    spark, tiny_dir, folder, read
):
    rescored = scoring.score_scenarios(spark, tiny_dir, folder, "compact")
    rejected = read("rejected_scenarios")
    assert rejected.feature.tolist() == ["studied_credits"]
    assert rescored.where(rescored.scenario_name == rejected.scenario_name[0]).isEmpty()


def test_publish_dashboard_requires_inputs_and_is_idempotent(
    spark, tiny_dir, folder, read
):
    publish = partial(dashboard.publish_dashboard, spark, folder, tiny_dir)
    with pytest.raises(MissingInputError, match="run build_early_features first"):
        publish()
    preparation.build_early_features(spark, tiny_dir, folder)
    with pytest.raises(MissingInputError, match="run classify_feedback first"):
        publish()
    feedback.classify_feedback(spark, tiny_dir, folder)
    with pytest.raises(MissingInputError, match="model 'retired'"):
        publish("retired")
    first, second = (
        collect_sorted(publish("compact"), "table_name", "n_rows") for _ in range(2)
    )
    stored_counts = [
        (name, len(read(name))) for name in sorted(dashboard.CONTROL_COLUMNS)
    ]
    assert first == second == stored_counts


def test_cli_runs_job_and_reports_missing_input(spark, tiny_dir, folder, capsys):
    command = [
        "score_cohort",
        "--input-dir",
        tiny_dir,
        "--output-dir",
        folder,
        "--model-name",
    ]
    assert cli.main([*command, "compact"]) == 0
    assert "risk_tier" in capsys.readouterr().out
    assert cli.main([*command, "retired"]) == 1
    assert "model 'retired' is missing" in capsys.readouterr().err
