"""Tests for the training pipeline: stage dependencies and resuming an interrupted run."""

import pytest

from cohortlens.errors import MissingInputError
from cohortlens.jobs import end_to_end, feedback, training
from cohortlens.jobs.workspace import EARLY_FEATURES, SCORES, Workspace
from cohortlens.operators.dashboard import risk_by_module
from cohortlens.operators.sampling import stratified_split
from cohortlens.plans import dashboard
from cohortlens.spec import KEY
from tests.support import roc_auc, collect_sorted


@pytest.fixture
def workspace(spark, folder, small_features):
    workspace = Workspace(spark, folder)
    workspace.publish(EARLY_FEATURES, small_features)
    return workspace


def auc_gain_over_click_baseline(scores, features, risk_column="risk_probability"):
    test_pdf = scores[scores.split == "test"].merge(
        features.select(*KEY, "early_clicks").toPandas()
    )
    return roc_auc(test_pdf.at_risk, test_pdf[risk_column]) - roc_auc(
        test_pdf.at_risk, -test_pdf.early_clicks
    )


def test_missing_input_error_identifies_upstream_stage(
    spark, tiny_dir, folder, small_features
):
    stages = {
        stage.name: stage for stage in end_to_end.build_stages(spark, tiny_dir, folder)
    }
    with pytest.raises(MissingInputError, match="run build_early_features first"):
        stages["train_model"].run()
    Workspace(spark, folder).publish(EARLY_FEATURES, small_features)
    with pytest.raises(MissingInputError, match="run train_model first"):
        stages["score_features"].run()
    with pytest.raises(MissingInputError, match="run score_features first"):
        stages["publish_dashboard"].run()


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, folder, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feedback, "classify_feedback", interrupt)
        end_to_end.run_all_stages(spark, odd_dir, folder)
    resumed_df = end_to_end.run_all_stages(spark, odd_dir, folder, trainer=interrupt)

    uninterrupted_df = dashboard.run_all_stages(spark, odd_dir)
    assert collect_sorted(resumed_df) == list(
        map(pytest.approx, collect_sorted(uninterrupted_df))
    )
    module_risk_df = risk_by_module(Workspace(spark, folder).read(SCORES))
    assert collect_sorted(resumed_df, *module_risk_df.columns) == list(
        map(pytest.approx, collect_sorted(module_risk_df))
    )
    non_model_columns = [
        "code_module",
        "n_students",
        "actual_at_risk_rate",
        *resumed_df.columns[-4:],
    ]
    deployed_model_rows = collect_sorted(
        dashboard.module_risk_accessibility(spark, odd_dir), *non_model_columns
    )
    assert collect_sorted(resumed_df, *non_model_columns) == list(
        map(pytest.approx, deployed_model_rows)
    )
