"""Jobs that apply a saved model.

The model is loaded by name from ``model_dir``, which defaults to the input directory. Features are
built from the raw tables using the model's feature definition. If ``features_dir`` (the output
directory of ``build_early_features``) is set, they are read from there and no raw table is scanned.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.execution import run_concurrently
from cohortlens.jobs.workspace import SCORES, Workspace, round_report
from cohortlens.models.base import RiskModel
from cohortlens.models.store import DEPLOYED, feature_definition, load_model
from cohortlens.models.training import FOREST
from cohortlens.models.trees import TreeModel
from cohortlens.operators import explanations, fairness, outreach, trajectory, what_if
from cohortlens.operators.features import defined_features, weekly_snapshots
from cohortlens.operators.joins import prefilter_by_students
from cohortlens.operators.scoring import score
from cohortlens.sources import schemas, storage
from cohortlens.sources.tables import (
    RawTables,
    read_raw_tables,
    read_table,
    read_tables,
)
from cohortlens.spec import FeatureDefinition

log = logging.getLogger(__name__)


def load_features_and_model(
    spark: SparkSession,
    input_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
    build: Callable[[RawTables, FeatureDefinition], DataFrame] = defined_features,
) -> tuple[DataFrame, RiskModel]:
    """Build the feature plan and load the model concurrently. Either fails on a missing input."""
    model_dir = model_dir or input_dir
    definition = feature_definition(spark, model_dir, model_name)

    def plan_features() -> DataFrame:
        if features_dir:
            return Workspace(spark, features_dir).read_features(definition)
        return build(read_raw_tables(spark, input_dir), definition)

    model, features = run_concurrently(
        spark, [partial(load_model, spark, model_dir, model_name), plan_features]
    )
    return features, model


def _resolve_scoring_model(
    spark: SparkSession, model_dir: str, name: str | None, model: RiskModel
) -> RiskModel:
    """Return the named scoring model, defaulting to ``model``, which provides the risk drivers."""
    scoring_model = load_model(spark, model_dir, name) if name else model
    if scoring_model.trained_on != model.trained_on:
        raise ValueError(
            f"{name} needs {scoring_model.trained_on}, not {model.trained_on}"
        )
    if not isinstance(model, TreeModel):
        log.warning(
            "only trees can be explained, so a %s gives no drivers",
            type(model).__name__,
        )
    return scoring_model


def score_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish every enrollment's risk score, tier and decision."""
    scored = score(
        *load_features_and_model(spark, input_dir, model_name, model_dir, features_dir)
    )
    return Workspace(spark, output_dir).publish(
        SCORES, scored.select(*schemas.SCORED_COHORT)
    )


def score_features(
    spark: SparkSession, output_dir: str, model_name: str = FOREST
) -> DataFrame:
    """Like ``score_cohort``, but read the features and trained model from ``output_dir``."""
    workspace = Workspace(spark, output_dir)
    features = workspace.read_features(
        feature_definition(spark, workspace.model_dir, model_name)
    )
    scored = score(features, workspace.load_model(model_name))
    return workspace.publish(SCORES, scored.select(*schemas.SCORED_COHORT))


def list_high_risk(
    spark: SparkSession,
    input_dir: str,
    n_students: int = outreach.DEFAULT_SHORTLIST_SIZE,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Return the highest-risk enrollments in rank order."""
    scored = score(
        *load_features_and_model(spark, input_dir, model_name, model_dir, features_dir)
    )
    return outreach.top_risk_enrollments(scored, n_students)


def track_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish each enrollment's risk after each week of the early window, with two summaries."""
    workspace = Workspace(spark, output_dir)
    snapshots, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, build=weekly_snapshots
    )
    trajectories = trajectory.build_long_trajectories(
        score(snapshots, model), model.trained_on.weekly_cutoffs
    )
    trajectories = workspace.publish("risk_trajectory", trajectories)
    workspace.publish_all(
        {
            "risk_trajectory_summary": trajectory.mean_risk_by_outcome(trajectories),
            "risk_trajectory_tiers": trajectory.tier_counts(trajectories),
        }
    )
    return trajectories


def audit_fairness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish group metrics, metric gaps and a headline summary, and return the unrounded gaps."""
    scored = score(
        *load_features_and_model(spark, input_dir, model_name, model_dir, features_dir)
    )
    metrics = storage.checkpoint(fairness.group_metrics(scored))
    gaps = fairness.compute_metric_gaps(metrics)
    reports = {
        "fairness_summary": gaps,
        "fairness_headline": fairness.summarize_miss_rate_gaps(gaps),
    }
    for name in fairness.AUDITED_ATTRIBUTES:
        reports[f"fairness_by_{name}"] = metrics.filter(col("attribute") == name).drop(
            "attribute"
        )
    Workspace(spark, output_dir).publish_all(
        {name: round_report(df) for name, df in reports.items()}
    )
    return gaps


def explain_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    n_drivers: int = explanations.DRIVERS_PER_ENROLLMENT,
    scoring_model_name: str | None = None,
    requests: DataFrame | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish risk scores and drivers for advisor requests, plus requests matching no enrollment.

    ``requests`` defaults to the ``advisor_requests`` table. Set ``scoring_model_name`` to score
    with a calibrated or linear model; explanations still come from ``model_name``. If that is not
    a tree model, each enrollment gets a single row with its risk score and ``driver_rank`` 0.
    """
    if requests is None:
        requests = read_table(spark, input_dir, "advisor_requests")

    def build_requested_features(
        raw: RawTables, definition: FeatureDefinition
    ) -> DataFrame:
        return defined_features(prefilter_by_students(raw, requests), definition)

    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir, build_requested_features
    )
    scoring_model = _resolve_scoring_model(
        spark, model_dir or input_dir, scoring_model_name, model
    )
    explained, unmatched = outreach.look_up_students(
        requests, features, model, n_drivers, scoring_model
    )
    reports = {"request_explanations": explained, "unmatched_requests": unmatched}
    return Workspace(spark, output_dir).publish_all(reports)["request_explanations"]


def explain_student(
    spark: SparkSession,
    input_dir: str,
    student_id: int,
    module: str | None = None,
    presentation: str | None = None,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    n_drivers: int = explanations.DRIVERS_PER_ENROLLMENT,
    scoring_model_name: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Return risk and drivers for one student's enrollments. The student filter is pushed down."""
    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir
    )
    scoring_model = _resolve_scoring_model(
        spark, model_dir or input_dir, scoring_model_name, model
    )
    enrollments = outreach.find_student(features, student_id, module, presentation)
    if enrollments.isEmpty():
        raise ValueError(f"student {student_id} has no such enrollment")
    explained = outreach.with_risk_and_drivers(
        enrollments, model, n_drivers, scoring_model
    )
    return explanations.explode_drivers(explained, outreach.OUTREACH_COLUMNS)


def score_scenarios(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish cohort risk scores for each valid scenario, plus the rejected scenario overrides."""
    scenarios = read_table(spark, input_dir, "scenarios")
    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir
    )
    reports = {
        "what_if_scores": what_if.rescore(features, scenarios, model),
        "rejected_scenarios": what_if.rejected_overrides(scenarios),
    }
    return Workspace(spark, output_dir).publish_all(reports)["what_if_scores"]


def explain_scenarios(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    n_drivers: int = what_if.DRIVERS_PER_SCENARIO,
    scoring_model_name: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish baseline risk, scenario risk and scenario drivers for requests with a scenario.

    Scoring falls back to ``model_name`` if no scoring model is given or its calibration had no rows.
    """
    requests, scenarios = read_tables(spark, input_dir, "advisor_requests", "scenarios")
    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir
    )
    scoring_model = _resolve_scoring_model(
        spark, model_dir or input_dir, scoring_model_name, model
    )
    explained = what_if.drivers_after(
        requests, features, scenarios, model, n_drivers, scoring_model
    )
    return Workspace(spark, output_dir).publish("scenario_explanations", explained)


def suggest_interventions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Publish the smallest change per feature that moves an enrollment out of the High tier."""
    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir
    )
    changes = what_if.find_minimal_changes(features, model)
    return Workspace(spark, output_dir).publish("smallest_interventions", changes)
