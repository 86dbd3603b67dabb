"""Queries for the dashboard's risk scores, outreach lists and summaries."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import run_concurrently
from cohortlens.jobs import dashboard as dashboard_job
from cohortlens.jobs import end_to_end, feedback, preparation, scoring
from cohortlens.operators import dashboard, outreach
from cohortlens.plans import inputs


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's risk, tier and prediction from the deployed model."""
    return scoring.score_cohort(spark, data_dir, inputs.create_output_folder(spark))


def top_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk enrollments."""
    return outreach.top_risk_enrollments(inputs.scored_features(spark, data_dir))


def outreach_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 300 highest-risk enrollments for each module and tier filter."""
    return outreach.outreach_pools(inputs.scored_features(spark, data_dir))


def risk_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk tiers, mean predicted risk and actual at-risk rate per module."""
    return dashboard.risk_by_module(inputs.scored_features(spark, data_dir))


def risk_by_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize High-tier share, mean predicted risk and actual at-risk rate per presentation."""
    return dashboard.risk_by_presentation(inputs.scored_features(spark, data_dir))


def modules_by_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank modules by their share of High-tier enrollments."""
    return dashboard.modules_by_high_risk(risk_by_module(spark, data_dir))


def accessibility_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of comments flagged for accessibility per module and week."""
    return dashboard.accessibility_heatmap(inputs.classified_feedback(spark, data_dir))


def accessibility_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessibility metrics for each course with comments, even if it has no enrollments."""
    return dashboard.accessibility_by_module(accessibility_heatmap(spark, data_dir))


def top_flagged_course_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten course weeks with the most accessibility flags."""
    return dashboard.top_flagged_weeks(accessibility_heatmap(spark, data_dir))


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per module, week and theme."""
    return dashboard.feedback_themes(inputs.classified_feedback(spark, data_dir))


def module_risk_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each module's risk summary with its accessibility metrics."""
    module_risk = risk_by_module(spark, data_dir)
    heatmap = accessibility_heatmap(spark, data_dir)
    return dashboard.module_risk_accessibility(module_risk, heatmap)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dashboard tables with the deployed model, and return their manifest."""
    output_dir = inputs.create_output_folder(spark)
    run_concurrently(
        spark,
        [
            lambda: preparation.build_early_features(spark, data_dir, output_dir),
            lambda: feedback.classify_feedback(spark, data_dir, output_dir),
        ],
    )
    return dashboard_job.publish_dashboard(spark, output_dir, model_dir=data_dir)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, training a new random forest, and return ``module_risk_accessibility``."""
    return end_to_end.run_all_stages(
        spark, data_dir, inputs.create_output_folder(spark)
    )
