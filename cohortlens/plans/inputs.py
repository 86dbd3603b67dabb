"""Shared query inputs, derived from a folder of source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import run_concurrently, repartition_if_small
from cohortlens.jobs.preparation import build_early_features
from cohortlens.jobs.scoring import load_features_and_model
from cohortlens.models.base import RiskModel
from cohortlens.models.store import read_forests
from cohortlens.operators import features, feedback, scoring
from cohortlens.sources import storage
from cohortlens.sources.tables import read_raw_tables, read_table, read_term_tables


def create_output_folder(spark: SparkSession) -> str:
    """Return a new temporary output folder for a job. To keep the output, call the job directly."""
    return storage.scratch_folder(spark, "output")


def create_folder_with_features(spark: SparkSession, data_dir: str) -> str:
    """Write the early features to a new output folder and return its path."""
    output_dir = create_output_folder(spark)
    build_early_features(spark, data_dir, output_dir)
    return output_dir


def enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollments with their at-risk label."""
    return features.with_risk_label(read_table(spark, data_dir, "student_info"))


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollments with their full-term activity."""
    return features.term_table(*read_term_tables(spark, data_dir))


def early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollments with their activity in the first three weeks."""
    return features.early_features(read_raw_tables(spark, data_dir))


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the early features with the deployed model."""
    return scoring.score(*load_features_and_model(spark, data_dir))


def scored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature snapshots for weeks one, two and three with the deployed model."""
    return scoring.score(
        *load_features_and_model(spark, data_dir, build=features.weekly_snapshots)
    )


def scored_by_each_model(
    spark: SparkSession, data_dir: str, baselines: Mapping[str, RiskModel] | None = None
) -> DataFrame:
    """Score the early features with each pretrained model and each baseline."""
    features_df, models = run_concurrently(
        spark,
        [
            lambda: early_features(spark, data_dir),
            lambda: read_forests(spark, data_dir),
        ],
    )
    return scoring.score_with_models(features_df, {**models, **(baselines or {})})


def load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments, repartitioning small inputs for work heavier than keyword matching."""
    return repartition_if_small(read_table(spark, data_dir, "feedback"), "feedback_id")


def classified_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments and classify them using keyword rules."""
    return feedback.classify_by_keywords(read_table(spark, data_dir, "feedback"))
