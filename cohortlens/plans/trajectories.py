"""Risk trajectory queries: the deployed model's scores after weeks one, two and three."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.scoring import load_features_and_model, track_risk
from cohortlens.operators import trajectory
from cohortlens.operators.features import weekly_snapshots
from cohortlens.operators.joins import restrict_to_sample
from cohortlens.operators.sampling import seeded_sample
from cohortlens.operators.scoring import score
from cohortlens.plans import inputs
from cohortlens.sources.tables import RawTables
from cohortlens.spec import FeatureDefinition

LINES_PER_CHART = 40


def risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three weekly risk scores per enrollment, labelled as falling, stable or rising."""
    return track_risk(spark, data_dir, inputs.create_output_folder(spark))


def trajectory_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each enrollment's weekly risk scores to columns, with their change and direction."""
    return trajectory.build_wide_trajectories(inputs.scored_snapshots(spark, data_dir))


def trajectory_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 40 trajectories, few enough for a readable line chart."""

    def build_sample(raw_tables: RawTables, definition: FeatureDefinition) -> DataFrame:
        sample = seeded_sample(
            raw_tables.student_info.dropna(subset="final_result"), LINES_PER_CHART
        )
        return weekly_snapshots(restrict_to_sample(raw_tables, sample), definition)

    return trajectory.build_wide_trajectories(
        score(*load_features_and_model(spark, data_dir, build=build_sample))
    )


def trajectory_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollments with falling, stable and rising risk."""
    return trajectory.direction_counts(trajectory_wide(spark, data_dir))


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted risk per week and outcome class."""
    return trajectory.mean_risk_by_outcome(inputs.scored_snapshots(spark, data_dir))


def trajectory_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollments per week and risk tier."""
    return trajectory.tier_counts(inputs.scored_snapshots(spark, data_dir))


def early_warning_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately and how early at-risk enrollments could have been flagged."""
    return trajectory.early_warning_metrics(inputs.scored_snapshots(spark, data_dir))
