"""Fairness metrics for the deployed model by disability, deprivation, age and gender."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.scoring import audit_fairness
from cohortlens.operators import fairness
from cohortlens.plans import inputs


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap between groups and the worst-served group, per attribute and metric."""
    return audit_fairness(spark, data_dir, inputs.create_output_folder(spark))


def fairness_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection, false negative and error rates for groups of at least 30 enrollments."""
    return fairness.group_metrics(inputs.scored_features(spark, data_dir))


def fairness_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disparity ratios relative to the largest group and to the best-served group."""
    return fairness.disparity_ratios(fairness_group_metrics(spark, data_dir))


def fairness_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disability and deprivation groups with the highest false negative rates."""
    return fairness.summarize_miss_rate_gaps(
        fairness.compute_metric_gaps(fairness_group_metrics(spark, data_dir))
    )


def fairness_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group selection and false negative rates at the default and optimised thresholds."""
    return fairness.rates_at_thresholds(inputs.scored_features(spark, data_dir))
