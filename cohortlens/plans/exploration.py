"""Exploratory analysis of the cohort, independent of any model."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cohort, distributions, features, quantiles, sampling
from cohortlens.plans import inputs
from cohortlens.sources.tables import (
    read_raw_tables,
    read_table,
    read_tables,
    read_term_tables,
)
from cohortlens.spec import KEY, LABEL, NUMERIC_INPUTS

DEMOGRAPHIC_ATTRIBUTES = (
    "gender",
    "highest_education",
    "age_band",
    "disability",
    "imd_band",
)
HISTOGRAM_BINS = {
    "total_clicks": 40,
    "mean_score": 40,
    "early_clicks": 30,
    "early_mean_score": 30,
}
TERM_MEASURES = ("mean_score", "late_submission_count", "total_clicks", "active_days")
EARLY_MEASURES = (
    "early_clicks",
    "early_active_days",
    "vle_diversity",
    "early_mean_score",
    "early_submissions",
    "days_since_last_login",
)
CORRELATED_COLUMNS = (
    "num_of_prev_attempts",
    "studied_credits",
    "mean_score",
    "n_assessments",
    "late_submission_count",
    "total_clicks",
    "active_days",
    LABEL,
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per outcome, risk label, manual label and predicted feedback category."""
    outcomes = cohort.value_counts(
        inputs.enrollments(spark, data_dir), ["final_result", LABEL]
    )
    comments = inputs.classified_feedback(spark, data_dir)
    return outcomes.unionByName(
        cohort.value_counts(comments, ["true_label", "predicted_category"])
    )


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full-term table's size, at-risk rate, and rates of missing scores and clicks."""
    tables = read_term_tables(spark, data_dir)
    return cohort.summarize_coverage(features.term_table(*tables), tables.student_info)


def risk_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed at-risk rate of each demographic group."""
    return cohort.at_risk_rate_by_group(
        inputs.enrollments(spark, data_dir), DEMOGRAPHIC_ATTRIBUTES
    )


def early_activity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in the first three weeks by outcome class and resource type."""
    tables = read_tables(spark, data_dir, "student_info", "student_vle", "vle")
    return cohort.activity_by_type(*tables)


def histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of full-term and early clicks and scores, by outcome."""
    measures = features.clicks_and_scores(*read_term_tables(spark, data_dir))
    return distributions.histogram_by_class(measures, HISTOGRAM_BINS)


def density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed densities of full-term and early clicks and scores, by outcome."""
    measures = features.clicks_and_scores(*read_term_tables(spark, data_dir))
    return distributions.density_by_class(measures, list(HISTOGRAM_BINS))


def summary_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and spread of full-term and early measures, by outcome."""
    measures = features.term_and_early_measures(read_raw_tables(spark, data_dir))
    return distributions.summary_by_class(measures, TERM_MEASURES + EARLY_MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between full-term engagement, scores, study load and the label."""
    return distributions.correlation_matrix(
        inputs.term_table(spark, data_dir), CORRELATED_COLUMNS
    )


def early_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the early features by their correlation with the at-risk label."""
    return distributions.target_correlations(
        inputs.early_features(spark, data_dir), EARLY_MEASURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and 99th percentiles of the numeric model inputs."""
    return quantiles.approximate_quantiles(
        inputs.early_features(spark, data_dir), NUMERIC_INPUTS
    )


def approx_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clicks and estimate distinct students and resources per course run and week."""
    return cohort.weekly_engagement(read_table(spark, data_dir, "student_vle"))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 enrollments for plots and spot checks."""
    enrollments = read_table(spark, data_dir, "student_info")
    return sampling.seeded_sample(enrollments.select(*KEY, "final_result"))
