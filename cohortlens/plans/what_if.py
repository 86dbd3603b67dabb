"""What-if analysis of how interventions would change the deployed model's risk scores."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.scoring import load_features_and_model, score_scenarios
from cohortlens.operators import what_if
from cohortlens.plans import inputs
from cohortlens.sources import storage
from cohortlens.sources.tables import read_table, read_tables
from cohortlens.spec import ACTIONABLE_INPUTS, KEY


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allowed intervention range for each actionable feature."""
    return what_if.feature_ranges(inputs.early_features(spark, data_dir)).drop("median")


def scenario_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline for all scenarios by imputing and clamping the actionable features."""
    actionable = inputs.early_features(spark, data_dir).select(*KEY, *ACTIONABLE_INPUTS)
    features_df = storage.materialize(actionable)
    return what_if.build_baseline(
        features_df, what_if.collect_feature_limits(features_df)
    )


def what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's risk score and tier before and after every valid scenario."""
    return score_scenarios(spark, data_dir, inputs.create_output_folder(spark))


def what_if_impact_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scenarios within each module by their reduction in predicted risk."""
    features, model = load_features_and_model(spark, data_dir)
    scenarios = read_table(spark, data_dir, "scenarios")
    return what_if.impact_by_module(what_if.rescore(features, scenarios, model))


def what_if_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight post-intervention risk drivers per advisor request with a scenario."""
    features, model = load_features_and_model(spark, data_dir)
    requests, scenarios = read_tables(spark, data_dir, "advisor_requests", "scenarios")
    return what_if.drivers_after(requests, features, scenarios, model)


def smallest_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest change per actionable feature that moves an enrollment out of High tier."""
    return what_if.find_minimal_changes(*load_features_and_model(spark, data_dir))
