"""Queries that serve advisor requests from saved features and models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.jobs import scoring, serving, training
from cohortlens.jobs.workspace import Workspace
from cohortlens.models.store import DEPLOYED
from cohortlens.models.training import FOREST, fit_side_by_side
from cohortlens.plans import inputs
from cohortlens.sources import storage


def _artifact_dirs(spark: SparkSession, work_dir: str) -> dict[str, str]:
    return {"features_dir": work_dir, "model_dir": Workspace(spark, work_dir).model_dir}


def _calibrated(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Calibrate the deployed model and return keyword arguments for the scoring jobs.

    Risk scores come from the calibrated model, and risk drivers from the uncalibrated one.
    """
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    training.calibrate_on_history(spark, work_dir, model_dir=data_dir)
    name = training.calibrated_name(DEPLOYED)
    return {
        "output_dir": work_dir,
        "scoring_model_name": name,
        **_artifact_dirs(spark, work_dir),
    }


def serve_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the features, build the five advisor tables from them, and return control totals."""
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    return serving.serve(spark, work_dir, data_dir, work_dir)


def serve_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest and a logistic regression, then serve requests with each.

    Only the random forest's responses include risk drivers.
    """
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    artifact_dirs = _artifact_dirs(spark, work_dir)

    def train_and_serve(name: str) -> DataFrame:
        training.train_model(spark, work_dir, name)
        output_dir = storage.join(work_dir, f"answers_of_{name}")
        responses = scoring.explain_requests(
            spark, data_dir, output_dir, name, **artifact_dirs
        )
        return responses.select(lit(name).alias("model_name"), "*")

    tasks = [partial(train_and_serve, name) for name in (FOREST, "logistic_regression")]
    return reduce(DataFrame.unionByName, fit_side_by_side(spark, tasks))


def explain_requested_students_calibrated(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Serve requests with the deployed model's drivers and its risk calibrated on earlier terms."""
    return scoring.explain_requests(spark, data_dir, **_calibrated(spark, data_dir))


def what_if_drivers_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve scenario requests with calibrated before/after risk and uncalibrated forest drivers."""
    return scoring.explain_scenarios(spark, data_dir, **_calibrated(spark, data_dir))
