"""Model evaluation queries: ranking metrics, calibration and decision thresholds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.models.base import ConstantModel
from cohortlens.models.calibrated import CalibrationMap, fit_isotonic, fit_sigmoid
from cohortlens.operators import calibration, evaluation, thresholds
from cohortlens.operators.features import filter_earlier_presentations
from cohortlens.plans import inputs
from cohortlens.sources import storage
from cohortlens.spec import KEY, LABEL, RISK

MODEL_KEY = ("model_name",)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models and a constant baseline by ROC-AUC."""
    scored = inputs.scored_by_each_model(spark, data_dir, {"naive": ConstantModel(0.0)})
    return evaluation.compare_models(scored)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(inputs.scored_by_each_model(spark, data_dir), MODEL_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, with one point per distinct score."""
    scored = inputs.scored_by_each_model(spark, data_dir)
    return evaluation.precision_recall_curve(scored, MODEL_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the default threshold."""
    return evaluation.confusion_matrix(
        inputs.scored_by_each_model(spark, data_dir), MODEL_KEY
    )


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, with macro and weighted averages."""
    scored = inputs.scored_by_each_model(spark, data_dir)
    return evaluation.risk_classification_report(scored, MODEL_KEY).drop(
        "row_type", "accuracy"
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision per presentation, to within 0.005."""
    scored = inputs.scored_by_each_model(spark, data_dir)
    return evaluation.approximate_auc(scored, [*MODEL_KEY, "code_presentation"])


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted risk with the observed rate in ten score bins."""
    return calibration.reliability_curve(
        inputs.scored_by_each_model(spark, data_dir), MODEL_KEY
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's Brier score and expected calibration error."""
    return calibration.calibration_report(
        inputs.scored_by_each_model(spark, data_dir), MODEL_KEY
    )


def _calibrate_on_history(
    scored: DataFrame, fit_calibrator: Callable[[DataFrame], CalibrationMap]
) -> DataFrame:
    scores = storage.materialize(scored.select(*KEY, LABEL, RISK))
    calibrate = fit_calibrator(filter_earlier_presentations(scores))
    return scores.withColumn("calibrated_probability", calibrate(col(RISK)))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the deployed model's scores by isotonic regression on earlier presentations."""
    return _calibrate_on_history(inputs.scored_features(spark, data_dir), fit_isotonic)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the deployed model's scores with a sigmoid fitted on earlier presentations."""
    return _calibrate_on_history(inputs.scored_features(spark, data_dir), fit_sigmoid)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification cost at thresholds from 0.05 to 0.95."""
    return thresholds.cost_curve(
        inputs.scored_by_each_model(spark, data_dir), MODEL_KEY
    )


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's cost-optimal and F1-optimal thresholds with the two defaults."""
    return thresholds.threshold_comparison(cost_curve(spark, data_dir), MODEL_KEY)


def module_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each module's cost-optimal threshold and its cost at the default threshold."""
    curves = thresholds.cost_curve(
        inputs.scored_features(spark, data_dir), ["code_module"]
    )
    return thresholds.optimal_threshold(curves, ["code_module"])
