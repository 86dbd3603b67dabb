"""Feature preprocessing and model training queries."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.execution import run_concurrently
from cohortlens.jobs import training
from cohortlens.jobs.workspace import Workspace
from cohortlens.models import encoding
from cohortlens.models.calibrated import cross_calibrate
from cohortlens.models.training import Trainer, random_forest
from cohortlens.operators import quantiles, sampling
from cohortlens.operators.features import filter_earlier_presentations
from cohortlens.plans import inputs
from cohortlens.sources import storage
from cohortlens.spec import KEY, LABEL, NUMERIC_INPUTS


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the enrollments, stratified by label."""
    return sampling.stratified_split(
        inputs.enrollments(spark, data_dir).select(*KEY, LABEL)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrollment's training weight under both class-balancing schemes."""
    enrollments = inputs.enrollments(spark, data_dir)
    class_sizes = encoding.ClassSizes.of(enrollments)
    return enrollments.select(
        *KEY,
        LABEL,
        class_sizes.balanced_weight().alias("balanced_weight"),
        class_sizes.boosting_weight().alias("boosting_weight"),
    )


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded feature names in order, using categories from earlier presentations."""
    return encoding.build_feature_list(
        filter_earlier_presentations(inputs.enrollments(spark, data_dir))
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's active indicator per column, as fitted on earlier presentations."""
    enrollments = inputs.enrollments(spark, data_dir)
    indicators = encoding.fit_indicators(filter_earlier_presentations(enrollments))
    return encoding.active_indicators(enrollments, indicators)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric inputs with the medians from earlier presentations."""
    df = storage.materialize(
        inputs.early_features(spark, data_dir).select(*KEY, *NUMERIC_INPUTS)
    )
    return encoding.impute(
        df, quantiles.medians(filter_earlier_presentations(df), NUMERIC_INPUTS)
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear baseline, and score every enrollment with it."""
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    return training.train_model(spark, work_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and score every enrollment with it."""
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    return training.train_model(spark, work_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted trees, and score every enrollment with them."""
    work_dir = inputs.create_folder_with_features(spark, data_dir)
    return training.train_model(spark, work_dir, "boosted_trees")


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores for all three models, flagging and saving the best on the holdout set."""
    return training.select_model(
        spark, inputs.create_folder_with_features(spark, data_dir)
    )


def evaluate_holdout_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores and curve points for the three models and a constant baseline."""
    return training.evaluate_models(
        spark, inputs.create_folder_with_features(spark, data_dir)
    )


def backtest_by_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each presentation with a forest fitted on earlier ones and report ranking quality."""
    return training.backtest(spark, inputs.create_folder_with_features(spark, data_dir))


def calibrate_and_sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each enrollment with the random forest, with and without cross-validated calibration."""
    return training.calibrate(
        spark, inputs.create_folder_with_features(spark, data_dir)
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with small uncalibrated and calibrated forests before and after a save and reload."""
    workspace = Workspace(spark, inputs.create_output_folder(spark))
    features_df = storage.materialize(inputs.early_features(spark, data_dir))
    fit_forest = partial(random_forest, n_trees=16, max_depth=5)
    trainers = {
        "uncalibrated": fit_forest,
        "calibrated": partial(cross_calibrate, trainer=fit_forest),
    }

    def run_round_trip(name: str, trainer: Trainer) -> DataFrame:
        model = trainer(features_df)
        workspace.save_model(name, model)
        return features_df.select(
            lit(name).alias("model_name"),
            *KEY,
            LABEL,
            model.risk().alias("probability_before"),
            workspace.load_model(name).risk().alias("probability_after"),
        )

    tasks = [
        partial(run_round_trip, name, trainer) for name, trainer in trainers.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks))
