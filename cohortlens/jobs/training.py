"""Train, compare and calibrate risk models on the published feature table.

All jobs that split the cohort use the same test set, which is never used for fitting.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlens.execution import collect_bounded
from cohortlens.jobs.workspace import EARLY_FEATURES, Workspace, round_report
from cohortlens.models.base import ConstantModel
from cohortlens.models.calibrated import (
    CalibratedModel,
    get_calibration_fitter,
    make_fold_fitters,
)
from cohortlens.models.encoding import ClassSizes
from cohortlens.models.store import DEPLOYED, load_model
from cohortlens.models.training import (
    FOREST,
    TRAINERS,
    Trainer,
    fit_side_by_side,
    random_forest,
    shared_by_trainers,
)
from cohortlens.operators import (
    calibration,
    evaluation,
    explanations,
    scoring,
    thresholds,
)
from cohortlens.operators.features import filter_earlier_presentations
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.sampling import SAMPLE_SIZE, seeded_sample, stratified_split
from cohortlens.sources import schemas, storage
from cohortlens.spec import KEY, LABEL, RISK

BASELINE = "naive"
MAX_PRESENTATIONS = 200


def calibrated_name(model_name: str) -> str:
    """Return the name used to save the calibrated version of a model."""
    return f"{model_name}_calibrated"


CALIBRATED_FOREST = calibrated_name(FOREST)


def _split_features(workspace: Workspace) -> DataFrame:
    return storage.materialize(stratified_split(workspace.read(EARLY_FEATURES)))


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def train_model(
    spark: SparkSession,
    output_dir: str,
    model_name: str = FOREST,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> DataFrame:
    """Fit and save one model, and return every enrollment's split and risk score."""
    if model_name not in trainers:
        raise ValueError(
            f"the model must be one of {', '.join(trainers)}, not {model_name!r}"
        )
    workspace = Workspace(spark, output_dir)
    features = _split_features(workspace)
    model = trainers[model_name](_filter_split(features, "train"))
    workspace.save_model(model_name, model)
    return model.transform(features).select(*KEY, LABEL, "split", RISK)


def _compare_models(workspace: Workspace, trainers: Mapping[str, Trainer]) -> DataFrame:
    """Run model selection (see ``select_model``) and return all scores, including the baseline."""
    features = _split_features(workspace)
    train_df = shared_by_trainers(_filter_split(features, "train"))
    fitters = [partial(trainer, train_df) for trainer in trainers.values()]
    models = dict(zip(trainers, fit_side_by_side(workspace.spark, fitters)))
    scores = scoring.score_with_models(features, {**models, BASELINE: ConstantModel()})
    output_cols = ("model_name", *KEY, "final_result", LABEL, "split", RISK)
    scores = scoring.with_decision(storage.materialize(scores.select(*output_cols)))
    test_scores = _filter_split(scores, "test")
    comparison = workspace.publish(
        "model_comparison", evaluation.compare_models(test_scores)
    )
    best = (
        comparison.filter(col("model_name") != BASELINE).orderBy("model_rank").first()
    )
    if best is None:
        raise ValueError("there are too few enrollments to hold any out")
    for name in models.keys() & {best.model_name, FOREST}:
        workspace.save_model(name, models[name])

    is_best = col("model_name") == best.model_name
    predictions = test_scores.filter(is_best).select(*schemas.SCORED_COHORT)
    reports = {
        "student_risk_predictions": predictions,
        "classification_report": evaluation.risk_classification_report(predictions),
        "confusion_matrix": evaluation.confusion_matrix(predictions),
        "roc_curve": evaluation.roc_curve(test_scores, ["model_name"]),
        "precision_recall_curve": evaluation.precision_recall_curve(
            test_scores, ["model_name"]
        ),
    }
    if forest := models.get(FOREST):
        explained = explanations.explain(
            seeded_sample(_filter_split(features, "test")), forest, SAMPLE_SIZE
        )
        importance = explanations.compute_feature_importance(explained, forest)
        reports["shap_feature_importance"] = importance.select(
            "feature", "mean_abs_shap"
        )
    workspace.publish_all(reports)
    return scores.withColumn("is_best", is_best)


def select_model(
    spark: SparkSession, output_dir: str, trainers: Mapping[str, Trainer] = TRAINERS
) -> DataFrame:
    """Fit candidate models, save the one with the best test ROC-AUC, and return all their scores.

    Publishes the model comparison and test curves (both including a constant baseline), the best
    model's test predictions, classification report and confusion matrix, and the forest's feature
    importance on a test sample. The forest is saved even if not selected, to provide risk drivers.
    """
    return _compare_models(Workspace(spark, output_dir), trainers).filter(
        col("model_name") != BASELINE
    )


def evaluate_models(
    spark: SparkSession, output_dir: str, trainers: Mapping[str, Trainer] = TRAINERS
) -> DataFrame:
    """Like ``select_model``, but return the test scores with their evaluation curve points."""
    test_scores = _filter_split(
        _compare_models(Workspace(spark, output_dir), trainers), "test"
    )
    scores = test_scores.select("model_name", *KEY, LABEL, RISK)
    return evaluation.with_curve_points(scores, ["model_name"])


def backtest(
    spark: SparkSession, output_dir: str, trainer: Trainer = random_forest
) -> DataFrame:
    """Score each presentation after the first with a model trained on all earlier presentations.

    Publishes ROC-AUC and average precision per presentation, and returns them joined to the scores.
    The score and both metrics are null if the training data does not contain both classes.
    """
    workspace = Workspace(spark, output_dir)
    features = workspace.read(EARLY_FEATURES)
    presentation_col = col("code_presentation")
    presentations = collect_bounded(
        features.select(presentation_col).distinct(), MAX_PRESENTATIONS, "presentations"
    )

    def score_presentation(presentation: str | None) -> DataFrame:
        train_df = features.filter(presentation_col < presentation)
        class_sizes = ClassSizes.of(train_df)
        risk = (
            trainer(train_df).risk() if all(class_sizes) else lit(None).cast("double")
        )
        n_train = lit(class_sizes.total).cast("long").alias("n_train")
        return features.filter(presentation_col == presentation).select(
            *KEY, LABEL, n_train, risk.alias(RISK)
        )

    # The None fallback matches no rows, producing an empty result with the expected schema.
    test_presentations = [name for (name,) in sorted(presentations)[1:]] or [None]
    score_dfs = fit_side_by_side(
        spark, [partial(score_presentation, name) for name in test_presentations]
    )
    scores = storage.materialize(reduce(DataFrame.unionByName, score_dfs))
    metrics = evaluation.evaluate(scores.dropna(subset=RISK), ["code_presentation"])
    metrics = workspace.publish(
        "backtest", metrics.select(presentation_col, "roc_auc", "pr_auc")
    )
    scores_with_metrics = join_lookup(scores, metrics, "code_presentation", "left")
    return scores_with_metrics.select(*scores.columns, "roc_auc", "pr_auc")


def calibrate_on_history(
    spark: SparkSession,
    output_dir: str,
    model_dir: str,
    model_name: str = DEPLOYED,
    method: str = "isotonic",
) -> DataFrame:
    """Calibrate a pretrained model using all presentations except the latest.

    Saves the original and calibrated models, and returns every enrollment's risk score from both.
    """
    workspace = Workspace(spark, output_dir)
    model = load_model(spark, model_dir, model_name)
    features = workspace.read_features(model.trained_on)
    calibration_map = get_calibration_fitter(method)(
        model.transform(filter_earlier_presentations(features))
    )
    calibrated_model = CalibratedModel([(model, calibration_map)])
    workspace.save_model(model_name, model)
    workspace.save_model(calibrated_name(model_name), calibrated_model)
    risk_cols = model.risk().alias(RISK), calibrated_model.risk().alias(
        "calibrated_probability"
    )
    return features.select(*KEY, LABEL, *risk_cols)


def calibrate(
    spark: SparkSession,
    output_dir: str,
    method: str = "isotonic",
    miss_cost: float = thresholds.FALSE_NEGATIVE_COST,
    false_alarm_cost: float = thresholds.FALSE_POSITIVE_COST,
    trainer: Trainer = random_forest,
) -> DataFrame:
    """Fit and save a calibrated forest, and return both raw and calibrated probabilities.

    Publishes test set reports: reliability curves and calibration errors for both models, the
    cost curve of the raw scores, and the recommended thresholds derived from that curve.
    """
    workspace = Workspace(spark, output_dir)
    features = _split_features(workspace)
    train_df = _filter_split(features, "train")
    fitters = [
        partial(trainer, train_df),
        *make_fold_fitters(train_df, trainer, method),
    ]
    raw_model, *fold_models = fit_side_by_side(spark, fitters)
    calibrated_model = CalibratedModel(fold_models)
    workspace.save_model(CALIBRATED_FOREST, calibrated_model)
    risk_cols = {
        "raw_probability": raw_model.risk(),
        "calibrated_probability": calibrated_model.risk(),
    }
    scores = storage.materialize(
        features.withColumns(risk_cols).select(*KEY, LABEL, "split", *risk_cols)
    )

    col_by_model = {
        "uncalibrated": "raw_probability",
        "calibrated": "calibrated_probability",
    }
    test_scores = scoring.unpivot_model_scores(
        _filter_split(scores, "test"), col_by_model
    )
    raw_scores = test_scores.filter(col("model_name") == "uncalibrated")
    curve = storage.checkpoint(
        thresholds.cost_curve(raw_scores, (), miss_cost, false_alarm_cost)
    )
    reports = {
        "calibration_curve": calibration.reliability_curve(test_scores, ["model_name"]),
        "calibration_report": calibration.calibration_report(
            test_scores, ["model_name"]
        ),
        "threshold_analysis": curve,
        "threshold_choices": thresholds.threshold_comparison(curve),
    }
    workspace.publish_all(
        {name: round_report(report) for name, report in reports.items()}
    )
    return scores
