"""Probability calibration (isotonic and sigmoid) and models calibrated by cross-validation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, lit

from cohortlens.errors import TooLargeError
from cohortlens.functions.numeric import sigmoid
from cohortlens.models.base import RiskModel
from cohortlens.models.training import Trainer, fit_side_by_side
from cohortlens.operators.evaluation import outcome_counts
from cohortlens.operators.sampling import assign_stratified_folds
from cohortlens.sources import storage
from cohortlens.spec import RISK, SEED

CALIBRATION_FOLDS = 5

# The calibration map is serialized with every task. It has one level per distinct outcome rate,
# so there are far fewer knots than rows.
MAX_KNOTS = 200_000


@dataclass(frozen=True)
class IsotonicMap:
    """Non-decreasing piecewise linear map, clamped at both ends. Returns null without knots."""

    scores: Sequence[float]
    risks: Sequence[float]

    def __call__(self, score: Column) -> Column:
        if not self.scores:
            return lit(None).cast("double")
        scores = np.array(self.scores)
        risks = np.array(self.risks)

        @arrow_udf("double")
        def interpolate(batch: pa.Array) -> pa.Array:
            values = np.interp(batch.to_numpy(zero_copy_only=False), scores, risks)
            return pa.array(values, from_pandas=True)

        return interpolate(score)


@dataclass(frozen=True)
class SigmoidMap:
    """Logistic calibration map. Returns null if the intercept is None."""

    slope: float
    intercept: float | None

    def __call__(self, score: Column) -> Column:
        return sigmoid(score * self.slope + lit(self.intercept))


CalibrationMap = IsotonicMap | SigmoidMap


def _count_outcomes_per_score(scored: DataFrame) -> DataFrame:
    """Count outcomes per distinct score. Checkpointed, as both fitters reread only these counts."""
    return storage.checkpoint(scored.groupBy(RISK).agg(*outcome_counts()))


def fit_isotonic(scored: DataFrame) -> IsotonicMap:
    """Fit a non-decreasing map from scores to outcomes that minimizes squared error."""
    n = col("pos") + col("neg")
    rates = _count_outcomes_per_score(scored).select(
        RISK, (col("pos") / n).alias("rate"), n.alias("n")
    )
    model = IsotonicRegression(featuresCol=RISK, labelCol="rate", weightCol="n").fit(
        rates
    )
    knots = model.boundaries
    if len(knots) > MAX_KNOTS:
        raise TooLargeError(
            f"expected at most {MAX_KNOTS:,} knots; use the sigmoid method"
        )
    return IsotonicMap(knots.toArray().tolist(), model.predictions.toArray().tolist())


def fit_sigmoid(scored: DataFrame) -> SigmoidMap:
    """Fit Platt scaling: an unregularized logistic regression on smoothed labels."""
    outcomes = _count_outcomes_per_score(scored)
    n_scores, n_pos, n_neg = outcomes.agg(
        count("*"), F.sum("pos"), F.sum("neg")
    ).first()
    if not n_scores:
        return SigmoidMap(0.0, None)
    pos_target = (n_pos + 1) / (n_pos + 2)
    neg_target = 1 / (n_neg + 2)
    if n_scores == 1 or not n_pos or not n_neg:
        mean_target = (n_pos * pos_target + n_neg * neg_target) / (n_pos + n_neg)
        return SigmoidMap(0.0, math.log(mean_target / (1 - mean_target)))
    n = col("pos") + col("neg")
    train_df = outcomes.select(
        array_to_vector(array(RISK)).alias("features"),
        ((col("pos") * pos_target + col("neg") * neg_target) / n).alias("label"),
        n.alias("n"),
    )
    glm = GeneralizedLinearRegression(
        family="binomial", weightCol="n", maxIter=100, tol=1e-9
    )
    model = glm.fit(train_df)
    return SigmoidMap(float(model.coefficients[0]), model.intercept)


METHODS = {"isotonic": fit_isotonic, "sigmoid": fit_sigmoid}


def get_calibration_fitter(method: str) -> Callable[[DataFrame], CalibrationMap]:
    """Return the fit function for the given calibration method."""
    if method not in METHODS:
        raise ValueError(f"method must be 'isotonic' or 'sigmoid', not {method!r}")
    return METHODS[method]


class CalibratedModel(RiskModel):
    """Ensemble that averages the predictions of individually calibrated models."""

    def __init__(self, members: Sequence[tuple[RiskModel, CalibrationMap]]):
        super().__init__()
        self.members = list(members)

    @property
    def input_columns(self) -> list[str]:
        return list(
            dict.fromkeys(c for model, _ in self.members for c in model.input_columns)
        )

    def risk(self) -> Column:
        return sum(calibrate(model.risk()) for model, calibrate in self.members) / len(
            self.members
        )


def make_fold_fitters(
    rows: DataFrame,
    trainer: Trainer,
    method: str = "isotonic",
    folds: int = CALIBRATION_FOLDS,
    seed: int = SEED,
) -> list[Callable[[], tuple[RiskModel, CalibrationMap]]]:
    """Return a callable per stratified fold that trains on the rest and calibrates on that fold."""
    fit_calibrator = get_calibration_fitter(method)
    folds_df = storage.materialize(assign_stratified_folds(rows, folds, seed=seed))
    if folds < 2 or folds_df.where(col("fold") == folds - 1).isEmpty():
        raise ValueError(f"cannot divide the rows into {folds} folds")

    def fit_fold(fold: int) -> tuple[RiskModel, CalibrationMap]:
        is_held_out = col("fold") == fold
        model = trainer(folds_df.where(~is_held_out))
        return model, fit_calibrator(model.transform(folds_df.where(is_held_out)))

    return [partial(fit_fold, fold) for fold in range(folds)]


def cross_calibrate(
    rows: DataFrame,
    trainer: Trainer,
    method: str = "isotonic",
    folds: int = CALIBRATION_FOLDS,
    seed: int = SEED,
) -> CalibratedModel:
    """Fit a calibrated ensemble with one member per fold, using ``make_fold_fitters``."""
    fitters = make_fold_fitters(rows, trainer, method, folds, seed)
    return CalibratedModel(fit_side_by_side(rows.sparkSession, fitters))
