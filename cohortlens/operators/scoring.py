"""Score feature rows with risk models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from cohortlens.functions.risk import flagged, risk_tier
from cohortlens.models.base import RiskModel
from cohortlens.spec import RISK


def with_decision(scored: DataFrame) -> DataFrame:
    """Add the risk tier and default-threshold prediction derived from ``risk_probability``."""
    risk = col(RISK)
    return scored.withColumns(
        {"risk_tier": risk_tier(risk), "predicted_at_risk": flagged(risk)}
    )


def score(features: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_probability``, ``risk_tier`` and ``predicted_at_risk`` without a shuffle."""
    return with_decision(model.transform(features))


def unpivot_model_scores(df: DataFrame, risk_columns: Mapping[str, str]) -> DataFrame:
    """Unpivot one risk column per model into rows of ``model_name`` and ``risk_probability``."""
    stack_args = (
        arg for name, column in risk_columns.items() for arg in (lit(name), column)
    )
    return df.select(
        "*", stack(lit(len(risk_columns)), *stack_args).alias("model_name", RISK)
    )


def score_with_models(
    features: DataFrame, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Score with several models in one pass, giving one row per input row and ``model_name``."""
    risk_columns = {name: f"_risk_{i}" for i, name in enumerate(models)}
    wide_scores = features.withColumns(
        {risk_columns[name]: m.risk() for name, m in models.items()}
    )
    long_scores = unpivot_model_scores(wide_scores, risk_columns)
    return with_decision(long_scores.drop(*risk_columns.values()))
