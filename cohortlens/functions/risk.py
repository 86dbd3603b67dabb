"""Column expressions for risk labels, tiers and decision flags."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, format_string, isnan, when

from cohortlens import spec

TIERS = ("High", "Medium", "Low")
DIRECTIONS = ("falling", "stable", "rising")

# A risk change in (-STABLE_BAND, STABLE_BAND] is classified as stable.
STABLE_BAND = 0.05

# Floating-point tolerance: calibrated risks are rates like 3/5 that can round below a tier boundary.
ROUNDING_TOLERANCE = 1e-12


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def at_risk(result_col: str = "final_result") -> Column:
    """Return the training label: 1 for a withdrawal or a fail, otherwise 0."""
    return as_flag(col(result_col).isin(*spec.AT_RISK_RESULTS))


def risk_tier(probability: Column) -> Column:
    """Map a probability to High, Medium or Low. Null and NaN map to Low."""
    return (
        when(isnan(probability), "Low")
        .when(probability >= spec.HIGH_RISK, "High")
        .when(probability >= spec.MEDIUM_RISK, "Medium")
        .otherwise("Low")
    )


def display_risk_tier(probability: Column) -> Column:
    """Return the advisor-facing tier, allowing for calibration rounding error. Preserves nulls."""
    return when(probability.isNotNull(), risk_tier(probability + ROUNDING_TOLERANCE))


def flagged(probability: Column, threshold: float = spec.DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0. Null and NaN map to 0."""
    return as_flag(~isnan(probability) & (probability >= threshold))


def trajectory_direction(risk_change: Column) -> Column:
    """Label a risk change as falling, stable or rising (upper bounds inclusive). Preserves nulls."""
    return (
        when(risk_change <= -STABLE_BAND, "falling")
        .when(risk_change <= STABLE_BAND, "stable")
        .when(risk_change > STABLE_BAND, "rising")
    )


def effect_direction(contribution: Column) -> Column:
    """Label a feature contribution as increasing or lowering risk. Preserves nulls."""
    return when(contribution >= 0, "increases risk").when(
        contribution < 0, "lowers risk"
    )


def week_of(day: Column) -> Column:
    """Return the course week of a day: days 1 to 7 are week 1, days -6 to 0 are week 0."""
    return ceil(day / 7).cast("int")


def week_label(day: Column) -> Column:
    """Format a cutoff day as a dashboard label, such as ``Week 2 (d14)``."""
    return format_string("Week %d (d%d)", week_of(day), day)
