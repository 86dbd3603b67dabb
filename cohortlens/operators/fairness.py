"""Fairness metrics that compare model performance across student groups.

The miss rate (false negative rate) matters most: an unflagged at-risk student gets no outreach.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cohortlens.functions.risk import flagged
from cohortlens.functions.text import string_array
from cohortlens.operators import thresholds
from cohortlens.operators.cohort import unpivot_categories
from cohortlens.sources import storage
from cohortlens.spec import DECISION_THRESHOLD, LABEL, RISK

AUDITED_ATTRIBUTES = ("disability", "imd_band", "age_band", "gender")
PRIORITY_ATTRIBUTES = ("disability", "imd_band")
COMPARED_METRICS = ("selection_rate", "tpr_recall", "fnr_missed", "precision")
MISSING_GROUP = "(missing)"

# Rates in smaller groups are mostly noise.
MIN_GROUP_SIZE = 30

GROUP_KEY = ("attribute", "group_name")


def _unpivot_attributes(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    memberships = unpivot_categories(scored, attributes, [LABEL, RISK], *GROUP_KEY)
    return memberships.fillna(MISSING_GROUP, ["group_name"])


def _group_metric_columns() -> dict[str, Column]:
    """Derive group size and rates from confusion counts; a rate is null if its denominator is 0."""
    tp, fn, fp, tn = map(col, ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn
    return {
        "n": n,
        "base_rate": try_divide(tp + fn, n),
        "selection_rate": try_divide(tp + fp, n),
        "tpr_recall": try_divide(tp, tp + fn),
        "fnr_missed": try_divide(fn, tp + fn),
        "fpr": try_divide(fp, fp + tn),
        "precision": try_divide(tp, tp + fp),
        "accuracy": try_divide(tp + tn, n),
    }


def group_metrics(
    scored: DataFrame,
    attributes: Sequence[str] = AUDITED_ATTRIBUTES,
    threshold: float = DECISION_THRESHOLD,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute selection and error rates per attribute group in one pass, dropping small groups."""
    is_at_risk = col(LABEL) == 1
    is_flagged = flagged(col(RISK), threshold) == 1
    metric_cols = _group_metric_columns()
    return (
        _unpivot_attributes(scored, attributes)
        .groupBy(*GROUP_KEY)
        .agg(
            count_if(is_at_risk & is_flagged).alias("tp"),
            count_if(is_at_risk & ~is_flagged).alias("fn"),
            count_if(~is_at_risk & is_flagged).alias("fp"),
            count_if(~is_at_risk & ~is_flagged).alias("tn"),
            avg(RISK).alias("mean_predicted_prob"),
        )
        .withColumns(metric_cols)
        .filter(col("n") >= min_group_size)
        .select(*GROUP_KEY, *metric_cols, "mean_predicted_prob")
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot the compared metrics and add ``benefit``, signed so that higher is better."""
    unpivoted = metrics.unpivot(
        [*GROUP_KEY, "n"], list(COMPARED_METRICS), "metric", "value"
    )
    benefit = when(col("metric") == "fnr_missed", -col("value")).otherwise(col("value"))
    return unpivoted.withColumn("benefit", benefit)


def compute_metric_gaps(metrics: DataFrame) -> DataFrame:
    """Return the range and worst-served group per attribute and metric from ``group_metrics``."""
    sort_key = when(isnotnull("value"), struct("benefit", "group_name"))
    return (
        _unpivot_metrics(metrics)
        .groupBy("attribute", "metric")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.max("value") - F.min("value")).alias("gap"),
            min_by("group_name", sort_key).alias("worst_group"),
        )
    )


def summarize_miss_rate_gaps(
    gaps: DataFrame, attributes: Sequence[str] = PRIORITY_ATTRIBUTES
) -> DataFrame:
    """Return each given attribute's miss rate gap and the group with the highest miss rate."""
    condition = col("attribute").isin(*attributes) & (col("metric") == "fnr_missed")
    return gaps.filter(condition).select(
        "attribute",
        col("gap").alias("miss_rate_gap"),
        "worst_group",
        col("max_value").alias("worst_miss_rate"),
    )


def disparity_ratios(
    metrics: DataFrame, reference_groups: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each metric's minimum relative to the reference group and the best-served group.

    An attribute's reference group comes from ``reference_groups``, falling back to its largest
    group if none is specified or the specified group is absent.
    """
    overrides = reference_groups or {}
    override_map = map_from_arrays(
        string_array(overrides), string_array(overrides.values())
    )
    is_override = col("group_name").eqNullSafe(
        try_element_at(override_map, "attribute")
    )
    sort_key = struct(~is_override, -col("n"), "group_name")
    reference = min_by(struct("group_name", "value"), sort_key)
    min_value = F.min("value")
    return (
        _unpivot_metrics(metrics)
        .groupBy("attribute", "metric")
        .agg(
            reference["group_name"].alias("reference_group"),
            reference["value"].alias("reference_value"),
            min_value.alias("min_value"),
            try_divide(min_value, reference["value"]).alias("ratio_to_reference"),
            try_divide(min_value, max_by("value", "benefit")).alias("ratio_to_best"),
        )
    )


def rates_at_thresholds(
    scored: DataFrame,
    attributes: Sequence[str] = AUDITED_ATTRIBUTES,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute per-group selection and error rates at the four ``threshold_comparison`` thresholds.

    The threshold sweep treats the whole cohort as an extra group, so the scores are read only once.
    """
    memberships = _unpivot_attributes(
        scored.withColumn("_cohort", lit("")), [*attributes, "_cohort"]
    )
    curves = storage.checkpoint(thresholds.cost_curve(memberships, GROUP_KEY))
    is_cohort = col("attribute") == "_cohort"
    threshold_choices = thresholds.threshold_comparison(curves.filter(is_cohort))
    return (
        curves.filter(~is_cohort)
        .join(broadcast(threshold_choices.select("choice", "threshold")), "threshold")
        .withColumns(_group_metric_columns())
        .filter(col("n") >= min_group_size)
        .select(
            "choice",
            *GROUP_KEY,
            "threshold",
            "n",
            "selection_rate",
            "fnr_missed",
            "fpr"
        )
    )
