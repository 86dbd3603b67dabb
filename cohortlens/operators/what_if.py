"""What-if analysis of predicted risk under changes to the features an advisor can influence."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    rint,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cohortlens.execution import collect_bounded, repartition_if_small, get_parallelism
from cohortlens.functions.numeric import clamp
from cohortlens.functions.risk import display_risk_tier
from cohortlens.functions.text import string_array
from cohortlens.models.base import RiskModel
from cohortlens.models.trees import TreeModel
from cohortlens.operators import explanations, quantiles
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import rank_summary
from cohortlens.operators.outreach import process_requests
from cohortlens.sources import storage
from cohortlens.spec import ACTIONABLE_INPUTS, EARLY_CUTOFF, HIGH_RISK, KEY

# Scores are capped at 100, recency at the cutoff, and counts at the cohort's 99th percentile.
SCORE_UPPER_BOUNDS = {"early_mean_score": 100.0, "early_submit_mean_score": 100.0}
COUNT_UPPER_QUANTILE = 0.99

# Count features use a step of 0.5 unless their upper bound exceeds this limit.
FINE_STEP_LIMIT = 20

DRIVERS_PER_SCENARIO = 8
MAX_SCENARIOS = 10_000

COMPARISON_COLUMNS = (
    "old_risk",
    "new_risk",
    "risk_delta",
    "old_tier",
    "new_tier",
    "tier_changed",
)


class FeatureLimits(NamedTuple):
    """The bounds and step size of an actionable feature, and the median used to impute nulls."""

    low: float
    high: float
    step: float
    median: float


def feature_ranges(features: DataFrame, cutoff: int = EARLY_CUTOFF) -> DataFrame:
    """Compute a realistic range, step size and cohort median for each actionable feature."""
    fixed_bounds = SCORE_UPPER_BOUNDS | {"days_since_last_login": float(cutoff)}
    fixed_bound_map = map_from_arrays(
        string_array(fixed_bounds), lit([*fixed_bounds.values()])
    )
    fixed_upper = try_element_at(fixed_bound_map, "feature")
    cohort_upper = greatest(quantiles.quantile(COUNT_UPPER_QUANTILE), lit(1.0))
    use_coarse_step = fixed_upper.isNotNull() | (cohort_upper > FINE_STEP_LIMIT)
    # An all-null row does not affect quantiles, but gives every feature a range on empty input.
    null_row = features.sparkSession.range(1, numPartitions=1).drop("id")
    padded = features.unionByName(null_row, allowMissingColumns=True)
    return (
        quantiles.cumulative_value_counts(padded, ACTIONABLE_INPUTS)
        .withColumnRenamed("measure", "feature")
        .groupBy("feature")
        .agg(
            lit(0.0).alias("range_low"),
            coalesce(fixed_upper, rint(cohort_upper)).alias("range_high"),
            when(use_coarse_step, 1.0).otherwise(0.5).alias("range_step"),
            zeroifnull(quantiles.quantile(0.5)).alias("median"),
        )
    )


def collect_feature_limits(
    features: DataFrame, cutoff: int = EARLY_CUTOFF
) -> dict[str, FeatureLimits]:
    """Collect ``feature_ranges`` to the driver: four numbers for each of the nine features."""
    return {
        name: FeatureLimits(*values)
        for name, *values in feature_ranges(features, cutoff).collect()
    }


def build_baseline(
    features: DataFrame, limits: Mapping[str, FeatureLimits]
) -> DataFrame:
    """Cast actionable features to double, impute nulls with the median and clamp to bounds."""
    return features.withColumns(
        {
            name: clamp(coalesce(col(name).cast("double"), lit(median)), low, high)
            for name, (low, high, _, median) in limits.items()
        }
    )


def rejected_overrides(scenarios: DataFrame) -> DataFrame:
    """Return overrides of non-actionable features, which invalidate their scenario."""
    return scenarios.filter(~col("feature").isin(*ACTIONABLE_INPUTS))


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario with no rejected overrides, with its values in ``overrides``."""
    feature = col("feature")
    new_value = col("new_value")
    values = (
        F.max(when(feature == name, new_value)).alias(name)
        for name in ACTIONABLE_INPUTS
    )
    return (
        scenarios.groupBy("scenario_name")
        .agg(
            struct(*values).alias("overrides"),
            every(feature.isin(*ACTIONABLE_INPUTS)).alias("valid"),
        )
        .filter("valid")
        .drop("valid")
    )


def _apply_scenarios(
    df: DataFrame, overrides: DataFrame, limits: Mapping[str, FeatureLimits]
) -> DataFrame:
    """Apply feature overrides by ``scenario_name``, dropping rows without a valid scenario."""
    overridden = join_lookup(df, overrides, "scenario_name").withColumns(
        {name: coalesce(f"overrides.{name}", name) for name in ACTIONABLE_INPUTS}
    )
    return build_baseline(overridden.drop("overrides"), limits)


def _with_risk_comparison(df: DataFrame) -> DataFrame:
    """Derive the remaining ``COMPARISON_COLUMNS`` from ``old_risk`` and ``new_risk``."""
    old_risk = col("old_risk")
    new_risk = col("new_risk")
    tiers = {
        "old_tier": display_risk_tier(old_risk),
        "new_tier": display_risk_tier(new_risk),
    }
    compared = df.withColumns({"risk_delta": new_risk - old_risk, **tiers})
    return compared.withColumn("tier_changed", col("old_tier") != col("new_tier"))


def rescore(features: DataFrame, scenarios: DataFrame, model: RiskModel) -> DataFrame:
    """Return the old and new risk and tier of every enrollment under every valid scenario.

    The new risk is scored after ``build_baseline`` imputes and clamps the features, so it can
    differ from the old risk even if a scenario overrides nothing.
    """
    features = storage.materialize(features)
    overrides = valid_scenarios(scenarios)
    limits = collect_feature_limits(features, model.trained_on.cutoff)
    names = collect_bounded(
        overrides.select("scenario_name"), MAX_SCENARIOS, "scenarios"
    )
    enrollment_scenarios = (
        repartition_if_small(features, *KEY)
        .withColumn("old_risk", model.risk())
        .withColumn("scenario_name", explode(string_array(name for (name,) in names)))
    )
    rescored = _apply_scenarios(enrollment_scenarios, overrides, limits).withColumn(
        "new_risk", model.risk()
    )
    return _with_risk_comparison(rescored).select(
        "scenario_name", *KEY, *COMPARISON_COLUMNS
    )


def impact_by_module(rescored: DataFrame) -> DataFrame:
    """Rank the scenarios within each module by mean risk reduction."""
    was_high = col("old_tier") == "High"
    is_high = col("new_tier") == "High"
    rank = rank_summary("mean_risk_delta", "scenario_name", by=["code_module"])
    return (
        rescored.groupBy("code_module", "scenario_name")
        .agg(
            count("*").alias("n_students"),
            avg("risk_delta").alias("mean_risk_delta"),
            count_if(was_high & ~is_high).alias("n_left_high"),
            count_if(~was_high & is_high).alias("n_entered_high"),
        )
        .withColumn("scenario_rank", rank)
    )


def drivers_after(
    requests: DataFrame,
    features: DataFrame,
    scenarios: DataFrame,
    model: TreeModel,
    n_drivers: int = DRIVERS_PER_SCENARIO,
    scoring_model: RiskModel | None = None,
) -> DataFrame:
    """Return the new risk and top risk drivers for each request with a valid scenario.

    Drivers are sorted by signed value. If ``scoring_model`` is given, the output includes all
    ``COMPARISON_COLUMNS``, computed from its scores. Null scores, such as those from a calibration
    fitted on no rows, fall back to ``model``.
    """
    features = storage.materialize(features)
    overrides = valid_scenarios(scenarios)
    limits = collect_feature_limits(features, model.trained_on.cutoff)
    risk = (
        coalesce(scoring_model.risk(), model.risk()) if scoring_model else model.risk()
    )

    def rescore_and_explain(matches: DataFrame) -> DataFrame:
        overridden = _apply_scenarios(
            matches.withColumn("old_risk", risk), overrides, limits
        )
        explained = explanations.explain(overridden, model)
        top_drivers = explanations.with_drivers(explained, model, n_drivers)
        return top_drivers.withColumns(
            {"new_risk": risk, "drivers": sort_array("drivers")}
        )

    scenario_requests = requests.filter(isnotnull("scenario_name"))
    responses = process_requests(
        scenario_requests, features, rescore_and_explain, ["scenario_name"]
    )
    output_columns = [
        "request_id",
        *KEY,
        "scenario_name",
        *(COMPARISON_COLUMNS if scoring_model else ["new_risk"]),
    ]
    matched = _with_risk_comparison(responses.filter(isnotnull("id_student")))
    return explanations.explode_drivers(matched, output_columns, "display_order")


def _step_intervals(
    model: TreeModel, feature: str, limits: FeatureLimits
) -> np.ndarray:
    """Return a feature's first and last grid value in each interval between split thresholds."""
    low, high, step, _ = limits
    last_index = round((high - low) / step)
    end_indices = np.floor((model.thresholds(feature) - low) / step)
    end_indices = np.union1d(
        end_indices[(end_indices >= 0) & (end_indices < last_index)], [last_index]
    )
    return low + step * np.column_stack(
        [np.append(0, end_indices[:-1] + 1), end_indices]
    )


def find_minimal_changes(features: DataFrame, model: TreeModel) -> DataFrame:
    """Find the smallest change per actionable feature that moves an enrollment below High tier.

    The search starts from ``build_baseline`` and varies one feature at a time over its grid.
    ``new_value`` is the nearest value with risk below ``HIGH_RISK``, or null if there is none. Ties
    are broken by lower risk, then lower value. ``lowest_risk`` is the minimum risk achievable with
    that feature. Risk only changes at split thresholds, so one pass over a tree covers the whole
    grid, and only the best candidate is emitted as a row.
    """
    if not isinstance(model, TreeModel):
        raise ValueError(
            f"only trees can be searched for changes, not a {type(model).__name__}"
        )
    features = storage.materialize(features)
    limits = collect_feature_limits(features, model.trained_on.cutoff)
    intervals = {
        name: _step_intervals(model, name, bounds) for name, bounds in limits.items()
    }
    high_tier = features.withColumn("old_risk", model.risk()).filter(
        col("old_risk") >= HIGH_RISK
    )
    feature_changes = arrays_zip(
        string_array(limits).alias("feature"),
        array(*limits).alias("current_value"),
        model.best_changes(intervals, HIGH_RISK).alias("change"),
    )
    candidates = (
        build_baseline(
            high_tier.repartition(get_parallelism(features.sparkSession), *KEY), limits
        )
        .select(
            *KEY,
            "old_risk",
            model.risk().alias("unchanged"),
            feature_changes.alias("changes"),
        )
        .select(*KEY, "old_risk", "unchanged", inline_outer("changes"))
    )
    current_value, baseline_risk, change = map(
        col, ("current_value", "unchanged", "change")
    )

    def candidate_or_null(value: Column, risk: Column) -> Column:
        distance = F.abs(value - current_value).alias("distance")
        candidate = struct(distance, risk.alias("risk"), value.alias("value"))
        return when(risk < HIGH_RISK, candidate)

    best = F.min(
        least(
            candidate_or_null(current_value, baseline_risk),
            candidate_or_null(change.value, change.risk),
        )
    )
    return candidates.groupBy(*KEY, "feature", "old_risk", "current_value").agg(
        best["value"].alias("new_value"),
        best["risk"].alias("new_risk"),
        F.min(least(baseline_risk, change.lowest)).alias("lowest_risk"),
    )
