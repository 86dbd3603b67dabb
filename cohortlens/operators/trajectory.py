"""Risk trajectories over the first weeks, from snapshots scored at several ``window_day`` cutoffs.

One model scores every snapshot, so this shows how early a student could have been flagged. Windows
here are partitioned by enrollment and therefore hold one row per cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from cohortlens.functions.risk import (
    DIRECTIONS,
    as_flag,
    trajectory_direction,
    week_label,
)
from cohortlens.operators.evaluation import evaluate
from cohortlens.spec import KEY, LABEL, RISK, WEEKLY_CUTOFFS

RISK_CHANGE = "risk_delta_w1_w3"


def _risk_at_cutoff(day: int) -> Column:
    return F.max(when(col("window_day") == day, col(RISK)))


def build_long_trajectories(
    snapshots: DataFrame, cutoffs: Sequence[int] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Return each snapshot with its enrollment's risk change from the first to the last cutoff.

    Change and direction are null for enrollments without a final result.
    """
    window = Window.partitionBy(*KEY)
    risk_delta = _risk_at_cutoff(max(cutoffs)).over(window) - _risk_at_cutoff(
        min(cutoffs)
    ).over(window)
    return snapshots.select(
        *KEY,
        "final_result",
        LABEL,
        "window_day",
        week_label(col("window_day")).alias("week_label"),
        RISK,
        "risk_tier",
        when(isnotnull("final_result"), risk_delta).alias(RISK_CHANGE),
    ).withColumn("trajectory", trajectory_direction(col(RISK_CHANGE)))


def build_wide_trajectories(
    snapshots: DataFrame, cutoffs: Sequence[int] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Pivot to one row per enrollment with a final result, and one risk column per cutoff."""
    return (
        snapshots.filter(isnotnull("final_result"))
        .groupBy(*KEY, "final_result", LABEL)
        .agg(
            *(_risk_at_cutoff(day).alias(f"risk_d{day}") for day in cutoffs),
            (_risk_at_cutoff(max(cutoffs)) - _risk_at_cutoff(min(cutoffs))).alias(
                RISK_CHANGE
            ),
        )
        .withColumn("trajectory", trajectory_direction(col(RISK_CHANGE)))
    )


def direction_counts(wide_trajectories: DataFrame) -> DataFrame:
    """Count ``build_wide_trajectories`` enrollments per direction, including zero counts."""
    counts = (count_if(col("trajectory") == name).alias(name) for name in DIRECTIONS)
    return wide_trajectories.agg(*counts).unpivot(
        [], list(DIRECTIONS), "trajectory", "n"
    )


def mean_risk_by_outcome(snapshots: DataFrame) -> DataFrame:
    """Compute the mean predicted risk per cutoff and outcome class."""
    week = week_label(col("window_day")).alias("week_label")
    return (
        snapshots.groupBy("window_day", LABEL)
        .agg(avg(RISK).alias("mean_risk"), count("*").alias("n"))
        .select("window_day", week, LABEL, "mean_risk", "n")
    )


def tier_counts(snapshots: DataFrame) -> DataFrame:
    """Count enrollments per cutoff and risk tier."""
    return snapshots.groupBy("window_day", "risk_tier").agg(count("*").alias("n"))


def early_warning_metrics(snapshots: DataFrame) -> DataFrame:
    """Evaluate the model at each cutoff and count the at-risk enrollments first flagged there."""
    day = col("window_day")
    is_flagged = col("predicted_at_risk") == 1
    first_flagged_day = F.min(when(is_flagged, day)).over(Window.partitionBy(*KEY))
    flag_columns = {
        "n_flagged": as_flag(is_flagged),
        "n_first_caught": as_flag((col(LABEL) == 1) & (day == first_flagged_day)),
    }
    return evaluate(
        snapshots.withColumns(flag_columns), ["window_day"], sums=list(flag_columns)
    )
