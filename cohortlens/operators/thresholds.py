"""Select the outreach decision threshold from false negative and false positive costs."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    posexplode,
    rint,
    struct,
    try_element_at,
    zeroifnull,
)

from cohortlens.functions.numeric import clamp, double_array, ratio_or_zero
from cohortlens.operators.evaluation import outcome_counts
from cohortlens.operators.ordering import group_window
from cohortlens.spec import DECISION_THRESHOLD, HIGH_RISK, RISK

# Missing an at-risk student costs three times as much as an unnecessary check-in.
FALSE_NEGATIVE_COST = 3.0
FALSE_POSITIVE_COST = 1.0

# The sweep covers [SWEEP_START, SWEEP_STOP), with thresholds rounded to four decimal places.
SWEEP_START = 0.05
SWEEP_STOP = 0.96
SWEEP_DECIMALS = 4
SWEEP_STEP = 0.01

CURVE_COLUMNS = (
    "threshold",
    "tp",
    "fn",
    "fp",
    "tn",
    "precision",
    "recall",
    "f1",
    "flagged_rate",
    "total_cost",
)


def threshold_grid(step: float = SWEEP_STEP) -> list[float]:
    """Return the candidate thresholds for a sweep."""
    if step < 10**-SWEEP_DECIMALS:
        raise ValueError(f"step must be at least {10**-SWEEP_DECIMALS}, not {step}")
    thresholds = (round(SWEEP_START + i * step, SWEEP_DECIMALS) for i in count())
    return list(takewhile(lambda threshold: threshold < SWEEP_STOP, thresholds))


def cost_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    fn_cost: float = FALSE_NEGATIVE_COST,
    fp_cost: float = FALSE_POSITIVE_COST,
    step: float = SWEEP_STEP,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and total cost at each sweep threshold.

    Rows are counted once, binned by the first threshold above their score. The sweep then runs
    over those bin counts, of which a group has at most one per threshold.
    """
    thresholds = threshold_grid(step)
    grid = double_array(thresholds)
    score = col(RISK)
    nearest_index = clamp(
        rint((score - SWEEP_START) / step), 0, len(thresholds) - 1
    ).cast("int")
    bin_index = nearest_index + (score >= get(grid, nearest_index)).cast("int")
    bin_entries = collect_list(struct("position", struct("pos", "neg")))
    bin_counts = try_element_at("by_position", "position")
    cumulative_window = group_window(by).orderBy("position")
    tp, fn, fp, tn = map(col, ("tp", "fn", "fp", "tn"))
    return (
        scored.groupBy(*by, bin_index.alias("position"))
        .agg(*outcome_counts())
        .groupBy(*by)
        .agg(
            map_from_entries(bin_entries).alias("by_position"),
            zeroifnull(F.sum("pos")).alias("all_pos"),
            zeroifnull(F.sum("neg")).alias("all_neg"),
        )
        .select("*", posexplode(grid).alias("position", "threshold"))
        .withColumns(
            {
                "fn": zeroifnull(F.sum(bin_counts["pos"]).over(cumulative_window)),
                "tn": zeroifnull(F.sum(bin_counts["neg"]).over(cumulative_window)),
            }
        )
        .withColumns({"tp": col("all_pos") - fn, "fp": col("all_neg") - tn})
        .select(
            *by,
            "threshold",
            tp,
            fn,
            fp,
            tn,
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, tp + fn).alias("recall"),
            ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
            ratio_or_zero(tp + fp, tp + fn + fp + tn).alias("flagged_rate"),
            (fn * float(fn_cost) + fp * float(fp_cost)).alias("total_cost"),
        )
    )


def _min_loss_row(loss: Column) -> Column:
    """Build an aggregate that selects the minimum-loss row, breaking ties by lowest threshold."""
    return min_by(struct(*CURVE_COLUMNS), struct(loss, "threshold"))


def _optimal_row(objective: str) -> Column:
    losses = {"total_cost": col("total_cost"), "f1": -col("f1")}
    if objective not in losses:
        raise ValueError(f"objective must be 'total_cost' or 'f1', not {objective!r}")
    return _min_loss_row(losses[objective])


def _nearest_threshold_row(threshold: float) -> Column:
    return _min_loss_row(F.abs(col("threshold") - threshold))


def optimal_threshold(
    curve: DataFrame, by: Sequence[str] = (), objective: str = "total_cost"
) -> DataFrame:
    """Return each group's lowest-cost or highest-F1 row, with the cost at the default threshold."""
    optimal_rows = curve.groupBy(*by).agg(
        _optimal_row(objective).alias("optimal"),
        _nearest_threshold_row(DECISION_THRESHOLD)["total_cost"].alias(
            "cost_at_default"
        ),
    )
    return optimal_rows.select(*by, "optimal.*", "cost_at_default")


def threshold_comparison(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's cost-optimal, F1-optimal, default and High-tier threshold rows."""
    choices = {
        "cost-optimal": _optimal_row("total_cost"),
        "F1-optimal": _optimal_row("f1"),
        f"default {DECISION_THRESHOLD:.2f}": _nearest_threshold_row(DECISION_THRESHOLD),
        f"High tier {HIGH_RISK:.2f}": _nearest_threshold_row(HIGH_RISK),
    }
    choice_map = map_from_arrays(lit(list(choices)), array(*choices.values()))
    return (
        curve.groupBy(*by)
        .agg(choice_map.alias("choices"))
        .select(*by, explode("choices").alias("choice", "row"))
        .select(*by, "choice", "row.*")
    )
