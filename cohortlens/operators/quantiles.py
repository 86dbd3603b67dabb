"""Exact and approximate quantiles over multiple columns.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. The
exact quantiles here count each distinct value and locate the target ranks with running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from cohortlens.operators.ordering import with_running_totals

SKETCH_ACCURACY = 10_000


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one row per input row and ``measure``, with a double ``value``."""
    as_doubles = df.selectExpr(
        *by, *(f"CAST(`{name}` AS DOUBLE) AS `{name}`" for name in measures)
    )
    return as_doubles.unpivot(list(by), list(measures), "measure", "value")


def value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each distinct ``value`` per ``measure``; ``n`` is 0 for null."""
    values = unpivot_measures(df, measures, by)
    return values.groupBy("measure", *by, "value").agg(count("value").alias("n"))


def cumulative_value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` with running totals of ``n`` and ``mass`` (``n * value``)."""
    counts = value_counts(df, measures, by).withColumn("mass", col("n") * col("value"))
    return with_running_totals(counts, ["measure", *by], col("value"), ["n", "mass"])


def quantile(level: float) -> Column:
    """Build an exact quantile aggregate over one measure's ``cumulative_value_counts``.

    The result is the value at position ``level * (n - 1)``, interpolated linearly between
    positions, so the median of 1, 2, 3, 10 is 2.5.
    """
    position = (col("n_total") - 1) * level
    lower = F.min(when(col("n_so_far") > floor(position), col("value")))
    upper = F.min(when(col("n_so_far") > ceil(position), col("value")))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def medians(df: DataFrame, measures: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no non-null values."""
    per_measure = (
        cumulative_value_counts(df, measures).groupBy("measure").agg(quantile(0.5))
    )
    return {**dict.fromkeys(measures), **dict(per_measure.collect())}


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = (50, 99),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate percentiles in one pass, with a rank error of at most ``n / accuracy``."""
    levels = [percentile / 100 for percentile in percentiles]
    sketches = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(col(name).cast("double"), levels, accuracy).alias(
                "estimates"
            ),
        )
        for name in measures
    )
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct_level"))
        .select(
            "feature", "pct_level", "n", get("estimates", "position").alias("estimate")
        )
    )
