"""Distributions of measures by outcome class, and correlations between measures."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cohortlens.functions.numeric import bin_edge, bin_index, clamp
from cohortlens.functions.text import string_array
from cohortlens.operators import quantiles
from cohortlens.operators.ordering import rank_summary
from cohortlens.sources import storage
from cohortlens.spec import LABEL

DENSITY_POINTS = 200
DENSITY_FLOOR = 1e-12


def summary_by_class(
    df: DataFrame, measures: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation per measure and class."""
    mean = try_divide("mass_total", "n_total")
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - mean, 2))
    n = F.sum("n")
    return (
        quantiles.cumulative_value_counts(df, measures, [label])
        .groupBy("measure", label)
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean_value"),
            quantiles.quantile(0.5).alias("median_value"),
            when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("std_value"),
        )
    )


def _checkpoint_value_counts(
    df: DataFrame, measures: Sequence[str], label: str
) -> DataFrame:
    return storage.checkpoint(quantiles.value_counts(df, measures, [label]).dropna())


def histogram_by_class(
    df: DataFrame, bins: Mapping[str, int], label: str = LABEL
) -> DataFrame:
    """Compute equal-width histograms per class, with ``bins`` giving each measure's bin count.

    All classes share the same bin edges, and empty bins are included.
    """
    counts_df = _checkpoint_value_counts(df, list(bins), label)
    bins_by_measure = map_from_arrays(string_array(bins), lit(list(bins.values())))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    measure_bounds_df = counts_df.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        bins_by_measure[col("measure")].alias("bins"),
    )
    bin_spec = col("low"), col("high"), col("bins")
    group_cols = ("measure", label, *bin_spec)
    return (
        counts_df.join(broadcast(measure_bounds_df), "measure")
        .groupBy(*group_cols, bin_index(col("value"), *bin_spec).alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled_bins"))
        .withColumn("bin", explode(sequence(lit(0), col("bins") - 1)))
        .select(
            "measure",
            label,
            "bin",
            bin_edge(col("bin"), *bin_spec).alias("bin_lower"),
            bin_edge(col("bin") + 1, *bin_spec).alias("bin_upper"),
            zeroifnull(try_element_at("filled_bins", "bin")).alias("n"),
        )
    )


def density_by_class(
    df: DataFrame,
    measures: Sequence[str],
    label: str = LABEL,
    n_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth, on a grid shared by all classes.

    Values are pre-aggregated into counts, so each distinct value is evaluated on the grid only
    once. Classes with fewer than two distinct values are omitted. The broadcast tables have only
    one row per measure and class.
    """
    counts_df = _checkpoint_value_counts(df, measures, label)
    group_cols = ["measure", label]
    value = col("value")
    n = col("n")
    sample_size = col("size")
    measure_window = Window.partitionBy("measure")
    stats_df = (
        counts_df.groupBy(*group_cols)
        .agg(
            F.sum(n).alias("size"),
            (F.sum(n * value) / F.sum(n)).alias("mean"),
            F.min(F.min(value)).over(measure_window).alias("low"),
            F.max(F.max(value)).over(measure_window).alias("high"),
            count("*").alias("n_distinct"),
        )
        .filter(col("n_distinct") > 1)
    )
    stddev = sqrt(F.sum(n * F.pow(value - col("mean"), 2)) / (sample_size - 1))
    bandwidths_df = (
        counts_df.join(broadcast(stats_df), group_cols)
        .groupBy(*group_cols, "size", "low", "high")
        .agg((stddev * F.pow(sample_size, -0.2)).alias("bandwidth"))
    )
    x = bin_edge(col("grid_index"), col("low"), col("high"), lit(n_points - 1))
    kernel = exp(-0.5 * F.pow((col("x") - value) / col("bandwidth"), 2))
    density = F.sum(n * kernel) / (
        sample_size * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        counts_df.join(broadcast(bandwidths_df), group_cols)
        .withColumn("grid_index", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", x)
        .groupBy(*group_cols, "grid_index", "x", "bandwidth", "size")
        .agg(when(density < DENSITY_FLOOR, 0.0).otherwise(density).alias("density"))
        .drop("size")
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The result is null if either column is constant on those rows; ``corr`` would raise in ANSI mode.
    """
    stack_args = ", ".join(
        f"{i}, double(`{a}`), double(`{b}`)" for i, (a, b) in enumerate(pairs)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .dropna()
        .groupBy("pair_no")
        .agg(count("*").alias("n"), when(has_variance, coefficient).alias("r"))
    )
    column_a, column_b = (get(string_array(names), "pair_no") for names in zip(*pairs))
    # Floating-point rounding can leave a perfect correlation slightly above or below 1.
    corrected_r = when(column_a == column_b, signum("r")).otherwise(
        clamp(col("r"), -1, 1)
    )
    return (
        df.sparkSession.range(len(pairs), numPartitions=1)
        .select(col("id").cast("int").alias("pair_no"))
        .join(pair_stats_df, "pair_no", "left")
        .select(
            column_a.alias("column_a"),
            column_b.alias("column_b"),
            zeroifnull("n").alias("n_pairs"),
            corrected_r.alias("correlation"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``correlations`` for every ordered column pair by mirroring the upper triangle."""
    a, b = col("column_a"), col("column_b")
    mirrored = array(struct(a, b), struct(b.alias("column_a"), a.alias("column_b")))
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    return upper_triangle_df.select(
        inline(array_distinct(mirrored)), "n_pairs", "correlation"
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str = LABEL
) -> DataFrame:
    """Rank features by their correlation with the target, most negative (protective) first."""
    return (
        correlations(df, [(feature, target) for feature in features])
        .select(col("column_a").alias("feature"), "n_pairs", "correlation")
        .withColumn(
            "feature_rank", rank_summary(asc_nulls_last("correlation"), "feature")
        )
    )
