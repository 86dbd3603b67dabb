"""Minimum covariance determinant (MCD) estimation for many groups of vectors, each of any size.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two
deterministic initializations: the whole group and a ball around its median. Ridge regularization
keeps the covariance invertible when a coordinate is mostly constant (Boudt et al., 2020).

Each step scans the vectors once. It pre-aggregates their moments into narrow Mahalanobis distance
bins before the shuffle and then selects the nearest bins, so no group is ever sorted or collected.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    rint,
    struct,
    transform,
)

from cohortlens.operators.joins import join_lookup
from cohortlens.sources import storage

SUPPORT_FRACTION = 0.5
MAX_STEPS = 12
TOLERANCE = 0.01
BINS_PER_DOUBLING = 8

_FIT_SCHEMA = "location array<double>, precision array<double>, log_determinant double"


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(x) + 100))
    return math.fsum(
        math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_squared_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``location``, ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (vector[{i}] - location[{i}]) * (vector[{j}] - location[{j}])"
        for i, j in _pairs(dimensions)
    )
    return expr(f"abs({' + '.join(terms)})")


def _make_fit_udf(dimensions: int, ridge: float, consistency_factor: float):
    """Build a UDF that fits location and inverse covariance from first and second moments."""
    rows, columns = np.transpose(_pairs(dimensions))

    @arrow_udf(_FIT_SCHEMA)
    def fit(moments: pa.Array) -> pa.Array:
        means = moments.flatten().to_numpy().reshape(len(moments), -1)
        location = means[:, :dimensions]
        second_moments = np.empty((len(means), dimensions, dimensions))
        second_moments[:, rows, columns] = second_moments[:, columns, rows] = means[
            :, dimensions:
        ]
        scatter = second_moments - location[:, :, None] * location[:, None, :]
        covariance = consistency_factor * scatter + ridge**2 * np.eye(dimensions)
        precision = np.linalg.inv(covariance).reshape(len(means), -1)
        fields = [list(location), list(precision), np.linalg.slogdet(covariance)[1]]
        return pa.StructArray.from_arrays(
            fields, ["location", "precision", "log_determinant"]
        )

    return fit


def _initial_estimates(
    vectors: DataFrame, dimensions: int, resolution: float
) -> DataFrame:
    """Return two initial estimates per group, with zero and identity precision matrices.

    With zero precision all distances tie, which selects the whole group.
    """
    quantized = (rint(col("col") / resolution) * resolution).alias("value")
    histogram = (
        vectors.select("group", posexplode("vector"))
        .groupBy("group", "pos", quantized)
        .count()
    )
    medians = [
        expr(f"percentile(if(pos = {i}, value, null), 0.5, n)")
        for i in range(dimensions)
    ]
    groups = histogram.withColumnRenamed("count", "n").groupBy("group")
    groups = groups.agg(array(*medians).alias("location"))
    identity = lit(np.eye(dimensions).ravel().tolist())
    return groups.withColumn("start", explode(lit([0, 1]))).withColumns(
        {
            "precision": transform(identity, lambda x: x * col("start")),
            "log_determinant": lit(math.inf),
        }
    )


def _concentration_step(
    vectors: DataFrame, fits: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Compute ``moments`` of the ``support`` fraction of vectors nearest to each estimate."""
    terms = [f"vector[{i}]" for i in range(dimensions)]
    terms += [f"vector[{i}] * vector[{j}]" for i, j in _pairs(dimensions)]
    sums = expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    distance_bin = floor(BINS_PER_DOUBLING * log2(squared_distance(dimensions) + 1e-6))
    bins = (
        join_lookup(vectors, fits, "group")
        .groupBy("group", "start", distance_bin.alias("shell"))
        .agg(
            count("*").alias("n"),
            sums.alias("sums"),
            F.max("log_determinant").alias("before"),
        )
    )
    fit_window = Window.partitionBy("group", "start")
    preceding_count = F.sum("n").over(fit_window.orderBy("shell")) - col("n")
    bin_weight = (support * F.sum("n").over(fit_window) - preceding_count) / col("n")
    means = ", ".join(
        f"sum(share * sums[{i}]) / sum(share * n)" for i in range(len(terms))
    )
    return (
        bins.withColumn("share", least(greatest(bin_weight, lit(0.0)), lit(1.0)))
        .groupBy("group", "start")
        .agg(
            F.sum("n").alias("n"),
            expr(f"array({means})").alias("moments"),
            F.max("before").alias("before"),
        )
    )


def estimate(
    vectors: DataFrame,
    dimensions: int,
    ridge: float,
    support: float = SUPPORT_FRACTION,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the MCD estimate (``n``, ``location``, ``precision``) for each non-null ``group``.

    ``vector`` values must be finite. ``precision`` is the inverse covariance in row-major order.
    The covariance is scaled for consistency with a normal distribution, and ``ridge`` squared is
    added to its diagonal. Vectors tied at the ``support`` cutoff get fractional weights. Iteration
    stops when no log determinant decreases by more than ``TOLERANCE``. ``vectors`` is scanned once
    per step, so it should be cheap to read.
    """
    if not 0.5 <= support < 1 or ridge <= 0 or max_steps < 1:
        raise ValueError(
            "expected a support from 0.5 to below 1, a positive ridge and a step"
        )
    cutoff = chi_squared_quantile(support, dimensions)
    fit_udf = _make_fit_udf(
        dimensions, ridge, support / chi_squared_cdf(cutoff, dimensions + 2)
    )
    fits = storage.materialize(
        _initial_estimates(vectors, dimensions, resolution=ridge / 2)
    )
    for _ in range(max_steps):
        observation = Observation()
        improved_count = count_if(col("before") - col("log_determinant") > TOLERANCE)
        fits = storage.materialize(
            _concentration_step(vectors, fits, dimensions, support)
            .withColumn("fit", fit_udf("moments"))
            .select("group", "start", "n", "before", "fit.*")
            .observe(observation, improved_count.alias("improved"))
        ).drop("before")
        if not observation.get["improved"]:
            break
    best_fit = F.min(struct("log_determinant", "n", "location", "precision")).alias(
        "best"
    )
    return fits.groupBy("group").agg(best_fit).select("group", "best.*")
