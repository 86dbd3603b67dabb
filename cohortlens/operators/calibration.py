"""Calibration metrics that compare predicted risk with the observed at-risk rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from cohortlens.functions.numeric import bin_edge, bin_index
from cohortlens.spec import LABEL, RISK

RELIABILITY_BINS = 10


def _aggregate_score_bins(
    scored_df: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    bin_spec = lit(0.0), lit(1.0), lit(bins)
    return (
        scored_df.withColumn("bin", bin_index(col(RISK), *bin_spec))
        .groupBy(*by, "bin")
        .agg(
            bin_edge(col("bin"), *bin_spec).alias("bin_lower"),
            bin_edge(col("bin") + 1, *bin_spec).alias("bin_upper"),
            count("*").alias("n"),
            avg(RISK).alias("mean_predicted"),
            avg(LABEL).alias("observed_frequency"),
            F.sum(F.pow(col(RISK) - col(LABEL), 2)).alias("squared_error"),
        )
    )


def reliability_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Return the mean predicted risk and observed at-risk rate for each non-empty score bin."""
    return _aggregate_score_bins(scored_df, by, bins).drop("squared_error")


def calibration_report(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the Brier score, and the expected calibration error over the reliability bins."""
    calibration_error = F.abs(col("mean_predicted") - col("observed_frequency"))
    return (
        _aggregate_score_bins(scored_df, by, bins)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("n")).alias("n"),
            (F.sum("squared_error") / F.sum("n")).alias("brier"),
            (F.sum(calibration_error * col("n")) / F.sum("n")).alias("ece"),
        )
    )
