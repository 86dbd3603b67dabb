"""Descriptive statistics for a cohort: demographics, outcomes and learning site (VLE) usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    zeroifnull,
)

from cohortlens.functions.risk import as_flag, week_of
from cohortlens.operators.clicks import resource_types
from cohortlens.operators.features import with_risk_label
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import rank_summary
from cohortlens.spec import EARLY_CUTOFF, KEY, LABEL

UNKNOWN_TYPE = "(unknown)"

# 2^13 HLL registers give a standard error of about 1.2% and take at most 8 KB per sketch.
SKETCH_PRECISION = 13


def unpivot_categories(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot categorical columns to long format, so they can all be aggregated in one pass."""
    strings_df = df.select(
        *id_cols, *(col(column).cast("string") for column in columns)
    )
    return strings_df.unpivot(list(id_cols), list(columns), name_col, value_col)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of each categorical column, ranked by descending frequency."""
    return (
        unpivot_categories(df, columns, [], "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("column_value").alias("n"))
        .filter(col("n") > 0)
        .withColumn(
            "value_rank", rank_summary(desc("n"), "column_value", by=["column_name"])
        )
    )


def at_risk_rate_by_group(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the observed at-risk rate for every non-null value of each attribute."""
    return (
        unpivot_categories(df, attributes, [LABEL], "attribute", "group_name")
        .filter(isnotnull("group_name"))
        .groupBy("attribute", "group_name")
        .agg(count("*").alias("n"), avg(LABEL).alias("at_risk_rate"))
    )


def summarize_coverage(term_df: DataFrame, student_info_df: DataFrame) -> DataFrame:
    """Return one row with row and enrollment counts, at-risk rate and missing-activity rates."""
    metrics_df = term_df.agg(
        count("*").alias("n_rows"),
        avg(LABEL).alias("at_risk_rate"),
        avg(as_flag(isnull("mean_score"))).alias("share_no_score"),
        avg(as_flag(col("total_clicks") == 0)).alias("share_no_clicks"),
    )
    n_enrollments = student_info_df.agg(count("*")).scalar().alias("n_enrollments")
    return metrics_df.select("n_rows", n_enrollments, *metrics_df.columns[1:])


def activity_by_type(
    student_info_df: DataFrame,
    clicks_df: DataFrame,
    vle_df: DataFrame,
    cutoff: int = EARLY_CUTOFF,
) -> DataFrame:
    """Aggregate early clicks by activity type and outcome. A row counts for each type of its site."""
    early_df = clicks_df.filter(col("date") <= cutoff)
    per_enrollment_df = (
        join_lookup(early_df, resource_types(vle_df), "id_site", "left")
        .withColumn("activity_type", explode_outer("activity_types"))
        .fillna(UNKNOWN_TYPE, ["activity_type"])
        .groupBy(*KEY, "activity_type")
        .agg(count("*").alias("n_rows"), F.sum("sum_click").alias("clicks"))
    )
    return (
        per_enrollment_df.join(with_risk_label(student_info_df), list(KEY))
        .groupBy("activity_type", LABEL)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            zeroifnull(F.sum("clicks")).alias("total_clicks"),
            count("*").alias("n_enrollments"),
        )
    )


def weekly_engagement(
    clicks_df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count rows and clicks, and estimate distinct students and sites, per presentation and week."""

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, precision))

    return (
        clicks_df.filter(isnotnull("date"))
        .groupBy("code_module", "code_presentation", week_of(col("date")).alias("week"))
        .agg(
            count("*").alias("n_rows"),
            zeroifnull(F.sum("sum_click")).alias("total_clicks"),
            estimate_distinct("id_student").alias("approx_students"),
            estimate_distinct("id_site").alias("approx_resources"),
        )
    )
