"""Flat summary tables for the risk and accessibility dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc

from cohortlens.functions.numeric import rounded_ratio
from cohortlens.functions.risk import TIERS, as_flag
from cohortlens.operators import feedback
from cohortlens.operators.ordering import rank_summary, top_rows
from cohortlens.sources import schemas
from cohortlens.spec import DECISION_THRESHOLD, LABEL, RISK

TOP_FLAGGED_WEEKS_LIMIT = 10


def student_risk(scored_df: DataFrame) -> DataFrame:
    """Return the dashboard's scored cohort. A risk equal to the threshold is not flagged."""
    exceeds_threshold = as_flag(col(RISK) > DECISION_THRESHOLD)
    predictions_df = scored_df.withColumn("predicted_at_risk", exceeds_threshold)
    return predictions_df.select(*schemas.SCORED_COHORT)


def _summarize_risk(
    scored_df: DataFrame, by: Sequence[str], tiers: Sequence[str]
) -> DataFrame:
    counts = {
        f"{tier.lower()}_risk": count_if(col("risk_tier") == tier) for tier in tiers
    }
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_students"),
        *(count.alias(f"n_{name}") for name, count in counts.items()),
        avg(RISK).alias("avg_risk_probability"),
        avg(LABEL).alias("actual_at_risk_rate"),
        *(
            rounded_ratio(n, F.count("*")).alias(f"pct_{name}")
            for name, n in counts.items()
        ),
    )


def risk_by_module(scored_df: DataFrame) -> DataFrame:
    """Summarize enrollments, tier counts and shares, mean risk and at-risk rate per module."""
    return _summarize_risk(scored_df, ["code_module"], TIERS)


def risk_by_presentation(scored_df: DataFrame) -> DataFrame:
    """Compute the ``risk_by_module`` metrics per module presentation, with the High tier only."""
    return _summarize_risk(scored_df, ["code_module", "code_presentation"], ["High"])


def modules_by_high_risk(module_risk_df: DataFrame) -> DataFrame:
    """Rank the rows of ``risk_by_module`` by their share of High-tier enrollments."""
    rank = rank_summary(desc("pct_high_risk"), "code_module").alias("module_rank")
    return module_risk_df.select(
        rank, "code_module", "n_students", "n_high_risk", "pct_high_risk"
    )


def accessibility_heatmap(classified_df: DataFrame) -> DataFrame:
    """Compute the accessibility flag rate for each module and week that has comments."""
    renames = {"course_id": "code_module", "flag_rate": "accessibility_flag_rate"}
    return feedback.accessibility_by_course_week(classified_df).withColumnsRenamed(
        renames
    )


def top_flagged_weeks(
    heatmap_df: DataFrame, n: int = TOP_FLAGGED_WEEKS_LIMIT
) -> DataFrame:
    """Return the ``n`` heatmap cells with the most accessibility flags."""
    sort_keys = [desc("n_accessibility_flags"), "code_module", "week"]
    return top_rows(heatmap_df, sort_keys, n, "flag_rank")


def feedback_themes(classified_df: DataFrame) -> DataFrame:
    """Count comments per module, week and predicted category."""
    return (
        classified_df.dropna(subset=list(feedback.COURSE_WEEK_KEY))
        .groupBy(col("course_id").alias("code_module"), "week", "predicted_category")
        .agg(F.count("*").alias("n_feedback"))
    )


def accessibility_by_module(heatmap_df: DataFrame) -> DataFrame:
    """Return each module's total counts, unweighted mean weekly flag rate and pooled flag rate."""
    n_comments = F.sum("n_feedback")
    n_flags = F.sum("n_accessibility_flags")
    return heatmap_df.groupBy("code_module").agg(
        n_comments.alias("n_feedback"),
        n_flags.alias("n_accessibility_flags"),
        avg("accessibility_flag_rate").alias("avg_accessibility_flag_rate"),
        rounded_ratio(n_flags, n_comments).alias("accessibility_flag_rate"),
    )


def module_risk_accessibility(
    module_risk_df: DataFrame, heatmap_df: DataFrame
) -> DataFrame:
    """Left join ``risk_by_module`` to accessibility metrics. Flag rates are null without comments."""
    joined_df = module_risk_df.join(
        accessibility_by_module(heatmap_df), "code_module", "left"
    )
    return joined_df.fillna(0, ["n_feedback", "n_accessibility_flags"])
