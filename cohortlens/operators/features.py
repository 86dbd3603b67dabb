"""Labelled enrollment-level feature tables for the full term and the early window.

Activity is aggregated to one row per enrollment before joining, so every join here is one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from cohortlens.functions.risk import at_risk
from cohortlens.operators import clicks, submissions
from cohortlens.sources.tables import RawTables
from cohortlens.spec import (
    DEMOGRAPHICS,
    EARLY_CUTOFF,
    KEY,
    LABEL,
    WEEKLY_CUTOFFS,
    FeatureDefinition,
)

ENROLLMENT_COLUMNS = (*KEY, "final_result", LABEL, *DEMOGRAPHICS)

_TERM_COUNTS = ["n_assessments", "late_submission_count", "total_clicks", "active_days"]


def with_risk_label(student_info: DataFrame) -> DataFrame:
    """Add the ``at_risk`` label to each enrollment."""
    return student_info.withColumn(LABEL, at_risk())


def join_activity_totals(student_info: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join activity totals onto labelled enrollments, dropping unmatched activity."""
    joined = with_risk_label(student_info)
    for enrollment_totals in totals:
        joined = joined.join(enrollment_totals, list(KEY), "left")
    return joined


def term_table(
    student_info: DataFrame,
    student_vle: DataFrame,
    assessments: DataFrame,
    student_assessment: DataFrame,
) -> DataFrame:
    """Return enrollments with full-term scores and engagement for exploratory analysis."""
    dated_submissions = submissions.with_due_dates(student_assessment, assessments)
    return join_activity_totals(
        student_info,
        submissions.term_submission_totals(dated_submissions),
        clicks.term_click_totals(student_vle),
    ).fillna(0, _TERM_COUNTS)


def activity_features(cutoff: int, leak_free: bool = False) -> list[Column]:
    """Return the twelve activity feature columns at a cutoff, from click and submission totals."""
    return [
        *clicks.click_features(cutoff, leak_free),
        *submissions.submission_features(cutoff, leak_free),
    ]


def _with_early_totals(
    raw: RawTables, cutoffs: Sequence[int], leak_free: bool
) -> DataFrame:
    bitmaps = clicks.build_activity_bitmaps(
        raw.student_vle, raw.vle, cutoffs, packed=True
    )
    dated_submissions = submissions.with_due_dates(
        raw.student_assessment, raw.assessments
    )
    return join_activity_totals(
        raw.student_info,
        clicks.click_totals(bitmaps, cutoffs),
        submissions.submission_totals(dated_submissions, cutoffs, leak_free),
    )


def early_features(
    raw: RawTables, cutoff: int = EARLY_CUTOFF, *, leak_free: bool = False
) -> DataFrame:
    """Build the feature table: label, demographics, and activity up to and including the cutoff.

    ``leak_free`` selects the corrected definitions, which exclude post-cutoff data, include all
    early submissions and treat students who never logged in as inactive.
    """
    totals = _with_early_totals(raw, [cutoff], leak_free)
    return totals.select(*ENROLLMENT_COLUMNS, *activity_features(cutoff, leak_free))


def feature_snapshots(
    raw: RawTables, cutoffs: Sequence[int] = WEEKLY_CUTOFFS, *, leak_free: bool = False
) -> DataFrame:
    """Build ``early_features`` for each cutoff (``window_day``) in one scan of the click log."""
    snapshots = (
        struct(lit(day).alias("window_day"), *activity_features(day, leak_free))
        for day in cutoffs
    )
    totals = _with_early_totals(raw, cutoffs, leak_free)
    return totals.select(*ENROLLMENT_COLUMNS, inline(array(*snapshots)))


def defined_features(raw: RawTables, definition: FeatureDefinition) -> DataFrame:
    """Build ``early_features`` according to a model's feature definition."""
    return early_features(raw, definition.cutoff, leak_free=definition.leak_free)


def weekly_snapshots(raw: RawTables, definition: FeatureDefinition) -> DataFrame:
    """Build ``feature_snapshots`` for each week up to the definition's cutoff."""
    return feature_snapshots(
        raw, definition.weekly_cutoffs, leak_free=definition.leak_free
    )


def term_and_early_measures(raw: RawTables, cutoff: int = EARLY_CUTOFF) -> DataFrame:
    """Compute full-term and early features, except unique resources, scanning each table once."""
    dated_submissions = submissions.with_due_dates(
        raw.student_assessment, raw.assessments
    )
    totals = join_activity_totals(
        raw.student_info,
        clicks.term_and_early_totals(raw.student_vle, raw.vle, cutoff),
        submissions.term_and_early_totals(dated_submissions, cutoff),
    )
    measures = totals.select(
        *KEY, LABEL, "mean_score", *_TERM_COUNTS, *activity_features(cutoff)
    )
    return measures.fillna(0, _TERM_COUNTS).drop("early_unique_resources")


def clicks_and_scores(
    student_info: DataFrame,
    student_vle: DataFrame,
    assessments: DataFrame,
    student_assessment: DataFrame,
    cutoff: int = EARLY_CUTOFF,
) -> DataFrame:
    """Compute the clicks and mean scores of ``term_table`` and ``early_features`` in one pass."""
    click_totals = student_vle.groupBy(*KEY).agg(
        F.sum("sum_click").alias("total_clicks"),
        F.sum(when(col("date") <= cutoff, col("sum_click"))).alias("early_clicks"),
    )
    mean_scores = (
        submissions.with_due_dates(student_assessment, assessments)
        .groupBy(*KEY)
        .agg(
            avg("score").alias("mean_score"),
            avg(when(col("due_day") <= cutoff, col("score"))).alias("early_mean_score"),
        )
    )
    return join_activity_totals(student_info, click_totals, mean_scores).fillna(
        0, ["total_clicks", "early_clicks"]
    )


def filter_earlier_presentations(enrollments: DataFrame) -> DataFrame:
    """Exclude the latest presentation, leaving the historical rows for fitting statistics."""
    latest_presentation = enrollments.agg(F.max("code_presentation")).scalar()
    return enrollments.filter(col("code_presentation") < latest_presentation)
