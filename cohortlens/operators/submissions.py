"""Performance features from assessment submissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cohortlens.functions.risk import as_flag
from cohortlens.operators.joins import join_lookup
from cohortlens.spec import KEY


def with_due_dates(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Enrich submissions with their module, presentation, due day and late flag.

    Submissions to unknown assessments are dropped. A submission is not flagged late if its
    submission day or due day is null.
    """
    submissions = student_assessment.select(
        "id_assessment", "id_student", "date_submitted", "score"
    )
    schedule = assessments.select(
        "id_assessment",
        "code_module",
        "code_presentation",
        col("date").alias("due_day"),
    )
    late_flag = as_flag(col("date_submitted") > col("due_day"))
    return join_lookup(submissions, schedule, "id_assessment").select(
        "id_assessment",
        *KEY,
        "date_submitted",
        "score",
        "due_day",
        late_flag.alias("late"),
    )


def _term_aggregates() -> list[Column]:
    return [
        avg("score").alias("mean_score"),
        count("score").alias("n_assessments"),
        F.sum("late").alias("late_submission_count"),
        avg("date_submitted").alias("avg_days_to_submit"),
    ]


def _early_aggregates(cutoff: int, leak_free: bool = False) -> list[Column]:
    submitted_day = col("date_submitted")
    due_day = col("due_day")
    score = col("score")
    effective_day = greatest(due_day, submitted_day) if leak_free else due_day
    is_due = due_day.isNotNull() & (effective_day <= cutoff)
    is_submitted = submitted_day <= cutoff
    due_score = when(is_due, score)
    submitted_score = when(is_submitted, score)
    return [
        count_if(is_due).alias(f"due_by{cutoff}"),
        count(due_score).alias(f"due_marks_by{cutoff}"),
        F.sum(due_score).alias(f"due_points_by{cutoff}"),
        F.sum(when(is_due, col("late"))).alias(f"late_by{cutoff}"),
        count(submitted_score).alias(f"sent_marks_by{cutoff}"),
        F.sum(submitted_score).alias(f"sent_points_by{cutoff}"),
    ]


def term_submission_totals(submissions: DataFrame) -> DataFrame:
    """Aggregate ``with_due_dates`` output per enrollment over the full term. Supports streaming."""
    return submissions.groupBy(*KEY).agg(*_term_aggregates())


def submission_totals(
    submissions: DataFrame, cutoffs: Sequence[int], leak_free: bool = False
) -> DataFrame:
    """Compute per-enrollment sums and counts of the work due and the work submitted by each cutoff.

    By default work counts as due even if submitted after the cutoff; ``leak_free`` excludes it.
    Partial aggregates over disjoint sets of submissions can be combined with ``merge_totals``.
    """
    available_from = (
        col("date_submitted") if leak_free else least("due_day", "date_submitted")
    )
    agg_exprs = [
        expr for cutoff in cutoffs for expr in _early_aggregates(cutoff, leak_free)
    ]
    return (
        submissions.filter(available_from <= max(cutoffs)).groupBy(*KEY).agg(*agg_exprs)
    )


def term_and_early_totals(submissions: DataFrame, cutoff: int) -> DataFrame:
    """Compute the ``term_submission_totals`` and ``submission_totals`` columns in one pass."""
    return submissions.groupBy(*KEY).agg(
        *_term_aggregates(), *_early_aggregates(cutoff)
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial ``submission_totals`` results per enrollment."""
    measures = [column for column in totals.columns if column not in KEY]
    return totals.groupBy(*KEY).agg(
        *(F.sum(column).alias(column) for column in measures)
    )


def submission_features(cutoff: int, leak_free: bool = False) -> list[Column]:
    """Build the five submission features at a cutoff from totals (null if nothing was submitted).

    By default early submissions are only included for enrollments that also have work due by the
    cutoff, which is what saved models were trained on. With ``leak_free`` they are always included.
    """
    suffix = f"_by{cutoff}"
    include_submitted = lit(True) if leak_free else col(f"due{suffix}") > 0
    n_submitted_scores = when(include_submitted, col(f"sent_marks{suffix}"))
    return [
        try_divide(f"due_points{suffix}", f"due_marks{suffix}").alias(
            "early_mean_score"
        ),
        zeroifnull(f"due_marks{suffix}").alias("early_n_assessments"),
        zeroifnull(f"late{suffix}").alias("early_late_count"),
        zeroifnull(n_submitted_scores).alias("early_submissions"),
        try_divide(f"sent_points{suffix}", n_submitted_scores).alias(
            "early_submit_mean_score"
        ),
    ]
