"""Classify learner comments and publish the accessibility tracker."""

import logging

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from cohortlens.execution import repartition_if_small
from cohortlens.jobs.workspace import CLASSIFIED_FEEDBACK, WEEKLY_FLAGS, Workspace
from cohortlens.operators import evaluation, feedback, zero_shot
from cohortlens.sources import storage
from cohortlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Errors from a scorer's Python code or expression. Cluster and storage failures raise other types.
SCORER_ERRORS = (
    errors.PythonException,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.NumberFormatException,
    errors.SparkRuntimeException,
)


def _try_classify_hybrid(
    comments: DataFrame, scorer: zero_shot.Scorer
) -> DataFrame | None:
    """Classify comments, or return None if the scorer raises or runs but yields no finite score."""
    try:
        classified = storage.materialize(feedback.classify_hybrid(comments, scorer))
    except SCORER_ERRORS as error:
        log.warning("the scorer failed, so keyword rules decide alone: %s", error)
        return None
    methods = {
        row.classification_method
        for row in feedback.method_counts(classified).collect()
    }
    if feedback.UNSURE in methods and feedback.BY_SCORER not in methods:
        low_confidence = classified.filter(
            col("classification_method") == feedback.UNSURE
        )
        if (
            zero_shot.classify(low_confidence, scorer)
            .dropna(subset="confidence_score")
            .isEmpty()
        ):
            log.warning(
                "the scorer gave no finite answer, so keyword rules decide alone"
            )
            return None
    return classified


def _classify_comments(
    comments: DataFrame, scorer: zero_shot.Scorer | None
) -> DataFrame:
    comments = repartition_if_small(comments, "feedback_id")
    hybrid_result = _try_classify_hybrid(comments, scorer) if scorer else None
    return (
        feedback.classify_by_keywords(comments)
        if hybrid_result is None
        else hybrid_result
    )


def classify_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scorer: zero_shot.Scorer | None = None,
) -> DataFrame:
    """Publish classified comments, flags per course and week, and counts per method.

    Falls back to keyword rules if the scorer is missing or fails. An individual comment that the
    scorer returns no score for is treated as low confidence.
    """
    workspace = Workspace(spark, output_dir)
    classified = _classify_comments(read_table(spark, input_dir, "feedback"), scorer)
    published = workspace.publish(CLASSIFIED_FEEDBACK, classified)
    workspace.publish_all(
        {
            WEEKLY_FLAGS: feedback.accessibility_by_course_week(published),
            "classification_methods": feedback.method_counts(published),
        }
    )
    return published


def validate_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scorer: zero_shot.Scorer | None = None,
) -> DataFrame:
    """Publish how well hand-labelled comments are classified, and how many each method decided.

    The report has one ``scope`` for all of them and one for each method.
    """
    labelled = read_table(spark, input_dir, "feedback").dropna(subset="true_label")
    classified = _classify_comments(labelled, scorer)
    scopes = explode(array(lit("all"), "classification_method"))
    report = evaluation.classification_report(
        classified.withColumn("scope", scopes),
        "true_label",
        "predicted_category",
        ["scope"],
    )
    tables = {
        "validation_report": report,
        "validation_methods": feedback.method_counts(classified),
    }
    return Workspace(spark, output_dir).publish_all(tables)["validation_report"]
