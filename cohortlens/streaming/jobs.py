"""Scheduled tracker jobs. Each processes the new files in a landing directory and then stops."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.models.store import DEPLOYED, load_model
from cohortlens.sources.tables import RawTables, read_table, read_tables
from cohortlens.streaming import trackers
from cohortlens.streaming.sources import read_stream


def follow_clicks(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the early click features from new click files and return them."""
    click_stream = read_stream(spark, landing_dir, "student_vle", files_per_batch)
    vle = read_table(spark, input_dir, "vle")
    return trackers.track_click_features(click_stream, vle, output_dir).result()


def follow_submissions(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update scores and late submission counts from new submission files and return them."""
    submission_stream = read_stream(
        spark, landing_dir, "student_assessment", files_per_batch
    )
    assessments = read_table(spark, input_dir, "assessments")
    return trackers.track_submission_totals(
        submission_stream, assessments, output_dir
    ).result()


def follow_comments(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify the comments in new files and return the accessibility flags per course and week."""
    comment_stream = read_stream(spark, landing_dir, "feedback", files_per_batch)
    return trackers.track_accessibility(comment_stream, output_dir).result()


def follow_risk(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore the enrollments with early clicks in new files and return all risk scores."""
    model = load_model(spark, model_dir or input_dir, model_name)
    static_names = [name for name in RawTables._fields if name != "student_vle"]
    raw = RawTables(
        student_vle=read_stream(spark, landing_dir, "student_vle", files_per_batch),
        **dict(zip(static_names, read_tables(spark, input_dir, *static_names))),
    )
    return trackers.track_risk(raw, model, output_dir).result()
