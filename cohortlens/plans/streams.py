"""Queries that run the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.inputs import create_output_folder
from cohortlens.streaming import jobs
from cohortlens.streaming.sources import replay_table


def stream_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full click log and return the early click features."""
    output_dir = create_output_folder(spark)
    landing_dir, batch_size = replay_table(spark, data_dir, "student_vle", output_dir)
    return jobs.follow_clicks(spark, landing_dir, data_dir, output_dir, batch_size)


def stream_submission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all submissions and return full-term scores and late submission counts."""
    output_dir = create_output_folder(spark)
    landing_dir, batch_size = replay_table(
        spark, data_dir, "student_assessment", output_dir
    )
    return jobs.follow_submissions(spark, landing_dir, data_dir, output_dir, batch_size)


def stream_accessibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all comments and return accessibility flags per course and week."""
    output_dir = create_output_folder(spark)
    landing_dir, batch_size = replay_table(spark, data_dir, "feedback", output_dir)
    return jobs.follow_comments(spark, landing_dir, output_dir, batch_size)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log and return each enrollment's risk score from the deployed model."""
    output_dir = create_output_folder(spark)
    landing_dir, batch_size = replay_table(spark, data_dir, "student_vle", output_dir)
    return jobs.follow_risk(spark, landing_dir, data_dir, output_dir, batch_size)
