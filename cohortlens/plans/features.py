"""Feature tables with one row per enrollment or submission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.jobs import preparation
from cohortlens.jobs.late_rows import FeatureStore
from cohortlens.operators import clicks, features, submissions
from cohortlens.plans import inputs
from cohortlens.sources.schemas import ACTIVITY_FEATURES
from cohortlens.sources.tables import read_raw_tables, read_table, read_tables
from cohortlens.spec import EARLY_CUTOFF, KEY, LABEL

# The initial load runs the day after the cutoff. Late-arriving rows are merged on day 35, and a
# final load picks up the rest.
FIRST_LOAD_DAY = EARLY_CUTOFF + 1
LATE_LOAD_DAYS = (35, 2**31 - 1)


def build_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per enrollment with its label and full-term scores and engagement."""
    return preparation.build_term_table(
        spark, data_dir, inputs.create_output_folder(spark)
    )


def build_early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's label, demographics and activity in the first three weeks."""
    return preparation.build_early_features(
        spark, data_dir, inputs.create_output_folder(spark)
    )


def early_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-21 activity features using definitions that avoid data leakage."""
    features_df = features.early_features(
        read_raw_tables(spark, data_dir), leak_free=True
    )
    return features_df.select(*KEY, LABEL, *ACTIVITY_FEATURES)


def weekly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative activity features at the end of weeks one, two and three."""
    snapshots = features.feature_snapshots(read_raw_tables(spark, data_dir))
    return snapshots.select(*KEY, "window_day", LABEL, *ACTIVITY_FEATURES)


def submissions_with_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions to known assessments, enriched with course run, due day and late flag."""
    tables = read_tables(spark, data_dir, "student_assessment", "assessments")
    return submissions.with_due_dates(*tables)


def assessment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate full-term scores and late submissions, including students with no enrollment."""
    return submissions.term_submission_totals(
        submissions_with_due_dates(spark, data_dir)
    )


def vle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate full-term clicks and active days, including students with no enrollment."""
    return clicks.term_click_totals(read_table(spark, data_dir, "student_vle"))


def upsert_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two late-arriving batches and return day-21 features with three pre-upsert counts."""
    raw_tables = read_raw_tables(spark, data_dir)
    store = FeatureStore(spark, inputs.create_output_folder(spark))
    store.catch_up(raw_tables, FIRST_LOAD_DAY)
    initial_counts = store.read().select(
        *KEY,
        col("early_clicks").alias("clicks_before"),
        col("early_active_days").alias("active_days_before"),
        col("early_submissions").alias("submissions_before"),
    )
    for load_day in LATE_LOAD_DAYS:
        store.catch_up(raw_tables, load_day)
    return store.read().select(*KEY, *ACTIVITY_FEATURES).join(initial_counts, list(KEY))
