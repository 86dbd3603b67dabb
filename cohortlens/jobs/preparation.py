"""Build and publish the per-enrollment term table and early feature table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cohortlens.jobs.workspace import EARLY_FEATURES, TERM_TABLE, Workspace
from cohortlens.operators import features
from cohortlens.sources.tables import read_raw_tables, read_term_tables
from cohortlens.spec import EARLY_CUTOFF


def build_term_table(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the full-term table and check that its row count matches the enrollment count."""
    tables = read_term_tables(spark, input_dir)
    observation = Observation()
    df = features.term_table(*tables).observe(observation, count("*").alias("rows"))
    published = Workspace(spark, output_dir).publish(TERM_TABLE, df)
    n_rows = observation.get["rows"]
    n_enrollments = tables.student_info.count()
    if n_rows != n_enrollments:
        raise ValueError(
            f"{TERM_TABLE} has {n_rows:,} rows for {n_enrollments:,} enrollments"
        )
    return published


def build_early_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: int = EARLY_CUTOFF,
    leak_free: bool = False,
) -> DataFrame:
    """Publish the feature table computed from activity up to the cutoff day."""
    df = features.early_features(
        read_raw_tables(spark, input_dir), cutoff, leak_free=leak_free
    )
    workspace = Workspace(spark, output_dir)
    return workspace.publish(EARLY_FEATURES, df, cutoff=cutoff, leak_free=leak_free)
