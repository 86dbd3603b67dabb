"""Data ingestion and data quality queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import run_concurrently
from cohortlens.jobs import click_ingest, raw_load
from cohortlens.operators import quality
from cohortlens.plans import inputs
from cohortlens.sources import schemas, storage
from cohortlens.sources.csv_files import read_csv, write_csv
from cohortlens.sources.tables import read_raw_tables, read_table


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV, reload them, and profile every loaded column."""
    raw_dir = inputs.create_output_folder(spark)
    table_dir = inputs.create_output_folder(spark)
    export_tasks = [
        partial(write_csv, table, raw_load.resolve_export_path(spark, raw_dir, name))
        for name, table in read_raw_tables(spark, data_dir)._asdict().items()
    ]
    run_concurrently(spark, export_tasks)
    return raw_load.load_raw_tables(spark, raw_dir, table_dir)


def feedback_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the comments through CSV. The only change is that empty strings become null."""
    path = storage.join(inputs.create_output_folder(spark), "feedback.csv")
    write_csv(read_table(spark, data_dir, "feedback"), path)
    return read_csv(spark, path, schemas.FEEDBACK)


def ingest_click_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click export files and return each line's parsed values or error."""
    return click_ingest.ingest_click_exports(
        spark, data_dir, inputs.create_output_folder(spark)
    )


def raw_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that the feature joins would drop, duplicate or mislabel."""
    return quality.integrity_report(read_raw_tables(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns with missing values, most missing first within each table."""
    return quality.profile_missing_values(read_raw_tables(spark, data_dir)._asdict())


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw table."""
    return quality.table_shapes(read_raw_tables(spark, data_dir)._asdict())
