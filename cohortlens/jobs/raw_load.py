"""Load the learning platform's CSV exports into typed Parquet tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.execution import run_concurrently
from cohortlens.operators.quality import profile_columns
from cohortlens.sources import schemas, storage
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import write_table


def resolve_export_path(spark: SparkSession, raw_dir: str, name: str) -> str:
    """A table's export, which may be spelled like ``student_info.csv`` or ``studentInfo.csv``."""
    first_word, *other_words = name.split("_")
    camel_path = storage.join(
        raw_dir, first_word + "".join(map(str.title, other_words)) + ".csv"
    )
    return (
        camel_path
        if storage.exists(spark, camel_path)
        else storage.join(raw_dir, f"{name}.csv")
    )


def load_raw_tables(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    load_day: int | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Overwrite the five raw tables from their CSV exports and return their column profile.

    All headers are validated before any table is overwritten. Pass ``load_day`` for exports that
    have no arrival day column. Files are split across tasks unless the export has multiline
    fields; set ``multiline`` explicitly to skip the scan that detects them.
    """

    def read_export(name: str) -> DataFrame:
        schema = dict(schemas.INPUT_TABLES[name])
        needs_load_day = (
            load_day is not None and schema.pop("load_day", None) is not None
        )
        df = read_csv(
            spark,
            resolve_export_path(spark, raw_dir, name),
            schema,
            multiline=multiline,
        )
        return df.withColumn("load_day", lit(load_day)) if needs_load_day else df

    def write_and_profile(name: str, export_df: DataFrame) -> DataFrame:
        return profile_columns(
            {name: export_df}, lambda df: write_table(df, output_dir, name)
        )

    names = schemas.RAW_TABLES
    exports = run_concurrently(spark, [partial(read_export, name) for name in names])
    writes = [partial(write_and_profile, name, df) for name, df in zip(names, exports)]
    return reduce(DataFrame.unionByName, run_concurrently(spark, writes))


def load_feedback(
    spark: SparkSession, csv_path: str, output_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Overwrite the feedback table from a CSV export of comments and return it."""
    comments = read_csv(spark, csv_path, schemas.FEEDBACK, multiline=multiline)
    return write_table(comments, output_dir, "feedback")
