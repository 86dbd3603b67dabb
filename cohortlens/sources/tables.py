"""Read and write the input tables, each stored as ``<folder>/<name>.parquet``."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import run_concurrently
from cohortlens.sources import schemas, storage


class RawTables(NamedTuple):
    """The five raw tables exported from the learning platform."""

    student_info: DataFrame
    student_vle: DataFrame
    vle: DataFrame
    assessments: DataFrame
    student_assessment: DataFrame


class TermTables(NamedTuple):
    """The raw tables needed for whole-term aggregates: all except the resource catalog."""

    student_info: DataFrame
    student_vle: DataFrame
    assessments: DataFrame
    student_assessment: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return storage.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, checking that it exists and conforming it to its declared schema."""
    path = table_path(folder, name)
    storage.require_path(spark, path, f"table {name}")
    return schemas.conform_to_schema(
        spark.read.parquet(path), schemas.INPUT_TABLES[name], f"table {name}"
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read the raw tables needed to build the features."""
    return RawTables(*read_tables(spark, folder, *RawTables._fields))


def read_term_tables(spark: SparkSession, folder: str) -> TermTables:
    """Read the raw tables needed to build the whole-term table."""
    return TermTables(*read_tables(spark, folder, *TermTables._fields))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite an input table and return a DataFrame that reads it back."""
    conformed_df = schemas.conform_to_schema(
        df, schemas.INPUT_TABLES[name], f"table {name}"
    )
    return storage.write_parquet(conformed_df, table_path(folder, name))
