"""Shared corpus helpers for word tokenization and avoiding temporary column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, size, struct

from cohortlens.sources import storage, tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``input_dir``."""
    path = tables.table_path(input_dir, name)
    storage.require_path(spark, path, f"table {name}")
    return spark.read.parquet(path)


def words(text_col: str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text_col, lit("")), lit(WORD_PATTERN), 0)


def word_count(text_col: str) -> Column:
    """Return the number of words in each text as a long."""
    return size(words(text_col)).cast("long")


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unnest_columns(nested_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    replaced_cols = {name.lower() for name in nested_df.select(*result_cols).columns}
    retained_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in retained_cols), *result_cols
    )
