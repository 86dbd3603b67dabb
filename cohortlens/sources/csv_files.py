"""Read and write CSV for spreadsheets and dashboard tools: UTF-8, header row, doubled quotes."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, length, lit, replace

from cohortlens.sources import schemas, storage

# Multiline CSV files are not splittable (one task reads each file), so cap the output file size.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A Unicode noncharacter that should never occur in the data. It overrides two reader defaults:
# parsing "" as null, and treating a NUL inside quotes as an escape character.
_SENTINEL_CHAR = "\ufdd0"


def _build_csv_reader(
    spark: SparkSession, multiline: bool, keep_empty_text: bool
) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        nullValue=_SENTINEL_CHAR if keep_empty_text else "",
        charToEscapeQuoteEscaping=_SENTINEL_CHAR,
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV folder at ``path`` and return a DataFrame that reads it back.

    Nulls are written as empty fields and empty strings as a pair of quotes, so both round-trip.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        path, "overwrite"
    )
    reader = _build_csv_reader(df.sparkSession, multiline=True, keep_empty_text=True)
    return reader.schema(df.schema).csv(path)


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field, using a splittable text scan."""
    line = col("value")
    quote_count = length(line) - length(replace(line, lit('"')))
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & (quote_count % 2 == 1))
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    *,
    multiline: bool | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, matching the schema's columns by header name.

    Extra columns are ignored. The job fails if a value cannot be parsed as its declared type or
    if headers differ between files. With ``multiline=False``, fields cannot contain line breaks,
    but a large file can be split across tasks. By default, a quick scan of the input detects
    whether multiline parsing is needed.
    """
    storage.require_path(spark, path, "CSV input")
    if multiline is None:
        multiline = _has_quoted_line_break(spark, path)
    reader = _build_csv_reader(spark, multiline, keep_empty_text)
    header = reader.csv(path).columns
    schemas.require_columns(header, schema, f"CSV input {path}")
    file_schema = schemas.ddl({name: schema.get(name, "string") for name in header})
    return reader.csv(path, file_schema, enforceSchema=False, mode="FAILFAST").select(
        *schema
    )
