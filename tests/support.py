"""Helpers for building small test tables, and NumPy reference implementations of metrics."""

import contextlib
import io
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import INPUT_TABLES, Schema
from cohortlens.sources.tables import RawTables

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
DEFAULT_PRESENTATION = {"code_module": "ALG101", "code_presentation": "2023A"}


def make_arrow_table(schema: Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame using the given schema or the schema of the named input table."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_tables(spark: SparkSession, **rows_by_table: list) -> RawTables:
    return RawTables(
        *(
            make_df(spark, name, rows_by_table.get(name, []))
            for name in RawTables._fields
        )
    )


def scores(spark: SparkSession, labels: Iterable, probabilities: Iterable) -> DataFrame:
    rows = zip(map(int, labels), map(float, probabilities))
    return make_df(spark, {"at_risk": "int", "risk_probability": "double"}, rows)


def make_enrollment(student_id: int, **columns) -> dict:
    return {**DEFAULT_PRESENTATION, "id_student": student_id, **columns}


def click(student_id: int, day, clicks=1, site=1, load_day=0, **overrides) -> dict:
    return make_enrollment(
        student_id,
        id_site=site,
        date=day,
        sum_click=clicks,
        load_day=load_day,
        **overrides,
    )


def make_assessment(assessment_id: int, due_day: int | None) -> dict:
    return {**DEFAULT_PRESENTATION, "id_assessment": assessment_id, "date": due_day}


def make_submission(
    student_id: int, assessment_id: int, submitted_day, score, load_day=0
) -> tuple:
    return assessment_id, student_id, submitted_day, score, load_day


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_student(df: DataFrame) -> dict:
    return {row.id_student: row for row in df.collect()}


def published(spark: SparkSession, folder: str, name: str) -> pd.DataFrame:
    """Read a published CSV table into pandas as a downstream consumer would."""
    reader = spark.read.options(
        header=True, inferSchema=True, multiLine=True, escape='"'
    )
    return reader.csv(f"{folder}/{name}").toPandas()


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def roc_auc(y_true, y_score) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    y_true = np.asarray(y_true)
    y_score = np.asarray(y_score)
    return float(
        (np.sign(y_score[y_true == 1][:, None] - y_score[y_true == 0]).mean() + 1) / 2
    )


def average_precision(y_true, y_score) -> float:
    y_true, y_score = np.asarray(y_true), np.asarray(y_score)
    return float(
        np.mean(
            [y_true[y_score >= threshold].mean() for threshold in y_score[y_true == 1]]
        )
    )
