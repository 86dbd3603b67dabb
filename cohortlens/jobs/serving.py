"""Serve advisor-facing tables from saved features without reading the raw tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, zeroifnull

from cohortlens.execution import run_concurrently
from cohortlens.jobs.scoring import load_features_and_model
from cohortlens.jobs.workspace import Workspace
from cohortlens.models.store import DEPLOYED
from cohortlens.operators import fairness, outreach, what_if
from cohortlens.operators.scoring import score
from cohortlens.sources.tables import read_table

SERVED_TABLES = (
    "explain_requested_students",
    "top_risk_students",
    "fairness_audit",
    "what_if_scores",
    "what_if_drivers",
)


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Sum absolute values per numeric column to reconcile imports. Bigints are taken mod 1000."""

    def control_total(column: str, dtype: str) -> Column:
        value = pmod(column, lit(1000)) if dtype == "bigint" else col(column)
        return zeroifnull(F.sum(F.abs(value.cast("double")))).alias(column)

    numeric_cols = {
        column: dtype
        for column, dtype in df.dtypes
        if dtype in ("int", "bigint", "double")
    }
    return (
        df.agg(
            count("*").alias("n_rows"),
            *(control_total(*column) for column in numeric_cols.items()),
        )
        .unpivot("n_rows", list(numeric_cols), "column_name", "control_total")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "n_rows",
            "control_total",
        )
    )


def serve(
    spark: SparkSession,
    features_dir: str,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = SERVED_TABLES,
    model_name: str = DEPLOYED,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish lookups, the high-risk list, the audit and scenarios, and return control totals.

    Only the ``advisor_requests`` and ``scenarios`` tables are read from the input directory, and
    only if one of the requested ``tables`` needs them.
    """
    if not tables or not set(tables) <= set(SERVED_TABLES):
        raise ValueError(f"the tables must be some of {', '.join(SERVED_TABLES)}")
    features, model = load_features_and_model(
        spark, input_dir, model_name, model_dir, features_dir
    )
    read_requests = partial(read_table, spark, input_dir, "advisor_requests")
    read_scenarios = partial(read_table, spark, input_dir, "scenarios")
    builders = {
        "explain_requested_students": lambda: outreach.look_up_students(
            read_requests(), features, model
        )[0],
        "top_risk_students": lambda: outreach.top_risk_enrollments(
            score(features, model)
        ),
        "fairness_audit": lambda: fairness.compute_metric_gaps(
            fairness.group_metrics(score(features, model))
        ),
        "what_if_scores": lambda: what_if.rescore(features, read_scenarios(), model),
        "what_if_drivers": lambda: what_if.drivers_after(
            read_requests(), features, read_scenarios(), model
        ),
    }

    def publish(name: str) -> DataFrame:
        return _compute_control_totals(
            name, Workspace(spark, output_dir).publish(name, builders[name]())
        )

    writes = [partial(publish, name) for name in dict.fromkeys(tables)]
    return reduce(DataFrame.unionByName, run_concurrently(spark, writes))
