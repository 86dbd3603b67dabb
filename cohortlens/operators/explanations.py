"""SHAP explanations of enrollment risk scores for tree models.

Each enrollment's SHAP values stay in one array until they need to be exploded, so selecting its
top drivers requires no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    desc,
    get,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    translate,
    zeroifnull,
)

from cohortlens.execution import get_parallelism
from cohortlens.functions.risk import effect_direction
from cohortlens.functions.text import string_array, title_case
from cohortlens.models.trees import TreeModel
from cohortlens.operators.ordering import rank_summary
from cohortlens.sources import storage
from cohortlens.spec import KEY

DRIVERS_SCHEMA = "array<struct<shap_value: double, feature: string>>"
DRIVERS_PER_ENROLLMENT = 6
FEATURES_PER_CHART = 15

# Building the model's tree paths costs each task about as much as explaining this many rows.
MIN_ROWS_PER_TASK = 250

# Rows in a task share much of their computation; the savings grow up to about this many rows.
FULL_TASK_ROWS = 40_000


def explain(
    features: DataFrame, model: TreeModel, expected_rows: int | None = None
) -> DataFrame:
    """Add the ``feature_values`` and ``shap_values`` arrays, in the model's feature order.

    Explaining a row costs far more than shuffling it, so rows are first repartitioned across all
    task slots. If given, ``expected_rows`` caps the task count: at most one task per core until
    each reaches ``FULL_TASK_ROWS``, and fewer for small inputs.
    """
    if not isinstance(model, TreeModel):
        raise ValueError(f"only trees can be explained, not a {type(model).__name__}")
    n_tasks = get_parallelism(features.sparkSession)
    if expected_rows:
        n_cores = features.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(expected_rows / (n_cores * FULL_TASK_ROWS))
        n_tasks = min(
            n_tasks, n_waves * n_cores, math.ceil(expected_rows / MIN_ROWS_PER_TASK)
        )
    return features.repartition(n_tasks, *KEY).withColumns(
        {
            "feature_values": model.encoding.values(),
            "shap_values": model.shapley_values(),
        }
    )


def explode_contributions(
    explained: DataFrame, model: TreeModel, keep_cols: Sequence[str] = KEY
) -> DataFrame:
    """Return one row per input row and ``feature``, with ``feature_value`` and ``shap_value``."""
    # The outer variant avoids Spark's inferred empty-array filter, which would compute SHAP twice.
    exploded = explained.select(
        "*", posexplode_outer("shap_values").alias("_no", "shap_value")
    )
    return exploded.select(
        *keep_cols,
        get(string_array(model.encoding.names), "_no").alias("feature"),
        get("feature_values", "_no").alias("feature_value"),
        "shap_value",
    )


def with_drivers(explained: DataFrame, model: TreeModel, n: int) -> DataFrame:
    """Add ``drivers``: the top ``n`` (``shap_value``, ``feature``) structs by absolute SHAP value.

    Ties are broken by feature name.
    """
    entries = arrays_zip(
        transform("shap_values", lambda value: -F.abs(value)).alias("weakness"),
        string_array(model.encoding.names).alias("feature"),
        col("shap_values").alias("shap_value"),
    )

    def to_driver(entry: Column) -> Column:
        return struct(
            entry.shap_value.alias("shap_value"), entry.feature.alias("feature")
        )

    return explained.withColumn(
        "drivers", transform(F.slice(sort_array(entries), 1, n), to_driver)
    )


def explode_drivers(
    df: DataFrame, keep_cols: Sequence[str], rank_col: str = "driver_rank"
) -> DataFrame:
    """Explode ``drivers`` into one row per driver, with a 1-based rank and a direction label.

    Rows without drivers are kept with rank 0.
    """
    return df.select(
        *keep_cols, posexplode_outer("drivers").alias("_no", "_pair")
    ).select(
        *keep_cols,
        zeroifnull(col("_no") + 1).alias(rank_col),
        "_pair.feature",
        "_pair.shap_value",
        effect_direction(col("_pair.shap_value")).alias("direction"),
    )


def top_drivers(
    explained: DataFrame, model: TreeModel, n: int = DRIVERS_PER_ENROLLMENT
) -> DataFrame:
    """Return each enrollment's top ``n`` features by absolute SHAP value."""
    return explode_drivers(with_drivers(explained, model, n), KEY)


def compute_feature_importance(
    explained: DataFrame, model: TreeModel, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, mean absolute SHAP, mean SHAP and rank per group and feature."""
    return (
        explode_contributions(explained, model, by)
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("n"),
            avg(F.abs("shap_value")).alias("mean_abs_shap"),
            avg("shap_value").alias("mean_shap"),
        )
        .withColumn(
            "driver_rank", rank_summary(desc("mean_abs_shap"), "feature", by=by)
        )
    )


def rank_drivers(explained: DataFrame, model: TreeModel) -> DataFrame:
    """Rank all features by descending importance and add display labels for dashboards."""
    label = title_case(translate("feature", "_", " ")).alias("feature_label")
    return compute_feature_importance(explained, model).select(
        "driver_rank", "feature", label, "mean_abs_shap"
    )


def shap_summary_points(
    explained: DataFrame, model: TreeModel, n: int = FEATURES_PER_CHART
) -> DataFrame:
    """Return each enrollment's feature and SHAP values for the cohort's top ``n`` features."""
    materialized = storage.materialize(
        explained.select(*KEY, "feature_values", "shap_values")
    )
    top_features = compute_feature_importance(materialized, model).filter(
        col("driver_rank") <= n
    )
    return (
        explode_contributions(materialized, model)
        .join(broadcast(top_features), "feature")
        .select(*KEY, "feature", "driver_rank", "feature_value", "shap_value")
    )
