"""Outreach queries for advisors: highest-risk enrollments and individual student lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
)

from cohortlens.execution import get_parallelism
from cohortlens.functions.risk import display_risk_tier
from cohortlens.models.base import RiskModel
from cohortlens.models.trees import TreeModel
from cohortlens.operators import explanations
from cohortlens.operators.ordering import top_rows, top_rows_per_group
from cohortlens.sources import storage
from cohortlens.spec import KEY, RISK

DEFAULT_SHORTLIST_SIZE = 10
POOL_SIZE = 300
WILDCARD_LABEL = "(any)"

OUTREACH_COLUMNS = (*KEY, "final_result", RISK, "risk_tier")


def top_risk_enrollments(
    scored: DataFrame, n: int = DEFAULT_SHORTLIST_SIZE
) -> DataFrame:
    """Return the ``n`` highest-risk enrollments, regardless of tier."""
    return top_rows(
        scored.select(*OUTREACH_COLUMNS), [desc(RISK), *KEY], n, "risk_rank"
    )


def outreach_pools(scored: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    """Return the ``n`` highest-risk enrollments per module and tier, with '(any)' for either.

    The top rows of a wildcard pool are also in the top ``n`` of their own module and tier, so only
    those candidates are re-ranked.
    """
    order = [desc(RISK), *KEY]
    pool_cols = ["pool_module", "pool_tier"]
    enrollments = scored.select(*OUTREACH_COLUMNS)
    candidates = (
        top_rows_per_group(
            enrollments, ["code_module", "risk_tier"], order, n, "risk_rank"
        )
        .withColumn("pool_module", explode(array("code_module", lit(WILDCARD_LABEL))))
        .withColumn("pool_tier", explode(array("risk_tier", lit(WILDCARD_LABEL))))
    )
    ranked = top_rows_per_group(candidates, pool_cols, order, n, "risk_rank")
    return ranked.select(*pool_cols, "risk_rank", *OUTREACH_COLUMNS)


def _matches_filters(module: Column, presentation: Column) -> Column:
    """Build a predicate on module and presentation, where a null filter matches any value."""
    in_module = module.isNull() | (module == col("code_module"))
    return in_module & (
        presentation.isNull() | (presentation == col("code_presentation"))
    )


def find_student(
    df: DataFrame,
    student_id: int,
    module: str | None = None,
    presentation: str | None = None,
) -> DataFrame:
    """Return a student's enrollments, optionally filtered by module or presentation."""
    filters = _matches_filters(lit(module), lit(presentation))
    return df.filter((col("id_student") == student_id) & filters)


def process_requests(
    requests: DataFrame,
    enrollments: DataFrame,
    handler: Callable[[DataFrame], DataFrame],
    param_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``handler`` to the matching enrollments and return the results per ``request_id``.

    A request specifies a student, an optional module and presentation, and the ``param_cols``,
    which are passed to ``handler`` as columns. An unmatched request yields a single row of nulls.

    Identical requests are deduplicated and processed once. The join back to requests is salted,
    with results replicated only to the salts in use, so a hot key, such as one student in a third
    of all requests, does not overload a task.
    """
    salt = pmod(F.hash("request_id"), lit(get_parallelism(requests.sparkSession)))
    request_key = struct(*KEY, *param_cols)
    salted_requests = requests.select(
        "request_id", request_key.alias("_ask"), salt.alias("_salt")
    )
    unique_requests = salted_requests.groupBy("_ask").agg(
        collect_set("_salt").alias("_salts")
    )
    same_student = col("id_student") == col("_ask.id_student")
    filters = _matches_filters(col("_ask.code_module"), col("_ask.code_presentation"))
    matches = enrollments.join(unique_requests, same_student & filters)
    results = handler(matches.select("*", *(f"_ask.{name}" for name in param_cols)))
    salted_results = results.withColumn("_salt", explode("_salts"))
    return salted_requests.join(salted_results, ["_ask", "_salt"], "left").drop(
        "_ask", "_salt", "_salts"
    )


def with_risk_and_drivers(
    features: DataFrame,
    model: RiskModel,
    n_drivers: int = explanations.DRIVERS_PER_ENROLLMENT,
    scoring_model: RiskModel | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Add each enrollment's risk score, tier and top ``drivers`` (null for non-tree models).

    If given, ``scoring_model`` (e.g. a calibrated ``model``) replaces ``model`` for scoring only.
    """
    if isinstance(model, TreeModel):
        explained = explanations.explain(features, model, expected_rows)
        df = explanations.with_drivers(explained, model, n_drivers)
    else:
        df = features.withColumn("drivers", lit(None).cast(explanations.DRIVERS_SCHEMA))
    return (
        (scoring_model or model)
        .transform(df)
        .withColumn("risk_tier", display_risk_tier(col(RISK)))
    )


def look_up_students(
    requests: DataFrame,
    features: DataFrame,
    model: RiskModel,
    n_drivers: int = explanations.DRIVERS_PER_ENROLLMENT,
    scoring_model: RiskModel | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return results (one row per request, enrollment and driver) and the unmatched requests."""

    def score_matches(matches: DataFrame) -> DataFrame:
        return with_risk_and_drivers(
            matches, model, n_drivers, scoring_model, requests.count()
        )

    keep_cols = ["request_id", *OUTREACH_COLUMNS]
    results = process_requests(requests, features, score_matches).select(
        *keep_cols, "drivers"
    )
    results = storage.materialize(results)
    is_matched = isnotnull("id_student")
    unmatched = requests.join(results.filter(~is_matched), "request_id", "left_semi")
    return (
        explanations.explode_drivers(results.filter(is_matched), keep_cols),
        unmatched,
    )
