"""Data quality checks on raw tables: shapes, control totals, nulls and referential integrity."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortlens.execution import Action, run_with_metrics, estimate_num_partitions
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import rank_summary
from cohortlens.sources.tables import RawTables
from cohortlens.spec import KEY, KNOWN_RESULTS

# A click row takes a few bytes in Parquet, but over a hundred in memory during duplicate detection.
LOG_BYTES_PER_TASK = 2 * 1024 * 1024


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _aggregate_to_rows(
    df: DataFrame,
    table_name: str,
    metric_structs: Iterable[Column],
    *shared_aggs: Column,
    during: Action | None = None,
) -> DataFrame:
    """Compute structs of aggregates in one pass over a table and return one row per struct.

    ``shared_aggs`` are computed once and included in every row.
    """
    agg_exprs = *shared_aggs, array(*metric_structs).alias("findings")
    summary = run_with_metrics(during, df, *agg_exprs) if during else df.agg(*agg_exprs)
    rows = summary.select(lit(table_name).alias("table_name"), "*", inline("findings"))
    return rows.drop("findings")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""

    def shape(df: DataFrame) -> Column:
        return struct(
            F.count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns")
        )

    return _union_all(
        _aggregate_to_rows(df, name, [shape(df)]) for name, df in tables.items()
    )


def _control_total(name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.sum(length(name))
    if data_type == "bigint":
        return F.sum(pmod(name, lit(1000)))
    return F.sum(name)


def profile_columns(
    tables: Mapping[str, DataFrame], during: Action | None = None
) -> DataFrame:
    """Return each column's type, row count, null count and control total for load reconciliation.

    The control total sums numeric values, string lengths, or bigint IDs modulo 1,000. If ``during``
    is given, that action runs on each table and metrics are collected from it with no extra scan.
    """

    def profile_column(name: str, data_type: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.count(name).alias("n_values"),
            _control_total(name, data_type).cast("double").alias("control_total"),
        )

    n_rows = F.count("*").alias("n_rows")
    profiles = _union_all(
        _aggregate_to_rows(
            df,
            table_name,
            (profile_column(*column) for column in df.dtypes),
            n_rows,
            during=during,
        )
        for table_name, df in tables.items()
    )
    n_null = (col("n_rows") - col("n_values")).alias("n_null")
    return profiles.select(
        "table_name", "column_name", "data_type", "n_rows", n_null, "control_total"
    )


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and percentage of columns with nulls, ranked within each table."""

    def null_stats(name: str) -> Column:
        n_null = F.count("*") - F.count(name)
        return struct(
            lit(name).alias("column_name"),
            n_null.alias("n_null"),
            try_divide(n_null * 100.0, F.count("*")).alias("pct_null"),
        )

    profiles = _union_all(
        _aggregate_to_rows(df, name, map(null_stats, df.columns))
        for name, df in tables.items()
    )
    rank = rank_summary(desc("n_null"), "column_name", by=["table_name"])
    return profiles.filter(col("n_null") > 0).withColumn("null_rank", rank)


def _summarize_checks(
    groups: DataFrame, table_name: str, **bad_row_counts: Column
) -> DataFrame:
    """Sum each check's bad row counts over pre-aggregated groups of ``n`` source rows each."""
    check_results = (
        struct(
            lit(check).alias("check_name"),
            zeroifnull(F.sum(count)).alias("n_bad"),
            zeroifnull(F.sum("n")).alias("n_rows"),
        )
        for check, count in bad_row_counts.items()
    )
    return _aggregate_to_rows(groups, table_name, check_results)


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("n"))


def _count_distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Return each distinct click row with its count ``n``.

    Most rows are distinct, so they are shuffled without partial aggregation, with the partition
    count scaled to the input size. Partitioning by enrollment and date lets the aggregation run
    within each partition and reduces skew from very active accounts.
    """
    repartitioned = clicks.repartition(
        estimate_num_partitions(clicks, LOG_BYTES_PER_TASK), *KEY, "date"
    )
    return repartitioned.groupBy(clicks.columns).agg(F.count("*").alias("n"))


def _run_click_checks(raw: RawTables, enrollment_keys: DataFrame) -> DataFrame:
    sites = raw.vle.select("id_site", lit(True).alias("listed")).distinct()
    distinct_rows = _count_distinct_clicks(raw.student_vle)
    arrived_late = col("load_day") > col("date").cast("long") + 1
    per_enrollment = (
        join_lookup(distinct_rows, sites, "id_site", "left")
        .groupBy(*KEY)
        .agg(
            F.sum("n").alias("n"),
            F.sum(_row_count_if(isnull("listed"))).alias("unlisted"),
            F.sum(col("n") - 1).alias("repeats"),
            F.sum(_row_count_if(arrived_late)).alias("late"),
        )
    )
    return _summarize_checks(
        per_enrollment.join(enrollment_keys, list(KEY), "left"),
        "student_vle",
        no_enrollment=_row_count_if(isnull("enrolled")),
        unknown_site=col("unlisted"),
        repeated_row=col("repeats"),
        late_row=col("late"),
    )


def _run_submission_checks(raw: RawTables, enrollment_keys: DataFrame) -> DataFrame:
    per_key = raw.student_assessment.groupBy("id_assessment", "id_student").agg(
        F.count("*").alias("n"),
        count_if(~col("score").between(0, 100)).alias("out_of_range"),
    )
    with_assessments = join_lookup(
        per_key, raw.assessments.drop("date"), "id_assessment", "left"
    )
    has_assessment = isnotnull("code_module")
    return _summarize_checks(
        with_assessments.join(enrollment_keys, list(KEY), "left"),
        "student_assessment",
        unknown_assessment=_row_count_if(~has_assessment),
        no_enrollment=_row_count_if(has_assessment & isnull("enrolled")),
        repeated_key=col("n") - 1,
        score_out_of_range=col("out_of_range"),
    )


def integrity_report(raw: RawTables) -> DataFrame:
    """Count, per check, the raw rows that the feature joins would drop, duplicate or mislabel."""
    enrollment_keys = raw.student_info.select(*KEY, lit(True).alias("enrolled"))
    site_counts = raw.vle.groupBy("id_site").agg(F.count("*").alias("n"))
    enrollments = raw.student_info.withColumn("n", lit(1))
    unknown_result = when(col("final_result").isin(*KNOWN_RESULTS), 0).otherwise(1)
    return _union_all(
        [
            _run_click_checks(raw, enrollment_keys),
            _run_submission_checks(raw, enrollment_keys),
            _summarize_checks(site_counts, "vle", repeated_key=col("n") - 1),
            _summarize_checks(
                enrollments, "student_info", unknown_result=unknown_result
            ),
        ]
    )
