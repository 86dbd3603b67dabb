"""Tests for running totals, quantiles, top-N rows and lookup joins across many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, nullif

from cohortlens.operators import distributions, ordering, quantiles
from cohortlens.operators.joins import join_lookup
from tests.support import make_df, get_query_plan, setting, collect_sorted


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


@pytest.fixture(scope="module")
def lopsided():
    rng = np.random.default_rng(7)
    groups = rng.choice(["hot", "warm", "cold"], 3000, p=[0.8, 0.19, 0.01])
    values = np.where(rng.random(3000) < 0.4, 0.0, rng.normal(size=3000).round(2))
    return pd.DataFrame({"no": np.arange(3000), "part": groups, "x": values})


def test_running_totals_span_partitions_and_keep_null_groups(spark, lopsided):
    df = spark.createDataFrame(lopsided).withColumn("part", nullif("part", lit("warm")))
    result = (
        ordering.with_running_totals(df, ["part"], desc("no"), ["x"])
        .orderBy("no")
        .toPandas()
    )
    groups = lopsided[::-1].groupby("part").x
    assert np.allclose(result.x_so_far, groups.cumsum().sort_index())
    assert np.allclose(result.x_total, groups.transform("sum").sort_index())


def test_quantiles_match_numpy(spark, lopsided):
    levels = [0.0, 0.1, 0.5, 0.99, 1.0]
    counts_df = quantiles.cumulative_value_counts(
        spark.createDataFrame(lopsided), ["x"], ["part"]
    )
    for group, *actual in (
        counts_df.groupBy("part").agg(*map(quantiles.quantile, levels)).collect()
    ):
        assert actual == pytest.approx(
            np.quantile(lopsided.x[lopsided.part == group], levels)
        )


def test_medians_skip_nulls_and_interpolate(spark):
    df = make_df(
        spark, {"a": "int", "b": "double"}, [(v, None) for v in (1, 2, None, 3, 10)]
    )
    assert quantiles.medians(df, ["a", "b"]) == {"a": 2.5, "b": None}
    assert quantiles.medians(df.limit(0), ["a"]) == {"a": None}


def test_top_rows_per_group_matches_full_sort(spark, lopsided):
    df = spark.createDataFrame(lopsided).repartition(11)
    top_df = ordering.top_rows_per_group(df, ["part"], [desc("x"), "no"], 40, "place")
    expected = (
        lopsided.sort_values(["x", "no"], ascending=[False, True])
        .groupby("part")
        .head(40)
    )
    ranks = expected.groupby("part").cumcount() + 1
    assert collect_sorted(top_df, "no", "place") == sorted(zip(expected.no, ranks))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_limit_is_salted_and_matches_plain_join(spark, how):
    facts_df = make_df(spark, {"k": "int"}, [(1,)] * 50 + [(2,), (3,), (None,)])
    lookup_df = make_df(
        spark, {"k": "int", "name": "string"}, [(1, "a"), (2, "b"), (2, "c")]
    )
    salted_df = join_lookup(facts_df, lookup_df, "k", how, max_broadcast_bytes=0)
    assert "_salt" in get_query_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        facts_df.join(lookup_df, "k", how)
    )


def test_distributions_handle_constant_and_all_null_columns(spark):
    schema = {"at_risk": "int", "same": "double", "none": "double"}
    df = make_df(spark, schema, [(i % 2, 0.1, None) for i in range(21)]).repartition(4)
    histogram = distributions.histogram_by_class(df, {"same": 2, "none": 2})
    assert collect_sorted(histogram.where("at_risk = 1")) == [
        ("same", 1, 0, -0.4, pytest.approx(0.1), 0),
        ("same", 1, 1, pytest.approx(0.1), 0.6, 10),
    ]
    assert distributions.density_by_class(df, ["same", "none"]).isEmpty()
    correlations = distributions.target_correlations(df, ["same", "none"])
    assert collect_sorted(correlations) == [("none", 0, None, 1), ("same", 21, None, 2)]
    summary = distributions.summary_by_class(df, ["none"]).where("at_risk = 1")
    assert collect_sorted(summary) == [("none", 1, 0, None, None, None)]
