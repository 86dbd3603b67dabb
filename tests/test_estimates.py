"""Tests that sketch- and sample-based estimates are within tolerance of the exact results."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.evaluation import approximate_auc
from cohortlens.plans import evaluation, exploration, inputs
from tests.support import average_precision, roc_auc


def test_approx_quantiles_are_within_rank_tolerance(spark, small_dir, small_features):
    features_pdf = small_features.toPandas()
    estimates = exploration.approx_feature_quantiles(spark, small_dir).collect()
    assert len(estimates) == 24
    for feature, percentile, n, estimate in estimates:
        values = features_pdf[feature].dropna()
        tolerance = 0.001 + 1 / n
        assert n == len(values) and estimate in values.to_numpy()
        assert (values < estimate).mean() - tolerance <= percentile / 100
        assert (values <= estimate).mean() + tolerance >= percentile / 100


def test_approx_weekly_counts_are_within_tolerance(spark, odd_dir):
    clicks_pdf = pd.read_parquet(f"{odd_dir}/student_vle.parquet").dropna(subset="date")
    group_keys = ["code_module", "code_presentation", "week"]
    exact_pdf = (
        clicks_pdf.assign(week=np.ceil(clicks_pdf.date / 7).astype(int))
        .groupby(group_keys)
        .agg(
            rows=("date", "size"),
            clicks=("sum_click", "sum"),
            students=("id_student", "nunique"),
            resources=("id_site", "nunique"),
        )
    )
    approx_pdf = exploration.approx_weekly_engagement(spark, odd_dir).toPandas()
    joined_pdf = approx_pdf.join(exact_pdf, on=group_keys, how="outer")
    assert (joined_pdf.n_rows == joined_pdf.rows).all() and (
        joined_pdf.total_clicks == joined_pdf.clicks
    ).all()
    for name in ("students", "resources"):
        assert (
            (joined_pdf[f"approx_{name}"] - joined_pdf[name]).abs()
            <= 2 + 0.05 * joined_pdf[name]
        ).all()


def test_approx_auc_is_within_tolerance_per_model_and_presentation(spark, odd_dir):
    scored_pdf = inputs.scored_by_each_model(spark, odd_dir).toPandas()
    groups = scored_pdf.groupby(["model_name", "code_presentation"])
    estimates = evaluation.approx_model_auc(spark, odd_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group_pdf = groups.get_group((row.model_name, row.code_presentation))
        labels = group_pdf.at_risk
        risks = group_pdf.risk_probability
        assert (row.n, row.n_at_risk) == (len(group_pdf), labels.sum())
        exact_auc = roc_auc(labels, risks) if labels.nunique() == 2 else None
        assert row.roc_auc == pytest.approx(exact_auc, abs=0.005)
        assert row.pr_auc == pytest.approx(average_precision(labels, risks), abs=0.005)


def test_auc_is_exact_for_clustered_scores_including_null_group(spark):
    labels = [0, 1, 0, 1]
    steps = {None: 1e-9, "crowded": -1e-9, "spread": 0.1}
    rows = [
        (name, y, 0.3 + i * step)
        for name, step in steps.items()
        for i, y in enumerate(labels)
    ]
    scored_df = spark.createDataFrame(
        rows, "name string, at_risk int, risk_probability double"
    )
    actual = approximate_auc(scored_df, ["name"]).collect()
    assert [(row.n, row.n_at_risk) for row in actual] == [(4, 2)] * 3
    assert {row.name: row.roc_auc for row in actual} == {
        None: 0.75,
        "crowded": 0.25,
        "spread": 0.75,
    }
