"""Tests that serving from saved features matches raw-table results and rejects invalid inputs."""

import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_append, col, explode, lit, sequence, transform

from cohortlens.errors import MissingInputError, SchemaError
from cohortlens.jobs import preparation, scoring, serving
from cohortlens.jobs.workspace import EARLY_FEATURES, Workspace
from cohortlens.operators import what_if
from cohortlens.plans import sql_definitions
from cohortlens.plans.serving import serve_saved_features
from cohortlens.plans.what_if import smallest_interventions
from cohortlens.spec import KEY
from tests.comparison import connect
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def features_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    preparation.build_early_features(spark, odd_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def no_raw_tables(odd_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("serving")
    for name in ("advisor_requests", "scenarios", "model_inputs", "model_nodes"):
        shutil.copy(f"{odd_dir}/{name}.parquet", input_dir)
    return str(input_dir)


def test_served_table_totals_match_sql_definitions(spark, odd_dir):
    expected = []
    with connect(odd_dir) as connection:
        for name in serving.SERVED_TABLES:
            table = connection.sql(sql_definitions.load(name)).df()
            for column, values in table.select_dtypes("number").items():
                checksum_terms = (
                    values % 1000 if values.dtype == np.int64 else values.abs()
                )
                expected.append((name, column, len(table), checksum_terms.sum()))
    totals = collect_sorted(serve_saved_features(spark, odd_dir))
    assert totals == list(map(pytest.approx, sorted(expected)))


def test_serving_does_not_require_raw_tables(
    spark, odd_dir, features_dir, no_raw_tables, folder
):
    totals = serving.serve(
        spark, features_dir, no_raw_tables, folder, ["what_if_drivers"]
    )
    assert {row.table_name for row in totals.collect()} == {"what_if_drivers"}
    assert not Workspace(spark, folder).has("what_if_scores")
    for job in (scoring.list_high_risk, partial(scoring.explain_student, student_id=4)):
        served_df = job(spark, no_raw_tables, features_dir=features_dir)
        assert collect_sorted(served_df) == collect_sorted(job(spark, odd_dir))


def test_errors_identify_missing_inputs_and_columns(
    spark, features_dir, no_raw_tables, folder
):
    with pytest.raises(MissingInputError, match="run build_early_features first"):
        serving.serve(spark, folder, no_raw_tables, folder)
    with pytest.raises(MissingInputError, match="model 'retired'"):
        serving.serve(spark, features_dir, no_raw_tables, folder, model_name="retired")
    incomplete_df = Workspace(spark, features_dir).read(EARLY_FEATURES).drop("region")
    Workspace(spark, folder).publish(EARLY_FEATURES, incomplete_df)
    with pytest.raises(SchemaError, match="region"):
        serving.serve(spark, folder, no_raw_tables, folder)


def test_smallest_interventions_match_brute_force_search(spark, odd_dir, features_dir):
    features, model = scoring.load_features_and_model(
        spark, odd_dir, features_dir=features_dir
    )
    limits = what_if.collect_feature_limits(features)
    baseline_df = what_if.build_baseline(features.where(model.risk() >= 0.6), limits)
    expected = []
    for name, (low, high, step, _) in limits.items():
        grid = transform(
            sequence(lit(0), lit(int(high / step))), lambda n: low + n * step
        )
        candidates = baseline_df.withColumn("now", col(name))
        candidates = candidates.withColumn(
            name, explode(array_append(grid, col("now")))
        )
        candidates = candidates.select(
            *KEY, "now", name, model.risk().alias("risk")
        ).toPandas()
        for key, rows in candidates.groupby(list(KEY)):
            feasible = rows[rows.risk < 0.6]
            options = zip(
                abs(feasible[name] - feasible.now), feasible.risk, feasible[name]
            )
            _, risk, value = min(options, default=[np.nan] * 3)
            expected.append(
                (*key, name, rows.now.iloc[0], value, risk, rows.risk.min())
            )
    actual = smallest_interventions(spark, odd_dir).drop("old_risk").toPandas()
    actual = actual.sort_values([*KEY, "feature"], ignore_index=True)
    assert 0 < actual.new_value.count() < len(actual)
    pd.testing.assert_frame_equal(
        actual, pd.DataFrame(sorted(expected), columns=actual.columns)
    )
