"""Tests for feature encoding, training, calibration and the model store."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortlens.errors import MissingInputError, SchemaError, TooLargeError
from cohortlens.models import calibrated, encoding, store, trees
from cohortlens.models.base import LinearModel
from cohortlens.plans import evaluation
from cohortlens.plans import training as training_plans
from cohortlens.sources.tables import read_table, write_table
from cohortlens.spec import KEY
from tests.support import make_df, scores, collect_sorted


def predict_risks(model, df):
    return collect_sorted(model.transform(df), *KEY, "risk_probability")


def test_encodes_null_as_category_and_unseen_value_as_zeros(spark):
    schema = {"band": "string", "x": "int", "blank": "double"}
    train_df = make_df(spark, schema, [("b", 1), ("a", 2), (None, 3), ("a", 10)])
    encoder = encoding.fit_encoding(train_df, ["band"], ["x", "blank"])
    assert encoder.names == ["band_a", "band_b", "band_nan", "x", "blank"]
    test_df = make_df(spark, schema, [(None, None, float("nan")), ("z", 7, 1.0)])
    assert [row[0] for row in test_df.select(encoder.values()).collect()] == [
        [0, 0, 1, 2.5, 0],
        [0, 0, 0, 7, 1],
    ]


def test_rejects_high_cardinality_categorical_column(spark):
    df = spark.range(encoding.MAX_ENCODED_INPUTS + 1).select(col("id").cast("string"))
    with pytest.raises(TooLargeError, match="categories"):
        encoding.build_feature_list(df, ["id"])


def test_isotonic_calibrator_pools_ties_and_violators_and_interpolates(spark):
    train_df = scores(spark, [0, 1, 1, 0, 0, 1], [0.1, 0.2, 0.2, 0.2, 0.4, 0.8])
    calibrator = calibrated.fit_isotonic(train_df)
    test_df = scores(spark, [0] * 5, [0.0, 0.15, 0.3, 0.6, 1.0])
    actual = [
        row[0] for row in test_df.select(calibrator(col("risk_probability"))).collect()
    ]
    assert actual == pytest.approx([0.0, 0.25, 0.5, 0.75, 1.0])


def test_isotonic_calibrator_rejects_too_many_knots(spark, monkeypatch):
    monkeypatch.setattr(calibrated, "MAX_KNOTS", 1)
    with pytest.raises(TooLargeError, match="knots"):
        calibrated.fit_isotonic(scores(spark, [0, 1], [0.1, 0.9]))


@pytest.mark.parametrize(
    "method, labels, risks, expected",
    [
        ("isotonic", [], [], None),
        ("sigmoid", [], [], None),
        ("isotonic", [1, 0, 0], [0.3] * 3, 1 / 3),
        ("sigmoid", [1, 0, 0], [0.3] * 3, (2 / 3 + 1 / 4 + 1 / 4) / 3),
        ("sigmoid", [0, 0], [0.1, 0.2], 1 / 4),
        ("sigmoid", [0, 1], [0.1, 0.9], 2 / 3),
    ],
)
def test_calibrators_handle_degenerate_scores(spark, method, labels, risks, expected):
    calibrator = calibrated.METHODS[method](scores(spark, labels, risks))
    assert spark.range(1).select(calibrator(lit(0.9))).first()[0] == pytest.approx(
        expected
    )


def test_sigmoid_calibrator_converges_on_earlier_presentations(spark, odd_dir):
    result_pdf = evaluation.sigmoid_calibration(spark, odd_dir).toPandas()
    log_odds = np.log(
        result_pdf.calibrated_probability / (1 - result_pdf.calibrated_probability)
    )
    assert np.corrcoef(log_odds, result_pdf.risk_probability)[0, 1] == pytest.approx(1)
    train_pdf = result_pdf[
        result_pdf.code_presentation < result_pdf.code_presentation.max()
    ]
    n_neg, n_pos = np.bincount(train_pdf.at_risk)
    targets = np.where(train_pdf.at_risk, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    residuals = train_pdf.calibrated_probability - targets
    assert (
        abs(residuals.sum()) < 1e-8
        and abs(residuals @ train_pdf.risk_probability) < 1e-8
    )


def test_each_calibrator_is_fitted_on_held_out_fold(small_features):
    clicks_encoding = encoding.Encoding(
        [encoding.EncodedInput("early_clicks", "early_clicks", False)]
    )
    train_df_by_model = {}

    def train_model(df):
        model = LinearModel(clicks_encoding, [-0.01], 0.5)
        train_df_by_model[model] = df
        return model

    model = calibrated.cross_calibrate(small_features, train_model, "sigmoid", folds=3)
    assert (
        sum(df.count() for df in train_df_by_model.values())
        == 2 * small_features.count()
    )
    fold_model, calibrator = model.members[1]
    held_out_df = small_features.join(
        train_df_by_model[fold_model], list(KEY), "left_anti"
    )
    assert calibrator.slope == pytest.approx(
        calibrated.fit_sigmoid(fold_model.transform(held_out_df)).slope
    )


def test_save_load_round_trip_preserves_scores(spark, odd_dir):
    result_pdf = training_plans.model_save_load(spark, odd_dir).toPandas()
    assert (result_pdf.probability_before == result_pdf.probability_after).all()
    assert result_pdf.probability_after.between(0, 1).all()
    means_pdf = result_pdf.pivot_table("probability_after", "model_name", "at_risk")
    assert (
        list(means_pdf.index) == ["calibrated", "uncalibrated"]
        and (means_pdf[1] > means_pdf[0]).all()
    )


def test_save_overwrites_model_of_different_type(
    spark, tiny_dir, small_features, folder
):
    forest = store.load_model(spark, tiny_dir, "compact")
    linear = LinearModel(forest.encoding, np.linspace(-0.01, 0.01, 50), 0.1)
    for model in (forest, linear):
        store.save_model(spark, model, folder, "current")
    loaded = store.load_model(spark, folder, "current")
    assert predict_risks(loaded, small_features) == predict_risks(
        linear, small_features
    )


def test_errors_identify_missing_models_and_inputs(
    spark, tiny_dir, small_features, folder
):
    for model_dir in (folder, tiny_dir):
        with pytest.raises(MissingInputError, match="model 'retired' is missing"):
            store.load_model(spark, model_dir, "retired")
    with pytest.raises(SchemaError, match="region"):
        store.load_model(spark, tiny_dir).transform(small_features.drop("region"))
    inputs_df = read_table(spark, tiny_dir, "model_inputs")
    write_table(inputs_df.where("feature <> 'early_clicks'"), folder, "model_inputs")
    write_table(read_table(spark, tiny_dir, "model_nodes"), folder, "model_nodes")
    with pytest.raises(SchemaError, match="early_clicks"):
        store.load_model(spark, folder)


def test_rejects_model_too_large_to_broadcast(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 100)
    with pytest.raises(TooLargeError):
        store.load_model(spark, tiny_dir)
