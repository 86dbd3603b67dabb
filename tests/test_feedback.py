"""Tests for keyword rules, hybrid routing and the trained classifier. All feedback is synthetic."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import array, array_repeat, lit, when

from cohortlens.jobs.feedback import classify_feedback
from cohortlens.models.text_classifier import fit_text_classifier
from cohortlens.operators import dashboard, feedback, zero_shot
from cohortlens.plans import feedback as plans
from cohortlens.plans import inputs
from cohortlens.sources import storage
from tests.comparison import assert_matches_sql_definition
from tests.support import make_df, published, collect_sorted

PREDICTION_COLUMNS = ("predicted_category", "confidence_score", "classification_method")


def make_feedback_df(spark, texts, **columns):
    rows = [
        {"feedback_id": i, "feedback_text": text, **columns}
        for i, text in enumerate(texts)
    ]
    return make_df(spark, "feedback", rows)


def collect_predictions(classified_df, columns=PREDICTION_COLUMNS):
    return [row[1:] for row in collect_sorted(classified_df, "feedback_id", *columns)]


def test_first_matching_keyword_rule_takes_precedence(spark):
    expected = {
        "The SUBTITLES vanish after a player error.": ("accessibility_issue", 0.75),
        "The login page hung near the deadline.": ("technical_issue", 0.75),
        "The cases really helped with a confusing topic.": ("positive", 0.75),
        "The debugging chapter is thin.": ("technical_issue", 0.75),
        "It goes too  fast.": ("content_quality", 0.5),
        None: ("content_quality", 0.5),
    }
    classified_df = feedback.classify_by_keywords(make_feedback_df(spark, expected))
    assert collect_predictions(classified_df, PREDICTION_COLUMNS[:2]) == list(
        expected.values()
    )


def test_hybrid_applies_accessibility_gate_then_zero_shot_then_keywords(spark):
    def load_scorer():
        def score_pairs(premises, hypotheses):
            assert not any("caption" in premise.lower() for premise in premises)
            probs = [float(premise.split()[-1]) for premise in premises]
            pacing_mask = ["course pace" in hypothesis for hypothesis in hypotheses]
            return [
                math.log(p if is_pacing else (1 - p) / 4)
                for p, is_pacing in zip(probs, pacing_mask)
            ]

        return score_pairs

    expected = {
        "No Captions 0.99": ("accessibility_issue", 0.85, "hybrid_accessibility_gate"),
        "a login bug 0.8": ("pacing", 0.8, "zero_shot"),
        "rounds up 0.44996": ("pacing", 0.45, "zero_shot"),
        "a login bug 0.4499": ("technical_issue", 0.75, "hybrid_low_confidence"),
        "no keyword 0.3": ("content_quality", 0.5, "hybrid_low_confidence"),
    }
    classified_df = feedback.classify_hybrid(
        make_feedback_df(spark, expected), zero_shot.python_scorer(load_scorer)
    )
    assert collect_predictions(classified_df) == list(expected.values())


def test_zero_shot_accepts_custom_labels_prefix_and_template(spark):
    prompts = zero_shot.Prompts(
        {"z": "red sun", "a": "blue sky"}, prefix="", template="{}"
    )
    texts = ["BLUE-sky", "red sky", "x " * 20_000 + "blue", "s\u212ay", None]
    classified_df = zero_shot.classify(
        make_feedback_df(spark, texts), zero_shot.word_overlap, prompts
    )
    expected = [("a", 0.8808), ("z", 0.5), ("a", 0.7311), ("z", 0.5), ("z", 0.5)]
    assert collect_predictions(classified_df, PREDICTION_COLUMNS[:2]) == expected


BROKEN_SCORERS = {
    "cannot load": zero_shot.python_scorer(lambda: open("/no/such/model")),
    "fails on real text": zero_shot.python_scorer(
        lambda: lambda premises, _: [1 / premise.endswith(": ") for premise in premises]
    ),
    "fails in an expression": lambda premise, labels: array_repeat(
        premise.cast("double"), 5
    ),
    "gives NaN": lambda premise, labels: array_repeat(lit(math.nan), len(labels)),
    "gives too few logits": lambda premise, labels: array(lit(1.0)),
}


@pytest.mark.parametrize("fault", BROKEN_SCORERS)
def test_job_falls_back_to_keywords_when_scorer_fails(spark, tiny_dir, folder, fault):
    classified_df = classify_feedback(spark, tiny_dir, folder, BROKEN_SCORERS[fault])
    assert_matches_sql_definition(classified_df, "classify_feedback", tiny_dir)
    methods_pdf = published(spark, folder, "classification_methods")
    assert methods_pdf.to_numpy().tolist() == [
        ["keyword_fallback", classified_df.count()]
    ]


def test_rows_with_non_finite_logits_fall_back_to_keywords(spark):
    def scorer(premise, labels):
        first_logit = when(premise.endswith("bug"), math.inf).when(
            premise.endswith("fine"), 9.0
        )
        return array(first_logit, *[lit(0.0)] * 4)

    classified_df = feedback.classify_hybrid(
        make_feedback_df(spark, ["a bug", "rushed", "fine"]), scorer
    )
    assert collect_predictions(classified_df, PREDICTION_COLUMNS[::2]) == [
        ("technical_issue", "hybrid_low_confidence"),
        ("pacing", "hybrid_low_confidence"),
        ("accessibility_issue", "zero_shot"),
    ]


def test_storage_error_propagates_without_keyword_fallback(
    spark, tiny_dir, folder, monkeypatch
):
    classify_feedback(spark, tiny_dir, folder, zero_shot.word_overlap)
    monkeypatch.setattr(storage, "scratch_folder", lambda *_: "/dev/null/full")
    with pytest.raises(Py4JJavaError):
        classify_feedback(spark, tiny_dir, folder, zero_shot.word_overlap)
    assert (
        published(spark, folder, "feedback_classified").classification_method.nunique()
        == 3
    )
    assert len(published(spark, folder, "classification_methods")) == 3


def test_accessibility_by_module_reports_mean_weekly_and_pooled_rates(spark):
    week1_df = make_feedback_df(spark, ["captions"], course_id="A", week=1)
    week2_df = make_feedback_df(
        spark, ["captions", "fine", "fine"], course_id="A", week=2
    )
    heatmap_df = dashboard.accessibility_heatmap(
        feedback.classify_by_keywords(week1_df.union(week2_df))
    )
    assert collect_sorted(dashboard.accessibility_by_module(heatmap_df)) == [
        ("A", 4, 2, 0.6665, 0.5)
    ]


def test_trained_classifier_outperforms_keywords_on_test_split(spark, small_dir):
    model_pdf = (
        plans.train_feedback_classifier(spark, small_dir)
        .toPandas()
        .set_index("feedback_id")
    )
    keyword_pdf = (
        inputs.classified_feedback(spark, small_dir).toPandas().set_index("feedback_id")
    )
    assert sorted(model_pdf.index) == sorted(keyword_pdf.index)
    assert ((model_pdf.split == "unlabelled") == model_pdf.true_label.isna()).all()
    assert model_pdf.confidence_score.between(0, 1).all()
    for _, split in model_pdf.groupby("true_label").split:
        assert (split == "test").sum() == round(len(split) / 5)
    test_pdf = model_pdf[model_pdf.split == "test"]
    keyword_accuracy = (
        keyword_pdf.predicted_category[test_pdf.index] == test_pdf.true_label
    ).mean()
    assert (
        test_pdf.predicted_category == test_pdf.true_label
    ).mean() > keyword_accuracy


def test_trained_classifier_ignores_case_and_treats_null_as_empty(spark):
    pacing_df = make_feedback_df(spark, ["slow going", "so slow"], true_label="pacing")
    classifier = fit_text_classifier(
        pacing_df.union(make_feedback_df(spark, ["lovely"], true_label="positive"))
    )
    test_df = make_feedback_df(spark, ["lovely", "LOVELY", "", None])
    lower, upper, empty, null = collect_predictions(
        classifier.classify(test_df), PREDICTION_COLUMNS[:2]
    )
    assert (lower[0], upper, null) == ("positive", lower, empty)
    with pytest.raises(ValueError, match="hand-labelled"):
        fit_text_classifier(pacing_df.limit(0))
