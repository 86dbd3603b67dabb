"""Tests for the feature definitions, using cases small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from cohortlens.operators import features
from cohortlens.sources import schemas
from cohortlens.sources.tables import read_raw_tables
from tests.support import (
    make_assessment,
    collect_by_student,
    click,
    make_enrollment,
    make_raw_tables,
    make_submission,
    collect_sorted,
)

BEFORE_START, AT_CUTOFF, ABSENT, IDLE, UNLISTED_SITE, TWO_TYPES = range(1, 7)
NOTHING_DUE, SENT_AFTER_CUTOFF, UNMARKED = range(7, 10)


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_tables(
        spark,
        student_info=[make_enrollment(student) for student in range(1, 10)],
        student_vle=[
            click(BEFORE_START, -5),
            click(AT_CUTOFF, 21, 3),
            click(AT_CUTOFF, 22, 100),
            click(IDLE, 3, 0),
            click(UNLISTED_SITE, 1, site=404),
            click(TWO_TYPES, 1, 4, site=2),
        ],
        vle=[(1, "reading"), (2, "video"), (2, "Video"), (2, "video")],
        assessments=[
            make_assessment(1, 30),
            make_assessment(2, 19),
            make_assessment(3, 10),
        ],
        student_assessment=[
            make_submission(NOTHING_DUE, 1, 10, 80.0),
            make_submission(SENT_AFTER_CUTOFF, 2, 40, 70.0),
            make_submission(UNMARKED, 3, 12, None),
        ],
    )


@pytest.fixture(scope="module")
def default(raw):
    return collect_by_student(features.early_features(raw))


@pytest.fixture(scope="module")
def corrected(raw):
    return collect_by_student(features.early_features(raw, leak_free=True))


@pytest.mark.parametrize(
    "student, expected",
    [
        (BEFORE_START, (1, 1, -5, -5, 1, 26, 1)),
        (AT_CUTOFF, (3, 1, 21, 21, 1, 0, 1)),
        (ABSENT, (0, 0, None, None, 0, 0, 0)),
        (IDLE, (0, 1, None, None, 1, 21, 1)),
        (UNLISTED_SITE, (1, 1, 1, 1, 1, 20, 0)),
        (TWO_TYPES, (4, 1, 1, 1, 1, 20, 2)),
    ],
)
def test_click_features(default, student, expected):
    assert tuple(default[student][name] for name in schemas.CLICK_FEATURES) == expected


@pytest.mark.parametrize(
    "student, by_default, when_corrected",
    [
        (NOTHING_DUE, (None, 0, 0, 0, None), (None, 0, 0, 1, 80.0)),
        (SENT_AFTER_CUTOFF, (70.0, 1, 1, 0, None), (None, 0, 0, 0, None)),
        (UNMARKED, (None, 0, 1, 0, None), (None, 0, 1, 0, None)),
    ],
)
def test_submission_features(default, corrected, student, by_default, when_corrected):
    feature_names = schemas.SUBMISSION_FEATURES
    assert tuple(default[student][name] for name in feature_names) == by_default
    assert tuple(corrected[student][name] for name in feature_names) == when_corrected


def test_leak_free_features_treat_student_without_clicks_as_inactive(corrected):
    assert corrected[ABSENT].days_since_last_login == 21


def test_features_match_declared_schema_for_cohort_without_activity(spark):
    features_df = features.early_features(
        make_raw_tables(spark, student_info=[make_enrollment(1)])
    )
    assert features_df.dtypes == list(schemas.EARLY_FEATURES.items())
    assert collect_sorted(features_df, "early_clicks", "vle_diversity", "at_risk") == [
        (0, 0, 0)
    ]


def test_each_snapshot_matches_features_at_its_cutoff(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    snapshots_df = features.feature_snapshots(raw, [-3, 3, 100])
    for cutoff in (-3, 100):
        snapshot_df = snapshots_df.filter(col("window_day") == cutoff).drop(
            "window_day"
        )
        assert collect_sorted(snapshot_df) == collect_sorted(
            features.early_features(raw, cutoff)
        )


def test_leak_free_features_ignore_data_after_cutoff(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    raw_as_of_cutoff = raw._replace(
        student_vle=raw.student_vle.filter("date <= 21"),
        student_assessment=raw.student_assessment.filter("date_submitted <= 21"),
    )
    expected = collect_sorted(features.early_features(raw_as_of_cutoff, leak_free=True))
    assert collect_sorted(features.early_features(raw, leak_free=True)) == expected
