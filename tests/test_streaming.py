"""Tests that trackers update every micro-batch and restart without losing or duplicating rows."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from cohortlens.operators.features import early_features
from cohortlens.sources import schemas
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.tables import read_table, write_table
from cohortlens.streaming import jobs, trackers
from cohortlens.streaming.sources import read_stream, replay_table
from tests.comparison import assert_matches_sql_definition
from tests.support import (
    click,
    make_enrollment,
    make_df,
    make_raw_tables,
    collect_sorted,
)


def follow_comments(spark, landing_dir, input_dir, output_dir, files_per_batch):
    return jobs.follow_comments(spark, landing_dir, output_dir, files_per_batch)


@pytest.mark.parametrize(
    "follow, table, definition, commits_before_stop",
    [
        (jobs.follow_clicks, "student_vle", "stream_click_features", True),
        (
            jobs.follow_submissions,
            "student_assessment",
            "stream_submission_totals",
            False,
        ),
        (jobs.follow_risk, "student_vle", "stream_risk_scores", True),
        (follow_comments, "feedback", "stream_accessibility_flags", True),
        (follow_comments, "feedback", "stream_accessibility_flags", False),
    ],
)
def test_tracker_recovers_from_mid_batch_failure(
    spark, odd_dir, folder, monkeypatch, follow, table, definition, commits_before_stop
):
    source_df = read_table(spark, odd_dir, table)
    landing_dir = f"{folder}/landing"
    original_upsert = KeyedTable.upsert

    def write_landing_file(bucket):
        bucket_df = source_df.filter(pmod(F.hash(*source_df.columns), lit(3)) == bucket)
        bucket_df.coalesce(1).write.parquet(landing_dir, "append")

    def run_stream():
        return follow(spark, landing_dir, odd_dir, folder, 1)

    def fail_on_second_batch(self, changes, version):
        if version != 2 or commits_before_stop:
            original_upsert(self, changes, version)
        if version == 2:
            raise RuntimeError("stopped")

    write_landing_file(0)
    write_landing_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        run_stream()
    write_landing_file(2)
    assert_matches_sql_definition(run_stream(), definition, odd_dir)
    if table == "feedback":
        detail_df = spark.read.parquet(f"{folder}/feedback_detail").drop("batch")
        assert_matches_sql_definition(detail_df, "classify_feedback", odd_dir)


def test_replay_updates_table_after_every_batch(spark, tiny_dir, folder, monkeypatch):
    original_upsert, totals = KeyedTable.upsert, []

    def upsert_and_record_total(self, changes, version):
        original_upsert(self, changes, version)
        totals.append(self.read().agg(F.sum("n_feedback")).first()[0])

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_record_total)
    landing_dir, files_per_batch = replay_table(spark, tiny_dir, "feedback", folder)
    jobs.follow_comments(spark, landing_dir, folder, files_per_batch)
    detail_df = spark.read.parquet(f"{folder}/feedback_detail").dropna(
        subset=["course_id", "week"]
    )
    assert totals == [
        detail_df.filter(col("batch") <= batch).count() for batch in (1, 2, 3)
    ]


@pytest.mark.parametrize("n_files", [1, 11, 40])
def test_replay_is_independent_of_file_count_and_resumes_in_new_session(
    spark, odd_dir, folder, monkeypatch, n_files
):
    comments = read_table(spark, odd_dir, "feedback").withColumn(
        "week", col("week").cast("long")
    )
    comments.repartition(n_files).write.parquet(f"{folder}/feedback.parquet")
    original_upsert = KeyedTable.upsert

    def run_stream(session):
        landing_dir, files_per_batch = replay_table(
            session, folder, "feedback", f"{folder}/out"
        )
        return jobs.follow_comments(
            session, landing_dir, f"{folder}/out", files_per_batch
        )

    def fail_on_second_batch(self, changes, version):
        assert version == 1, "stopped"
        original_upsert(self, changes, version)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        run_stream(spark)
    assert_matches_sql_definition(
        run_stream(spark.newSession()), "stream_accessibility_flags", odd_dir
    )


def test_replay_reduces_files_per_batch_for_lower_byte_limit(spark, tiny_dir, folder):
    args = spark, tiny_dir, "student_vle", folder
    assert (replay_table(*args)[1], replay_table(*args, batch_bytes=1000)[1]) == (4, 1)


def test_click_tracker_handles_high_resource_cardinality_and_growing_catalog(
    spark, folder
):
    landing_dir = f"{folder}/landing"
    catalog = [(0, "video")]
    template_df = make_df(spark, "student_vle", [click(1, 3)])
    for offset in (0, 80_000):
        sites = explode(
            sequence(lit(37 * offset), lit(37 * (offset + 119_999)), lit(37))
        )
        clicks_df = schemas.conform_to_schema(
            template_df.withColumn("id_site", sites), schemas.CLICKS, "clicks"
        )
        clicks_df.write.parquet(landing_dir, "append")
        stream = read_stream(spark, landing_dir, "student_vle")
        vle = make_df(spark, "vle", catalog)
        actual = trackers.track_click_features(stream, vle, folder).result()
        raw = make_raw_tables(spark, student_info=[make_enrollment(1)], vle=catalog)
        catalog += [(37 * (150_000 + i), f"added type {i}") for i in range(70)]
    expected = early_features(raw._replace(student_vle=spark.read.parquet(landing_dir)))
    assert collect_sorted(actual, "early_unique_resources", "vle_diversity") == [
        (200_000, 71)
    ]
    assert collect_sorted(actual, *schemas.CLICK_FEATURES) == collect_sorted(
        expected, *schemas.CLICK_FEATURES
    )
    with pytest.raises(ValueError, match="another cutoff"):
        trackers.track_click_features(stream, vle, folder, cutoff=14)


def test_enrollments_added_between_runs_are_scored(spark, odd_dir, folder):
    input_dir = shutil.copytree(odd_dir, f"{folder}/tables")
    cohort_df = read_table(spark, odd_dir, "student_info")
    landing_dir, _ = replay_table(spark, input_dir, "student_vle", folder)
    risk_table = KeyedTable(
        spark, f"{folder}/risk_scores", trackers.RISK_TRACKER_SCHEMA, []
    )
    versions = []
    for enrollments_df in (
        cohort_df.filter("id_student % 3 = 0"),
        cohort_df,
        cohort_df,
    ):
        write_table(enrollments_df, input_dir, "student_info")
        result = jobs.follow_risk(spark, landing_dir, input_dir, folder)
        versions.append(risk_table.latest())
    assert_matches_sql_definition(result, "stream_risk_scores", odd_dir)
    assert versions == [1, 2, 2]
