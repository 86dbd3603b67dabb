"""Idempotency and crash recovery tests for loading exports, click files and late-arriving data."""

import pytest
from pyspark.sql.functions import col, when

from cohortlens.errors import MissingInputError, SchemaError
from cohortlens.jobs import raw_load
from cohortlens.jobs.click_ingest import ClickIngestStore
from cohortlens.jobs.late_rows import FeatureStore, merge_arrivals
from cohortlens.operators.features import early_features
from cohortlens.operators.quality import profile_columns
from cohortlens.sources import storage
from cohortlens.sources.tables import read_raw_tables, read_table
from tests.comparison import assert_matches_sql_definition
from tests.odd_rows import HEADER
from tests.support import (
    make_assessment,
    click,
    make_enrollment,
    make_df,
    make_raw_tables,
    make_submission,
    collect_sorted,
)

# Synthetic exports with the file names and layout a learning platform would produce.
EXPORTS = {
    "studentInfo.csv": (
        "id_student,code_module,code_presentation,gender,region,highest_education,imd_band,"
        "age_band,num_of_prev_attempts,studied_credits,disability,final_result\n"
        '1,A,2023A,F,"East, North",,,,0,60,N,Fail \n'
    ),
    "studentVle.csv": f"{HEADER}\nA,2023A,1,5,-2,3\nA,2023A,1,5,-2,3\n",
    "vle.csv": "id_site,week_from,activity_type\n5,,video\n",
    "assessments.csv": 'code_module,code_presentation,id_assessment,date,weight\nA,2023A,9,"",10\n',
    "studentAssessment.csv": "id_assessment,id_student,date_submitted,score\n9,1,4,71.5\n",
}


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts an action after it writes its data but before it commits."""
    write_text = storage.write_text

    def fail_on_commit_marker(spark, path, text=""):
        if not text:
            raise InterruptedError
        write_text(spark, path, text)

    def run(action, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "write_text", fail_on_commit_marker)
            action(*args)

    return run


def test_loading_exports_overwrites_typed_tables(spark, tmp_path, folder):
    tables_dir = f"{folder}/tables"
    with pytest.raises(MissingInputError, match="student_info.csv"):
        raw_load.load_raw_tables(spark, folder, tables_dir)
    for name, content in EXPORTS.items():
        (tmp_path / name).write_text(content)
    with pytest.raises(SchemaError, match="load_day"):
        raw_load.load_raw_tables(spark, folder, tables_dir)
    assert not storage.exists(spark, tables_dir)
    for load_day in (1, 2):
        raw_load.load_raw_tables(spark, folder, tables_dir, load_day)
    assert (
        collect_sorted(read_table(spark, tables_dir, "student_vle"))
        == [("A", "2023A", 1, 5, -2, 3, 2)] * 2
    )
    (row,) = read_table(spark, tables_dir, "student_info").collect()
    assert (row.region, row.imd_band, row.final_result) == (
        "East, North",
        None,
        "Fail ",
    )


@pytest.fixture
def odd_profile(spark, tmp_path, folder):
    """Profile synthetic exports with duplicates, empty fields, a newline and an empty table."""
    edge_case_exports = {
        "studentVle.csv": EXPORTS["studentVle.csv"]
        + "A,2023A,-1,,,2147483647\n" * 2
        + ",,,,,\n",
        "vle.csv": 'id_site,activity_type\n5,"line\nbreak \U0001f393"\n5,\n',
        "studentAssessment.csv": "id_assessment,id_student,date_submitted,score\n",
    }
    for name, content in (EXPORTS | edge_case_exports).items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    return raw_load.load_raw_tables(spark, folder, f"{folder}/tables", load_day=3)


def test_profile_does_not_rescan_loaded_tables(odd_profile):
    assert odd_profile.inputFiles() == []


def test_profile_matches_written_tables(spark, folder, odd_profile):
    expected_df = profile_columns(read_raw_tables(spark, f"{folder}/tables")._asdict())
    assert odd_profile.schema == expected_df.schema
    assert collect_sorted(odd_profile) == collect_sorted(expected_df)
    assert {
        ("student_vle", "id_student", "bigint", 5, 1, 2000.0),
        ("student_vle", "sum_click", "int", 5, 1, 2.0**32 + 4),
        ("vle", "activity_type", "string", 2, 1, 12.0),
        ("assessments", "date", "int", 1, 1, None),
        ("student_assessment", "score", "double", 0, 0, None),
    } <= set(collect_sorted(odd_profile))


def test_click_files_are_ingested_exactly_once(spark, folder, stop_before_commit):
    files = [(i, f"{HEADER}\nA,B,{i},2,3,4\nbad line {i}") for i in range(3)]
    first_file_df = make_df(spark, "vle_exports", files[:1])
    all_files_df = make_df(spark, "vle_exports", files)
    store = ClickIngestStore(spark, folder)
    store.load(first_file_df)
    stop_before_commit(store.load, all_files_df)
    assert collect_sorted(store.clicks(), "file_id") == [(0,)]
    for exports_df in (all_files_df, all_files_df, first_file_df):
        store.load(exports_df)
    assert collect_sorted(store.clicks()) == [
        (i, "A", "B", i, 2, 3, 4) for i in range(3)
    ]
    assert collect_sorted(store.quarantine()) == [
        (i, f"bad line {i}", "field_count") for i in range(3)
    ]


def test_features_from_late_batches_match_full_recompute(
    spark, folder, stop_before_commit
):
    old_catalog = [(1, "video"), (2, "video")]
    new_catalog = old_catalog + [(site, f"added type {site}") for site in range(3, 80)]
    cohort = [make_enrollment(student) for student in (1, 2, 3)]
    batches = [
        ([click(1, 3), click(2, 3)], [make_submission(3, 2, 5, 80.0)], old_catalog),
        (
            [click(1, 3), click(1, 3, site=2), click(1, 4, site=10), click(9, 1)],
            [],
            new_catalog,
        ),
        (
            [click(1, 5, site=79), click(2, 40)],
            [make_submission(3, 1, 9, 60.0)],
            new_catalog,
        ),
    ]

    def make_tables(clicks, submissions, catalog):
        return make_raw_tables(
            spark,
            student_info=cohort,
            assessments=[make_assessment(1, 7), make_assessment(2, 50)],
            student_vle=clicks,
            student_assessment=submissions,
            vle=catalog,
        )

    store = FeatureStore(spark, folder)
    store.apply(0, make_tables(*batches[0]))
    initial_rows = collect_sorted(store.read())
    stop_before_commit(store.apply, 1, make_tables(*batches[1]))
    assert collect_sorted(store.read()) == initial_rows
    for batch_id in (1, 1, 2, 1):
        store.apply(batch_id, make_tables(*batches[batch_id]))

    clicks, submissions, _ = (sum(parts, []) for parts in zip(*batches))
    assert collect_sorted(store.read()) == collect_sorted(
        early_features(make_tables(clicks, submissions, new_catalog))
    )
    upserted_df = spark.read.parquet(f"{folder}/features_by21/version=1")
    assert collect_sorted(upserted_df, "id_student") == [(1,)]


def test_merging_already_processed_load_day_is_noop(spark, odd_dir, folder):
    for load_day in (10, 10, 1000, 30):
        features_df = merge_arrivals(spark, odd_dir, folder, load_day)
    assert_matches_sql_definition(features_df, "build_early_features", odd_dir)


def test_catch_up_handles_late_and_updated_enrollments(spark, odd_dir, folder):
    raw = read_raw_tables(spark, odd_dir)
    store = FeatureStore(spark, folder)
    masked_result = when(col("id_student") % 2 == 0, col("final_result"))
    initial_enrollments_df = raw.student_info.filter("id_student % 3 = 0").withColumn(
        "final_result", masked_result
    )
    store.catch_up(raw._replace(student_info=initial_enrollments_df), 1000)
    store.catch_up(raw, 1001)
    assert_matches_sql_definition(store.read(), "build_early_features", odd_dir)
