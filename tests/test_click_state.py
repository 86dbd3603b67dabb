"""Tests that ClickState scans each batch and its stored bitmaps once and merges edge-case rows."""

from pyspark.sql.functions import col

from cohortlens.sources import schemas
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.streaming.click_state import ClickState
from tests.support import (
    click,
    make_enrollment,
    make_df,
    get_query_plan,
    setting,
    collect_sorted,
)

TOTALS_COLUMNS = "id_student", "clicks_by21", "days_by21", "resources_by21"


def open_click_state(spark, state_dir) -> ClickState:
    return ClickState.open(
        state_dir, make_df(spark, "vle", [(1, "video"), (1, "quiz")]), 21
    )


def test_batch_is_read_once_and_skipped_if_already_merged(spark, folder):
    state = open_click_state(spark, folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    clicks_df = make_df(spark, "student_vle", [click(1, 3), click(2, 4)])
    batch_df = spark.createDataFrame(clicks_df.rdd.map(count_row), clicks_df.schema)
    for version in (1, 2, 3, 3):
        totals_df = state.add(batch_df, version)
        assert collect_sorted(totals_df, *TOTALS_COLUMNS) == [
            (1, version, 1, 1),
            (2, version, 1, 1),
        ]
        assert rows_read.value == 2 * version


def test_stored_bitmaps_are_scanned_and_shuffled_once(spark, folder):
    state = open_click_state(spark, folder)
    for version in (1, 2, 3):
        state.add(make_df(spark, "student_vle", [click(1, version)]), version)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(
            state.totals_of(
                make_df(spark, schemas.ENROLLMENT_KEY, [make_enrollment(1)])
            )
        )
    plan_tree = plan.partition("\n\n")[0]
    # The second Exchange shuffles the enrollments.
    assert (plan_tree.count("Scan parquet"), plan_tree.count("Exchange")) == (1, 2)


def test_add_handles_empty_batches_duplicates_and_nulls(spark, folder):
    state = open_click_state(spark, folder)
    null_student_click = click(None, 3)
    steps = [
        (
            [click(1, 3), click(2, 3), null_student_click],
            [(1, 1, 1, 1), (2, 1, 1, 1), (None, 1, 1, 1)],
        ),
        ([], []),
        ([click(1, 22), click(2, None)], []),
        (
            [click(1, 3), click(1, 3), null_student_click],
            [(1, 3, 1, 1), (None, 1, 1, 1)],
        ),
        (
            [click(1, 4, -5, site=9), click(2, 4, None, None)],
            [(1, -2, 2, 2), (2, 1, 2, 1)],
        ),
    ]
    for version, (rows, expected_updates) in enumerate(steps, 1):
        assert (
            collect_sorted(
                state.add(make_df(spark, "student_vle", rows), version), *TOTALS_COLUMNS
            )
            == expected_updates
        )


def test_read_by_keys_matches_filtered_full_read(spark, folder):
    schema = {"team": "int", "no": "int", "note": "string"}
    table = KeyedTable(spark, folder, schema, ["team", "no"], changes_per_snapshot=2)
    teams_df = make_df(spark, {"team": "int"}, [(1,), (1,), (3,), (None,)])
    assert table.read(teams_df).isEmpty()
    upserts = [
        [(1, 1), (1, 2), (2, 1), (None, 1)],
        [(1, 2), (3, 1)],
        [(1, 2)],
        [],
        [(1, 1)],
    ]
    for version, keys in enumerate(upserts):
        table.upsert(
            make_df(spark, schema, [(*key, f"v{version}") for key in keys]), version
        )
        assert collect_sorted(table.read(teams_df)) == collect_sorted(
            table.read().filter(col("team").isin(1, 3))
        )
