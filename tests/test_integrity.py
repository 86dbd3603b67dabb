"""Tests that the integrity report bounds click log partition sizes and counts invalid rows."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens.execution import estimate_num_partitions, get_parallelism
from cohortlens.operators import quality
from cohortlens.sources.tables import read_raw_tables
from tests.support import (
    click,
    make_enrollment,
    make_df,
    get_query_plan,
    make_raw_tables,
    collect_sorted,
)


def run_click_integrity_checks(raw) -> dict:
    report_df = quality.integrity_report(raw).filter("table_name = 'student_vle'")
    return {
        check: (n_bad, n_rows) for _, check, n_bad, n_rows in collect_sorted(report_df)
    }


def test_duplicate_check_partitions_scale_with_log_size(spark, large_dir):
    raw = read_raw_tables(spark, large_dir)

    def get_num_partitions(doublings: int) -> int:
        clicks_df = raw.student_vle
        for _ in range(doublings):
            clicks_df = clicks_df.union(clicks_df)
        plan = get_query_plan(
            quality.integrity_report(raw._replace(student_vle=clicks_df))
        )
        (num_partitions,) = re.findall(r"hashpartitioning\(.*\bdate#.* (\d+)\)", plan)
        return int(num_partitions)

    assert (
        get_num_partitions(6) >= 2 * get_num_partitions(5) - 1 > get_parallelism(spark)
    )


def test_partition_estimate_defaults_to_parallelism_for_unknown_size(spark):
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("no int")
    assert estimate_num_partitions(unknown_size_df, 1) == get_parallelism(spark)


def test_skewed_student_key_is_spread_across_partitions(spark):
    rows = [click(1, day, site=site) for day in range(200) for site in range(5)]
    distinct_df = quality._count_distinct_clicks(make_df(spark, "student_vle", rows))
    partition_sizes_df = (
        distinct_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(n for _, n in collect_sorted(partition_sizes_df)) <= len(rows) / 4


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_null_and_duplicate_click_rows_are_counted(spark, copies):
    rows = [
        click(1, 3, load_day=4),
        click(1, 3, load_day=5),
        click(1, None, None, None, load_day=9),
        click(2, 3),
        click(None, 3, code_module=None),
        {},
    ]
    raw = make_raw_tables(
        spark,
        student_info=[make_enrollment(1)],
        student_vle=rows * copies,
        vle=[(1, "a"), (1, "b")],
    )
    n_rows = len(rows) * copies
    assert run_click_integrity_checks(raw) == {
        "no_enrollment": (3 * copies, n_rows),
        "unknown_site": (2 * copies, n_rows),
        "repeated_row": (max(n_rows - len(rows), 0), n_rows),
        "late_row": (copies, n_rows),
    }
