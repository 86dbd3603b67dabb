"""Tests that packed click activity bitmaps produce the same features from fewer rows."""

from itertools import product

import pyarrow as pa

from cohortlens.operators import clicks

CLICKS_SCHEMA = "id_student long, id_site long, date int, sum_click int"
CUTOFFS = [-50, 7, 21]


def table(spark, rows: list[tuple], schema: str):
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names), schema)


def words(spark, rows: list[tuple], catalog: list[tuple], packed: bool):
    course_exprs = "'A' AS code_module", "'B' AS code_presentation"
    clicks_df = table(spark, rows, CLICKS_SCHEMA).selectExpr("*", *course_exprs)
    vle_df = table(spark, catalog, "id_site long, activity_type string")
    return clicks.build_activity_bitmaps(clicks_df, vle_df, CUTOFFS, packed=packed)


def test_packing_preserves_features_for_edge_case_sites_and_days(spark):
    catalog_sites = [-(1 << 63), -70_000, -3, 64, 900, 65_535, 65_536, (1 << 63) - 1]
    catalog = [(site, f"type{site % 3}") for site in catalog_sites]
    catalog += [(64, "quiz"), (7, None), (None, "forum")]
    sites = [*catalog_sites, None, 0, 1, 2, 7, -65_536, 65_537, (1 << 63) - 2]
    days = [None, -500, -107, -106, -50, -43, -42, 0, 7, 8, 21, 22]
    rows = []
    for i, (site, day) in enumerate(product(sites, days)):
        students = 0, 0, 1 + i % 7, 10 + i
        rows += [
            (student, site, day, [3, 0, None, 1, 2][i % 5]) for student in students
        ]

    def collect_features(packed: bool) -> list:
        totals = clicks.click_totals(words(spark, rows, catalog, packed), CUTOFFS)
        columns = (column for day in CUTOFFS for column in clicks.click_features(day))
        return sorted(totals.select("id_student", *columns).collect())

    assert collect_features(packed=True) == collect_features(packed=False)


def test_sparse_site_ids_and_recent_days_pack_into_one_bitmap_word(spark):
    sites = range(0, 64_000, 1000)
    rows = [(1, site, site % 21, 1) for site in sites]
    catalog = [(site, "page") for site in sites]
    assert words(spark, rows, catalog, packed=True).count() == 1
