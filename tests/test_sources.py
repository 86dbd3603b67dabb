"""Tests for CSV I/O, input validation, scratch storage and KeyedTable upserts."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens.errors import MissingInputError, SchemaError
from cohortlens.sources import storage
from cohortlens.sources.csv_files import read_csv, write_csv
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.tables import read_table
from tests.support import make_df, setting, collect_sorted

NOTE_SCHEMA = {"no": "int", "note": "string"}

# Synthetic strings: every short combination of the characters that CSV dialects treat specially.
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "x"]
TEXTS = [None, "NA", "null", "\U0001f62b" * 30_000] + [
    "".join(characters)
    for length in range(4)
    for characters in product(SPECIAL_CHARS, repeat=length)
]


def test_csv_round_trip_preserves_special_characters_in_any_column(spark, folder):
    schema = {"first": "string", "no": "int", "last": "string"}
    df = make_df(spark, schema, [(text, i, text) for i, text in enumerate(TEXTS)])
    assert collect_sorted(write_csv(df, f"{folder}/t")) == collect_sorted(df)
    loaded_df = read_csv(spark, f"{folder}/t", schema)
    assert collect_sorted(loaded_df, "no", "last") == [
        (i, text or None) for i, text in enumerate(TEXTS)
    ]

    stdlib_values = {}
    for path in Path(folder, "t").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_values |= {
                int(row["no"]): row["first"] for row in csv.DictReader(file)
            }
    assert stdlib_values == {i: text or "" for i, text in enumerate(TEXTS)}


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_resolves_columns_by_name_in_spreadsheet_export(
    spark, tmp_path, multiline
):
    path = tmp_path / "notes.csv"
    path.write_bytes('\ufeffnote,extra,no\r\n"a, ""b""",?,1\r\n,?,2\r\n'.encode())
    notes_df = read_csv(spark, str(path), NOTE_SCHEMA, multiline=multiline)
    assert collect_sorted(notes_df) == [(1, 'a, "b"'), (2, None)]


@pytest.mark.parametrize("last, splits", [("no break", True), ("line\nbreak", False)])
def test_csv_is_splittable_unless_field_contains_newline(
    spark, tmp_path, folder, last, splits
):
    notes = [(i, f'a "quoted", note {i}') for i in range(2000)] + [(2000, last)]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file).writerows([list(NOTE_SCHEMA), *notes])
    with setting(spark, "spark.sql.files.maxPartitionBytes", 16_384):
        df = read_csv(spark, folder, NOTE_SCHEMA)
        assert (df.select(spark_partition_id()).distinct().count() > 1) == splits
        assert collect_sorted(df) == notes


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path, folder):
    with pytest.raises(MissingInputError, match="notes.csv"):
        read_csv(spark, f"{folder}/notes.csv", NOTE_SCHEMA)
    (tmp_path / "notes.csv").write_text("no,Note\n1,a\n")
    with pytest.raises(SchemaError, match=r"column\(s\) note"):
        read_csv(spark, f"{folder}/notes.csv", NOTE_SCHEMA)
    with pytest.raises(MissingInputError, match="table vle"):
        read_table(spark, folder, "vle")
    make_df(spark, {"id_site": "int"}, [(1,)]).write.parquet(f"{folder}/vle.parquet")
    with pytest.raises(SchemaError, match="activity_type"):
        read_table(spark, folder, "vle")


@pytest.mark.parametrize("second_file", ["note,no\n2,3\n", "no,note\nmany,b\n"])
def test_read_csv_fails_on_header_mismatch_or_malformed_row(
    spark, tmp_path, folder, second_file
):
    (tmp_path / "a.csv").write_text("no,note\n1,2\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, folder, NOTE_SCHEMA).collect()


def test_scratch_folder_is_under_shared_folder(spark):
    assert storage.scratch_folder(spark, "probe").startswith(
        storage.get_shared_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upserts_replace_by_key_across_snapshots(spark, folder):
    table = KeyedTable(spark, folder, NOTE_SCHEMA, ["no"], changes_per_snapshot=2)
    expected = {}
    assert table.read().isEmpty()
    for version, keys in enumerate([(1, 2), (2, 3), (3,), (1, 4), (), (4,)]):
        changes = dict.fromkeys(keys, f"v{version}")
        table.upsert(make_df(spark, NOTE_SCHEMA, changes.items()), version)
        expected |= changes
        assert collect_sorted(table.read()) == sorted(expected.items())
    for stale_hint in ("0", ""):
        storage.write_text(spark, f"{folder}/_commits/last-snapshot", stale_hint)
        assert (table.versions(), collect_sorted(table.read())) == (
            [*range(6)],
            sorted(expected.items()),
        )


def test_uncommitted_versions_are_ignored_and_commits_are_immutable(spark, folder):
    table = KeyedTable(spark, folder, NOTE_SCHEMA, ["no"])
    table.upsert(make_df(spark, NOTE_SCHEMA, [(1, "first")]), 5)
    table.upsert(make_df(spark, NOTE_SCHEMA, [(1, "repeated")]), 5)
    make_df(spark, NOTE_SCHEMA, [(1, "half written")]).write.parquet(
        f"{folder}/version=6"
    )
    assert collect_sorted(table.read()) == [(1, "first")]
    table.upsert(make_df(spark, NOTE_SCHEMA, [(2, "second")]), 6)
    assert collect_sorted(table.read()) == [(1, "first"), (2, "second")]
    with pytest.raises(ValueError, match="older"):
        table.upsert(make_df(spark, NOTE_SCHEMA, []), 4)
