"""Persistent early click state for the streaming trackers."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from cohortlens.operators import clicks
from cohortlens.operators.joins import build_presentation_filter
from cohortlens.sources import schemas, storage
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.spec import KEY


@dataclass(frozen=True)
class ClickState:
    """Activity bitmaps from ``operators.clicks``: a fixed-size row per enrollment and bitmap word.

    An account that uses a million resources produces many small rows spread across all tasks
    rather than one oversized row.
    """

    table: KeyedTable
    vle: DataFrame
    cutoff: int
    types: list[str]

    @classmethod
    def open(cls, folder: str, vle: DataFrame, cutoff: int) -> "ClickState":
        """Open the state in a directory. New activity types get bits after the existing ones."""
        spark = vle.sparkSession
        types_dir = storage.join(folder, "_types")
        # Each file is named after the length of its type list and has all shorter lists as prefixes.
        file_names = sorted(storage.list_names(spark, types_dir), key=int, reverse=True)
        contents = (
            storage.read_text(spark, storage.join(types_dir, name))
            for name in file_names
        )
        known_types = json.loads(next(filter(None, contents), "[]"))
        types = clicks.activity_types(vle, known_types)
        if types != known_types:
            storage.write_text(
                spark, storage.join(types_dir, str(len(types))), json.dumps(types)
            )
        empty_clicks = schemas.empty_table(spark, schemas.CLICKS)
        schema = dict(
            clicks.build_activity_bitmaps(empty_clicks, vle, [cutoff], types).dtypes
        )
        table = KeyedTable(
            spark, storage.join(folder, "words"), schema, clicks.BITMAP_WORD_KEY
        )
        return cls(table, vle, cutoff, types)

    def _words_of(self, enrollments: DataFrame) -> DataFrame:
        bitmaps = self.table.read(enrollments.select(*KEY).distinct())
        if self.table.latest() is None:
            return bitmaps
        return bitmaps.filter(build_presentation_filter(enrollments))

    def totals_of(self, enrollments: DataFrame) -> DataFrame:
        """Return ``click_totals`` for the given enrollments, omitting those without clicks."""
        return clicks.click_totals(self._words_of(enrollments), [self.cutoff])

    def add(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Idempotently merge a micro-batch into the state and return the totals that it changed."""
        bitmaps = clicks.build_activity_bitmaps(
            batch_df, self.vle, [self.cutoff], self.types
        )
        latest_version = self.table.latest()
        if latest_version is not None and latest_version < version:
            # The bitmaps also supply the enrollment keys, so the much larger batch is read once.
            bitmaps = storage.materialize(bitmaps)
            bitmaps = clicks.merge_activity_bitmaps(
                bitmaps.unionByName(self._words_of(bitmaps))
            )
        # Clicks without a resource produce a null word, which is redundant with their day bitmap.
        bitmaps = bitmaps.filter(isnotnull("word")).sortWithinPartitions(
            "code_presentation"
        )
        self.table.upsert(bitmaps, version)
        return clicks.click_totals(self.table.written_by(version), [self.cutoff])
