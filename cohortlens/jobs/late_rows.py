"""Incrementally update the feature table with late-arriving clicks and assessment results."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.execution import run_concurrently
from cohortlens.operators import clicks, features, submissions
from cohortlens.operators.joins import build_presentation_filter
from cohortlens.sources import schemas, storage
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.tables import RawTables, read_raw_tables
from cohortlens.spec import EARLY_CUTOFF, KEY


@dataclass(frozen=True)
class FeatureStore:
    """Early feature table, built incrementally from numbered batches of clicks and submissions.

    Distinct counts are not additive, so each batch is also stored as mergeable partial aggregates:
    click bitmaps and submission totals. Merges read these instead of previous batches' raw rows.
    """

    spark: SparkSession
    folder: str
    cutoff: int = EARLY_CUTOFF

    @property
    def _table(self) -> KeyedTable:
        path = storage.join(self.folder, f"features_by{self.cutoff}")
        return KeyedTable(self.spark, path, schemas.EARLY_FEATURES, KEY)

    def _path(self, name: str, batch_id: int) -> str:
        return storage.join(
            self.folder, f"deliveries_by{self.cutoff}", str(batch_id), name
        )

    def read(self) -> DataFrame:
        """Read the feature table as of the last committed batch."""
        return self._table.read()

    def _activity_types(
        self, vle: DataFrame, prior_ids: Sequence[int], batch_id: int
    ) -> list[str]:
        """Save and return the activity types, preserving the bit positions of previous batches."""
        known_types = []
        if prior_ids:
            known_types = json.loads(
                storage.read_text(self.spark, self._path("types.json", prior_ids[-1]))
            )
        types = clicks.activity_types(vle, known_types)
        storage.write_text(
            self.spark, self._path("types.json", batch_id), json.dumps(types)
        )
        return types

    def _keep(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        clustered = df.sortWithinPartitions("code_presentation")
        return storage.write_parquet(clustered, self._path(name, batch_id))

    def _with_earlier(
        self, batch_df: DataFrame, name: str, prior_ids: Sequence[int]
    ) -> DataFrame:
        paths = [self._path(name, batch_id) for batch_id in prior_ids]
        return batch_df.unionByName(
            self.spark.read.schema(batch_df.schema).parquet(*paths)
        )

    def _reduce(
        self, raw: RawTables, prior_ids: Sequence[int], batch_id: int
    ) -> list[DataFrame]:
        """Write and return a batch's click bitmaps and submission totals."""
        types = self._activity_types(raw.vle, prior_ids, batch_id)
        batch_submissions = submissions.with_due_dates(
            raw.student_assessment, raw.assessments
        )
        aggregates = {
            "clicks": clicks.build_activity_bitmaps(
                raw.student_vle, raw.vle, [self.cutoff], types
            ),
            "submissions": submissions.submission_totals(
                batch_submissions, [self.cutoff]
            ),
        }
        writes = [
            partial(self._keep, name, batch_id, df) for name, df in aggregates.items()
        ]
        return run_concurrently(self.spark, writes)

    def apply(self, batch_id: int, raw: RawTables) -> None:
        """Merge the clicks and submissions in ``raw``. Its other tables must be full snapshots.

        The first batch writes a row for every enrollment. Later batches upsert enrollments that
        have early activity in the batch or are new or changed in ``student_info``. The commit is
        the last step, so an interrupted batch can be retried and a committed one is skipped.
        """
        prior_ids = self._table.versions()
        if batch_id in prior_ids:
            return
        enrollments = raw.student_info
        bitmaps, totals = self._reduce(raw, prior_ids, batch_id)
        if prior_ids:
            info_cols = list(schemas.STUDENT_INFO)
            new_or_changed = enrollments.select(info_cols).subtract(
                self.read().select(info_cols)
            )
            filter_affected = _make_enrollment_filter(bitmaps, totals, new_or_changed)
            all_bitmaps = self._with_earlier(bitmaps, "clicks", prior_ids)
            all_totals = self._with_earlier(totals, "submissions", prior_ids)
            enrollments = filter_affected(enrollments)
            bitmaps = clicks.merge_activity_bitmaps(filter_affected(all_bitmaps))
            totals = submissions.merge_totals(filter_affected(all_totals))
        click_totals = clicks.click_totals(bitmaps, [self.cutoff])
        updates = features.join_activity_totals(enrollments, click_totals, totals)
        columns = *features.ENROLLMENT_COLUMNS, *features.activity_features(self.cutoff)
        self._table.upsert(updates.select(*columns), batch_id)

    def catch_up(self, raw: RawTables, load_day: int) -> None:
        """Apply unprocessed rows from the full logs through ``load_day`` as batch ``load_day``."""
        arrival_filter = col("load_day") <= load_day
        if prior_ids := self._table.versions():
            if load_day <= prior_ids[-1]:
                return
            arrival_filter &= col("load_day") > prior_ids[-1]
        batch = raw._replace(
            student_vle=raw.student_vle.filter(arrival_filter),
            student_assessment=raw.student_assessment.filter(arrival_filter),
        )
        self.apply(load_day, batch)


def _make_enrollment_filter(*dfs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the enrollments present in any of ``dfs``."""
    keys = reduce(DataFrame.union, (df.select(*KEY) for df in dfs))
    affected_keys = storage.materialize(keys.distinct())
    presentation_filter = build_presentation_filter(affected_keys)
    return lambda df: df.filter(presentation_filter).join(
        affected_keys, list(KEY), "left_semi"
    )


def merge_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    load_day: int,
    cutoff: int = EARLY_CUTOFF,
) -> DataFrame:
    """Merge rows that arrived by ``load_day`` into the stored feature table and return it."""
    store = FeatureStore(spark, storage.join(output_dir, "feature_store"), cutoff)
    store.catch_up(read_raw_tables(spark, input_dir), load_day)
    return store.read()
