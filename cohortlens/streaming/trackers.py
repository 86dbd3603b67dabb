"""Streaming queries that update result tables as clicks, submissions and comments arrive.

Late data is never dropped, so there are no watermarks. Each micro-batch upserts only the keys it
changes, versioned by batch number, so replaying a batch after a restart is idempotent.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cohortlens.execution import run_concurrently
from cohortlens.models.base import RiskModel
from cohortlens.operators import clicks, feedback, submissions
from cohortlens.operators.features import defined_features
from cohortlens.operators.joins import build_presentation_filter
from cohortlens.operators.scoring import score
from cohortlens.sources import schemas, storage
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.tables import RawTables
from cohortlens.spec import EARLY_CUTOFF, KEY
from cohortlens.streaming.click_state import ClickState

# Arguments for ``DataStreamWriter.trigger``. The default processes all available data and stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

CLICK_TRACKER_SCHEMA = {**schemas.ENROLLMENT_KEY, **schemas.CLICK_FEATURES}
SUBMISSION_TRACKER_SCHEMA = {
    **schemas.ENROLLMENT_KEY,
    "mean_score": "double",
    "n_assessments": "bigint",
    "late_submission_count": "bigint",
    "avg_days_to_submit": "double",
}
RISK_TRACKER_SCHEMA = {
    **schemas.ENROLLMENT_KEY,
    "early_clicks": "bigint",
    "risk_probability": "double",
    "risk_tier": "string",
    "predicted_at_risk": "int",
}
ACCESSIBILITY_TRACKER_SCHEMA = {
    "course_id": "string",
    "week": "int",
    "n_feedback": "bigint",
    "n_accessibility_flags": "bigint",
    "avg_confidence": "double",
    "flag_rate": "double",
}
_STATIC_FEATURES = {
    name: dtype
    for name, dtype in schemas.EARLY_FEATURES.items()
    if name not in schemas.CLICK_FEATURES
}


class Tracker(NamedTuple):
    """A running streaming query and the table that it updates."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def _start_tracker(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> Tracker:
    """Start a query that calls ``process_batch`` with each micro-batch and its 1-based number.

    The last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return Tracker(
        writer.start(checkpointLocation=storage.join(table.folder, "_progress")), table
    )


def _open_click_state(table: KeyedTable, vle: DataFrame, cutoff: int) -> ClickState:
    """Open a table's click state. State built for one cutoff cannot be reused for another."""
    state_dir = storage.join(table.folder, "_clicks")
    if set(storage.list_names(table.spark, state_dir)) - {f"by{cutoff}"}:
        raise ValueError(
            f"{table.folder} was begun with another cutoff than day {cutoff}"
        )
    return ClickState.open(storage.join(state_dir, f"by{cutoff}"), vle, cutoff)


def track_click_features(
    click_stream: DataFrame,
    vle: DataFrame,
    output_dir: str,
    cutoff: int = EARLY_CUTOFF,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> Tracker:
    """Maintain early click features for every student with clicks, enrolled or not."""
    path = storage.join(output_dir, "click_features")
    table = KeyedTable(click_stream.sparkSession, path, CLICK_TRACKER_SCHEMA, KEY)
    state = _open_click_state(table, vle, cutoff)

    def upsert_batch(df: DataFrame, version: int) -> None:
        table.upsert(
            state.add(df, version).select(*KEY, *clicks.click_features(cutoff)), version
        )

    return _start_tracker(click_stream, table, upsert_batch, trigger)


def track_submission_totals(
    submission_stream: DataFrame,
    assessments: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> Tracker:
    """Maintain whole-term scores and late counts for students with submissions, enrolled or not."""
    path = storage.join(output_dir, "submission_totals")
    table = KeyedTable(
        submission_stream.sparkSession, path, SUBMISSION_TRACKER_SCHEMA, KEY
    )
    enriched_stream = submissions.with_due_dates(submission_stream, assessments)

    def upsert_batch(totals: DataFrame, version: int) -> None:
        if table.latest() == version:
            # This batch is already committed, but Spark must rerun it to restore its state store.
            totals.write.format("noop").mode("overwrite").save()
        table.upsert(totals, version)

    return _start_tracker(
        submissions.term_submission_totals(enriched_stream),
        table,
        upsert_batch,
        trigger,
    )


def _compute_checksum(table: DataFrame) -> str:
    """Compute a checksum over all rows to detect changes. Scans once without shuffling the rows."""
    row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
    return str(table.agg(F.sum(row_hash.cast("decimal(20)"))).first()[0])


def _refresh_static_features(
    static_table: KeyedTable,
    raw: RawTables,
    model: RiskModel,
    rescore: Callable[[DataFrame], None],
) -> None:
    """Rescore and upsert changed rows if enrollments or submissions changed since the last run."""
    spark = static_table.spark
    path = storage.join(static_table.folder, "_built_from")
    sources = (raw.student_info, raw.assessments, raw.student_assessment)
    checksums = run_concurrently(
        spark, [partial(_compute_checksum, table) for table in sources]
    )
    fingerprint = json.dumps([model.trained_on, checksums])
    if storage.exists(spark, path) and storage.read_text(spark, path) == fingerprint:
        return
    raw_without_clicks = raw._replace(
        student_vle=schemas.empty_table(spark, schemas.CLICKS)
    )
    changed_df = defined_features(raw_without_clicks, model.trained_on).select(
        *static_table.schema
    )
    changed_df = changed_df.subtract(static_table.read()).sortWithinPartitions(
        "code_presentation"
    )
    changed_df = storage.materialize(changed_df)
    rescore(changed_df)
    static_table.upsert_next(changed_df)
    storage.write_text(spark, path, fingerprint)


def track_risk(
    raw: RawTables,
    model: RiskModel,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> Tracker:
    """Maintain a risk score per enrollment. ``raw.student_vle`` is a stream; the rest is static.

    Each run first scores the enrollments that are new or changed since the last run, using any
    clicks already in the state. Each micro-batch then rescores only those with new early clicks.
    """
    spark = raw.student_info.sparkSession
    path = storage.join(output_dir, "risk_scores")
    table = KeyedTable(spark, path, RISK_TRACKER_SCHEMA, KEY)
    static_table = KeyedTable(
        spark, storage.join(path, "_static", "features"), _STATIC_FEATURES, KEY
    )
    state = _open_click_state(table, raw.vle, model.trained_on.cutoff)

    def rescore(joined_df: DataFrame) -> None:
        features = joined_df.select(
            *static_table.schema, *clicks.click_features(*model.trained_on)
        )
        table.upsert_next(score(features, model))

    def on_new_enrollments(enrollments: DataFrame) -> None:
        rescore(enrollments.join(state.totals_of(enrollments), list(KEY), "left"))

    def on_new_clicks(batch_df: DataFrame, version: int) -> None:
        totals = state.add(batch_df, version)
        rescore(
            totals.join(
                static_table.read().filter(build_presentation_filter(totals)), list(KEY)
            )
        )

    _refresh_static_features(static_table, raw, model, on_new_enrollments)
    return _start_tracker(raw.student_vle, table, on_new_clicks, trigger)


def track_accessibility(
    comment_stream: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> Tracker:
    """Append classified comments to ``feedback_detail`` and aggregate flags per course and week.

    Each micro-batch is classified once for both outputs, which keeps them consistent.
    """
    path = storage.join(output_dir, "accessibility_flags")
    key_columns = list(feedback.COURSE_WEEK_KEY)
    table = KeyedTable(
        comment_stream.sparkSession, path, ACCESSIBILITY_TRACKER_SCHEMA, key_columns
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        if table.latest() == version:
            return
        detail_path = storage.join(output_dir, "feedback_detail", f"batch={version}")
        new_df = feedback.accessibility_by_course_week(
            storage.write_parquet(batch_df, detail_path)
        )
        existing_df = table.read().join(new_df, key_columns, "left_semi")
        table.upsert(
            feedback.merge_course_weeks(new_df.unionByName(existing_df)), version
        )

    return _start_tracker(
        feedback.classify_by_keywords(comment_stream), table, write_batch, trigger
    )
