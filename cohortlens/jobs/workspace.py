"""The output directory that jobs use to share tables and models."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.errors import MissingInputError
from cohortlens.execution import run_concurrently
from cohortlens.functions.numeric import round_half_even
from cohortlens.models import store
from cohortlens.models.base import RiskModel
from cohortlens.sources import csv_files, schemas, storage
from cohortlens.spec import FeatureDefinition

TERM_TABLE = "student_merged"
EARLY_FEATURES = "student_features_early"
SCORES = "student_risk_scores"
CLASSIFIED_FEEDBACK = "feedback_classified"
WEEKLY_FLAGS = "accessibility_flags_by_course_week"
OVERVIEW = "module_risk_accessibility"

REPORT_PLACES = 4

_METADATA_FILE = "_table.json"

# Tables read by downstream stages, mapped to their schema and the stage that writes them.
_INTERMEDIATE_TABLES = {
    EARLY_FEATURES: (schemas.EARLY_FEATURES, "build_early_features"),
    SCORES: (schemas.SCORED_COHORT, "score_features"),
    CLASSIFIED_FEEDBACK: (schemas.CLASSIFIED_FEEDBACK, "classify_feedback"),
    OVERVIEW: (schemas.MODULE_OVERVIEW, "publish_dashboard"),
}


@dataclass(frozen=True)
class Workspace:
    """Stores CSV tables in ``<folder>/<name>`` and models in ``<folder>/models/<name>``.

    CSV is for external tools. Tables read by downstream stages are also stored as Parquet. Writes
    alternate between two slots, so the published version is never overwritten in place.
    """

    spark: SparkSession
    folder: str

    @property
    def model_dir(self) -> str:
        """The directory where trained models are saved."""
        return storage.join(self.folder, "models")

    def _description_path(self, name: str) -> str:
        return storage.join(self.folder, name, _METADATA_FILE)

    def _description(self, name: str) -> dict:
        path = self._description_path(name)
        text = (
            storage.read_text(self.spark, path)
            if storage.exists(self.spark, path)
            else ""
        )
        return json.loads(text or "{}")

    def _parquet_path(self, name: str, slot: int) -> str:
        return storage.join(self.folder, "_parquet", name, str(slot))

    def has(self, name: str) -> bool:
        """Return whether a table or model with this name has been fully written."""
        return bool(self._description(name)) or store.is_saved(
            self.spark, self.model_dir, name
        )

    def _require(self, name: str, stage: str) -> None:
        if not self.has(name):
            raise MissingInputError(
                f"{name} is missing from {self.folder}: run {stage} first"
            )

    def publish(self, name: str, df: DataFrame, **settings: object) -> DataFrame:
        """Overwrite a table, record ``settings`` in its metadata, and return the written data.

        All rows are materialized first, so a failed computation leaves the existing table intact.
        """
        slot = 1 - self._description(name).get("place", 1)
        if name in _INTERMEDIATE_TABLES:
            materialized = storage.write_parquet(df, self._parquet_path(name, slot))
        else:
            materialized = storage.materialize(df)
        csv_files.write_csv(materialized, storage.join(self.folder, name))
        metadata = {
            "place": slot,
            "columns": dict(materialized.dtypes),
            "settings": settings,
        }
        storage.write_text(
            self.spark, self._description_path(name), json.dumps(metadata)
        )
        return materialized

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def read(self, name: str) -> DataFrame:
        """Read an upstream stage's table, preserving its data types and nulls."""
        schema, stage = _INTERMEDIATE_TABLES[name]
        self._require(name, stage)
        metadata = self._description(name)
        reader = self.spark.read.schema(schemas.ddl(metadata["columns"]))
        df = reader.parquet(self._parquet_path(name, metadata["place"]))
        return schemas.conform_to_schema(df, schema, f"table {name}")

    @property
    def feature_definition(self) -> FeatureDefinition:
        """The definition used to build the published features."""
        return FeatureDefinition(
            **self._description(EARLY_FEATURES).get("settings", {})
        )

    def read_features(self, expected: FeatureDefinition) -> DataFrame:
        """Read the published features, validating that they match a model's feature definition."""
        features = self.read(EARLY_FEATURES)
        if (published := self.feature_definition) != expected:
            raise ValueError(
                f"the model needs {expected}, but {self.folder} has {published}"
            )
        return features

    def save_model(self, name: str, model: RiskModel) -> None:
        """Save a model trained on the published features, overwriting any existing version."""
        model.trained_on = self.feature_definition
        store.save_model(self.spark, model, self.model_dir, name)

    def load_model(self, name: str) -> RiskModel:
        """Load a model trained by an upstream stage."""
        self._require(name, "train_model")
        return store.load_model(self.spark, self.model_dir, name)


def round_report(report: DataFrame, decimals: int = REPORT_PLACES) -> DataFrame:
    """Round a report's double columns for readability."""
    double_cols = [name for name, dtype in report.dtypes if dtype == "double"]
    return report.withColumns(
        {name: round_half_even(col(name), decimals) for name in double_cols}
    )
