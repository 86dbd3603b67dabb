"""End-to-end pipeline from raw tables to dashboard summaries, including random forest training."""

import logging
from collections.abc import Callable, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import dashboard, feedback, preparation, training
from cohortlens.jobs import workspace as outputs
from cohortlens.jobs.scoring import score_features
from cohortlens.jobs.workspace import Workspace
from cohortlens.models.training import FOREST, Trainer, random_forest
from cohortlens.sources import schemas, storage
from cohortlens.sources.tables import read_tables

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage that reads upstream results from and writes to the output directory."""

    name: str
    outputs: Sequence[str]
    run: Callable[[], object]


def build_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trainer: Trainer = random_forest,
) -> list[Stage]:
    """Return the stages in order. Each can run on its own and reports any missing upstream stage."""
    workspace = Workspace(spark, output_dir)
    job_args = spark, input_dir, output_dir

    def train() -> None:
        training.train_model(spark, output_dir, FOREST, {FOREST: trainer})

    def publish_summaries() -> None:
        scored, classified = map(
            workspace.read, (outputs.SCORES, outputs.CLASSIFIED_FEEDBACK)
        )
        dashboard.publish_summaries(workspace, scored, classified)

    return [
        Stage(
            "build_term_table",
            [outputs.TERM_TABLE],
            lambda: preparation.build_term_table(*job_args),
        ),
        Stage(
            "build_early_features",
            [outputs.EARLY_FEATURES],
            lambda: preparation.build_early_features(*job_args),
        ),
        Stage("train_model", [FOREST], train),
        Stage(
            "classify_feedback",
            [outputs.CLASSIFIED_FEEDBACK, outputs.WEEKLY_FLAGS],
            lambda: feedback.classify_feedback(*job_args),
        ),
        Stage(
            "score_features",
            [outputs.SCORES],
            lambda: score_features(spark, output_dir),
        ),
        Stage("publish_dashboard", [outputs.OVERVIEW], publish_summaries),
    ]


def run_all_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start_over: bool = False,
    trainer: Trainer = random_forest,
) -> DataFrame:
    """Run the pipeline and return risk and accessibility metrics for each module.

    All inputs are validated before the first stage. A rerun resumes at the first stage that did
    not finish or whose output is missing; use ``start_over`` when the inputs have changed.
    """
    read_tables(spark, input_dir, *schemas.RAW_TABLES, "feedback")
    workspace = Workspace(spark, output_dir)

    def get_status_path(stage: Stage) -> str:
        return storage.join(output_dir, "_stages", stage.name)

    def is_finished(stage: Stage) -> bool:
        return (
            not start_over
            and storage.exists(spark, get_status_path(stage))
            and storage.read_text(spark, get_status_path(stage)) == "finished"
            and all(map(workspace.has, stage.outputs))
        )

    remaining = list(
        dropwhile(is_finished, build_stages(spark, input_dir, output_dir, trainer))
    )
    for stage in reversed(remaining):
        storage.write_text(spark, get_status_path(stage), "pending")
    for stage in remaining:
        log.info("running %s", stage.name)
        stage.run()
        storage.write_text(spark, get_status_path(stage), "finished")
    return workspace.read(outputs.OVERVIEW)
