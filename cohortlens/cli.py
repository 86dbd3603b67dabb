"""The jobs as commands: ``python -m cohortlens <job> --input-dir ... --output-dir ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortlens.errors import MissingInputError
from cohortlens.jobs import (
    click_ingest,
    dashboard,
    end_to_end,
    feedback,
    late_rows,
    preparation,
    raw_load,
    scoring,
    serving,
    training,
)
from cohortlens.models.entailment import onnx_scorer
from cohortlens.streaming import jobs as streaming_jobs

JOBS = (
    raw_load.load_raw_tables,
    raw_load.load_feedback,
    click_ingest.ingest_click_exports,
    preparation.build_term_table,
    preparation.build_early_features,
    late_rows.merge_arrivals,
    training.train_model,
    training.select_model,
    training.evaluate_models,
    training.backtest,
    training.calibrate,
    training.calibrate_on_history,
    scoring.score_cohort,
    scoring.score_features,
    scoring.list_high_risk,
    scoring.track_risk,
    scoring.audit_fairness,
    scoring.explain_requests,
    scoring.explain_student,
    scoring.score_scenarios,
    scoring.explain_scenarios,
    scoring.suggest_interventions,
    serving.serve,
    feedback.classify_feedback,
    feedback.validate_classifier,
    dashboard.publish_dashboard,
    end_to_end.run_all_stages,
    streaming_jobs.follow_clicks,
    streaming_jobs.follow_submissions,
    streaming_jobs.follow_comments,
    streaming_jobs.follow_risk,
)

# Job parameters exposed as command-line options.
OPTIONS = {
    "raw_dir": {"help": "folder of CSV exports"},
    "csv_path": {"help": "CSV file or folder"},
    "input_dir": {"help": "folder of Parquet input tables"},
    "landing_dir": {"help": "folder into which new Parquet files are dropped"},
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "output_dir": {"help": "folder of published tables and trained models"},
    "features_dir": {
        "help": "output folder with saved features, read instead of the raw tables"
    },
    "tables": {
        "nargs": "+",
        "choices": serving.SERVED_TABLES,
        "help": "the tables to publish",
    },
    "model_dir": {"help": "folder of saved or delivered models"},
    "model_name": {"help": "name of the model"},
    "scoring_model_name": {
        "help": "another model, such as a calibrated one, for the risk alone"
    },
    "load_day": {
        "type": int,
        "help": "day of arrival to merge up to, or to give rows without one",
    },
    "multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "fields hold line breaks",
    },
    "cutoff": {"type": int, "help": "last day of the early window"},
    "leak_free": {
        "action": "store_true",
        "help": "use the corrected feature definitions",
    },
    "method": {"choices": ["isotonic", "sigmoid"], "help": "kind of calibration map"},
    "miss_cost": {"type": float, "help": "cost of missing an at-risk student"},
    "false_alarm_cost": {"type": float, "help": "cost of an unnecessary check-in"},
    "n_drivers": {"type": int, "help": "inputs to list per enrollment"},
    "n_students": {"type": int, "help": "enrollments to list"},
    "student_id": {"type": int, "help": "the student to look up"},
    "module": {"help": "only enrollments in this module"},
    "presentation": {"help": "only enrollments in this presentation"},
    "scorer": {"type": onnx_scorer, "help": "folder of an ONNX entailment model"},
    "start_over": {
        "action": "store_true",
        "help": "redo stages that have already finished",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from its signature."""
    parser = argparse.ArgumentParser(
        "cohortlens", description="Early-warning learning analytics."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            job.__name__, help=summary, description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    n_preview_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cohortlens {job.__name__}").getOrCreate()
    try:
        job(spark, **arguments).show(n_preview_rows, truncate=40)
    except (MissingInputError, ValueError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    return 0
